import random

import numpy as np
import pytest

from panelrisk.llm.automaton import PADDING, count_phrases, build_suffix_automaton
from panelrisk.llm.language_id import fit_language_identifier, identify_languages
from tests.llm.corpus import collect_by_doc_id, documents
from tests.rows import table

# Synthetic languages: two share an alphabet but have different syllables, and one uses a different script.
SYLLABLES = {
    "aa": "ta ri mo ne lu sa".split(),
    "bb": "at ir om en ul st".split(),
    "cc": "да не ко ри му".split(),
}


def generate_language_text(lang, seed, n_words):
    rng = random.Random(f"{lang} {seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_labelled_df(spark, rows):
    return table(spark, "lang string, text string", *rows)


def compute_expected_phrases(reference, text):
    n_phrases, phrase = 0, None
    for byte in text:
        if phrase is None or phrase + bytes([byte]) not in reference:
            n_phrases, phrase = n_phrases + 1, b""
        phrase += bytes([byte])
    return n_phrases


@pytest.mark.parametrize("size", [0, 1, 5, 300])
def test_phrase_counts_match_naive_substring_search(size):
    rng = random.Random(size)
    reference = bytes(rng.choices(b"abc", k=size))
    texts = [bytes(rng.choices(b"aaabbbcccd", k=rng.randrange(41))) for _ in range(200)]
    windows = np.array(
        [list(text.ljust(40, bytes([PADDING]))) for text in texts], np.uint8
    ).T
    expected = [compute_expected_phrases(reference, text) for text in texts]
    assert (
        count_phrases(build_suffix_automaton(reference), windows).tolist() == expected
    )


def test_classifies_unseen_texts_despite_class_imbalance(spark):
    counts = {"aa": 600, "bb": 3, "cc": 20}
    examples = [
        (lang, generate_language_text(lang, seed, 60))
        for lang, count in counts.items()
        for seed in range(count)
    ]
    edge_cases = [
        (None, generate_language_text("aa", 0, 60)),
        ("dd", None),
        ("ee", "123 !"),
        ("ff", "t"),
    ]
    model = fit_language_identifier(
        make_labelled_df(spark, examples + edge_cases),
        sample_documents=32,
        reference_bytes=8_000,
    )
    reference_sizes = {row.lang: row.n_bytes for row in model.collect()}
    assert (
        set(reference_sizes) == {*counts, "ff"}
        and max(reference_sizes.values()) == 8_000
    )

    expected_langs = [*counts] * 40 + ["bb", "und", "und", "und"]
    texts = [
        generate_language_text(lang, -i, 12).upper()
        for i, lang in enumerate(expected_langs[:-4], 1)
    ]
    texts += [
        generate_language_text("aa", -1, 20_000)
        + generate_language_text("bb", -1, 200_000),
        None,
        "",
        "12 + 3 = 15 😀",
    ]
    predictions = collect_by_doc_id(
        identify_languages(documents(spark, texts), model), "lang_pred", "score"
    )
    assert [predictions[doc_id][0] for doc_id in range(len(texts))] == expected_langs
    assert all(
        score == 0 if lang == "und" else 0.5 < score <= 1
        for lang, score in predictions.values()
    )


def test_model_is_invariant_to_row_order_and_duplicates(spark):
    examples = [("aa", generate_language_text("aa", seed, 30)) for seed in range(200)]
    duplicated_df = make_labelled_df(
        spark, examples[::-1] + examples[:1] * 5_000
    ).repartition(5)
    assert (
        fit_language_identifier(make_labelled_df(spark, examples), 8).collect()
        == fit_language_identifier(duplicated_df, 8).collect()
    )


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs = documents(spark, ["tari mone"])
    tied_model = fit_language_identifier(
        make_labelled_df(spark, [("yy", "tarimo"), ("xx", "tarimo")])
    )
    assert collect_by_doc_id(
        identify_languages(docs, tied_model), "lang_pred", "score"
    ) == {0: ("xx", 0.5)}
    assert collect_by_doc_id(
        identify_languages(docs, fit_language_identifier(make_labelled_df(spark, []))),
        "lang_pred",
        "score",
    ) == {0: ("und", 0)}
