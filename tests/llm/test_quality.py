import random
from collections import Counter

import pytest

from panelrisk.llm import quality
from panelrisk.llm.quality import Rule
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
    words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def plain_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(
            rng.choices(["a ", "b ", "A ", "#\n", "\n", "\r\n"], k=rng.randrange(120))
        )
        for _ in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a a a a a a",
        generate_text(0, 200_000) + " " + generate_text(0, 50),
    ]
    assert collect_by_doc_id(
        quality.assess_quality(documents(spark, texts)), *COUNT_COLUMNS
    ) == dict(enumerate(map(plain_counts, texts)))


def test_each_rule_detects_its_violation(spark):
    lines = generate_text(1, 120).split("\n")
    violations = {
        "too_short": generate_text(2, 9),
        "repetitive": " ".join(words(generate_text(3, 30)) * 2),
        "odd_word_length": " ".join(word * 5 for word in words(generate_text(4, 20))),
        "many_symbols": " ".join(word + "#" for word in words(generate_text(5, 20))),
        "few_stop_words": " ".join(
            word for word in words(generate_text(6, 100)) if len(word) == 6
        ),
        "repeated_lines": "\n".join([" ".join(lines), *["Read more"] * 4]),
        "mostly_bullets": "\n".join("- " + line for line in lines),
        "cut_off_lines": "\n".join(line + " x…" for line in lines),
    }
    results = collect_by_doc_id(
        quality.assess_quality(
            documents(spark, [*violations.values(), generate_text(7, 10)])
        ),
        "broken_rules",
        "kept",
    )
    assert results == dict(
        enumerate([*(([rule_name], False) for rule_name in violations), ([], True)])
    )


def test_ratio_threshold_is_inclusive(spark):
    phrase = generate_text(1, 5)
    texts = [
        f"{phrase} {generate_text(2, n_words - 10)} {phrase}" for n_words in (50, 49)
    ]
    assert collect_by_doc_id(
        quality.assess_quality(documents(spark, texts)), "kept"
    ) == {0: True, 1: False}


def test_supports_custom_rules(spark):
    docs = documents(spark, ["a b", "a b c", None])
    assert collect_by_doc_id(
        quality.assess_quality(docs, [Rule("long", "words", high=2)]), "kept"
    ) == {0: True, 1: False, 2: True}
    assert quality.filter_by_quality(docs, []).count() == 3
    with pytest.raises(ValueError, match="choose from"):
        Rule("unknown", "vowels")


def test_filter_leaves_passing_rows_unchanged(spark):
    docs = with_conflicting_columns(
        documents(
            spark,
            [(1, generate_text(1, 60))] * 2 + [(None, generate_text(2, 60)), (2, None)],
        )
    )
    assert Counter(quality.filter_by_quality(docs).collect()) == Counter(
        docs.filter("text is not null").collect()
    )


def test_plan_has_no_shuffles_or_python_udfs(spark):
    plan = get_physical_plan(
        quality.assess_quality(
            spark.range(5).selectExpr("id as doc_id", "string(id) as text")
        )
    )
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
