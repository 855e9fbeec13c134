import random
import re
from itertools import combinations, groupby

import pytest

from panelrisk.llm import decontamination
from panelrisk.llm.decontamination import drop_contaminated, find_overlaps
from panelrisk.llm.spaced_seeds import OverlapConfig
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    replaced,
    with_conflicting_columns,
    words,
)
from tests.rows import table

BENCHMARK_ITEMS = [
    generate_text(f"item {size}", size) for size in (7, 8, 10, 13, 14, 30, 45)
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return table(spark, "item_id long, text string", *enumerate(items))


def bare_words(text):
    return [
        token for word in words(text) if (token := re.sub(r"[\W_]", "", word.lower()))
    ]


def plain_search(text, overlap=OverlapConfig()):
    """Find overlaps by brute force, comparing every n-gram of the text with every n-gram of each benchmark item."""
    doc_words = bare_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_words in enumerate(map(bare_words, BENCHMARK_ITEMS)):
        width = min(len(item_words), overlap.words)
        for start in range(
            len(doc_words) - width + 1 if width >= overlap.min_words else 0
        ):
            for offset in range(len(item_words) - width + 1):
                mismatches = sum(
                    a != b
                    for a, b in zip(
                        doc_words[start : start + width], item_words[offset:]
                    )
                )
                if mismatches <= overlap.substitutions * width // overlap.words:
                    matched_positions.update(range(start, start + width))
                    item_ids.add(item_id)
    runs = [
        [pos for _, pos in run]
        for _, run in groupby(
            enumerate(sorted(matched_positions)), lambda pair: pair[1] - pair[0]
        )
    ]
    return (
        bool(matched_positions),
        [(run[0], run[-1] + 1) for run in runs],
        sorted(item_ids),
    )


def generate_contaminated_texts(count):
    rng, texts = random.Random(2), []
    for doc_id in range(count):
        parts = []
        for part in range(rng.randrange(1, 4)):
            item_words = words(rng.choice(BENCHMARK_ITEMS))
            excerpt = " ".join(
                item_words[rng.choice([0, 0, 3]) : rng.choice([None, None, 15])]
            )
            replacements = {
                rng.randrange(len(item_words)): "changed"
                for _ in range(rng.randrange(6))
            }
            parts += [
                generate_text(f"{doc_id} {part}", rng.choice([0, 1, 9])),
                replaced(excerpt, replacements),
            ]
        texts.append(
            rng.choice([str, str.upper, lambda text: text.replace(" ", ", - ")])(
                " ".join(parts)
            )
        )
    return texts


@pytest.mark.parametrize("filter_bits", [decontamination.MAX_FILTER_BITS, 64])
def test_overlaps_match_brute_force_regardless_of_filter_saturation(
    spark, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    texts = [*generate_contaminated_texts(150), *EDGE_CASE_TEXTS]
    expected = dict(enumerate(map(plain_search, texts)))
    assert 30 < sum(result[0] for result in expected.values()) < 140
    overlaps_df = find_overlaps(
        documents(spark, texts),
        benchmark(spark, [*BENCHMARK_ITEMS, None, "", BENCHMARK_ITEMS[-1]]),
    )
    assert (
        collect_by_doc_id(overlaps_df, "contaminated", "spans", "item_ids") == expected
    )


@pytest.mark.parametrize(
    "overlap", [OverlapConfig(), OverlapConfig(20, 4), OverlapConfig(8, 0)]
)
def test_every_substitution_pattern_has_a_disjoint_mask(overlap):
    masks = [{*first, *second} for first, second in overlap.masks(overlap.words)]
    for substituted_positions in combinations(
        range(overlap.words), overlap.substitutions
    ):
        assert any(mask.isdisjoint(substituted_positions) for mask in masks)


def test_preserves_uncontaminated_rows(spark):
    item_words = words(BENCHMARK_ITEMS[3])
    clean = [
        (1, " ".join(item_words[:7])),
        (2, " ".join(item_words[7:])),
        (3, generate_text(3, 40)),
        (3, generate_text(3, 40)),
        (None, None),
    ]
    contaminated = [
        (3, BENCHMARK_ITEMS[3]),
        (None, BENCHMARK_ITEMS[5]),
        (None, BENCHMARK_ITEMS[5]),
        (4, f"{generate_text(4, 300_000)} {BENCHMARK_ITEMS[3]}"),
    ]
    result = drop_contaminated(
        with_conflicting_columns(documents(spark, clean + contaminated, 1)),
        benchmark(spark),
    )
    assert_rows_equal(
        result, with_conflicting_columns(documents(spark, clean)).collect()
    )


def test_short_items_require_full_match_and_are_reported_separately(spark):
    short_items = [generate_text(f"short {size}", size) for size in range(1, 8)]
    benchmark_df = benchmark(spark, [*short_items, BENCHMARK_ITEMS[3], "?!"])
    full_matches = [
        f"{generate_text(i, 9)} {item.upper()}, {generate_text(-1, i)}"
        for i, item in enumerate(short_items)
    ]
    partial_matches = [
        replaced(short_items[6], {2: "changed"}),
        " ".join(words(short_items[6])[:-1]),
        words(short_items[6])[-1],
    ]
    docs = documents(
        spark,
        [*full_matches, *partial_matches, f"{BENCHMARK_ITEMS[3]} {short_items[4]}"],
        1,
    )
    expected = (
        [(False, [], [], [i]) for i in range(7)]
        + [(False, [], [], [])] * 3
        + [(True, [(0, 13)], [7], [4])]
    )
    actual = collect_by_doc_id(
        find_overlaps(docs, benchmark_df),
        "contaminated",
        "spans",
        "item_ids",
        "short_item_ids",
    )
    assert actual == dict(enumerate(expected))
    with pytest.warns(RuntimeWarning, match="Kept 7 rows"):
        assert drop_contaminated(docs, benchmark_df).count() == 10
    assert set(
        collect_by_doc_id(
            drop_contaminated(docs, benchmark_df, drop_short=True), "text"
        )
    ) == {7, 8, 9}


def test_empty_benchmark_drops_no_rows(spark):
    assert drop_contaminated(
        documents(spark, BENCHMARK_ITEMS), benchmark(spark, [])
    ).count() == len(BENCHMARK_ITEMS)
