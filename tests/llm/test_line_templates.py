import pytest

from panelrisk.llm.jaccard import SimilarityConfig, drop_near_duplicates
from panelrisk.llm.line_templates import (
    TemplateTree,
    drop_recurring_lines,
    report_dropped_lines,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    replaced,
    with_conflicting_columns,
)

FOOTER = "All rights reserved by the publisher"


def make_texts_with_lines(lines):
    """Build one text per input line, placing the line between two unique generated lines."""
    return [
        f"{generate_text(f'above {i}', 10)}\n{line}\n{generate_text(f'below {i}', 10)}"
        for i, line in enumerate(lines)
    ]


def test_templates_generalise_only_variable_fields(spark):
    # The names and addresses are synthetic.
    recurring = {
        "equal": [FOOTER] * 5,
        "long passage": [generate_text("passage", 60, per_line=60)] * 5,
        "numbers": [f"{2000 + n}-01-02 page {n} of 9 was served" for n in range(5)],
        "addresses": [
            f"Write to {generate_text(n, 1)}@example.org today" for n in range(5)
        ],
        "names": [
            f"Comment posted by {generate_text(n, 2)} in the forum" for n in range(5)
        ],
        "popular names": [
            f"Last edited by {'abc'[n % 3]} then {'defg'[n % 4]} and {generate_text(n, 1)}"
            for n in range(24)
        ],
    }
    retained = {
        "too rare": ["Seen in four documents only"] * 4,
        "same opening": [f"It was a {generate_text(n, 9)}" for n in range(12)],
        "other lengths": [
            f"Filed under news {generate_text(n, n + 1)}" for n in range(6)
        ],
        "only numbers": [f"{n} {n + 1} {n + 2}" for n in range(6)],
        "blank": [" \t"] * 6,
    }
    lines = [
        line for group in (*recurring.values(), *retained.values()) for line in group
    ]
    expected = [
        [1] * (i > 0) for group in recurring.values() for i in range(len(group))
    ]
    expected += [[]] * (len(lines) - len(expected))
    texts = make_texts_with_lines(lines)
    report = collect_by_doc_id(
        report_dropped_lines(documents(spark, texts)), "dropped_lines", "text"
    )
    for i, dropped in enumerate(expected):
        remaining_lines = [
            line
            for line_number, line in enumerate(texts[i].split("\n"))
            if line_number not in dropped
        ]
        assert report[i] == (dropped, "\n".join(remaining_lines)), lines[i]


def test_deduplicates_long_passages_shared_by_two_or_more_documents(spark):
    cases = []
    for copies in (2, 3):
        (
            line_seed,
            multiline_seed,
            uneven_seed,
            varied_seed,
            boundary_seed,
            short_seed,
        ) = (f"{case_id} {copies}" for case_id in range(6))
        groups = [
            ([generate_text(line_seed, 51, per_line=51)] * copies, [1]),
            ([generate_text(multiline_seed, 51)] * copies, [1, 2, 3, 4, 5]),
            (
                [f"top {uneven_seed}\n\n{generate_text(uneven_seed, 63, per_line=60)}"]
                * copies,
                [1, 3, 4],
            ),
            (
                [
                    replaced(
                        generate_text(varied_seed, 60),
                        {9: str(n), 30: generate_text(n, 1)},
                    )
                    for n in range(copies)
                ],
                [1],
            ),
            ([generate_text(boundary_seed, 50, per_line=50)] * copies, []),
            ([generate_text(short_seed, 50)] * copies, []),
        ]
        cases += [
            (passage, dropped * (i > 0))
            for group, dropped in groups
            for i, passage in enumerate(group)
        ]
    texts = make_texts_with_lines([passage for passage, _ in cases])
    expected = {doc_id: dropped for doc_id, (_, dropped) in enumerate(cases)}
    assert (
        collect_by_doc_id(
            report_dropped_lines(documents(spark, texts)), "dropped_lines"
        )
        == expected
    )


def test_line_deduplication_does_not_fragment_near_duplicates(spark):
    passage = generate_text("passage", 60)
    original = generate_text("original", 100)
    other = generate_text("other", 100)
    first = f"{original}\n{passage}\nend"
    second = f"{passage}\n{other}"
    docs = documents(spark, [first, f"{first} more", second, f"{second} more"])
    cleaned = drop_recurring_lines(
        docs, keep_emptied=False, near_copies=SimilarityConfig()
    )
    assert collect_by_doc_id(cleaned, "text") == {
        0: first,
        1: f"{first} more",
        2: other,
    }
    assert collect_by_doc_id(drop_near_duplicates(cleaned), "text") == {
        0: first,
        2: other,
    }


def test_exact_duplicates_and_in_document_repeats_count_once(spark):
    texts = [
        *[generate_text(1, 50)] * 20,
        "\n".join([FOOTER] * 20),
        *EDGE_CASE_TEXTS * 6,
    ]
    assert collect_by_doc_id(
        drop_recurring_lines(documents(spark, texts)), "text"
    ) == dict(enumerate(texts))


def test_preserves_all_rows_and_columns(spark):
    long_text = generate_text(0, 120_000, per_line=3)
    cases = [
        (1, f"{FOOTER}\n\nkept\n", "\nkept\n"),
        (1, f"{FOOTER}\n\nkept\n", "\nkept\n"),
        (1, "same id", "same id"),
        (None, f"{FOOTER}\n{FOOTER}", ""),
        (2, f"{long_text}\n" + f"{FOOTER}\n" * 20_000, f"{long_text}\n"),
        (3, None, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, [(doc_id, text) for doc_id, text, _ in cases])
    )
    expected = with_conflicting_columns(
        documents(spark, [(doc_id, text) for doc_id, _, text in cases])
    )
    result = drop_recurring_lines(docs, TemplateTree(min_documents=3), keep_first=False)
    assert result.dtypes == docs.dtypes
    assert_rows_equal(result, expected.collect())


def test_drops_emptied_rows_when_keep_emptied_is_false(spark):
    docs = documents(
        spark, [*make_texts_with_lines([FOOTER] * 4), f"{FOOTER}\n ", None, ""]
    )
    assert set(
        collect_by_doc_id(drop_recurring_lines(docs, keep_emptied=False), "text")
    ) == {0, 1, 2, 3, 5, 6}


def test_rejects_min_documents_below_two():
    with pytest.raises(ValueError, match="at least 2"):
        TemplateTree(min_documents=1)
