import math
import random
from itertools import accumulate, groupby

import pytest

from panelrisk.operators import ordering
from panelrisk.operators.selection import filter_by_values, top_k_per_group
from panelrisk.plans import evaluation, evaluation_sql
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.rows import table


@pytest.fixture(params=["one window", "in blocks"])
def either_way(request):
    if request.param == "in blocks":
        request.getfixturevalue("small_blocks")


@pytest.fixture(scope="module")
def groups():
    """Return sorted rows grouped by key, with a hot key holding half the rows, a null key and mostly tied scores."""
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None, "", "a", "b", "\U0001f9af"]
    rows = [
        (
            rng.choice([*keys, f"rare {n}"]),
            rng.choice([0.5, 0.5, rng.random()]),
            f"r{n}",
            rng.randrange(-5, 50),
        )
        for n in range(600)
    ]
    rows.sort(key=lambda row: (str(row[0]), row[1], row[2]))
    return [list(group) for _, group in groupby(rows, key=lambda row: row[0])]


@pytest.fixture
def scores(spark, groups):
    rows = [row for group in groups for row in group]
    return table(
        spark, "key string, score double, name string, amount int", *rows
    ).repartition(3)


def test_running_totals(scores, groups, either_way):
    expected = []
    for group in groups:
        amounts = [row[3] for row in group]
        expected += [
            (*row, *totals)
            for row, *totals in zip(
                group, accumulate(amounts), accumulate(amounts, min)
            )
        ]
    actual = ordering.with_running_totals(
        scores, ["key"], ["score", "name"], {"total": "amount"}, {"least": "amount"}
    )
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize("percent", [7, 100])
def test_top_fraction_per_group(scores, groups, either_way, percent):
    expected = [
        (*row, rank, len(group))
        for group in groups
        for rank, row in enumerate(
            group[: math.ceil(len(group) * percent / 100)], start=1
        )
    ]
    actual = ordering.top_fraction_per_group(
        scores, ["key"], ["score", "name"], percent / 100
    )
    assert_rows_equal(actual.select(*scores.columns, "rank", "group_size"), expected)


def test_hot_key_is_split_across_blocks(scores, small_blocks):
    block_sizes = (
        filter_by_values(
            ordering._with_block_ids(scores, ["key", "score", "name"], None), key="hot"
        )
        .groupBy("_block")
        .count()
    )
    assert (
        max(row["count"] for row in block_sizes.collect())
        <= 3 * ordering.ROWS_PER_BLOCK
    )


def test_top_k_per_group(scores, groups):
    expected = [
        (*row, rank) for group in groups for rank, row in enumerate(group[:2], start=1)
    ]
    assert_rows_equal(
        top_k_per_group(scores, ["key"], ["score", "name"], 2, "rank"), expected
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            evaluation.occurrence_leaderboard,
            evaluation_sql.OCCURRENCE_LEADERBOARD_SQL,
            id="leaderboard",
        ),
        pytest.param(
            evaluation.weekly_triage_list,
            evaluation_sql.WEEKLY_TRIAGE_LIST_SQL,
            id="triage",
        ),
    ],
)
@pytest.mark.parametrize(
    "rows_per_block", [20, 1], ids=["many blocks", "the most blocks"]
)
def test_query_results_are_independent_of_block_size(
    spark, data_dir, monkeypatch, query, sql, rows_per_block
):
    monkeypatch.setattr(ordering, "ROWS_PER_BLOCK", rows_per_block)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
