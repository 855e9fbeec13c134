import pytest

from panelrisk.operators import screening
from tests.comparison import assert_rows_equal
from tests.rows import table

TARGET_SCHEMA = "target_claim_next_week int"


def test_correlation_ranking_breaks_ties_by_name_with_nulls_last(spark):
    inexact_tenth = sum([0.1] * 3) / 3
    dataset = table(
        spark,
        f"{TARGET_SCHEMA}, up double, down double, far double, flat double, one_class double, empty double",
        (0, 1, -1, 1e9 + 1, 0.1, None, None),
        (0, 2, -2, 1e9 + 3, 0.1, None, None),
        (1, 3, -3, 1e9 + 2, inexact_tenth, 1, None),
        (1, 4, -4, 1e9 + 4, inexact_tenth, 2, float("nan")),
    )
    assert_rows_equal(
        screening.target_correlations(dataset),
        [
            ("up", 4, 0.8**0.5, 1, 2),
            ("far", 4, 0.2**0.5, 2, 3),
            ("down", 4, -(0.8**0.5), 3, 1),
            ("empty", 0, None, 4, 4),
            ("flat", 4, None, 5, 5),
            ("one_class", 2, None, 6, 6),
        ],
    )


def test_equal_values_share_a_decile(spark):
    dataset = table(
        spark,
        f"{TARGET_SCHEMA}, x double",
        *[(0, 0)] * 81,
        *[(1, x) for x in range(1, 21)],
    )
    assert_rows_equal(
        screening.compute_decile_lift(dataset, "x"),
        [("x", 0, 0, 10, 91, 10 / 91), ("x", 1, 10, 20, 10, 1)],
    )


def test_decile_lift_is_empty_with_only_ten_distinct_values(spark):
    assert screening.compute_decile_lift(
        table(spark, f"{TARGET_SCHEMA}, x double", *[(0, x % 10) for x in range(50)]),
        "x",
    ).isEmpty()


@pytest.mark.parametrize(
    ("max_levels", "features"), [(2, {"ward"}), (3, {"ward", "room"})]
)
def test_category_rates_exclude_constant_and_high_cardinality_columns(
    spark, max_levels, features
):
    dataset = table(
        spark,
        f"{TARGET_SCHEMA}, ward string, room string, constant string",
        (1, "east", "1", "Unknown"),
        (0, "west", "2", None),
        (0, None, "3", None),
    )
    assert {
        row.feature
        for row in screening.compute_category_rates(dataset, max_levels).collect()
    } == features
