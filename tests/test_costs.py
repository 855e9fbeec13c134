import pytest
from pyspark.sql import functions as F

from panelrisk.functions.tariff import ClaimGroup, ClaimCostSchedule
from panelrisk.jobs.validation import validate_costs
from panelrisk.operators import pricing, strategies
from panelrisk.operators.pricing import CostModel
from panelrisk.operators.selection import filter_by_values
from panelrisk.plans import costs, costs_sql
from panelrisk.sources.tables import read_table, table_path, write_table
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.rows import on, table

MEAN_PRICE = 281000 / 44


@pytest.fixture
def decisions(spark):
    return table(
        spark,
        "resident_id string, y_claim_true int, y_type_true string, y_claim_pred int, y_type_pred string",
        ("foreseen", 1, "Fall", 1, "falls"),
        ("wrong type", 1, "Wound", 1, "Fall"),
        ("not flagged", 1, "RTH", 0, "RTH"),
        ("both unknown", 1, "Choking", 1, "Burn"),
        ("false alarm", 0, "NoClaim", 1, "Fall"),
    ).withColumns(
        {
            "week_start": F.lit(on("01-01")),
            "split": F.lit("val"),
            "strategy": F.lit("screen"),
        }
    )


def test_cost_is_halved_when_claim_and_group_are_predicted_correctly(decisions):
    assert_rows_equal(
        pricing.price_decisions(decisions).select(
            "resident_id", "actual_cost", "mitigated", "strategy_cost"
        ),
        [
            ("foreseen", 3500, True, 1750),
            ("wrong type", 4000, False, 4000),
            ("not flagged", 20000, False, 20000),
            ("both unknown", MEAN_PRICE, True, MEAN_PRICE / 2),
            ("false alarm", 0, False, 0),
        ],
    )


def test_row_costs_match_aggregates_with_custom_cost_model(decisions):
    schedule = ClaimCostSchedule(
        (
            ClaimGroup("tumbles", ("fall",), 100, 3),
            ClaimGroup("sores", ("wound",), 500, 1),
        )
    )
    model = CostModel(schedule, mitigation=0.25, intervention_cost=10)
    expected = 75 + 500 + 200 + 150 + 4 * 10
    assert (
        pricing.price_decisions(decisions, model).agg(F.sum("strategy_cost")).first()[0]
        == expected
    )
    ranking = strategies.rank_strategies(
        pricing.classify_decisions(decisions, schedule), model
    )
    assert_rows_equal(
        ranking,
        [
            ("screen", 5, expected, 1, "best"),
            ("no_action_baseline", 5, 1000, 2, "baseline"),
        ],
    )


def test_single_strategy_is_compared_with_no_action_baseline(decisions):
    baseline_cost = 27500 + MEAN_PRICE
    savings = 1750 + MEAN_PRICE / 2
    summary = strategies.summarize_savings(pricing.classify_decisions(decisions))
    assert [row.role for row in summary.collect()] == ["best", "baseline", "do_nothing"]
    assert_rows_equal(
        summary.drop("split", "role"),
        [
            (
                "screen",
                5,
                4,
                4,
                2,
                2,
                baseline_cost,
                baseline_cost - savings,
                savings,
                savings / baseline_cost,
            ),
            ("no_action_baseline", 5, 4, 0, 0, 4, baseline_cost, baseline_cost, 0, 0),
            ("do_nothing", 5, 4, 0, 0, 4, baseline_cost, baseline_cost, 0, 0),
        ],
    )


def test_ranking_breaks_ties_by_name_and_ignores_test_split(decisions):
    tied = decisions.withColumn("strategy", F.lit("another"))
    costly_test_rows = tied.withColumns(
        {"split": F.lit("test"), "y_claim_pred": F.lit(0)}
    )
    ranking = strategies.rank_strategies(
        pricing.classify_decisions(
            decisions.union(tied).union(costly_test_rows).repartition(4)
        )
    )
    assert_rows_equal(
        ranking.select("strategy", "role"),
        [("another", "best"), ("screen", "baseline")],
    )


def test_single_validation_strategy_matches_sql(spark, awkward_dir, tmp_path):
    predictions = read_table(spark, awkward_dir, "strategy_predictions")
    single_val_strategy = predictions.filter(
        "split = 'test' OR strategy IS NULL OR strategy = 'a'"
    )
    write_table(single_val_strategy, table_path(tmp_path, "strategy_predictions"))
    assert_matches_sql(
        costs.rank_strategies(spark, tmp_path), costs_sql.RANK_STRATEGIES_SQL, tmp_path
    )
    assert_matches_sql(
        costs.business_validation(spark, tmp_path),
        costs_sql.BUSINESS_VALIDATION_SQL,
        tmp_path,
    )


def test_validation_falls_back_to_exports_stored_per_split(spark, tiny_dir, tmp_path):
    exports = {}
    for name in ("claim", "type"):
        exports[f"{name}_export"] = paths = {
            split: tmp_path / f"{split}_{name}" for split in ("val", "test")
        }
        for split, path in paths.items():
            df = filter_by_values(
                read_table(spark, tiny_dir, f"{name}_predictions"),
                split=split,
                model="boosted_main",
            )
            write_table(df.drop("split", "model"), path)
    summary = validate_costs(
        spark, tmp_path / "summary", decisions=tmp_path / "absent", **exports
    )
    assert_matches_sql(summary, costs_sql.BUSINESS_VALIDATION_FALLBACK_SQL, tiny_dir)


def test_validation_fails_clearly_without_predictions(spark, decisions, tmp_path):
    with pytest.raises(FileNotFoundError, match="No predictions"):
        validate_costs(spark, tmp_path / "summary", decisions=tmp_path / "absent")
    with pytest.raises(ValueError, match="no validation predictions"):
        strategies.summarize_savings(
            pricing.classify_decisions(decisions.withColumn("split", F.lit("test")))
        )


def test_heavily_duplicated_key_is_priced_without_join_explosion(spark):
    copies = 200_000
    key = {
        "model": F.lit("m"),
        "split": F.lit("val"),
        "resident_id": F.lit("r"),
        "week_start": F.lit(on("01-01")),
    }
    df = spark.range(copies).withColumns(key).drop("id")
    claims = df.withColumns({"y_claim_true": F.lit(1), "y_claim_pred": F.lit(1)})
    types = df.withColumns({"y_type_true": F.lit("Fall"), "y_type_pred": F.lit("Fall")})
    totals = pricing.aggregate_decisions(
        pricing.classify_exports(claims, types), ["strategy"]
    ).first()
    assert (totals.mitigated_rows, totals.baseline_cost) == (
        copies**2,
        3500 * copies**2,
    )
