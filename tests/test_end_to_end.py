from panelrisk.jobs import end_to_end
from panelrisk.ml.classifiers import Family, PriorLearner
from panelrisk.operators.pricing import CostModel
from panelrisk.plans import models
from panelrisk.plans.panel_sql import BUILD_WEEKLY_DATASET_SQL
from panelrisk.plans.shared_sql import claim_group, price
from tests.comparison import assert_matches_sql
from tests.failures import stopping

HELD_OUT_TOTALS_SQL = f"""
SELECT if(week_start < '2024-10-21', 'val', 'test') AS split, count(*) AS row_count,
       sum(target_claim_next_week)::BIGINT AS claim_rows,
       sum({price(claim_group("target_claim_type_next_week"))}) AS baseline_cost
FROM ({BUILD_WEEKLY_DATASET_SQL}) WHERE week_start >= '2024-08-12' GROUP BY split
"""


def test_model_trained_on_raw_tables_yields_positive_savings(spark, data_dir):
    savings = models.raw_to_savings(spark, data_dir)
    for strategy in ("logit_balanced", "do_nothing"):
        totals = savings.filter(savings.strategy == strategy).select(
            "split", "row_count", "claim_rows", "baseline_cost"
        )
        assert_matches_sql(totals, HELD_OUT_TOTALS_SQL, data_dir)
    for row in savings.collect():
        assert row.mitigated_claim_rows <= min(row.predicted_claim_rows, row.claim_rows)
        assert (
            row.savings == 0
            if row.strategy == "do_nothing"
            else 0 < row.savings <= row.baseline_cost / 2
        )


def test_pipeline_resumes_at_first_incomplete_stage(spark, tiny_dir, tmp_path):
    family = Family("quick", Family.logit().occurrence, PriorLearner())
    outputs = [
        f"{table}.parquet/_SUCCESS" for table in ("dataset", "predictions", "savings")
    ]
    outputs.insert(1, "model/bundle.json")

    def get_output_mtimes():
        return [
            (tmp_path / name).exists() and (tmp_path / name).stat().st_mtime_ns
            for name in outputs
        ]

    def run_and_detect_rewrites(**settings):
        mtimes_before = get_output_mtimes()
        assert (
            end_to_end.raw_to_savings(
                spark, tiny_dir, tmp_path, family=family, **settings
            ).count()
            == 4
        )
        return [old != new for old, new in zip(mtimes_before, get_output_mtimes())]

    with stopping(end_to_end, "train_model", afterwards=True):
        run_and_detect_rewrites()
    assert run_and_detect_rewrites() == [False, True, True, True]
    assert run_and_detect_rewrites() == [False, False, False, False]

    (tmp_path / outputs[2]).unlink()
    assert run_and_detect_rewrites() == [False, False, True, True]
    assert run_and_detect_rewrites(costs=CostModel(mitigation=0.25)) == [
        False,
        False,
        False,
        True,
    ]
