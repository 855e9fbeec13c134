"""Test each streaming job with out-of-order input, a mid-batch failure and a restart."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelrisk.ml.two_stage import TwoStageModel
from panelrisk.plans import streams, streams_sql
from panelrisk.sources.clustering import BY_RESIDENT
from panelrisk.sources.ledger import Ledger
from panelrisk.sources.replay import read_stream
from panelrisk.sources.tables import read_table
from panelrisk.streaming.links import ADMISSIONS_SCHEMA, HospitalLinks
from panelrisk.streaming.rollups import (
    INCIDENTS_SCHEMA,
    VITALS_SCHEMA,
    WeeklyClaims,
    WeeklyVitals,
)
from panelrisk.streaming.savings import DECISIONS_SCHEMA, StrategySavings
from panelrisk.streaming.scoring import LiveScoring
from tests import history
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.failures import stopping
from tests.optimum import fit_balanced_logit
from tests.rows import at, table


def run_with_restart(spark, job_factory, input_schemas, data_dir, work_dir):
    """Fail after the second micro-batch's first write, then restart so Spark replays it. Return the restarted job."""
    for name in input_schemas:
        read_table(spark, data_dir, name).repartition(3).write.parquet(
            str(work_dir / name)
        )

    def read_sources():
        return [
            read_stream(spark, work_dir / name, schema, files_per_batch=1)
            for name, schema in input_schemas.items()
        ]

    with stopping(
        Ledger,
        "append",
        when=lambda ledger, rows, version: version == 1,
        afterwards=True,
    ):
        job_factory().catch_up(*read_sources())
    job = job_factory()
    query = job.start(*read_sources())
    query.awaitTermination()
    assert [progress.batchId for progress in query.recentProgress] == [1, 2]
    return job


@pytest.mark.parametrize(
    ("job", "inputs", "sql"),
    [
        (WeeklyVitals, {"vitals": VITALS_SCHEMA}, streams_sql.STREAM_WEEKLY_VITALS_SQL),
        (
            WeeklyClaims,
            {"incidents": INCIDENTS_SCHEMA},
            streams_sql.STREAM_WEEKLY_CLAIMS_SQL,
        ),
        (
            HospitalLinks,
            {"incidents": INCIDENTS_SCHEMA, "hospital_admissions": ADMISSIONS_SCHEMA},
            streams_sql.STREAM_HOSPITAL_LINKS_SQL,
        ),
        (
            StrategySavings,
            {"strategy_predictions": DECISIONS_SCHEMA},
            streams_sql.STREAM_STRATEGY_SAVINGS_SQL,
        ),
    ],
    ids=["vitals", "claims", "links", "savings"],
)
def test_rows_are_counted_exactly_once_after_restart(
    spark, awkward_dir, tmp_path, job, inputs, sql
):
    restarted_job = run_with_restart(
        spark, lambda: job(spark, tmp_path / "job"), inputs, awkward_dir, tmp_path
    )
    assert_matches_sql(restarted_job.result(), sql, awkward_dir)


def test_duplicate_reports_and_admissions_do_not_cause_join_fanout(spark, tmp_path):
    inputs = {
        INCIDENTS_SCHEMA: ("i", "r", "A", "Fall", "01-09 10:00"),
        ADMISSIONS_SCHEMA: ("a", "r", "A", "01-09 10:00", "01-08"),
    }
    sources = []
    for index, (schema, row) in enumerate(inputs.items()):
        table(spark, schema, *[row] * 50_000).write.parquet(str(tmp_path / str(index)))
        sources.append(read_stream(spark, tmp_path / str(index), schema))
    links_df = HospitalLinks(spark, tmp_path / "job").catch_up(*sources)
    assert_rows_equal(links_df, [("i", "a", at("01-09 10:00"), False, True)])


def test_open_admissions_are_stored_once_and_restart_is_idempotent(spark, tmp_path):
    inputs = {
        "incidents": (
            INCIDENTS_SCHEMA,
            [(f"i{day}", "r", "A", "Fall", f"03-{day:02}") for day in range(1, 31)],
        ),
        "admissions": (
            ADMISSIONS_SCHEMA,
            [(f"a{day}", "r", "A", f"01-{day:02}", None) for day in range(1, 21)],
        ),
    }
    for _ in range(2):
        for name, (schema, rows) in inputs.items():
            table(spark, schema, *rows).write.mode("append").parquet(
                str(tmp_path / name)
            )
        job = HospitalLinks(spark, tmp_path / "job")
        query = job.start(
            *[
                read_stream(spark, tmp_path / name, schema)
                for name, (schema, _) in inputs.items()
            ]
        )
        query.awaitTermination()
        assert job.result().count() == 30 * 20 and not query.lastProgress.stateOperators
        assert [
            Ledger(spark, job.path(name), clustering=BY_RESIDENT).read().count()
            for name in inputs
        ] == [30, 20]


def test_streamed_rows_are_scored_once_and_match_batch_scoring(
    spark, awkward_dir, model_dir, tmp_path
):
    def create_job():
        return LiveScoring(spark, tmp_path / "job", model_dir)

    schema = create_job().schema
    assert "target" not in schema
    job = run_with_restart(
        spark, create_job, {"weekly_history": schema}, awkward_dir, tmp_path
    )

    batch_scores_df = TwoStageModel.load(spark, model_dir).score(
        read_table(spark, awkward_dir, "weekly_history")
    )
    assert_rows_equal(
        job.predictions(), batch_scores_df.select(job.predictions().columns).collect()
    )
    grouped_scores = batch_scores_df.fillna({"facility_id": "Unknown"}).groupBy(
        "week_start", "facility_id"
    )
    expected_df = grouped_scores.agg(
        F.count("*"),
        F.sum("p_claim_pred"),
        F.sum("y_claim_pred"),
        F.max("threshold_used"),
    )
    assert_rows_equal(job.result(), expected_df.collect())

    replace(TwoStageModel.load(spark, model_dir), threshold=0.01).save(
        spark, tmp_path / "retrained"
    )
    with pytest.raises(ValueError, match="another model"):
        LiveScoring(spark, tmp_path / "job", tmp_path / "retrained")


def test_expected_claims_match_optimal_reference_model(spark, awkward_dir):
    history_pdf, x = history.load(awkward_dir)
    _, predict_proba = fit_balanced_logit(
        x[history_pdf.split == "train"],
        history_pdf.claim[history_pdf.split == "train"],
        binomial=True,
    )
    history_pdf = history_pdf.assign(
        p=predict_proba(x)[:, 1], facility_id=history_pdf.facility_id.fillna("Unknown")
    )
    expected_pdf = history_pdf.groupby(["week_start", "facility_id"]).p.agg(
        ["size", "sum"]
    )
    actual_pdf = history.to_pandas(
        streams.stream_scoring(spark, awkward_dir)
    ).sort_values(["week_start", "facility_id"])
    assert list(actual_pdf.scored_rows) == list(expected_pdf["size"])
    np.testing.assert_allclose(
        actual_pdf.expected_claims, expected_pdf["sum"], rtol=0.01
    )
