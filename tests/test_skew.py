"""Tests that AQE skew-join optimisation applies to joins where one key holds most of the rows."""

import pytest
from pyspark.sql import functions as F

from panelrisk.functions.calendar import timestamp_ntz_literal
from panelrisk.operators import claims, panel, pricing, stays, vitals
from panelrisk.session import configured
from panelrisk.sources.clustering import BY_RESIDENT_WEEK
from panelrisk.sources.ledger import Ledger
from panelrisk.sources.schemas import INCIDENTS, RESIDENTS
from tests import rows
from tests.rows import at, on

NUM_ROWS = 30_000


@pytest.fixture
def as_on_a_cluster(spark):
    """Simulate cluster-scale joins: disable auto-broadcast and lower AQE size thresholds without forcing skew joins."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with configured(spark, settings):
        yield


@pytest.fixture
def crowd(spark, as_on_a_cluster):
    """Return skewed rows compatible with several schemas, nearly all with the same resident, incident and week."""
    skewed_key = F.when(F.col("id") % 50 == 0, F.col("id").cast("string")).otherwise(
        "hot"
    )
    return spark.range(NUM_ROWS, numPartitions=8).select(
        skewed_key.alias("resident_id"),
        skewed_key.alias("incident_id"),
        F.md5(F.col("id").cast("string")).alias("facility_id"),
        F.lit(on("01-01")).alias("week_start"),
        *[
            timestamp_ntz_literal(at("01-02")).alias(col_name)
            for col_name in ("occurred_at", "admission_date")
        ],
        timestamp_ntz_literal(at("01-09")).alias("discharge_date"),
    )


def count_skew_joins(df):
    """Execute ``df``, assert that it has at least ``NUM_ROWS`` rows, and count the skew joins in the final AQE plan."""
    assert len(df.collect()) >= NUM_ROWS
    final_plan = (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    return final_plan.count("Join(skew=true)")


def test_enrich_reports_uses_skew_join_for_hot_incident_key(spark, crowd):
    injuries = rows.table(spark, "injury_id string, incident_id string", ("j", "hot"))
    admissions = rows.admissions(spark, ("e", "hot", None, "01-03", None))
    enriched_df = claims.enrich_reports(
        claims.clean_reports(INCIDENTS.conform(crowd)), injuries, admissions
    )
    assert count_skew_joins(enriched_df) == 1


def test_panel_uses_skew_join_for_hot_resident_key(spark, crowd):
    stays_df = stays.resolve_stays(RESIDENTS.conform(crowd))
    readings = rows.vitals(spark, ("hot", "01-02", "pulse", 60, None))
    incidents = rows.incidents(spark, ("i", "hot", "A", "01-02", "Fall"))
    outcomes = claims.aggregate_weekly_incidents(
        claims.clean_reports(incidents)
    ).withColumn("is_claim_week", F.lit(1))
    assert (
        count_skew_joins(
            panel.assemble(
                stays.build_week_spine(stays_df), vitals.weekly_wide(readings), outcomes
            )
        )
        == 1
    )

    labelled_df = stays.build_week_spine(stays_df).withColumn(
        "label_week", F.col("week_start")
    )
    assert (
        count_skew_joins(
            panel.attach_targets(labelled_df, claims.clean_reports(incidents))
        )
        == 1
    )


def test_ledger_lookup_uses_skew_join_for_hot_resident_week(spark, crowd, tmp_path):
    lookup_keys = rows.table(
        spark, "resident_id string, week_start date", ("hot", "01-01")
    ).union(crowd.select("resident_id", "week_start"))
    ledger = Ledger(spark, tmp_path, clustering=BY_RESIDENT_WEEK)
    ledger.append(crowd, 0)
    assert count_skew_joins(ledger.read(among=lookup_keys)) == 1


@pytest.mark.parametrize("combine", [pricing.join_exports, pricing.classify_exports])
def test_combining_exports_uses_skew_join_for_hot_key(spark, crowd, combine):
    key_schema = "model string, split string, resident_id string, week_start date"
    claim_row = ("m", "val", "hot", "01-01", "Fall", "Fall")
    type_predictions = rows.table(
        spark, f"{key_schema}, y_type_true string, y_type_pred string", claim_row
    )
    literal_cols = {
        "model": F.lit("m"),
        "split": F.lit("val"),
        "y_claim_true": F.lit(1),
        "y_claim_pred": F.lit(1),
    }
    claim_predictions = crowd.withColumns(
        {**literal_cols, "p_claim_pred": F.abs(F.xxhash64("facility_id") / 2.0**63)}
    )
    assert count_skew_joins(combine(claim_predictions, type_predictions)) == 1
