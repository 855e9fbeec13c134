"""Check that the clinical table audit returns exact results without broadcasting key tables."""

import pytest
from pyspark.sql import functions as F

from panelrisk.jobs.audit import audit_tables
from panelrisk.operators import selection
from panelrisk.plans.profiles_sql import AUDIT_CLINICAL_TABLES_SQL
from tests.activity import watching
from tests.comparison import assert_matches_sql


def test_audit_avoids_broadcasts_and_is_exact_with_saturated_bitmap(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(selection, "MAX_BITMAP_WORDS", 1)
    with watching(spark) as activity:
        report = audit_tables(spark, awkward_dir, tmp_path)
    plans = activity.plans
    assert plans and not any("BroadcastExchange" in plan for plan in plans)
    assert_matches_sql(report, AUDIT_CLINICAL_TABLES_SQL, awkward_dir)


@pytest.mark.parametrize("wanted", [0, 1, 500])
def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark, wanted):
    row_id = F.col("id")
    df = spark.range(20_000).withColumn(
        "key", F.when(row_id > 0, row_id.cast("string"))
    )
    filtered = df.filter(
        selection.build_bitmap_filter(df.filter(row_id < wanted), ["key"])
    )
    true_positives, false_positives = filtered.agg(
        F.count_if(row_id < wanted), F.count_if(row_id >= wanted)
    ).first()
    assert true_positives == wanted and false_positives < 1_000
