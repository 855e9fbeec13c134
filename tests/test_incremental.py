import pytest
from pyspark.sql import functions as F

from panelrisk.jobs.refresh import IncrementalDataset
from panelrisk.jobs.register import IncidentRegister
from panelrisk.operators import panel, stays
from panelrisk.plans.claims_sql import UPSERT_WEEKLY_CLAIMS_SQL
from panelrisk.sources.ledger import KeyedTable
from panelrisk.sources.schemas import INCIDENTS, RESIDENTS, VITALS
from tests import rows
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.failures import stopping
from tests.rows import at, on


def split_into_unordered_batches(df, num_batches):
    """Split rows into batches by hash, so that events arrive out of chronological order."""
    return [
        df.filter(F.pmod(F.hash(*df.columns), F.lit(num_batches)) == batch_id)
        for batch_id in range(num_batches)
    ]


def test_merges_match_full_rebuild_after_failures_and_replays(
    spark, awkward_dir, tmp_path
):
    residents, vitals, incidents = (
        schema.read(spark, awkward_dir) for schema in (RESIDENTS, VITALS, INCIDENTS)
    )
    first, second, third = zip(
        split_into_unordered_batches(vitals, 3),
        split_into_unordered_batches(incidents, 3),
    )
    dataset = IncrementalDataset(spark, tmp_path)
    with pytest.raises(ValueError, match="delivery 0"):
        dataset.merge(1, *second)
    dataset.build(residents, *first)
    initial_rows = dataset.read().collect()

    with stopping(KeyedTable, "upsert"):
        dataset.merge(1, *second)
    assert_rows_equal(dataset.read(), initial_rows)
    with pytest.raises(ValueError, match="delivery 1"):
        dataset.merge(2, *third)

    reopened = IncrementalDataset(spark, tmp_path)
    for batch_id, batch in ((1, second), (2, third), (1, second), (2, third)):
        reopened.merge(batch_id, *batch)
    reopened.build(residents, *first)
    rebuilt = panel.weekly_dataset(stays.resolve_stays(residents), vitals, incidents)
    assert_rows_equal(reopened.read().drop("first_target_claim"), rebuilt.collect())


def test_late_data_updates_correct_weeks_despite_gaps_overlaps_and_nulls(
    spark, tmp_path
):
    enrolments = [
        ("gap", "A", "01-01", "01-10"),
        ("gap", "A", "02-05", "02-20"),
        (None, "A", "01-01", "01-20"),
    ]
    enrolments += [("twice", "A", "01-01", "01-20")] * 2 + [
        ("twice", None, "01-08", "01-25")
    ]
    residents = rows.residents(spark, *[(*stay, None, None) for stay in enrolments])
    initial_vitals = rows.vitals(
        spark,
        ("gap", "01-09", "bp", 120.0, 80.0),
        ("twice", "01-09", "bp", 110.0, None),
    )
    late_vitals = [
        ("twice", "01-09", "bp", None, 70.0),
        ("gap", "01-24", "bp", 1.0, None),
        (None, "01-09", "bp", 1.0, None),
    ]
    late_vitals = rows.vitals(
        spark,
        *late_vitals,
        ("gap", None, "bp", 1.0, None),
        *[("twice", "01-10", "bp", 130.0, None)] * 2
    )
    events = [
        ("gap", "01-16"),
        ("gap", "02-06"),
        ("twice", "01-16"),
        ("twice", "01-16"),
        (None, "01-16"),
        ("gap", None),
    ]
    incidents = rows.incidents(
        spark, *[("i", resident, "A", time, None) for resident, time in events]
    )

    dataset = IncrementalDataset(spark, tmp_path)
    dataset.build(residents, initial_vitals, incidents.limit(0))
    dataset.merge(1, late_vitals.limit(0), incidents)
    dataset.merge(2, late_vitals, incidents.limit(0))
    rebuilt = panel.weekly_dataset(
        stays.resolve_stays(residents), initial_vitals.union(late_vitals), incidents
    )
    assert_rows_equal(dataset.read(), [(*row, 0) for row in rebuilt.collect()])
    positive_weeks = (
        dataset.read()
        .filter("target_claim_next_week = 1")
        .select("resident_id", "week_start")
        .distinct()
    )
    assert_rows_equal(
        positive_weeks,
        [("gap", on("01-08")), ("twice", on("01-08")), ("twice", on("01-15"))],
    )


def test_amendment_moves_incident_and_deletes_empty_week(spark, tmp_path):
    original = rows.incidents(
        spark,
        ("i1", "r1", "A", "01-02", "Fall", "01-03"),
        ("i2", "r2", "A", "01-09", "Wound"),
    )
    amendment = rows.incidents(spark, ("i1", "r2", "A", "01-10", "Fall", "01-20"))
    register = IncidentRegister(spark, tmp_path)
    register.apply(original)
    initial_claims = [
        ("r1", on("01-01"), 1, "Fall", at("01-03")),
        ("r2", on("01-08"), 1, "Wound", None),
    ]
    assert_rows_equal(register.weekly_claims(), initial_claims)
    for batch in (amendment, original):
        register.apply(batch)
        assert_rows_equal(
            register.weekly_claims(), [("r2", on("01-08"), 2, "Fall", at("01-20"))]
        )
    assert_rows_equal(
        register.incidents().select("incident_id", "resident_id"),
        [("i1", "r2"), ("i2", "r2")],
    )


def test_register_recovers_from_failure_with_out_of_order_batches(
    spark, awkward_dir, tmp_path
):
    first, second, third = split_into_unordered_batches(
        INCIDENTS.read(spark, awkward_dir), 3
    )
    IncidentRegister(spark, tmp_path).apply(third)
    with stopping(KeyedTable, "upsert", afterwards=True):
        IncidentRegister(spark, tmp_path).apply(first)
    register = IncidentRegister(spark, tmp_path)
    register.apply(second)
    assert_matches_sql(register.weekly_claims(), UPSERT_WEEKLY_CLAIMS_SQL, awkward_dir)
