import math
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from panelrisk.operators import claims
from panelrisk.session import configured
from panelrisk.sources import clustering, schemas, storage
from panelrisk.sources.clustering import Clustering
from panelrisk.sources.ledger import KeyedTable, Ledger, list_superseded_folders
from panelrisk.sources.replay import split_by_arrival_date
from panelrisk.sources.scratch import ScratchDirectory
from panelrisk.sources.tables import (
    literal_table,
    read_table,
    union_tables,
    table_path,
    write_table,
)
from tests.comparison import assert_rows_equal
from tests.rows import at, on, table

CLUSTER_BY_KEY = Clustering("key")


def test_range_predicate_uses_logarithmic_number_of_comparisons():
    class CountingSlot(int):
        comparisons = 0

        def __le__(self, bound):
            self.comparisons += 1
            return int(self) <= bound

        def __ge__(self, bound):
            self.comparisons += 1
            return int(self) >= bound

    ranges = [(low, low + 2) for low in range(0, 5 * clustering.MAX_RANGES, 5)]
    predicate = compile(
        clustering._build_range_predicate(ranges).lower(), "condition", "eval"
    )
    for slot in map(CountingSlot, range(-3, 5 * clustering.MAX_RANGES + 3)):
        expected = any(low <= int(slot) <= high for low, high in ranges)
        assert eval(predicate, {clustering.SLOT: slot, "true": True}) == expected
        assert slot.comparisons <= 2 + 3 * math.log2(clustering.MAX_RANGES)


def test_read_table_fails_fast_on_missing_table_or_column(spark, tiny_dir):
    assert read_table(spark, tiny_dir, "vitals", ["value"]).columns == ["value"]
    with pytest.raises(FileNotFoundError):
        read_table(spark, tiny_dir, "no_such_table")
    with pytest.raises(ValueError, match="no_such_column"):
        read_table(spark, tiny_dir, "vitals", ["no_such_column"])


def test_write_table_overwrites_partial_output(spark, tmp_path):
    output_dir = Path(table_path(tmp_path, "numbers"))
    output_dir.mkdir()
    # Simulate a partial file left by an interrupted write.
    (output_dir / "part-0.parquet").write_text("torn")
    write_table(spark.range(2), str(output_dir))
    assert_rows_equal(read_table(spark, tmp_path, "numbers"), [(0,), (1,)])


def test_union_tables_labels_sources_and_preserves_duplicates(spark):
    df = table(spark, "x int", (1,), (1,))
    assert_rows_equal(
        union_tables({"val": df, "test": df}, "split"), [("val", 1), ("test", 1)] * 2
    )


def test_literal_table_preserves_exact_values(spark):
    rows = [
        {"text": 'a"\\\U0001f9af', "number": 0.1 + 0.2},
        {"text": None, "number": 5e-324},
    ]
    assert [
        row.asDict()
        for row in literal_table(spark, rows, "text string, number double").collect()
    ] == rows


def test_conform_resolves_source_column_per_table_not_per_row(spark):
    ddl = "resident_id int, vital_type string, value double, measured_at timestamp_ntz, created_at date"
    raw_df = table(spark, ddl, (7, "pulse", math.nan, None, "01-02"))
    columns = ["resident_id", "measured_at", "value", "dystolic_value"]
    assert_rows_equal(
        schemas.VITALS.conform(raw_df).select(columns), [(7, None, None, None)]
    )
    assert_rows_equal(
        schemas.VITALS.conform(raw_df.drop("measured_at")).select(columns),
        [(7, at("01-02"), None, None)],
    )
    with pytest.raises(ValueError, match="measured_at.*created_at"):
        schemas.VITALS.conform(raw_df.drop("measured_at", "created_at"))


def test_incident_type_and_facility_columns_are_optional(spark):
    raw_df = table(
        spark,
        "incident_id string, resident_id string, reported_at string",
        ("i", "r", "2024-01-03"),
    )
    reports_df = claims.clean_reports(schemas.INCIDENTS.conform(raw_df))
    assert_rows_equal(
        reports_df, [("i", "r", None, at("01-03"), "Unknown", on("01-01"), None)]
    )


def test_hospital_episodes_handle_aliased_or_missing_columns(spark):
    admissions_df = table(
        spark,
        "hospital_admission_id int, resident_id string, admitted_at timestamp_ntz, discharged_at timestamp_ntz",
        (5, "r", "01-01", "01-02"),
    )
    transfers_df = table(
        spark,
        "resident_id string, transferred_at timestamp_ntz",
        ("r", "01-03"),
        ("r", "01-03"),
    )
    episodes_df = schemas.build_hospital_episodes(admissions_df, transfers_df)
    assert_rows_equal(
        episodes_df.filter("kind = 'admission'"),
        [("admission", "5", "r", None, at("01-01"), at("01-02"))],
    )
    transfer_rows = episodes_df.filter("kind = 'transfer'").collect()
    assert len({row.episode_id for row in transfer_rows}) == 2
    assert {row.end_at for row in transfer_rows} == {None}
    assert schemas.build_hospital_episodes(
        admissions_df.drop("resident_id"), transfers_df.drop("transferred_at")
    ).isEmpty()


def test_count_injuries_falls_back_to_row_count_without_injury_ids(spark):
    injuries_df = table(
        spark, "incident_id string, note string", ("i", "a"), ("i", "a"), (None, "b")
    )
    assert_rows_equal(
        claims.count_injuries(schemas.INJURIES.conform(injuries_df)), [("i", 2)]
    )
    assert claims.count_injuries(
        schemas.INJURIES.conform(injuries_df.drop("incident_id"))
    ).isEmpty()


def test_read_weekly_dataset_accepts_timestamp_week_start(spark, tmp_path):
    ddl = "resident_id string, week_start timestamp_ntz, target_claim_next_week int, target_claim_type_next_week string"
    df = table(
        spark,
        ddl,
        ("r", "01-08", 0, "NoClaim"),
        (None, "01-08", 0, "NoClaim"),
        ("r", None, 0, "NoClaim"),
    )
    write_table(df, tmp_path / "dataset")
    assert_rows_equal(
        schemas.read_weekly_dataset(spark, tmp_path / "dataset"),
        [("r", on("01-08"), 0, "NoClaim")],
    )


def test_split_by_arrival_date_returns_each_row_once_in_ordered_batches(
    spark, awkward_dir
):
    incidents_df = read_table(spark, awkward_dir, "incidents")
    batches = [
        batch_df.collect()
        for batch_df in split_by_arrival_date(incidents_df, "created_at")
    ]
    assert_rows_equal(incidents_df, [row for batch in batches for row in batch])
    assert max(row.created_at for row in batches[0]) < min(
        row.created_at for row in batches[1]
    )


def test_work_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = storage.new_work_dir(spark, "trial")
    second_dir = storage.new_work_dir(spark, "trial")
    assert first_dir != second_dir
    assert first_dir.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_new_work_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.new_work_dir(
            SimpleNamespace(conf={}, sparkContext=spark_context), "trial"
        )


def test_ledger_ignores_duplicate_versions_and_uncommitted_entries(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    ledger = Ledger(spark, tmp_path, fold=sum_by_key, compact_every=4)
    with pytest.raises(FileNotFoundError):
        ledger.read()
    entry_df = table(spark, "key string, n bigint", ("a", 1), ("a", 2))
    for version in (0, 2, 2):
        ledger.append(entry_df, version)
    assert_rows_equal(ledger.read(), [("a", 6)])
    with pytest.raises(ValueError, match="too late"):
        ledger.append(entry_df, 1)

    entry_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(str(tmp_path / "0000000003-0000000003"))
    assert_rows_equal(Ledger(spark, tmp_path, fold=sum_by_key).read(), [("a", 6)])
    ledger.append(entry_df, 3)
    assert_rows_equal(ledger.read(), [("a", 9)])
    assert len(ledger.superseded()) == 2
    assert_rows_equal(ledger.entries_after(0), [("a", 3), ("a", 3)])


def test_ledger_cleanup_deletes_only_entries_written_by_same_instance(spark, tmp_path):
    ledger_dir = tmp_path / "numbers"
    Ledger(spark, ledger_dir).append(spark.range(1), 0)
    reopened_ledger = Ledger(spark, ledger_dir, compact_every=3)
    for version in (1, 2, 3):
        reopened_ledger.append(spark.range(1), version)
    reopened_ledger.clean_up()
    storage.write_json(spark, tmp_path / "settings.json", {})
    assert list_superseded_folders(spark, tmp_path) == [
        f"{ledger_dir}/0000000000-0000000000"
    ]
    assert len(list(ledger_dir.iterdir())) == 3 and reopened_ledger.read().count() == 4


def test_scratch_tables_preserve_bucketing_and_are_deleted_on_exit(spark):
    with ScratchDirectory(spark, "trial") as scratch:
        counts_df = scratch.store(spark.range(10), bucket_by="id").groupBy("id").count()
        assert len(counts_df.collect()) == 10 and not spark.catalog.listTables()
        assert (
            "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()
        )
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("trial-*"))


@pytest.mark.parametrize(
    ("compact_every", "folders_kept", "layout"),
    [(2, 3, None), (16, 6, None), (2, 3, CLUSTER_BY_KEY)],
)
def test_keyed_table_upsert_replaces_or_deletes_all_rows_per_key(
    spark, tmp_path, compact_every, folders_kept, layout
):
    def make_rows_df(*rows):
        return table(spark, "key string, `x.y` int", *rows)

    def make_keys_df(keys):
        return table(spark, "key string", *keys)

    keyed_table = KeyedTable(spark, tmp_path, ["key"], compact_every, layout)
    keyed_table.upsert(
        make_rows_df(("a", 1), ("a", 1), ("b", 1), ("c", 1), ("e", 1)), 0
    )
    keyed_table.upsert(make_rows_df(("a", 2)), 1, covering=make_keys_df("ab"))
    assert_rows_equal(keyed_table.read(), [("a", 2), ("c", 1), ("e", 1)])
    keyed_table.upsert(make_rows_df(("d", 3), ("d", 3)), 2)
    keyed_table.upsert(make_rows_df(), 3)
    keyed_table.upsert(make_rows_df(("b", 4)), 4, covering=make_keys_df("c"))
    keyed_table.upsert(make_rows_df(("b", 5)), 5)
    assert_rows_equal(
        keyed_table.read(among=make_keys_df("bcdd")), [("b", 5), ("d", 3), ("d", 3)]
    )

    for folder in keyed_table.superseded():
        shutil.rmtree(folder)
    assert len(storage.list_directory(spark, tmp_path)) == folders_kept
    reopened_table = KeyedTable(spark, tmp_path, ["key"], clustering=layout)
    assert_rows_equal(
        reopened_table.read(), [("a", 2), ("b", 5), ("d", 3), ("d", 3), ("e", 1)]
    )


def test_touched_by_returns_entry_and_prior_rows_with_matching_keys(spark, tmp_path):
    ledger = Ledger(spark, tmp_path, compact_every=2, clustering=CLUSTER_BY_KEY)
    entries = [
        [("a", 0), ("b", 0), ("c", 0)],
        [("a", 1), ("a", 1)],
        [("b", 2), ("d", 2)],
    ]
    expected_prior_rows = [[], [("a", 0)], [("b", 0)]]
    for version, entry in enumerate(entries):
        ledger.append(table(spark, "key string, number int", *entry), version)
        assert_rows_equal(
            ledger.touched_by(version), entry + expected_prior_rows[version]
        )


def test_touched_by_includes_search_keys_before_and_after_compaction(spark, tmp_path):
    ledger = Ledger(spark, tmp_path, compact_every=3, clustering=CLUSTER_BY_KEY)
    ledger.append(
        table(spark, "key string, number int", ("a", 0), (None, 0), ("c", 0)), 0
    )
    search = ledger.search_for(table(spark, "key string", ("a",), ("a",), (None,)))
    for version in (1, 2):
        ledger.append(table(spark, "key string, number int", ("a", version)), version)
        assert_rows_equal(
            ledger.touched_by(version, search),
            [(None, 0), *[("a", number) for number in range(version + 1)]],
        )


def test_week_clustered_ledger_handles_null_keys_duplicates_and_empty_entries(
    spark, tmp_path
):
    ledger = Ledger(spark, tmp_path, clustering=Clustering("key", "week"))
    week = on("01-01")
    edge_case_rows = [
        (None, week, 0),
        ("a", None, 0),
        (None, None, 0),
        ("a", week, None),
        ("a", week, None),
    ]
    entries = [[], [*edge_case_rows, ("b", week, 1)], [], edge_case_rows]
    expected_prior_rows = [[], [], [], edge_case_rows]
    for version, entry in enumerate(entries):
        ledger.append(
            table(spark, "key string, week date, number int", *entry), version
        )
        assert_rows_equal(
            ledger.touched_by(version), entry + expected_prior_rows[version]
        )
    assert_rows_equal(ledger.read(), [row for entry in entries for row in entry])


def test_skewed_week_is_written_by_multiple_tasks(spark, tmp_path):
    skewed_df = spark.range(40_000, numPartitions=4).select(
        "id", F.lit("a").alias("key"), F.lit(on("01-01")).alias("week")
    )
    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}):
        stored_df = Ledger(
            spark, tmp_path, clustering=Clustering("key", "week")
        ).append(skewed_df, 0)
    assert (
        len(stored_df.inputFiles()) >= 4
        and stored_df.distinct().count() == stored_df.count() == 40_000
    )
