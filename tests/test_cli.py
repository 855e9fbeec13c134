import json

import pytest
from pyspark.sql import functions as F

from panelrisk import cli
from panelrisk.plans.streams_sql import STREAM_STRATEGY_SAVINGS_SQL
from panelrisk.sources.tables import read_table, table_path, write_table
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.rows import on


def run(spark, command_line):
    args = cli.parse(command_line.split())
    args.command(spark, args)


def test_build_train_and_score(spark, tiny_dir, tmp_path, capsys):
    run(
        spark,
        f"build-dataset --data {tiny_dir} --output {tmp_path}/dataset --start 2024-01-01 --vital-types bp pulse",
    )
    dataset = spark.read.parquet(f"{tmp_path}/dataset")
    assert dataset.columns[5:9] == ["bp_mean", "bp_std", "pulse_mean", "pulse_std"]
    assert dataset.agg({"week_start": "min"}).first()[0] == on("01-01")

    run(
        spark,
        f"train --dataset {tmp_path}/dataset --model {tmp_path}/model --family forest --trees 2",
    )
    assert json.loads(capsys.readouterr().out) == json.loads(
        (tmp_path / "model" / "metrics.json").read_text()
    )
    run(spark, f"list-runs --model {tmp_path}/model")
    assert "random_forest" in capsys.readouterr().out

    run(
        spark,
        f"score --model {tmp_path}/model --input {tmp_path}/dataset --output {tmp_path}/scores",
    )
    assert (
        spark.read.parquet(f"{tmp_path}/scores")
        .filter("p_claim_pred BETWEEN 0 AND 1")
        .count()
        == dataset.count()
    )


def test_us_date_strings_produce_same_dataset_as_typed_dates(spark, tiny_dir, tmp_path):
    for name in ("residents", "vitals", "incidents"):
        df = read_table(spark, tiny_dir, name)
        date_columns = {
            column: F.to_date(column)
            for column, dtype in df.dtypes
            if dtype == "timestamp_ntz"
        }
        string_columns = {
            column: F.date_format(day, "MM/dd/yyyy")
            for column, day in date_columns.items()
        }
        for variant, columns in (("typed", date_columns), ("text", string_columns)):
            write_table(df.withColumns(columns), table_path(tmp_path / variant, name))

    run(spark, f"build-dataset --data {tmp_path}/typed --output {tmp_path}/expected")
    source_args = f"--data {tmp_path}/text --time-formats MM/dd/yyyy"
    run(spark, f"build-dataset {source_args} --output {tmp_path}/built")
    run(
        spark,
        f"refresh {source_args} --delivery 0 --store {tmp_path}/store --export {tmp_path}/refreshed",
    )
    expected = spark.read.parquet(f"{tmp_path}/expected").collect()
    assert any(row.target_claim_next_week for row in expected)
    for name in ("built", "refreshed"):
        assert_rows_equal(
            spark.read.parquet(f"{tmp_path}/{name}").drop("first_target_claim"),
            expected,
        )


def test_stream_processes_files_added_between_runs(spark, tiny_dir, tmp_path):
    decisions = read_table(spark, tiny_dir, "strategy_predictions")
    for flag in (0, 1):
        decisions.filter(decisions.y_claim_pred == flag).write.mode("append").parquet(
            f"{tmp_path}/landing"
        )
        run(
            spark,
            f"stream-savings --input {tmp_path}/landing --store {tmp_path}/job --export {tmp_path}/savings",
        )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/savings"), STREAM_STRATEGY_SAVINGS_SQL, tiny_dir
    )


def test_missing_required_option_is_reported(capsys):
    with pytest.raises(SystemExit):
        cli.parse(["train", "--dataset", "somewhere"])
    assert "--model" in capsys.readouterr().err
