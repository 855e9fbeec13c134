"""Read and write Parquet tables."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.functions.naming import column
from panelrisk.session import run_concurrently
from panelrisk.sources import storage

# Resumable jobs detect completed output by its success marker, so enable it regardless of cluster configuration.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``."""
    return storage.join(data_dir, f"{name}.parquet")


def read_parquet(
    spark: SparkSession, path: str, required: Iterable[str] = ()
) -> DataFrame:
    """Read a Parquet file or directory, failing fast if the path or a required column is missing."""
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"No table at {path}")
    df = spark.read.parquet(str(path))
    if missing := [name for name in required if name not in df.columns]:
        raise ValueError(f"The table at {path} lacks the required columns {missing}")
    return df


def read_table(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read table ``name`` from ``data_dir`` as stored, optionally selecting only ``columns``."""
    df = read_parquet(spark, table_path(data_dir, name), columns or ())
    return df.select(*map(column, columns)) if columns else df


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any existing or partial output, and read it back."""
    # Rebalance to get evenly sized files in each partition directory, even when the partitions are skewed.
    writer = (
        df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
        if partition_by
        else df.write
    )
    writer.options(**SUCCESS_MARKER_OPTIONS).mode("overwrite").parquet(str(path))
    stored_df = df.sparkSession.read.schema(df.schema).parquet(str(path))
    return stored_df.select(*map(column, df.columns)) if partition_by else stored_df


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write several tables to ``output_dir`` concurrently, each under its own name."""
    write_tasks = [
        partial(write_table, df, table_path(output_dir, name))
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_tasks)))


def union_tables(tables: Mapping[str | int, DataFrame], tag_col: str) -> DataFrame:
    """Union tables by column name, keeping duplicates and recording each row's source table in ``tag_col``."""
    tagged_dfs = [
        df.drop(tag_col).select(F.lit(name).alias(tag_col), "*")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def literal_table(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Build a small DataFrame from literal rows. Unlike ``createDataFrame``, evaluating it starts no Python worker."""
    records = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(records))
