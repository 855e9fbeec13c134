"""Replay a stored table in arrival order for incremental and streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelrisk.functions import calendar
from panelrisk.functions.numbers import bin_index
from panelrisk.sources import storage

NUM_BATCHES = 3


def split_by_arrival_date(
    df: DataFrame, arrival_col: str, num_batches: int = NUM_BATCHES
) -> list[DataFrame]:
    """Split ``df`` by arrival date into ``num_batches`` similarly sized batches. Null dates go in the last batch."""
    arrival_day = F.unix_date(calendar.day(arrival_col))
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    boundaries = (
        df.agg(F.percentile_approx(arrival_day, quantiles, 100)).first()[0] or []
    )[:-1]
    batch_index = F.when(arrival_day.isNull(), num_batches - 1).otherwise(
        bin_index(arrival_day, boundaries)
    )
    return [df.filter(batch_index == i) for i in range(num_batches)]


def read_stream(
    spark: SparkSession, input_dir: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``input_dir`` using an explicit schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(input_dir))


def replay_as_stream(
    df: DataFrame,
    schema: str,
    arrival_col: str,
    landing_dir: str,
    num_batches: int = NUM_BATCHES,
) -> DataFrame:
    """Write the rows unchanged to a new ``landing_dir`` and stream them in about ``num_batches`` micro-batches."""
    spark = df.sparkSession
    columns = StructType.fromDDL(schema).fieldNames()
    for batch_df in split_by_arrival_date(df, arrival_col, num_batches):
        batch_df.select(*columns).write.mode("append").parquet(landing_dir)
    num_files = len(storage.list_directory(spark, landing_dir))
    return read_stream(
        spark, landing_dir, schema, files_per_batch=-(-num_files // num_batches)
    )
