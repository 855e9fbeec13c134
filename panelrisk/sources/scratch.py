"""Materialize intermediate tables in the shared directory to truncate lineage and survive executor loss."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from panelrisk.session import configured
from panelrisk.sources import storage

# Upstream shuffle files are no longer needed once a table has been written.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_BUCKET_CONF_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.bucketing.maxBuckets",
)


class ScratchDirectory:
    """A unique directory for one job's intermediate tables.

    When used as a context manager, it is deleted on exit. Otherwise it is retained so results can be read later.
    """

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._spark = spark
        self._folder = storage.new_work_dir(spark, prefix)

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *exc_info: object) -> None:
        fs, hadoop_path = storage.get_fs_and_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)

    def store(self, df: DataFrame, bucket_by: str | None = None) -> DataFrame:
        """Materialize ``df`` and read it back. Later joins and aggregations on ``bucket_by`` avoid shuffling it."""
        table_name = f"scratch_{uuid.uuid4().hex}"
        path = storage.join(self._folder, table_name)
        writer = df.write.format("parquet").options(path=path, compression="zstd")
        with configured(self._spark, SHUFFLE_CLEANUP_CONF):
            if bucket_by is None:
                writer.save()
                return self._spark.read.schema(df.schema).parquet(path)
            num_buckets = min(
                int(self._spark.conf.get(key)) for key in _BUCKET_CONF_KEYS
            )
            writer.bucketBy(num_buckets, bucket_by).saveAsTable(table_name)
        # Bucketing requires a catalog table. Dropping it is safe: the resolved plan retains the bucket spec,
        # and an external table's files are not deleted.
        bucketed_df = self._spark.table(table_name).select("*")
        self._spark.sql(f"DROP TABLE {table_name}")
        return bucketed_df
