"""Versioned Parquet tables that incremental and streaming jobs can update safely.

Each update is written to a new directory under a caller-supplied version, and becomes visible only once Spark has
written its success marker. Existing files are immutable. Updates are therefore atomic and idempotent, and their
cost scales with the size of the change, not of the table. Each table supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelrisk.operators.selection import join_skewed_lookup
from panelrisk.sources import storage
from panelrisk.sources.clustering import FOLDER, SLOT, Clustering
from panelrisk.sources.tables import write_table

COMPACTION_INTERVAL = 16
SCHEMA_FILE = "_schema.json"

_SEGMENT_NAME_PATTERN = re.compile(r"\d+-\d+")


class _Segment(NamedTuple):
    """A directory containing versions ``first`` through ``last``, inclusive."""

    first: int
    last: int


class KeyLookup(NamedTuple):
    """Distinct lookup keys and a scan-pruning predicate that all matching rows satisfy."""

    keys: DataFrame
    near: Column | None


class Ledger:
    """An append-only table, read as the union of its versions and optionally aggregated by ``fold``.

    ``fold`` must preserve its input columns and be able to re-aggregate its own output, as sum, min and max can.
    Compaction is tiered: every ``compact_every`` versions are merged into one segment, that many segments into a
    larger one, and so on. Reads therefore open few segments, and each row is rewritten only a few times.

    With ``clustering``, the cost of a key lookup is roughly independent of table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        fold: Callable[[DataFrame], DataFrame] | None = None,
        compact_every: int = COMPACTION_INTERVAL,
        clustering: Clustering | None = None,
    ) -> None:
        self._spark = spark
        self._folder = table_dir
        self._fold = fold or (lambda df: df)
        self._compact_every = compact_every
        self._clustering = clustering
        self._keys = clustering.columns if clustering else []
        self._schema: StructType | None = None
        self._written: set[str] = set()

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if there is none."""
        return max((segment.last for segment in self._live_parts()), default=-1)

    def append(self, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` as ``version`` unless it is already committed, and return that version's stored rows."""
        segment = _Segment(version, version)
        if not self._is_complete(segment):
            if version <= self.version:
                raise ValueError(
                    f"Entry {version} comes too late: {self._folder} is at {self.version}"
                )
            self._write(self._fold(df), segment)
            self._compact(version)
        return self._open([segment])

    def read(self, among: DataFrame | KeyLookup | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to the keys in ``among``."""
        return self._merge(self._live_parts(), among)

    def search_for(self, df: DataFrame) -> KeyLookup:
        """Build a key lookup in one pass over ``df``, reusable across reads from ledgers with this layout."""
        keys_df = storage.checkpoint(df.select(self._keys).distinct())
        return KeyLookup(keys_df, self._near(keys_df))

    def touched_by(self, version: int, lookup: KeyLookup | None = None) -> DataFrame:
        """Return all rows for the keys written in ``version``, or for a ``lookup`` that includes those keys.

        Every row in that version is known to match, so only the other segments are filtered.
        """
        delta_segment = _Segment(version, version)
        segments = self._live_parts()
        delta_df = self._open([delta_segment])
        other_segments = [seg for seg in segments if seg != delta_segment]
        if delta_segment not in segments:
            return self._merge(segments, lookup or delta_df)
        if not other_segments:
            return delta_df
        return self._fold(
            self._reader(lookup or self.search_for(delta_df))(
                other_segments
            ).unionByName(delta_df)
        )

    def entries_after(self, version: int) -> DataFrame:
        """Return the rows appended after ``version``. At least one later version must exist."""
        segments = [_Segment(v, v) for v in range(version + 1, self.version + 1)]
        return self._open(
            [segment for segment in segments if self._is_complete(segment)]
        )

    def superseded(self) -> list[str]:
        """List the segment paths superseded by compaction. They are safe to delete while the table is not in use."""
        retained_segments = {*self._live_parts(), _Segment(self.version, self.version)}
        return [
            self._path(segment)
            for segment in self._all_parts()
            if segment not in retained_segments
        ]

    def clean_up(self) -> None:
        """Delete the superseded segments written by this instance. This may invalidate previously read DataFrames."""
        for path in self._written.intersection(self.superseded()):
            fs, hadoop_path = storage.get_fs_and_path(self._spark, path)
            fs.delete(hadoop_path, True)
            self._written.remove(path)

    def _merge(
        self, segments: Sequence[_Segment], among: DataFrame | KeyLookup | None = None
    ) -> DataFrame:
        df = self._reader(among)(segments)
        return self._fold(df) if len(segments) > 1 else df

    def _reader(
        self, among: DataFrame | KeyLookup | None
    ) -> Callable[[Sequence[_Segment]], DataFrame]:
        """Return a function that reads segments, filtered to the keys in ``among`` if given."""
        if among is None:
            return self._open
        keys_df, scan_filter = (
            among
            if isinstance(among, KeyLookup)
            else (among.select(self._keys).distinct(), self._near(among))
        )
        return lambda segments: join_skewed_lookup(
            self._open(segments, scan_filter), keys_df, self._keys, "semi"
        )

    def _near(self, among: DataFrame) -> Column | None:
        return self._clustering.near(among) if self._clustering else None

    def _write(self, df: DataFrame, segment: _Segment) -> None:
        self._schema, path = df.schema, self._path(segment)
        if self._clustering is None:
            write_table(df, path)
        else:
            # Save the schema separately: an empty partitioned table has no data files to infer it from.
            if self.version < 0:
                storage.write_json(
                    self._spark,
                    storage.join(self._folder, SCHEMA_FILE),
                    df.schema.jsonValue(),
                )
            self._clustering.write(df, path)
        self._written.add(path)

    def _compact(self, version: int) -> None:
        span = 1
        while (version + 1) % (span * self._compact_every) == 0:
            span *= self._compact_every
        if span > 1:
            target_segment = _Segment(version + 1 - span, version)
            source_segments = [
                segment
                for segment in self._live_parts()
                if segment.first >= target_segment.first
            ]
            self._write(self._merge(source_segments), target_segment)

    def _live_parts(self) -> list[_Segment]:
        """Return the widest committed segments that cover each version exactly once, oldest first."""
        live_segments: list[_Segment] = []
        for segment in sorted(
            self._all_parts(), key=lambda segment: (segment.first, -segment.last)
        ):
            if (
                not live_segments or segment.first > live_segments[-1].last
            ) and self._is_complete(segment):
                live_segments.append(segment)
        return live_segments

    def _all_parts(self) -> list[_Segment]:
        names = filter(
            _SEGMENT_NAME_PATTERN.fullmatch,
            storage.list_directory(self._spark, self._folder),
        )
        return [_Segment(*map(int, name.split("-"))) for name in names]

    def _is_complete(self, segment: _Segment) -> bool:
        return storage.is_write_complete(self._spark, self._path(segment))

    def _path(self, segment: _Segment) -> str:
        return storage.join(self._folder, f"{segment.first:010d}-{segment.last:010d}")

    def _open(
        self, segments: Sequence[_Segment], scan_filter: Column | None = None
    ) -> DataFrame:
        if not segments:
            raise FileNotFoundError(f"Nothing has been stored in {self._folder}")
        spark = self._spark
        paths = [self._path(segment) for segment in segments]
        if self._clustering is None:
            self._schema = self._schema or spark.read.parquet(paths[0]).schema
            return spark.read.schema(self._schema).parquet(*paths)
        if self._schema is None:
            self._schema = StructType.fromJson(
                storage.read_json(spark, storage.join(self._folder, SCHEMA_FILE))
            )
        stored_schema = (
            StructType([*self._schema]).add(SLOT, "long").add(FOLDER, "integer")
        )
        df = reduce(
            DataFrame.union,
            [spark.read.schema(stored_schema).parquet(path) for path in paths],
        )
        return (df if scan_filter is None else df.filter(scan_filter)).drop(
            SLOT, FOLDER
        )


class KeyedTable(Ledger):
    """A merge-on-read table where each update replaces or deletes all rows for its keys. Keys must not be null."""

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        keys: Sequence[str],
        compact_every: int = COMPACTION_INTERVAL,
        clustering: Clustering | None = None,
    ) -> None:
        super().__init__(
            spark, table_dir, compact_every=compact_every, clustering=clustering
        )
        self._keys = list(keys)

    def upsert(
        self, df: DataFrame, version: int, covering: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` by key. Any of the distinct keys in ``covering`` that are missing from ``df`` are deleted."""
        changes_df = df.withColumn("_deleted", F.lit(False))
        if covering is not None:
            changes_df = changes_df.join(covering, self._keys, "full").fillna(
                {"_deleted": True}
            )
        self.append(
            changes_df.withColumn("_version", F.lit(version).cast("bigint")), version
        )

    def read(self, among: DataFrame | KeyLookup | None = None) -> DataFrame:
        """Read the current rows. Pass ``among`` to read only those keys and avoid merging the rest."""
        return (
            super().read(among).filter(~F.col("_deleted")).drop("_deleted", "_version")
        )

    def touched_by(self, version: int, lookup: KeyLookup | None = None) -> DataFrame:
        """Return the current rows for the keys written in ``version``, or for a ``lookup`` that includes those keys."""
        return self.read(among=lookup or self._open([_Segment(version, version)]))

    def _merge(
        self, segments: Sequence[_Segment], among: DataFrame | KeyLookup | None = None
    ) -> DataFrame:
        read_segments = self._reader(among)
        if len(segments) <= 1:
            return read_segments(segments)
        latest_df = (
            read_segments(segments[1:])
            .groupBy(self._keys)
            .agg(F.max("_version").alias("_latest"))
        )
        is_current = F.col("_latest").isNull() | (F.col("_version") == F.col("_latest"))
        return (
            join_skewed_lookup(read_segments(segments), latest_df, self._keys)
            .filter(is_current)
            .drop("_latest")
        )


def list_superseded_folders(spark: SparkSession, job_dir: str) -> list[str]:
    """List the superseded segment paths of every ledger in a job's directory."""
    ledgers = [
        Ledger(spark, storage.join(job_dir, name))
        for name in sorted(storage.list_directory(spark, job_dir))
    ]
    return [path for ledger in ledgers for path in sorted(ledger.superseded())]
