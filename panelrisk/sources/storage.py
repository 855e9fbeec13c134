"""Helpers for paths, small files and the shared work directory on any Hadoop-compatible file system."""

from __future__ import annotations

import atexit
import json
import shutil
import tempfile
import uuid
from functools import cache
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from panelrisk.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"
SIZE_ESTIMATE_SAMPLE_FILES = 100


def join(base_dir: str, *parts: str) -> str:
    """Join path components onto a base path or URI."""
    return "/".join([str(base_dir).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains the success marker of a completed Spark write."""
    return exists(spark, join(path, SUCCESS_MARKER))


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """List the names in a directory, excluding hidden files and markers. Return an empty list if it is missing."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
    return [name for name in names if not name.startswith((".", "_"))]


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the input files of ``df`` from an evenly spaced sample, without reading any rows."""
    files = sorted(df.inputFiles())
    spark = df.sparkSession
    sample_sizes = []
    for uri in files[:: len(files) // SIZE_ESTIMATE_SAMPLE_FILES + 1]:
        fs, hadoop_path = get_fs_and_path(spark, unquote(uri))
        sample_sizes.append(
            fs.getFileStatus(hadoop_path).getLen() if fs.exists(hadoop_path) else 0
        )
    return sum(sample_sizes) * len(files) // max(len(sample_sizes), 1)


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, overwriting any existing file."""
    content = json.dumps(document, indent=2, allow_nan=False).encode()
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"No such file: {path}")
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for output with no explicit destination."""
    return join(_get_shared_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def enable_checkpoints(spark: SparkSession) -> None:
    """Use the shared directory for Spark checkpoints, unless a checkpoint directory is already set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(_get_shared_dir(spark))


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    enable_checkpoints(df.sparkSession)
    return df.checkpoint()


def _get_shared_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local(spark):
        return _get_local_mode_dir()
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
    )


@cache
def _get_local_mode_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="panelrisk-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
