"""Scratch space on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

PARQUET_CODEC = "zstd"

_working_dirs: ContextVar[list[str]] = ContextVar("working_folders")


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may go without the setting, and then gets a temporary folder that ends with it.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or _get_temp_dir())
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, target_dir: str | None) -> str:
    """Return a job's output directory: ``target_dir`` if given, otherwise a unique path in the shared directory."""
    return target_dir or f"{get_shared_dir(spark)}/clickloom-{uuid.uuid4().hex}"


def materialize_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint to avoid recomputing it on each read."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_parquet(
    df: DataFrame, session: SparkSession | None = None
) -> DataFrame:
    """Materialize ``df`` as Parquet, for results that are joined, partially read, or reused across iterations.

    A checkpoint inherits the size estimate of its source plan, and joins multiply estimates. After a dozen
    iterations the estimate has millions of digits and query planning stalls. A Parquet table reports its actual
    size, so it is broadcast only if it is small. The result is read back in ``session``, which defaults to
    the session of ``df``.
    """
    path = resolve_output_dir(df.sparkSession, None)
    _working_dirs.get([]).append(path)
    df.write.parquet(path, compression=PARQUET_CODEC)
    return (session or df.sparkSession).read.schema(df.schema).parquet(path)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete this thread's `materialize_parquet` tables from the block. They must not be read afterwards."""
    scratch_dirs = []
    token = _working_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _working_dirs.reset(token)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, scratch_dirs):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _get_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="clickloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
