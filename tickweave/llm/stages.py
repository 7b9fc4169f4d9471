"""Intermediate tables of the corpus jobs: written once to the shared folder, then read back."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickweave.sources.tables import scratch_path


_written = threading.local()


def read_folder_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``{folder}/{name}.parquet`` with all its columns."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder that every executor reaches and return the written table.

    Costly steps are computed once this way, the plan is cut, and a lost executor takes
    nothing with it.
    """
    path = scratch_path(df.sparkSession, purpose)
    for scope in getattr(_written, "scopes", [])[-1:]:
        scope.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def delete_folder(spark: SparkSession, name: str) -> None:
    """Delete a folder that the calling job wrote in this run."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def stored_until_done(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``stored`` writes inside this block when the block ends.

    For jobs that write their result inside the block. Tables stored outside it, by this job
    or others, stay: results not yet read may need them.
    """
    _written.scopes = [*getattr(_written, "scopes", []), []]
    try:
        yield
    finally:
        *_written.scopes, own = _written.scopes
        for name in own:
            delete_folder(spark, name)
