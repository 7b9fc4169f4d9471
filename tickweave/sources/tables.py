"""Reading landed tables from a folder of Parquet files, one file (or folder) per table."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tickweave.sources.schemas import TABLES


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with the table's declared schema.

    Filters and projections applied later are pushed into the Parquet scan by
    Catalyst, so callers should select and filter rather than pre-trim here.
    """
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Taken from the session's checkpoint directory (``spark.checkpoint.dir``), which
    on a cluster points at shared storage. On a cluster with nothing configured this
    raises rather than fall back to a machine-local folder. In local mode (one
    machine runs every task) a fresh temporary folder is set once for the session.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not found and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        found = sc.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "No shared folder configured: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach."
        )
    return found.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique sub-folder of the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``, in whatever store Spark reads it from."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in the folder ``path``."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return [status.getPath().getName() for status in place.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(place)]


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder that every executor reaches, and return the written table.

    For tables that a job reads more than once: they are computed once, and losing an executor costs none of them.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
