"""Tables that a job replaces as a whole, one complete version after the other.

Each version lies in a folder of its own. Spark writes ``_SUCCESS`` there when all rows are in
place, and readers take the highest version that has it. So a job that stops halfway leaves the
version before in use, and nothing is deleted while others may still read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """The versions under ``path`` and whether each is complete."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return {}
    names = [status.getPath() for status in files.listStatus(folder)]
    done = lambda name: files.exists(spark._jvm.org.apache.hadoop.fs.Path(name, "_SUCCESS"))
    return {int(name.getName()[1:]): done(name) for name in names if name.getName()[0] == "v" and name.getName()[1:].isdigit()}


def current_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The latest complete version of the table at ``path``, or None if there is none yet."""
    complete = [number for number, done in _versions(spark, path).items() if done]
    return spark.read.schema(schema).parquet(f"{path}/v{max(complete)}") if complete else None


def replace_table(rows: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``rows`` as the next version of the table at ``path`` and return it.

    ``rows`` may come from the version before. Two jobs that write the same version at once
    don't mix their rows: the later one fails.
    """
    spark = rows.sparkSession
    version = f"{path}/v{max(_versions(spark, path), default=0) + 1}"
    rows.write.partitionBy(*partition_by).parquet(version)
    return spark.read.schema(rows.schema).parquet(version)
