"""File streams in and out: every stream job reads landed files and appends to a Parquet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def file_stream(spark: SparkSession, schema: StructType, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The Parquet files that arrive in ``source``; all waiting ones in a batch unless limited."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def run_to_end(rows: DataFrame, path: str, checkpoint: str, partition_by: tuple[str, ...] = ()) -> None:
    """Append ``rows`` to the table at ``path`` until all files that have arrived are processed.

    The sink's own log makes a batch that is replayed after a stop count once.
    """
    writer = rows.writeStream.outputMode("append").format("parquet").partitionBy(*partition_by)
    query = writer.option("path", path).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
