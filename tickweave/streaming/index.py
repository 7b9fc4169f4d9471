"""Streaming additions to the chunk index as document files arrive.

The stream cuts listed files into chunks and appends them by the file sink, which together with the
checkpoint writes every micro-batch once. What has arrived is then merged into the buckets of the
index that it touches. Files that are listed again give the same chunk keys (path, chunk_no, text)
and change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickweave.operators.document_index import BUCKETS, add_chunks, stored_chunks
from tickweave.operators.retrieval import CHUNK_SCHEMA, chunk_documents
from tickweave.sources.documents import readable_rows
from tickweave.sources.replaced import current_table, replace_table
from tickweave.sources.schemas import DOC_FILES
from tickweave.streaming.files import file_stream, run_to_end

#: The time of the micro-batch in which a chunk arrived, in milliseconds.
BATCH = StructField("batch", LongType())


def index_stream(spark: SparkSession, source: str, work: str, files_per_batch: int | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Stream the file listings in ``source`` into the index at ``{work}/index``; return the index.

    A chunk that several files produced keeps the least of their ids.
    """
    chunks = chunk_documents(readable_rows(file_stream(spark, DOC_FILES, source, files_per_batch)))
    run_to_end(chunks.withColumn("batch", F.unix_millis(F.current_timestamp())), f"{work}/arrived", f"{work}/checkpoint", ("batch",))
    _merge_arrived(spark, work, buckets)
    return stored_chunks(spark, f"{work}/index")


def _merge_arrived(spark: SparkSession, work: str, buckets: int) -> None:
    """Merge the micro-batches that are not in the index yet.

    They are noted as merged afterwards. After a stop in between they are merged again, which changes nothing.
    """
    arrived = spark.read.schema(StructType([*CHUNK_SCHEMA.fields, BATCH])).parquet(f"{work}/arrived")
    noted = current_table(spark, f"{work}/merged", StructType([BATCH]))
    merged = set() if noted is None else {r.batch for r in noted.collect()}
    waiting = {r.batch for r in arrived.select("batch").distinct().collect()} - merged
    if waiting:
        add_chunks(arrived.where(F.col("batch").isin(*waiting)).drop("batch"), f"{work}/index", buckets=buckets)
        replace_table(spark.createDataFrame([(b,) for b in sorted(merged | waiting)], StructType([BATCH])).coalesce(1), f"{work}/merged")
