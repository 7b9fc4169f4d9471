"""The stored chunk index of a document folder, updated in place of rebuilt.

All chunks of a document lie in one bucket, chosen by its path. An update writes only the
buckets it touches, into a folder of its own, and then a new list of the folder that holds each
bucket. Readers open the listed folders, so they need no grouping, see an update whole or not at
all, and keep what they opened. Folders that are no longer listed stay until the storage's owner
removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, IntegerType, StringType, StructField, StructType

from tickweave.functions.encoder import hashed_counts
from tickweave.functions.text import is_blank
from tickweave.operators.retrieval import CHUNK_SCHEMA, Encoder, chunk_documents, embed
from tickweave.sources.documents import current_documents, readable_rows
from tickweave.sources.replaced import current_table, replace_table
from tickweave.sources.tables import subfolders, written

#: ``document`` is the SHA-256 of the whole text a chunk was cut from, null for appended chunks.
INDEX_SCHEMA = StructType([*CHUNK_SCHEMA.fields, StructField("embedding", ArrayType(FloatType())), StructField("document", StringType())])
PLACES_SCHEMA = StructType([StructField("bucket", IntegerType()), StructField("folder", StringType())])
CHUNK_KEY = ("path", "chunk_no", "text")
#: An update rewrites whole buckets, so a large folder should have enough for some hundred MB each.
BUCKETS = 64


def _places(spark: SparkSession, index: str) -> dict[int, str]:
    """The folder that holds each bucket; at most one entry per bucket."""
    table = current_table(spark, f"{index}/places", PLACES_SCHEMA)
    return {} if table is None else {r.bucket: r.folder for r in table.collect()}


def _with_bucket(rows: DataFrame, buckets: int) -> DataFrame:
    return rows.withColumn("bucket", F.pmod(F.xxhash64("path"), F.lit(buckets)).cast("int"))


def _touched(rows: DataFrame, buckets: int) -> set[int]:
    return {r.bucket for r in _with_bucket(rows, buckets).select("bucket").distinct().collect()}


def stored_chunks(spark: SparkSession, index: str, only: Iterable[int] | None = None) -> DataFrame:
    """The chunks of the index as it is now, or of some of its buckets; none if nothing is stored."""
    places = _places(spark, index)
    folders = [f"{index}/chunks/{places[b]}/bucket={b}" for b in sorted(places if only is None else places.keys() & set(only))]
    return spark.read.schema(INDEX_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], INDEX_SCHEMA)


def _replace_buckets(chunks: DataFrame, touched: set[int], index: str, buckets: int) -> None:
    """Store ``chunks`` as the whole content of the buckets ``touched``; other buckets stay as they are.

    Large buckets are split over several tasks and files.
    """
    spark, folder = chunks.sparkSession, uuid.uuid4().hex
    rows = _with_bucket(chunks.select(*INDEX_SCHEMA.names), buckets)
    spark.sql("SELECT /*+ REBALANCE(bucket) */ * FROM {rows}", rows=rows).write.partitionBy("bucket").parquet(f"{index}/chunks/{folder}")
    filled = {int(name.partition("=")[2]) for name in subfolders(spark, f"{index}/chunks/{folder}") if name.startswith("bucket=")}
    places = {b: f for b, f in _places(spark, index).items() if b not in touched} | dict.fromkeys(filled, folder)
    replace_table(spark.createDataFrame(sorted(places.items()), PLACES_SCHEMA).coalesce(1), f"{index}/places")


def add_documents(files: DataFrame, index: str, encoder: Encoder = hashed_counts, buckets: int = BUCKETS) -> DataFrame:
    """Add the chunks of listed files to the index; return those whose key was not there yet.

    Every readable row counts.
    """
    return add_chunks(chunk_documents(readable_rows(files)), index, encoder, buckets)


def add_chunks(chunks: DataFrame, index: str, encoder: Encoder = hashed_counts, buckets: int = BUCKETS) -> DataFrame:
    """Add chunks to the index; return those whose key was not there yet.

    A key (path, chunk_no, text) is stored once, with the least file id that produced it, so adding
    the same chunks again writes nothing. ``buckets`` must stay the same for an index.
    """
    spark = chunks.sparkSession
    chunks = written(chunks.groupBy(*CHUNK_KEY).agg(F.min("file_id").alias("file_id")), "listed-chunks")
    held = stored_chunks(spark, index, _touched(chunks, buckets)).select(*CHUNK_KEY, F.col("file_id").alias("_held"))
    news = written(chunks.join(held, [*CHUNK_KEY], "left").where("_held IS NULL OR file_id < _held"), "new-chunks")
    added = news.where("_held IS NULL").drop("_held")
    touched = _touched(news, buckets)
    if touched:
        lower = news.where("_held IS NOT NULL").select(*CHUNK_KEY, F.col("file_id").alias("_lower"))
        kept = stored_chunks(spark, index, touched).join(lower, [*CHUNK_KEY], "left").withColumn("file_id", F.coalesce("_lower", "file_id"))
        fresh = embed(added, encoder=encoder).withColumn("document", F.lit(None).cast("string"))
        _replace_buckets(kept.drop("_lower").unionByName(fresh), touched, index, buckets)
    return added


def sync_documents(files: DataFrame, index: str, encoder: Encoder = hashed_counts, buckets: int = BUCKETS) -> DataFrame:
    """Make the index hold the chunks of the folder's current documents; return what that took per path.

    Documents are compared by the digest of their text. Only those that differ are cut again, and
    only chunks whose text the document did not have before are embedded. ``stored`` and
    ``current`` count a path's chunks before and after, ``embedded`` the newly embedded ones.
    """
    spark = files.sparkSession
    before = stored_chunks(spark, index)
    documents = current_documents(files).where(~is_blank(F.col("text"))).withColumn("document", F.sha2("text", 256))
    listed = documents.select("path", F.struct("file_id", "document").alias("_listed"))
    held = before.where("chunk_no = 0").select("path", F.struct("file_id", "document").alias("_held"))
    differing = held.join(listed, "path", "full").where("NOT _held <=> _listed")
    changed = written(differing.select("path").distinct(), "changed-documents")
    touched = _touched(changed, buckets)
    embedded = spark.createDataFrame([], "path string, embedded long")
    if touched:
        old = stored_chunks(spark, index, touched)
        vectors = old.join(changed, "path", "left_semi").groupBy("path", "text").agg(F.first("embedding").alias("embedding"))
        edited = documents.join(changed, "path", "left_semi")
        chunks = chunk_documents(edited).join(edited.select("path", "document"), "path")
        cut = written(chunks.join(vectors.withColumn("_had", F.lit(True)), ["path", "text"], "left"), "edited-chunks")
        fresh = embed(cut.where("_had IS NULL").drop("embedding"), encoder=encoder)
        parts = [old.join(changed, "path", "left_anti"), cut.where("_had"), fresh]
        kept, reused, new = (part.select(*INDEX_SCHEMA.names) for part in parts)
        _replace_buckets(kept.unionByName(reused).unionByName(new), touched, index, buckets)
        embedded = cut.where("_had IS NULL").groupBy("path").agg(F.count(F.lit(1)).alias("embedded"))
    count = lambda chunks, name: chunks.groupBy("path").agg(F.count(F.lit(1)).alias(name))
    report = count(before, "stored").join(count(stored_chunks(spark, index), "current"), "path", "full").join(embedded, "path", "left")
    return report.select("path", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("stored", "current", "embedded")])
