"""From raw documents to packed training sequences, one operator per stage.

Language identification, line dedup, near-duplicate removal, source mixing and packing, in
this order. Each stage is written to the shared folder and read back by the next. What a stage
stored on its way, and its input, are deleted once its result is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickweave.llm.language import keep_known_languages, learn_languages
from tickweave.llm.lines import drop_recurring_lines
from tickweave.llm.mixing import mixed_documents
from tickweave.llm.near_copies import keep_one_per_group
from tickweave.llm.packing import packed_digest
from tickweave.llm.stages import delete_folder, read_folder_table, stored_until_done
from tickweave.sources.tables import scratch_path


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a language; texts without a letter go."""
    return keep_known_languages(docs, learn_languages(docs))


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that recur across documents."""
    return drop_recurring_lines(docs).drop("n_lines", "n_dropped")


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_per_group(docs, shingle_words=4, max_bits=4)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources mixed to their target weights."""
    return mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of the packed token sequences."""
    return packed_digest(docs)


STAGES = [
    ("language identification", known_language),
    ("line dedup", without_boilerplate),
    ("near-duplicate removal", without_near_copies),
    ("source mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``.

    An empty table gives no pieces. Repeated rows are near-duplicates of each other, so one stays.
    """
    docs, before = read_folder_table(spark, folder, "documents"), None
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, name.replace(" ", "-"))
        with stored_until_done(spark):
            stage(spark, docs, folder).write.parquet(path)
        if before:
            delete_folder(spark, before)
        docs, before = spark.read.parquet(path), path
    return STAGES[-1][1](spark, docs, folder)
