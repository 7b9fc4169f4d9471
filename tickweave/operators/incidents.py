"""People affected by a data incident: whose taxpayer number or name stands in stored texts.

Names and texts meet by the first two words of a name, in a plain join, so the name list may grow
as the texts do. Each text is then searched for those names only that can stand in it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.functions.chunks import slices
from tickweave.functions.text import CPF_PATTERN, unicode_rx, valid_cpf
from tickweave.operators.safety import screening_texts
from tickweave.sources.tables import read_table, written

#: A long text has thousands of words and pairs of words, so few texts are taken at a time.
TEXT_ROWS = 64
WORD = re.compile(r"[^\W_]+")


def normal_text(text: str) -> str:
    """Lower case, with one space for each run of white space and none outside."""
    return " ".join(text.lower().split())


def name_keys(text: str, lengths: tuple[int, ...]) -> set[str]:
    """Every word (length 1) and pair of neighbouring words (length 2) of a normalised text."""
    words = WORD.findall(text)
    return {" ".join(words[at : at + n]) for n in lengths for at in range(len(words) - n + 1)}


def names_in(text: str, names: list[str]) -> set[str]:
    """The names that stand in a normalised text as whole words, and not only within longer ones of the list."""
    found, taken = set(), []
    for name in sorted(set(names), key=len, reverse=True):
        at, spans = text.find(name), []
        while at >= 0:
            end = at + len(name)
            if not (text[at - 1 : at].isalnum() or text[end : end + 1].isalnum()):
                spans.append((at, end))
            at = text.find(name, at + 1)
        if any(not any(a <= start and end <= b for a, b in taken) for start, end in spans):
            found.add(name)
        taken += spans
    return found


def _listed_names(names: DataFrame) -> DataFrame:
    """Each different name once, normalised, with the key of its first words. A name needs a letter or digit."""

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            name = batch["name"].map(normal_text)
            words = name.map(WORD.findall)
            rows = pd.DataFrame({"key": words.map(lambda w: " ".join(w[:2])), "name": name, "words": words.map(lambda w: min(len(w), 2))})
            yield rows[rows["words"] > 0]

    return names.where("name IS NOT NULL").select("name").mapInPandas(keyed, "key string, name string, words int").distinct()


def people_named(texts: DataFrame, names: DataFrame) -> DataFrame:
    """``(source, id, subject)`` for every listed name in every text."""
    listed = written(_listed_names(names), "listed-names")
    lengths = tuple(r.words for r in listed.select("words").distinct().collect())

    def each(part: pa.RecordBatch, found: list[set[str]], name: str) -> pa.RecordBatch:
        of = part.select(["source", "id"]).take(pa.array([row for row, values in enumerate(found) for _ in values], pa.int64()))
        return pa.RecordBatch.from_arrays([*of.columns, pa.array([value for values in found for value in values], part.column("text").type)], ["source", "id", name])

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, TEXT_ROWS):
            yield each(part, [name_keys(normal_text(text), lengths) for text in part.column("text").to_pylist()], "key")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, TEXT_ROWS):
            texts, names = (part.column(name).to_pylist() for name in ("text", "names"))
            yield each(part, [names_in(normal_text(text), listed) for text, listed in zip(texts, names)], "subject")

    possible = texts.mapInArrow(keys, "source string, id long, key string").join(listed, "key")
    possible = possible.groupBy("source", "id").agg(F.collect_set("name").alias("names"))
    return texts.join(possible, ["source", "id"]).mapInArrow(search, "source string, id long, subject string")


def affected_records(texts: DataFrame, names: DataFrame) -> DataFrame:
    """``(kind, subject, source, id)``: each text that holds a person's valid taxpayer number or listed name, once."""
    found = F.filter(F.regexp_extract_all("text", F.lit(unicode_rx(CPF_PATTERN)), 0), valid_cpf)
    digits = F.array_distinct(F.transform(found, lambda value: F.regexp_replace(value, r"[.-]", "")))
    numbers = texts.select(F.lit("cpf").alias("kind"), F.explode(digits).alias("subject"), "source", "id")
    return numbers.unionByName(people_named(texts, names).withColumn("kind", F.lit("name")))


def people_affected(records: DataFrame) -> DataFrame:
    """The number of documents, questions and answers that hold each subject."""
    count = lambda source: F.count_if(F.col("source") == source).alias(f"{source}s" if source != "doc" else "documents")
    return records.groupBy("kind", "subject").agg(*map(count, ("doc", "question", "answer")))


def incident_affected_people(spark: SparkSession, folder: str) -> DataFrame:
    """People found in stored documents, questions and answers; the records that name them are written first."""
    texts = screening_texts(spark, folder, answers=True)
    return people_affected(written(affected_records(texts, read_table(spark, folder, "person_names")), "affected-records"))
