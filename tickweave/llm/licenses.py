"""License scans: notices found by fixed phrases and by an exact set-similarity join."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.llm.stages import read_folder_table, stored

#: Phrases that count wherever their words stand one after the other, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Notices that count when a block of text holds enough of their words, with their labels.
TEMPLATES = {
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "This work is licensed under the GNU General Public License": "gpl",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
}
CONTAINMENT = 0.9
_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of a text, A-Z in lower case: runs of digits, letters and non-ASCII characters."""
    return F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(_WORD), F.lit(0))


def _word_list(text: str) -> list[str]:
    return "".join(c.lower() if c.isascii() and c.isalnum() else c if not c.isascii() else " " for c in text).split()


def _any_of(runs: list[str]) -> str:
    """A pattern for any of the runs of words, each between word ends."""
    return rf"(?i)(?<![0-9A-Za-z\x{{80}}-\x{{10FFFF}}])({'|'.join(_GAP.join(r.split()) for r in runs)})(?![0-9A-Za-z\x{{80}}-\x{{10FFFF}}])"


def _places(words: Column, phrase: str, label: str) -> Column:
    """The starts of a phrase, counted in words from 0, with its label."""
    parts = phrase.split()
    starts = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: _all(F.get(words, i + n) == part for n, part in enumerate(parts)))
    return F.transform(starts, lambda i: F.struct(i.cast("long").alias("at"), F.lit(label).alias("label")))


def _all(conditions) -> Column:
    found = F.lit(True)
    for condition in conditions:
        found = found & F.coalesce(condition, F.lit(False))
    return found


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """Find license notices in every whole text; one row per input row.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the fixed phrases), ``first_word`` and
    ``last_word`` (their least and greatest start, in words from 0), ``base_labels``, ``labels``
    (those of matching templates too) and ``score``. Labels are distinct, sorted and joined by
    commas. The score is 1 with a phrase, else the largest share of a template's words found.

    Blocks are overlapping windows of words, twice as long as the longest template, so a notice
    lies whole in one of them wherever its lines break. A block matches a template if it holds
    ``containment`` of the template's distinct words. The join is exact. Template words are ordered by how many texts
    hold them, rarest first. A block must hold one of the first few, have enough template words
    in all, and have enough of them left from the shared word on.

    Null and empty texts have no words and no labels. Repeated rows stay, null ids too. An empty
    table gives an empty result; other columns are ignored. Templates and phrases are short
    lists given by the caller.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sets = {text: sorted(set(_word_list(text))) for text in templates}
    every = sorted({word for words in sets.values() for word in words})
    held = rows.select(F.explode(F.array_intersect(words_of(F.col("text")), F.lit(every))).alias("word"))
    count = dict(held.groupBy("word").count().collect())  # at most one row per template word
    order = sorted(every, key=lambda word: (count.get(word, 0), word))
    needed = {text: math.ceil(containment * len(words) - 1e-9) for text, words in sets.items()}
    ordered = {text: sorted(words, key=order.index) for text, words in sets.items()}
    leading = {text: words[: len(words) - needed[text] + 1] for text, words in ordered.items()}
    first_words = sorted({word for words in leading.values() for word in words})

    words = words_of(F.col("text"))
    found = F.transform(F.array(words), lambda w: F.array_sort(F.flatten(F.array(*[_places(w, p, label) for p, label in phrases.items()]))))[0]
    places = F.when(F.col("text").rlike(_any_of(list(phrases))), found)
    span = 2 * max((len(_word_list(text)) for text in templates), default=1)
    step = max(1, span // 4)
    starts = lambda w: F.sequence(F.lit(0), F.greatest(F.size(w) - span + step - 1, F.lit(0)), F.lit(step))
    windows = F.transform(F.array(words), lambda w: F.transform(starts(w), lambda i: F.array_intersect(F.lit(order), F.slice(w, i + 1, F.lit(span)))))[0]
    blocks = F.when(F.col("text").rlike(_any_of(first_words)), F.array_distinct(windows))
    read = stored(rows.select("row", "doc_id", F.regexp_count("text", F.lit(_WORD)).cast("long").alias("n_words"), places.alias("places"), blocks.alias("blocks")), "license-blocks")

    prefix = read.sparkSession.createDataFrame(
        [(word, at, text, templates[text], ordered[text], needed[text]) for text in templates for at, word in enumerate(leading[text])],
        "word string, place int, template string, label string, words array<string>, needed int",
    )
    held = read.select("row", F.explode("blocks").alias("held"))
    joined = held.select("row", "held", F.posexplode("held").alias("at", "word")).join(F.broadcast(prefix), "word")
    joined = joined.where((F.size("held") - F.col("at") >= F.col("needed")) & (F.size("words") - F.col("place") >= F.col("needed")))
    shared = F.size(F.array_intersect("held", "words"))
    matched = joined.where(shared >= F.col("needed")).groupBy("row").agg(F.collect_set("label").alias("found"), F.max(shared / F.size("words")).alias("share"))

    base = F.coalesce(F.array_sort(F.array_distinct(F.col("places")["label"])), F.array().cast("array<string>"))
    return read.join(matched, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min("places")["at"].alias("first_word"),
        F.array_max("places")["at"].alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.coalesce("found", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.size(base) > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every whole text of ``documents``."""
    return scan_licenses(read_folder_table(spark, folder, "documents"))
