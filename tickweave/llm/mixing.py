"""Mixing document sources to target weights, in fixed-length blocks of words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweave.llm.stages import read_folder_table, stored

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
BLOCK_WORDS = 512
SHARD_SLOTS = 4096
LANE_ROWS = 4096
PERMUTATION_ROUNDS = 24
SEED = 17


def source_targets(sizes: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, total_share: float = TOTAL_SHARE, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The words each source gives: ``(k, source, source_size, target)`` from ``sizes(source, size)``.

    Sources in code-point order, null last, take the weights in turn. They share
    ``total_share`` times all words by weight. No target exceeds ``max_repeats`` times its
    source, and what it leaves is shared by weight among the others. ``total_share`` may not
    exceed ``max_repeats``.
    """
    named = Window.orderBy(F.asc_nulls_last("source"))
    filled = Window.orderBy(F.col("cap") / F.col("weight"), "k")
    every = Window.partitionBy()
    turn = (F.col("k") % len(weights) + 1).cast("int")
    return (
        sizes.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
        .withColumn("k", F.row_number().over(named) - 1)
        .withColumns({"weight": F.element_at(F.lit([float(w) for w in weights]), turn), "cap": F.col("source_size") * float(max_repeats)})
        .withColumn("goal", total_share * F.sum("source_size").over(every))
        .withColumn("full", F.coalesce(F.sum("cap").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("level", (F.col("goal") - F.col("full")) / F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing)))
        # The level rises while sources are filled to their cap, and falls after the right one.
        .withColumn("target", F.least("cap", F.max("level").over(every) * F.col("weight")))
        .select("k", "source", "source_size", "target")
    )


def permuted(index: Column, size: Column, *key: Column) -> Column:
    """A pseudorandom bijection of 0 .. size-1 for each key, applied to ``index``.

    Each round pairs the positions x and c - x (mod size) and swaps a pair on a hash bit.
    """

    def swap(x: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(turn, *key), size) - x, size)
        bit = F.xxhash64(turn, F.greatest(x, partner), *key).bitwiseAND(F.lit(1))
        return F.when(bit == 1, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(PERMUTATION_ROUNDS)), index.cast("long"), swap)


def _placed_documents(docs: DataFrame) -> DataFrame:
    """Lay the words of each source end to end: adds ``start``, the words of the source before a row.

    Rows are ordered within hashed lanes of bounded size, and lanes follow each other, so a
    source with most of the rows is spread over many tasks.
    """
    lanes = max(1, -(-docs.count() // LANE_ROWS))
    rows = docs.withColumn("lane", F.pmod(F.xxhash64("doc_id", "mark"), F.lit(lanes)))
    before = Window.partitionBy("k", "lane").orderBy("doc_id", "mark", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("within", F.coalesce(F.sum("size").over(before), F.lit(0)))
    totals = rows.groupBy("k", "lane").agg(F.sum("size").alias("words"))
    lead = Window.partitionBy("k").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("k", "lane", F.coalesce(F.sum("words").over(lead), F.lit(0)).alias("offset"))
    return rows.join(offsets, ["k", "lane"]).withColumn("start", F.col("offset") + F.col("within")).drop("lane", "within", "offset", "mark")


def _slots(targets: DataFrame, block_words: int, shard_slots: int, seed: int) -> DataFrame:
    """Which block fills each slot of each output shard: ``(k, block, shard, slot, words)``.

    Every shard draws how many of its slots each source fills, by multinomial draws on the
    targets. A source's slots are numbered over all shards; the numbers run through its blocks
    in a new pseudorandom order for every pass. Draws beyond a target are void. What the draws
    leave short of it fills further shards, so a source gives exactly its target in whole words.
    """
    need = targets.where("source_size > 0").withColumn("want", F.floor("target")).withColumn("blocks", F.ceil(F.col("source_size") / block_words))
    need = need.withColumn("slots", F.expr(f"want div source_size * blocks + ceil((want % source_size) / {block_words})"))
    need = stored(need.where("slots > 0").withColumn("upto", F.sum("slots").over(Window.orderBy("k"))), "source-slots")
    total = need.agg(F.max("upto")).first()[0] or 0
    # A draw is looked up in the running totals of the sources, cut into parts of shard_slots numbers.
    spans = need.select("k", "upto", F.explode(F.expr(f"sequence((upto - slots) div {shard_slots}, (upto - 1) div {shard_slots})")).alias("part"))
    spans = stored(spans.groupBy("part").agg(F.array_sort(F.collect_list(F.struct("upto", "k"))).alias("totals")), "source-totals")
    draws = need.sparkSession.range(total).select(F.floor(F.col("id") / shard_slots).alias("shard"), F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(total)).alias("draw"))
    found = F.filter("totals", lambda source: source["upto"] > F.col("draw"))[0]["k"]
    drawn = (
        draws.withColumn("part", F.expr(f"draw div {shard_slots}")).join(spans, "part")
        .groupBy("shard", found.alias("k")).agg(F.count("*").alias("drawn"))
    )
    runs = drawn.withColumn("stop", F.sum("drawn").over(Window.partitionBy("k").orderBy("shard"))).withColumn("first", F.col("stop") - F.col("drawn"))
    ends = runs.groupBy("k").agg(F.max("stop").alias("first"))
    last = -(-total // shard_slots)
    short = need.join(ends, "k", "left").select("k", F.coalesce("first", F.lit(0)).alias("first"), F.col("slots").alias("stop")).where("first < stop")
    short = short.withColumn("number", F.explode(F.sequence("first", F.col("stop") - 1))).select("k", "number", (F.floor((F.col("number") - F.col("first")) / shard_slots) + last).alias("shard"))
    full = runs.join(need.select("k", "slots"), "k").withColumn("stop", F.least("stop", "slots")).where("first < stop")
    full = full.withColumn("number", F.explode(F.sequence("first", F.col("stop") - 1))).select("k", "number", "shard")
    whole = F.floor(F.col("source_size") / block_words)
    return (
        full.union(short).join(need, "k")
        .withColumns({"turn": F.expr("number div blocks"), "at": F.col("number") % F.col("blocks")})
        .withColumn("given", F.col("turn") * F.col("source_size") + F.col("at") * block_words)
        # A last block that is not full stays last in every pass.
        .withColumn("block", F.when(F.col("at") < whole, permuted(F.col("at"), whole, F.col("k"), F.col("turn"), F.lit(seed))).otherwise(F.col("at")))
        .select("k", "block", "shard", F.col("number").alias("slot"), F.least(F.lit(block_words), F.col("want") - F.col("given")).alias("words"))
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    shard_slots: int = SHARD_SLOTS,
    seed: int = SEED,
    row_col: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Choose which words of which documents a mix of sources takes.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored. ``row_col``
    may name a column that numbers its rows. Words are runs without ASCII white space.
    Returns two tables:

    - rows ``(row, doc_id, size, source_size, target)``, one per input row;
    - pieces ``(row, shard, slot, first_word, words)``: words taken, once for each time.

    The words of a source form blocks of ``block_words``, which output shards draw by weight.
    No word is taken more than ``max_repeats`` times. The same input gives the same mix.
    Null and empty texts have size 0 and give nothing. A null source is a source of its own.
    Repeated rows are laid out one after the other. An empty table gives empty tables.
    """
    counted = docs.select(
        "doc_id", "source",
        F.xxhash64("text").alias("mark"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.monotonically_increasing_id().alias("row") if row_col is None else F.col(row_col).alias("row"),
    )
    counted = stored(counted, "document-sizes")
    targets = stored(source_targets(counted, weights, total_share, max_repeats), "source-targets")
    rows = counted.join(targets, counted["source"].eqNullSafe(targets["source"])).select("row", "doc_id", "mark", "size", "k", "source_size", "target")
    placed = _placed_documents(rows)
    parts = placed.where("size > 0").withColumn("block", F.explode(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})")))
    first = F.greatest(F.lit(0), F.col("block") * block_words - F.col("start"))
    stop = F.least(F.col("size"), F.col("block") * block_words + F.col("words") - F.col("start"))
    pieces = parts.join(_slots(targets, block_words, shard_slots, seed), ["k", "block"]).select("row", "shard", F.struct("k", "slot").alias("slot"), first.alias("first_word"), (stop - first).alias("words"))
    return rows.select("row", "doc_id", "size", "source_size", "target"), pieces.where("words > 0")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents: one row for each run of words it takes, with the columns of ``docs``.

    ``text`` holds the words with the white space after them and ``n_chars``, if there, its length.
    """
    rows = stored(docs.select(F.struct("*").alias("_doc"), F.monotonically_increasing_id().alias("row")), "mix-input")
    _, pieces = mix_sources(rows.select("row", "_doc.doc_id", "_doc.text", "_doc.source"), row_col="row")
    taken = pieces.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("slot", "first_word", "words"))).alias("_taken"))
    words = F.regexp_extract_all("_doc.text", F.lit(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0))
    # The words are bound once for all the runs taken from a document.
    texts = F.transform(F.array(words), lambda w: F.transform("_taken", lambda t: F.array_join(F.slice(w, (t["first_word"] + 1).cast("int"), t["words"].cast("int")), "")))[0]
    cut = rows.join(taken, "row").select("_doc", F.explode_outer(texts).alias("_text"))
    return cut.select(*[{"text": F.col("_text"), "n_chars": F.length("_text").cast("long")}.get(c, F.col(f"_doc.`{c}`")).alias(c) for c in docs.columns])


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every row of ``documents``, repeats counted."""
    rows, pieces = mix_sources(read_folder_table(spark, folder, "documents"))
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    return rows.join(taken, "row", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
