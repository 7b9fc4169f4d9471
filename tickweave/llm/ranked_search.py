"""Ranked lexical search: the best documents for each text of a query set, by branch and bound."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweave.llm.stages import read_folder_table, stored

TOP = 50
SHARD_ENTRIES = 1 << 20
BLOCK_TERMS = 1 << 18
LEAF_DOCUMENTS = 64
BATCH_TEXTS = 256

# Digits, letters and every byte above ASCII make terms; A-Z are lower-cased; the rest separates.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the texts by their number of terms, their distinct terms and how often each occurs."""
    for batch in (whole.slice(at, BATCH_TEXTS) for whole in batches for at in range(0, whole.num_rows, BATCH_TEXTS)):
        found = [Counter((text.as_py() or "").encode().translate(_FOLD).split()) for text in batch.column("text")]
        terms = pa.array([list(c) for c in found], pa.list_(pa.binary())).cast(pa.list_(pa.string()))
        counts = pa.array([list(c.values()) for c in found], pa.list_(pa.int64()))
        size = pa.array([c.total() for c in found], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("id"), size, terms, counts], ["row", "id", "n", "terms", "counts"])


def _term_counts(texts: DataFrame, id_col: str, id_type: str, text_col: str) -> DataFrame:
    rows = texts.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast(id_type).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_counted, f"row long, id {id_type}, n long, terms array<string>, counts array<long>")


class _Postings:
    """The query texts of a block by term, to score many documents at once."""

    def __init__(self, query: np.ndarray, term: np.ndarray, weight: np.ndarray, queries: int, terms: int):
        order = np.argsort(term, kind="stable")
        self.query, self.weight, self.queries = query[order], weight[order].astype(float), queries
        self.start = np.searchsorted(term[order], np.arange(terms + 1))

    def scores(self, rows: int, row: np.ndarray, term: np.ndarray, tf: np.ndarray, m: np.ndarray) -> np.ndarray:
        """Scores (row, query) of rows given as entries. The sums are whole numbers below 2**53, so exact."""
        gain = (1_000_000_000 * tf) // (1000 * tf + 20 * m)
        many = self.start[term + 1] - self.start[term]
        at = np.arange(many.sum()) + np.repeat(self.start[term] - (np.cumsum(many) - many), many)
        cell = np.repeat(row * self.queries, many) + self.query[at]
        return np.bincount(cell, self.weight[at] * np.repeat(gain, many), rows * self.queries).reshape(rows, -1).astype(np.int64)


def _best(top: int, leaf: int):
    """Find the best documents of a shard for each query text of a block."""

    def search(docs: pa.Table, queries: pa.Table) -> pa.Table:
        # Terms are numbered from the rarest, so paths begin with what tells documents apart.
        known, first, query_term = np.unique(queries["term"].to_numpy(), return_index=True, return_inverse=True)
        place = np.empty(len(known), np.int64)
        place[np.lexsort((known, queries["df"].to_numpy()[first]))] = np.arange(len(known))
        ids, query = np.unique(queries["query"].to_numpy(), return_inverse=True)
        postings = _Postings(query, place[query_term], queries["w"].to_numpy(), len(ids), len(known))

        docs = docs.filter(pa.compute.is_in(docs["term"], pa.array(known)))
        row, term = docs["row"].to_numpy(), place[np.searchsorted(known, docs["term"].to_numpy())]
        order = np.lexsort((term, row))
        row, term, tf = row[order], term[order], docs["tf"].to_numpy()[order]
        begin = np.flatnonzero(np.diff(row, prepend=row[:1] - 1))
        stop = np.append(begin[1:], len(row))
        doc, m = docs["id"].combine_chunks().take(pa.array(order[begin])), docs["m"].to_numpy()[order[begin]]

        # Documents in the order of their paths: every subtree of the trie is a range of them.
        path = term.astype(">u4").tobytes()
        paths = [path[4 * a : 4 * b] for a, b in zip(begin.tolist(), stop.tolist())]
        ranked = np.array(sorted(range(len(paths)), key=paths.__getitem__), np.int64)
        begin, length, m, doc = begin[ranked], (stop - begin)[ranked], m[ranked], doc.take(pa.array(ranked))
        ends = np.concatenate([[0], np.cumsum(length)])
        entry = np.arange(ends[-1]) + np.repeat(begin - ends[:-1], length)
        term, tf, owner = term[entry], tf[entry], np.repeat(np.arange(len(length)), length)
        numbers = doc.to_numpy(zero_copy_only=False) if not doc.null_count else doc.fill_null(np.iinfo(np.int64).max).to_numpy()

        score, best = np.zeros((len(ids), top), np.int64), np.full((len(ids), top), -1)
        stack = [(0, len(length), 0, np.arange(len(ids)))]
        while stack:
            low, high, depth, active = stack.pop()
            part = slice(ends[low], ends[high])
            peak = np.zeros(len(known), np.int64)
            np.maximum.at(peak, term[part], tf[part])
            held = np.flatnonzero(peak)
            bound = postings.scores(1, np.zeros(len(held), np.int64), held, peak[held], m[low:high].min())[0]
            active = active[(bound[active] > 0) & (bound[active] >= score[active, -1])]
            if not len(active):
                continue
            a, b = term[ends[low] : ends[low + 1]], term[ends[high - 1] : ends[high]]
            if high - low <= leaf or np.array_equal(a, b):
                exact = postings.scores(high - low, owner[part] - low, term[part], tf[part], m[owner[part]])[:, active].T
                both = np.concatenate([score[active], exact], axis=1)
                which = np.concatenate([best[active], np.broadcast_to(np.arange(low, high), exact.shape)], axis=1)
                first = np.lexsort((numbers[which], -both))[:, :top]
                score[active], best[active] = np.take_along_axis(both, first, 1), np.take_along_axis(which, first, 1)
                continue
            size = min(len(a), len(b))
            depth = int(np.argmin(np.append(a[:size] == b[:size], False)))  # skip what all paths share
            at = ends[low:high] + depth
            heads = np.where(at < ends[low + 1 : high + 1], term[np.minimum(at, len(term) - 1)], -1)
            edges = low + np.flatnonzero(np.diff(heads, prepend=-2))
            stack.extend(zip(edges[::-1].tolist(), [high, *edges[:0:-1].tolist()], [depth + 1] * len(edges), [active] * len(edges)))
        query, rank = np.nonzero(score)
        return pa.table({"query": ids[query], "doc_id": doc.take(pa.array(best[query, rank])), "score": score[query, rank]})

    return search


def search_documents(
    docs: DataFrame,
    queries: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
    top: int = TOP,
) -> DataFrame:
    """Rank all documents for every query text: ``(item_id, rank, doc_id, score)``, best first.

    Terms are runs of digits, letters and characters beyond ASCII, with A-Z lower-cased. A
    score adds up over the terms a query shares with a document: rare terms weigh more, repeats
    ever less, and long documents are held back. Equal scores go by ascending ``doc_id``.

    Documents are cut down to the terms of the queries and dealt to shards. In a shard, their
    terms in order of frequency are the paths of a trie. It is searched depth first for all
    queries of a block. The highest counts and the shortest document below a node bound the
    scores there, and each query leaves the branches that can't reach its best so far.

    Null and empty texts have no terms: such queries return nothing, such documents are not
    found. Equal rows of ``queries`` count once; one id with several texts is ranked for each.
    Every row of ``docs`` is ranked by itself, null ids last on a tie. Empty tables give an empty
    result; other columns are ignored.
    """
    asked = queries.select(F.col(query_id_col).alias("item"), F.col(query_text_col).alias("text")).distinct()
    asked = stored(_term_counts(asked, "item", asked.schema["item"].dataType.simpleString(), "text"), "query-terms")
    vocabulary = stored(asked.select(F.explode("terms").alias("word")).distinct().withColumn("term", F.monotonically_increasing_id()), "query-vocabulary")
    counted = stored(_term_counts(docs, id_col, "long", text_col), "term-counts")
    holding, length = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()

    # Spark broadcasts the vocabulary only while its file is small, and joins by shuffle beyond that.
    entries = counted.select("row", "id", "n", F.explode(F.arrays_zip("terms", "counts")).alias("e")).selectExpr("row", "id", "n", "e.terms AS word", "e.counts AS tf")
    m = F.expr(f"50 + (50 * n * {holding}L) div {max(1, length)}L").alias("m")
    entries = stored(entries.join(vocabulary, "word").select("row", "id", m, "term", "tf"), "query-term-entries")
    weights = vocabulary.join(entries.groupBy("term").agg(F.count("*").alias("df")), "term")
    weights = weights.withColumn("w", F.floor(1000 * F.log((F.lit(2.0) * holding + 2) / (2 * F.col("df") + 1))))
    wanted = asked.select(F.col("row").alias("query"), F.explode("terms").alias("word")).join(weights, "word").select("query", "term", "df", "w")

    shards = max(1, -(-entries.count() // SHARD_ENTRIES))
    blocks = max(1, -(-wanted.count() // BLOCK_TERMS))
    dealt = entries.withColumns({"shard": F.pmod(F.xxhash64("row"), F.lit(shards)), "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))})
    sent = wanted.withColumns({"block": F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int"), "shard": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))})
    keys, parts = ["shard", "block"], min(20000, 2 * shards * blocks)
    pairs = dealt.repartition(parts, *keys).groupBy(*keys).cogroup(sent.repartition(parts, *keys).groupBy(*keys))
    found = pairs.applyInArrow(_best(top, LEAF_DOCUMENTS), "query long, doc_id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))).where(F.col("rank") <= top)
    return ranked.join(asked.select(F.col("row").alias("query"), F.col("id").alias("item_id")), "query").select("item_id", "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents closest to every ``benchmark`` item, for contamination reviews."""
    return search_documents(read_folder_table(spark, folder, "documents"), read_folder_table(spark, folder, "benchmark"))
