"""Exact top-k search by inner product over an index of pivots and distances."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweave.llm.stages import read_folder_table, stored
from tickweave.llm.vectors import matrix, usable_vector

PIVOTS = 16
RINGS = 16
GROUP_ROWS = 16384
QUERY_ROWS = 4096


def pivot_index(vectors: DataFrame, pivots: int = PIVOTS, rings: int = RINGS) -> tuple[DataFrame, np.ndarray, float]:
    """Key every row of ``vectors(row, id, vector)`` by its nearest pivot and its ring around it.

    Vectors get one more coordinate that brings them all to the same length. A larger inner
    product with a query then means a smaller distance, and the triangle inequality holds.
    Returns the stored index ``(row, id, vector, pivot, ring, gap)``, the pivots and the length.
    ``gap`` is the distance to the pivot. The pivots are a bounded sample of rows.
    """
    squared = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    reach = math.sqrt(vectors.agg(F.max(squared)).first()[0] or 0.0)
    sample = vectors.orderBy(F.xxhash64("vector"), "row").select("vector").limit(pivots).collect()
    centres = _lift(np.array([r[0] for r in sample], float), reach) if sample else np.zeros((1, 1))
    step = max(2 * reach / rings, 1e-300)

    def batches(parts):
        for part in parts:
            if not part.num_rows:
                continue
            at = _lift(matrix(pa.chunked_array([part.column("vector")]), part.num_rows), reach)
            gaps = _distances(at, centres)
            pivot = gaps.argmin(1)
            gap = gaps[np.arange(len(at)), pivot]
            columns = [*part.columns, pa.array(pivot, pa.int32()), pa.array((gap // step).astype(np.int32)), pa.array(gap)]
            yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, "pivot", "ring", "gap"])

    return stored(vectors.mapInArrow(batches, "row long, id long, vector array<double>, pivot int, ring int, gap double"), "pivot-index"), centres, reach


def _lift(vectors: np.ndarray, reach: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(0.0, reach**2 - (vectors**2).sum(1)))
    return np.concatenate([vectors, rest[:, None]], axis=1)


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, (left**2).sum(1)[:, None] + (right**2).sum(1)[None, :] - 2 * left @ right.T))


def _best_in_ring(k: int):
    """The k best rows of one part of a ring for each query that asks for it."""

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        empty = {"query": np.empty(0, np.int64), "row": np.empty(0, np.int64), "id": pa.array([], pa.int64()), "score": np.empty(0, np.int64)}
        if not len(queries) or not len(rows):
            return pa.table(empty)
        asked, row = queries["query"].to_numpy(), rows["row"].to_numpy()
        order = np.lexsort((row, rows["id"].fill_null(np.iinfo(np.int64).max).to_numpy()))  # ties go to the smaller id
        row, ids, vectors = row[order], rows["id"].take(pa.array(order)), matrix(rows["vector"], len(rows))[order]
        at, out = matrix(queries["vector"], len(queries)), []
        for a in range(0, len(asked), 256):
            scores = at[a : a + 256] @ vectors.T
            scores[asked[a : a + 256, None] == row[None, :]] = -np.inf
            if scores.shape[1] > k:
                floor = np.partition(scores, -k, axis=1)[:, -k]
            else:
                floor = np.full(len(scores), -np.inf)
            for i, (line, least) in enumerate(zip(scores, floor)):
                near = np.flatnonzero((line >= least) & (line > -np.inf))
                near = near[np.argsort(-line[near], kind="stable")][:k]
                out.append((np.full(len(near), asked[a + i]), near, line[near]))
        picked = np.concatenate([x[1] for x in out])
        return pa.table({"query": np.concatenate([x[0] for x in out]), "row": row[picked], "id": ids.take(pa.array(picked)), "score": np.concatenate([x[2] for x in out]).astype(np.int64)})

    return search


def nearest_by_product(vectors: DataFrame, is_query: str, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", scale: float = 256.0, pivots: int = PIVOTS, rings: int = RINGS) -> DataFrame:
    """The ``k`` rows with the highest integer inner product for every query row, exactly.

    Each part x of a vector counts as ``floor(scale * x)``. Queries are the rows for which the
    SQL condition ``is_query`` on ``id`` holds; every other row of the table is a candidate.
    Returns ``(query_id, rank, vec_id, score)``; ties go to the smaller id.

    Rows are keyed by their nearest pivot and a ring of distances around it. A query first
    searches its closest rings until they hold ``k`` other rows. The k-th score found there
    is a radius. By the triangle inequality, only rings that reach into it can hold better
    rows, and only those are searched next. Crowded rings are split, so no task holds one whole.

    Null or empty vectors and those with null or non-finite parts take no part; the others must
    be equally long, with products below 2^53. Rows that repeat an id are rows of their own.
    Fewer than ``k`` candidates give fewer rows, an empty table none; other columns are ignored.
    """
    whole = F.transform(usable_vector(vector_col), lambda x: F.floor(x * scale).cast("double"))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), whole.alias("vector")).where("vector IS NOT NULL")
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()).select("row", "id", "vector"), "search-rows")
    index, centres, reach = pivot_index(rows, pivots, rings)
    stats = index.groupBy("pivot", "ring").agg(F.count("*"), F.min("gap"), F.max("gap")).orderBy("pivot", "ring").collect()  # at most pivots x (rings + 1) rows
    queries = index.where(is_query).selectExpr("row AS query", "id AS query_id", "vector")
    spans = np.array([[r[3], r[4]] for r in stats], float).reshape(-1, 2)
    held, pivot_of = np.array([r[2] for r in stats], int), np.array([r[0] for r in stats], int)
    parts = -(-held // GROUP_ROWS)
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    slack = 1e-6 * max(reach, 1.0)

    def asks(first: bool):
        """For each query, the rings to search now: the closest ones, or the rest within the radius."""

        def batches(batch_parts):
            for part in batch_parts:
                if not part.num_rows:
                    continue
                at = matrix(pa.chunked_array([part.column("vector")]), part.num_rows)
                size = (at**2).sum(1)
                gaps = np.sqrt(np.maximum(0.0, size[:, None] + reach**2 - 2 * at @ centres[:, :-1].T))[:, pivot_of]
                nearest = np.maximum(0.0, np.maximum(spans[:, 0] - gaps, gaps - spans[:, 1]))
                order = np.argsort(nearest, axis=1, kind="stable")
                before = np.take_along_axis(np.broadcast_to(held, nearest.shape), order, 1).cumsum(1) - held[order]
                opening = np.zeros(nearest.shape, bool)
                np.put_along_axis(opening, order, before < k + 1, 1)
                if first:
                    chosen = opening
                else:
                    floor = part.column("floor").to_numpy(zero_copy_only=False).astype(float)
                    radius = np.where(np.isnan(floor), np.inf, np.sqrt(np.maximum(0.0, size + reach**2 - 2 * np.nan_to_num(floor))))
                    chosen = ~opening & (nearest <= radius[:, None] + slack)
                q, cell = np.nonzero(chosen)
                yield pa.RecordBatch.from_arrays([part.column("query").take(pa.array(q)), part.column("vector").take(pa.array(q)), pa.array(cell, pa.int32())], ["query", "vector", "cell"])

        return batches

    cell_of = F.create_map(*[F.lit(x) for n, r in enumerate(stats) for x in (f"{r[0]}/{r[1]}", n)]) if stats else F.create_map(F.lit(""), F.lit(0))
    split = F.element_at(F.lit([int(p) for p in parts] or [1]), F.col("cell") + 1)
    placed = (
        index.withColumn("cell", F.element_at(cell_of, F.concat_ws("/", "pivot", "ring")).cast("int"))
        .withColumn("part", F.pmod(F.xxhash64("row"), split).cast("int"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        .select("row", "id", "vector", "cell", "part", "block")
    )
    keys = ["cell", "part", "block"]

    def searched(wanted: DataFrame, first: bool) -> DataFrame:
        asked = wanted.mapInArrow(asks(first), "query long, vector array<double>, cell int")
        asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), split - 1))).withColumn("block", F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int"))
        found = asked.groupBy(*keys).cogroup(placed.groupBy(*keys)).applyInArrow(_best_in_ring(k), "query long, row long, id long, score long")
        best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"), "row")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    opening = stored(searched(queries, True), "search-opening")
    floors = opening.where(F.col("rank") == k).selectExpr("query", "score AS floor")
    rest = searched(queries.join(floors, "query", "left"), False)
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"), "row")
    ranked = opening.drop("rank").union(rest.drop("rank")).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(queries.select("query", "query_id"), "query").select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def embedding_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches in the whole ``embeddings`` table for every fiftieth vector id."""
    return nearest_by_product(read_folder_table(spark, folder, "embeddings"), "id % 50 = 0")
