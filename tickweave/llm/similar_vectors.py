"""Near-duplicate embeddings: candidates by counting collisions on many sorted projections."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.llm.components import connected_components, merge_links
from tickweave.llm.stages import read_folder_table, stored
from tickweave.llm.vectors import matrix, usable_vector

MIN_COSINE = 0.9
PROJECTIONS = 32
WINDOW_SDS = 2.3
RECALL = 0.99999
TILE_ROWS = 8192
WINDOW_PLACES = 128
QUERY_ROWS = 128
VERIFIED_PAIRS = 1 << 15


def collisions_needed(projections: int, window_sds: float, recall: float) -> int:
    """The largest count that a linked pair reaches with probability ``recall`` or more.

    On a random direction the gap of a pair at the threshold distance is close to normal,
    so the pair falls within the window with probability p, and its count is binomial.
    """
    p = math.erf(window_sds / math.sqrt(2))
    tail = 0.0
    for count in range(projections, 0, -1):
        tail += math.comb(projections, count) * p**count * (1 - p) ** (projections - count)
        if tail >= recall:
            return count
    return 0


def directions(dimension: int, projections: int, seed: int = 7) -> np.ndarray:
    """Random unit directions as columns, orthogonal to each other as far as the dimension allows."""
    rng = np.random.default_rng(seed)
    blocks = [np.linalg.qr(rng.standard_normal((dimension, dimension)))[0] for _ in range(-(-projections // dimension))]
    return np.concatenate(blocks, axis=1)[:, :projections]


class SortedProjections:
    """The rows of a tile in the order of every projection, to count who falls into many windows.

    The rows up to every ``step``-th place of an order are kept as a set of bits, so the rows
    of a window are the difference of two sets.
    """

    def __init__(self, along: np.ndarray):
        rows = len(along)
        self.step = -(-rows // WINDOW_PLACES)
        order = np.argsort(along, axis=0, kind="stable")
        self.sorted = np.take_along_axis(along, order, 0)
        places = -(-rows // self.step)
        self.upto = np.zeros((along.shape[1], places + 1, 8 * -(-rows // 64)), np.uint8)
        place = np.empty(rows, np.int64)
        for k in range(along.shape[1]):
            place[order[:, k]] = np.arange(rows) // self.step
            bits = np.packbits(place < np.arange(places + 1)[:, None], axis=1, bitorder="little")
            self.upto[k, :, : bits.shape[1]] = bits
        self.upto = self.upto.view("<u8")

    def meeting(self, along: np.ndarray, width: float, needed: int) -> tuple[np.ndarray, np.ndarray]:
        """The pairs (query, row) with ``needed`` collisions or more in windows of ``width`` on both sides.

        Windows end at whole steps, so they hold a little more. The counts of 64 rows are added
        at once: the n-th digits of all counts form one array of bits.
        """
        digits: list[np.ndarray] = []
        for k in range(along.shape[1]):
            low = np.searchsorted(self.sorted[:, k], along[:, k] - width) // self.step
            high = -(-np.searchsorted(self.sorted[:, k], along[:, k] + width, "right") // self.step)
            carry = self.upto[k][high] ^ self.upto[k][low]
            for n, digit in enumerate(digits):
                digits[n], carry = digit ^ carry, digit & carry
            if (k + 1) & k == 0:  # the counts may have one more digit
                digits.append(carry)
        enough, equal = np.zeros_like(digits[0]), ~np.zeros_like(digits[0])
        for n in reversed(range(max(len(digits), needed.bit_length()))):
            digit = digits[n] if n < len(digits) else np.zeros_like(enough)
            if needed >> n & 1:
                equal &= digit
            else:
                enough |= equal & digit
                equal &= ~digit
        enough |= equal
        query, word = np.nonzero(enough)
        bits = np.unpackbits(enough[query, word].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        found, bit = np.nonzero(bits)
        row = word[found] * 64 + bit
        inside = row < len(self.sorted)
        return query[found][inside], row[inside]


def _tile_collisions(min_cosine: float, projections: int, window_sds: float, recall: float):
    """Link the unit vectors of two tiles; returns per linked vector its links and its local group."""

    def compare(table: pa.Table) -> pa.Table:
        low, tile = table["low_tile"][0].as_py(), table["tile"].to_numpy()
        node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        unit = matrix(table["unit"], len(table))
        width = window_sds * math.sqrt(2 * (1 - min_cosine) / unit.shape[1])
        needed = collisions_needed(projections, window_sds, recall)
        along = unit @ directions(unit.shape[1], projections)
        left = np.flatnonzero(tile == low)
        right = np.flatnonzero(tile != low) if (tile != low).any() else left
        windows = SortedProjections(along[right])
        links, parent = np.zeros(len(node), np.int64), np.arange(len(node))
        for block in (left[at : at + QUERY_ROWS] for at in range(0, len(left), QUERY_ROWS)):
            query, row = windows.meeting(along[block], width, needed)
            a, b = block[query], right[row]
            if right is left:
                a, b = a[a < b], b[a < b]
            near = [np.einsum("ij,ij->i", unit[a[at : at + VERIFIED_PAIRS]], unit[b[at : at + VERIFIED_PAIRS]]) >= min_cosine for at in range(0, len(a), VERIFIED_PAIRS)]
            if near:
                a, b = a[np.concatenate(near)], b[np.concatenate(near)]
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                merge_links(parent, a, b)
        linked = np.flatnonzero(links)
        return pa.table({"node": node[linked], "root": node[parent[linked]], "links": links[linked]})

    return compare


def similar_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    min_cosine: float = MIN_COSINE,
    projections: int = PROJECTIONS,
    window_sds: float = WINDOW_SDS,
    recall: float = RECALL,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Link vectors of equal length with a cosine of ``min_cosine`` or more.

    Returns ``(vec_id, n_links, component_id, kept)``, one row per input row: how many other
    rows it is linked with directly, the smallest id it reaches over links, and whether it is
    that row. Equal vectors are compared once and counted as often as they occur.

    Each vector is projected on many directions. In every sorted projection, the rows in a
    window centred on the query collide with it. Pairs with enough collisions are verified by
    their cosine in double precision. The number needed is set so that a pair at the
    threshold is missed with probability ``1 - recall``.

    A vector that is null, zero, empty or has null or non-finite parts links with nothing and
    is its own component. Rows with a null id are kept; a component is named by its smallest
    id. An empty table gives an empty result; other columns are ignored.
    """
    rows = stored(vectors.select(F.col(id_col).cast("long").alias("id"), usable_vector(vector_col).alias("vector")), "vectors")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    usable = rows.where("vector IS NOT NULL").withColumn("length", length).where("length > 0")
    classes = usable.groupBy("vector").agg(F.count("*").alias("copies"), F.min("id").alias("least"), F.first("length").alias("length"))
    classes = stored(classes.withColumn("node", F.monotonically_increasing_id()), "vector-classes")
    tiles = max(1, -(-classes.count() // tile_rows))
    placed = (
        classes.select("node", "copies", F.transform("vector", lambda x: x / F.col("length")).alias("unit"), F.size("vector").alias("parts"), F.pmod(F.xxhash64("node"), F.lit(tiles)).cast("int").alias("tile"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
        .withColumns({"low_tile": F.least("tile", "other"), "high_tile": F.greatest("tile", "other")})
        .drop("other")
    )
    keys = ["parts", "low_tile", "high_tile"]
    dealt = placed.repartition(min(20000, 2 * tiles * (tiles + 1)), *keys)
    found = stored(dealt.groupBy(*keys).applyInArrow(_tile_collisions(min_cosine, projections, window_sds, recall), "node long, root long, links long"), "vector-links")
    groups = connected_components(found.selectExpr("node AS a", "root AS b"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = classes.join(links, "node", "left").join(groups, "node", "left").select("vector", "copies", "least", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("root", "node").alias("root"))
    classes = stored(classes, "vector-classes")
    named = classes.join(classes.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    named = named.select(F.col("vector").alias("_vector"), (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id")
    joined = rows.join(named, F.col("vector") == F.col("_vector"), "left")
    return joined.select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("_vector").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def embedding_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table."""
    return similar_vectors(read_folder_table(spark, folder, "embeddings"))
