"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.llm.components import connected_components, merge_links
from tickweave.llm.stages import read_folder_table, stored

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
TILE_ROWS = 16384
BLOCK_ROWS = 1024
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint: each bit is the majority of that bit over all shingle hashes.

    Words are runs without ASCII white space, A-Z in lower case. A text with fewer words
    than a shingle is one shingle; a null text or one without words gives zero.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(size))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, fp)`` per row: the SimHash of the whole text as a signed 64-bit integer."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = np.fromiter((simhash(x.as_py(), shingle_words) for x in part.column(1)), np.uint64, part.num_rows)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found.view(np.int64))], ["id", "fp"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(batches, "id long, fp long")


def _tile_links(max_bits: int):
    """Compare the two tiles of a pair; returns each linked fingerprint with the least one of its local group."""

    def compare(table: pa.Table) -> pa.Table:
        low, tile = table["low_tile"][0].as_py(), table["tile"].to_numpy()
        fps = table["fp"].to_numpy().view(np.uint64)
        halves = np.stack([np.bitwise_count(fps >> np.uint64(32)), np.bitwise_count(fps & np.uint64(0xFFFFFFFF))]).astype(np.int64)
        order = np.lexsort((halves[1], halves[0], tile != low))
        fps, halves, first = fps[order], halves[:, order], int((tile == low).sum())
        cuts = [range(0, first, BLOCK_ROWS), range(first, len(fps), BLOCK_ROWS) if first < len(fps) else range(0, first, BLOCK_ROWS)]
        stops = [first, len(fps)]
        parent = np.arange(len(fps))
        box = {a: (halves[:, a : min(a + BLOCK_ROWS, stop)].min(1), halves[:, a : min(a + BLOCK_ROWS, stop)].max(1)) for cut, stop in zip(cuts, stops) for a in cut}
        for a in cuts[0]:
            left = fps[a : min(a + BLOCK_ROWS, stops[0])]
            for b in cuts[1]:
                if first == len(fps) and b < a:
                    continue
                gap = np.maximum(0, np.maximum(box[a][0] - box[b][1], box[b][0] - box[a][1])).sum()
                if gap > max_bits:  # population counts alone differ by more than the radius
                    continue
                right = fps[b : min(b + BLOCK_ROWS, stops[1])]
                near = np.bitwise_count(left[:, None] ^ right[None, :]) <= max_bits
                i, j = np.divmod(np.flatnonzero(near), len(right))  # several times faster than nonzero on two dimensions
                merge_links(parent, i + a, j + b)
        linked = np.flatnonzero(parent != np.arange(len(fps)))
        return pa.table({"a": fps[linked].view(np.int64), "b": fps[parent[linked]].view(np.int64)})

    return compare


def fingerprint_groups(prints: DataFrame, max_bits: int = MAX_BITS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """``(node, root)``: fingerprints linked, directly or through others, at ``max_bits`` or fewer bits.

    Every distinct fingerprint of ``prints(fp)`` is compared with every other one. They are
    laid out by population count in tiles of about ``tile_rows``; two tiles meet in one task
    unless their population counts differ by more than the radius. A task returns one row
    per linked fingerprint, not one per pair, so large groups of near copies stay small.
    """
    distinct = stored(prints.select("fp").distinct().withColumn("ones", F.bit_count("fp")), "fingerprints")
    counts = dict(distinct.groupBy("ones").count().collect())  # at most 65 rows
    upto = [0]
    for ones in range(65):
        upto.append(upto[-1] + counts.get(ones, 0))
    total = upto[-1]
    tiles = max(1, -(-total // tile_rows))
    start = F.element_at(F.lit(upto), F.col("ones") + 1)
    stop = F.element_at(F.lit(upto), F.col("ones") + 2)
    spread = F.pmod(F.xxhash64("fp"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    rank = start + F.floor(spread * (stop - start))
    edges = [t * total // tiles for t in range(tiles + 1)]
    counts_at = np.searchsorted(upto, edges, side="right") - 1  # population count at each tile edge
    last_of = np.searchsorted(upto, np.array(edges[1:]) - 1, side="right") - 1
    reach = [[u for u in range(tiles) if u == t or counts_at[max(t, u)] - last_of[min(t, u)] <= max_bits] for t in range(tiles)]
    bounds = [(r[0], r[-1]) for r in reach]
    placed = (
        distinct.withColumn("tile", F.least(F.lit(tiles - 1), F.floor(rank * tiles / F.lit(max(total, 1)))).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.element_at(F.lit([b[0] for b in bounds]), F.col("tile") + 1), F.element_at(F.lit([b[1] for b in bounds]), F.col("tile") + 1))))
        .select("fp", "tile", F.least("tile", "other").alias("low_tile"), F.greatest("tile", "other").alias("high_tile"))
    )
    pairs = sum(len(r) for r in reach) // 2 + tiles
    dealt = placed.repartition(max(1, min(pairs, 20000)), "low_tile", "high_tile")
    links = dealt.groupBy("low_tile", "high_tile").applyInArrow(_tile_links(max_bits), "a long, b long")
    return connected_components(links)


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group near-duplicate documents: ``(doc_id, fingerprint, component_id)``, one row per input row.

    Two documents are linked when their fingerprints differ in ``max_bits`` bits or fewer.
    ``component_id`` is the smallest id reachable over links. Texts without words all have
    fingerprint zero and are linked like any other. Repeated rows share a group and stay
    repeated; a null id is kept and never names a group unless all ids of it are null. An
    empty table gives an empty result; other columns are ignored.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "document-fingerprints")
    groups = fingerprint_groups(prints, max_bits)
    classes = prints.groupBy("fp").agg(F.min("id").alias("least"))
    classes = stored(classes.join(groups, F.col("fp") == F.col("node"), "left").select("fp", F.coalesce("root", "fp").alias("root"), "least"), "fingerprint-classes")
    named = classes.join(classes.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("fp", "component_id")
    return prints.join(named, "fp").select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents with one of each near-duplicate group: the row with the smallest id.

    Further rows that repeat that id are dropped too, so equal rows count once. All columns
    of ``docs`` are returned. Rows without an id stay.
    """
    groups = near_copy_groups(docs, shingle_words=shingle_words, max_bits=max_bits)
    keep = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_kept_id")).distinct()
    rows = docs.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_id"))
    kept = rows.join(keep, F.col("_id") == F.col("_kept_id"), "left_semi")
    return kept.groupBy("_id").agg(F.min_by("_row", F.xxhash64("_row")).alias("_row")).select("_row.*").union(rows.where("_id IS NULL").select("_row.*"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_copy_groups(read_folder_table(spark, folder, "documents"))
