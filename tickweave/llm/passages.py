"""Removal of byte passages that repeat anywhere in the corpus, by sorted suffixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.llm.stages import read_folder_table, stored

PASSAGE_BYTES = 400
ANCHOR_BYTES = 64
BUCKET_BYTES = 1 << 20
KEY_SHARES = 16


def _anchor_runs(data: np.ndarray, passage: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Give every passage of a text to one position inside it, its anchor.

    The anchor is where the hash of the next 16 bytes is least, the first such place on a tie.
    It depends on the passage alone, so equal passages have equal anchors. A passage also holds
    at least half of its other bytes on one side of the anchor, and these, with the anchor, are its
    core. Returns, for each core, its position and the first and last start of the passages it
    stands for.
    """
    words = np.lib.stride_tricks.as_strided(data, (len(data) - 7, 8), (1, 1)).copy().view("<u8")[:, 0]
    mixed = (words[:-8] * np.uint64(0x9E3779B97F4A7C15)) ^ (words[8:] * np.uint64(0xC2B2AE3D27D4EB4F))
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    width, count = passage - anchor + 1, len(data) - anchor + 1
    keys = (mixed[:count] & np.uint64(0xFFFFFFFF00000000)) | np.arange(count, dtype=np.uint64)
    blocks = np.full(-(-count // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:count] = keys
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = len(data) - passage + 1
    at = (np.minimum(behind[:starts], ahead[width - 1 : width - 1 + starts]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    before = (passage - anchor) // 2
    core = np.where(np.arange(starts) <= at - before, at - before, at)
    first = np.flatnonzero(np.concatenate([[True], core[1:] != core[:-1]]))
    return core[first], first, np.concatenate([first[1:], [starts]]) - 1


def _segments(passage: int, anchor: int):
    """For each text, its cores: a hash of the core, the span of its passages and a hash of that."""
    core = anchor + (passage - anchor) // 2

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for row, text in enumerate(part.column("text")):
                data = (text.as_py() or "").encode()
                if len(data) < passage:
                    continue
                at, first, last = _anchor_runs(np.frombuffer(data, np.uint8), passage, anchor)
                digest = xxhash.xxh3_64_intdigest
                key = np.fromiter((digest(data[a : a + core]) for a in at.tolist()), np.uint64, len(at))
                content = np.fromiter((digest(data[a : b + passage]) for a, b in zip(first.tolist(), last.tolist())), np.uint64, len(at))
                same = [part.column(c).take(pa.array(np.full(len(at), row))) for c in ("id", "mark")]
                yield pa.RecordBatch.from_arrays([*same, pa.array(first), pa.array(last - first + 1), pa.array(key.view(np.int64)), pa.array(content.view(np.int64))], ["id", "mark", "start", "starts", "key", "content"])

    return batches


def sorted_suffixes(data: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The wanted positions in the order of the text behind them, to ``depth`` bytes at least.

    ``data`` holds bytes as integers and -1 behind each text. Suffixes smaller than their
    successor are sorted directly. The others follow from their successors, bucket by bucket
    of the first byte: within a bucket they precede the directly sorted ones, in the order of
    their successors.
    """
    size = len(data)
    change = np.flatnonzero(data[:-1] != data[1:])
    following = change[np.searchsorted(change, np.arange(size - 1))] if len(change) else np.zeros(0, int)
    rising = np.concatenate([data[following] < data[following + 1], [False]])
    # A wanted suffix that is not smaller needs its successors up to the next smaller one.
    stops = np.flatnonzero(rising | (data < 0))
    last = np.flatnonzero(wanted & ~np.concatenate([wanted[1:], [False]]))
    until = stops[np.searchsorted(stops, last)]
    cover = np.zeros(size + 1, np.int64)
    np.add.at(cover, last, 1)
    np.add.at(cover, until + 1, -1)
    used = wanted | (cover[:-1].cumsum() > 0)

    text = np.maximum(data, 0).astype(np.uint8).tobytes()
    direct = np.flatnonzero(used & rising)
    keys = [text[i : i + depth] for i in direct.tolist()]
    direct = direct[sorted(range(len(keys)), key=keys.__getitem__)]
    del keys
    rank = np.full(size, -1, np.int64)
    ends = np.flatnonzero(used & (data < 0))
    rank[ends] = np.arange(len(ends))
    done, order = len(ends), []
    rest = np.flatnonzero(used & ~rising & (data >= 0))
    rest = rest[np.argsort(data[rest], kind="stable")]
    rest_at, direct_at = np.searchsorted(data[rest], np.arange(257)), np.searchsorted(data[direct], np.arange(257))
    for byte in range(256):
        bucket = rest[rest_at[byte] : rest_at[byte + 1]]
        level = bucket[data[bucket + 1] < byte]
        level = level[np.argsort(rank[level + 1], kind="stable")]
        while len(level):  # then those that follow from this bucket itself: runs of one byte
            rank[level] = np.arange(done, done + len(level))
            done += len(level)
            order.append(level)
            before = level[level > 0] - 1
            level = before[used[before] & (data[before] == byte)]
        level = direct[direct_at[byte] : direct_at[byte + 1]]
        rank[level] = np.arange(done, done + len(level))
        done += len(level)
        order.append(level)
    order = np.concatenate(order) if order else np.zeros(0, int)
    return order[wanted[order]]


def _repeats(passage: int):
    """Which passage starts of the segments in a bucket begin a passage that occurs elsewhere too."""

    def find(table: pa.Table) -> pa.Table:
        texts, starts = [x.as_py() for x in table["bytes"]], table["starts"].to_numpy()
        begin = np.concatenate([[0], np.cumsum([len(x) + 1 for x in texts])])
        data = np.full(begin[-1], -1, np.int16)
        wanted = np.zeros(begin[-1], bool)
        for text, at, count in zip(texts, begin.tolist(), starts.tolist()):
            data[at : at + len(text)] = np.frombuffer(text, np.uint8)
            wanted[at : at + count] = True
        joined = b"\0".join(texts) + b"\0"
        order = sorted_suffixes(data, wanted, passage)
        places = order.tolist()
        equal = np.fromiter((joined[a : a + passage] == joined[b : b + passage] for a, b in zip(places, places[1:])), bool, max(0, len(places) - 1))
        marked = np.zeros(begin[-1] + 1, bool)
        marked[order[:-1][equal]] = True
        marked[order[1:][equal]] = True
        for at, count, copies in zip(begin.tolist(), starts.tolist(), table["copies"].to_pylist()):
            if copies > 1:  # the same stretch of text, sorted once, occurs as often as it was found
                marked[at : at + count] = True
        edges = np.flatnonzero(np.diff(marked.astype(np.int8), prepend=0))
        first, stop = edges[::2], edges[1::2]
        segment = np.searchsorted(begin, first, side="right") - 1
        at = pa.array(segment)
        return pa.table({"key": table["key"].take(at), "content": table["content"].take(at), "first": first - begin[segment], "stop": stop - begin[segment] + passage - 1})

    return find


def repeated_spans(texts: DataFrame, passage_bytes: int = PASSAGE_BYTES, anchor_bytes: int = ANCHOR_BYTES, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Where ``texts(id, mark, text)`` repeats: ``(id, mark, spans)`` with spans of (first, stop) bytes.

    ``id`` and ``mark`` name a text; rows that share both must have the same text. Every
    passage belongs to a core that depends on its bytes alone, so equal passages meet in
    the bucket of their core. Stretches that occur several times are sorted once. In a
    bucket, the suffixes are sorted in two stages, and neighbours that share ``passage_bytes``
    are repeats.
    """
    found = stored(texts.mapInArrow(_segments(passage_bytes, anchor_bytes), "id long, mark long, start long, starts long, key long, content long"), "passage-anchors")
    shared = found.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    # One core can stand in very many texts, so its rows are also dealt by their content.
    shared = shared.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(KEY_SHARES - 1))))
    found = found.withColumn("share", F.pmod("content", F.lit(KEY_SHARES)).cast("int")).join(shared, ["key", "share"], "left_semi")
    found = stored(found.drop("share"), "shared-anchors")
    kinds = found.groupBy("key", "content").agg(F.count("*").alias("copies"), F.min(F.struct("id", "mark", "start", "starts")).alias("one"))
    chosen = kinds.select("one.id", "one.mark", F.struct("key", "content", "copies", "one.start", "one.starts").alias("part")).groupBy("id", "mark").agg(F.collect_list("part").alias("parts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, parts in zip(batch.column("text"), batch.column("parts")):
                data, parts = text.as_py().encode(), parts.as_py()
                pieces = [data[p["start"] : p["start"] + p["starts"] + passage_bytes - 1] for p in parts]
                yield pa.RecordBatch.from_arrays([*[pa.array([p[c] for p in parts], pa.int64()) for c in ("key", "content", "copies", "starts")], pa.array(pieces, pa.binary())], ["key", "content", "copies", "starts", "bytes"])

    pieces = texts.join(chosen, ["id", "mark"]).select("text", "parts").mapInArrow(cut, "key long, content long, copies long, starts long, bytes binary")
    size = kinds.agg(F.sum(F.col("one.starts") + passage_bytes)).first()[0] or 0
    buckets = max(1, -(-size // bucket_bytes))
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(buckets)))
    repeats = dealt.groupBy("bucket").applyInArrow(_repeats(passage_bytes), "key long, content long, first long, stop long")
    spans = found.join(repeats, ["key", "content"]).select("id", "mark", F.struct((F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("stop")).alias("stop")).alias("span"))
    return spans.groupBy("id", "mark").agg(F.sort_array(F.collect_set("span")).alias("spans"))


def merged(spans: list[dict]) -> list[tuple[int, int]]:
    """Sorted spans as maximal runs; spans that touch are one."""
    runs: list[tuple[int, int]] = []
    for span in spans:
        if runs and span["first"] <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(runs[-1][1], span["stop"]))
        else:
            runs.append((span["first"], span["stop"]))
    return runs


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", passage_bytes: int = PASSAGE_BYTES) -> DataFrame:
    """Cut every byte that lies in a string of ``passage_bytes`` which also starts elsewhere.

    Texts count as UTF-8 bytes. Every place counts, in the same text too, and overlaps count.
    All strings are judged on the input. Returns ``(doc_id, kept, n_bytes, n_removed, n_spans)``,
    one row per input row. ``kept`` is binary, as a cut may fall inside a character.

    A null text counts as empty; short texts stay whole. Repeated rows are copies of each other
    and go, if they are long enough. Ids may be null or repeat. An empty table gives an empty
    result; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = rows.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id"), F.xxhash64("text").alias("mark"), "doc_id", "text")
    spans = repeated_spans(texts.select("id", "mark", "text"), passage_bytes)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            kept, counts = [], []
            for text, found in zip(part.column("text"), part.column("spans")):
                data, runs = text.as_py().encode(), merged(found.as_py() or [])
                edges = [0, *[x for run in runs for x in run], len(data)]
                kept.append(b"".join([data[a:b] for a, b in zip(edges[::2], edges[1::2])]))
                counts.append((len(data), len(data) - len(kept[-1]), len(runs)))
            columns = [part.column("doc_id"), pa.array(kept, pa.binary()), *[pa.array([c[k] for c in counts], pa.int64()) for k in range(3)]]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    joined = texts.join(spans, ["id", "mark"], "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(batches, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every text of ``documents`` without its repeated passages, as a checksum and as text.

    Where a cut falls inside a character, ``text`` has a replacement character.
    """
    cut = remove_repeated_passages(read_folder_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
