"""Packing documents into fixed-length token sequences with a steady mix of sources."""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, WhitespaceSplit

from tickweave.llm.stages import read_folder_table, stored

TOKENIZER_NAME = "word_bpe_49k.json"
END_ID = 2
WINDOW_TOKENS = 4096
PIECE_TOKENS = 512
GROUP_TOKENS = 1 << 21
REMEMBERED_RUNS = 1_000_000
BATCH_TEXTS = 256


class WordEncoder:
    """Token ids of whole texts, from remembered ids of their runs of letters and of signs.

    For tokenizers that lower the case, encode each run of letters, each digit and each run of
    other signs by itself, drop white space and map bytes to characters. Parts between spaces
    that hold more than ASCII and accented Latin letters go through the whole tokenizer.
    Ids are little-endian integers of type ``id_type``: 16 bits where the vocabulary fits.
    """

    _RUN = re.compile(r"[a-zß-öø-ÿ]+|'(?:s|t|re|ve|m|ll|d)|[0-9]|[^\sa-z0-9ß-öø-ÿ]+")
    _OTHER = re.compile(r"[^\t\n\r -~À-ÖØ-öø-ÿ]")
    _OTHER_PART = re.compile(r"((?<![^ \n])[\t\r!-~À-ÖØ-öø-ÿ]*+[^\t\n\r -~À-ÖØ-öø-ÿ][^ \n]*+)")

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.runs = Tokenizer(self.tokenizer.model)
        self.runs.pre_tokenizer = WhitespaceSplit()
        bytes_of = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {c: bytes_of(chr(c))[0][0] for c in range(0xDF, 0x100)}
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)  # ids that end a run
        self.last[[n for run, n in self.tokenizer.get_vocab().items() if run.endswith(self.tokenizer.model.end_of_word_suffix)]] = True
        self.id_type = "<u2" if len(self.last) <= 1 << 16 else "<u4"
        #: Ids by run; what the whole tokenizer reads stands behind a line feed.
        self.known: dict[str, bytes] = {}

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        if len(self.known) > REMEMBERED_RUNS:
            self.known = {}
        split = [self._split(text) for text in texts]
        found = [list(map(self.known.get, runs)) for runs in split]
        gaps = [[i for i, ids in enumerate(line) if ids is None] if None in line else [] for line in found]
        self._learn(list({runs[i] for runs, at in zip(split, gaps) for i in at}))
        for runs, line, at in zip(split, found, gaps):
            for i in at:
                line[i] = self.known[runs[i]]
        return [b"".join(line) for line in found]

    def _split(self, text: str) -> list[str]:
        if any(token in text for token in self.special):
            return ["\n" + text]
        if not self._OTHER.search(text):
            return self._RUN.findall(text.lower())
        return [run for n, part in enumerate(self._OTHER_PART.split(text)) for run in (["\n" + part] if n % 2 else self._RUN.findall(part.lower()))]

    def _learn(self, runs: list[str]) -> None:
        width = np.dtype(self.id_type).itemsize
        for run in runs:
            if run[0] == "\n":
                self.known[run] = np.array(self.tokenizer.encode(run[1:], add_special_tokens=False).ids, self.id_type).tobytes()
        runs = [run for run in runs if run[0] != "\n"]
        lines = [runs[a : a + 200] for a in range(0, len(runs), 200)]
        for line, found in zip(lines, self.runs.encode_batch_fast([" ".join(line).translate(self.letters) for line in lines], add_special_tokens=False)):
            ids, at = np.array(found.ids, self.id_type), 0
            packed = ids.tobytes()
            for run, stop in zip(line, (width * np.flatnonzero(self.last[ids]) + width).tolist(), strict=True):
                self.known[run], at = packed[at:stop], stop


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    """One encoder per Python worker, so that its tasks share what it remembers."""
    return WordEncoder(definition)


def tokenized(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """``(row, doc_id, source, ids, tokens)``: the ids of each whole text and ``end_id`` behind it.

    A null text has only the end id. ``ids`` holds little-endian integers of
    ``len(ids) / tokens`` bytes.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        end = np.array([end_id], encoder.id_type).tobytes()
        for part in parts:
            for at in range(0, part.num_rows, BATCH_TEXTS):
                rows = part.slice(at, BATCH_TEXTS)
                ids = [x + end for x in encoder.encode_all([t or "" for t in rows.column("text").to_pylist()])]
                columns = [rows.column("row"), rows.column("doc_id"), rows.column("source"), pa.array(ids, pa.binary()), pa.array([len(x) // len(end) for x in ids], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "source", "ids", "tokens"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), "text")
    return rows.mapInArrow(batches, "row long, doc_id long, source string, ids binary, tokens long")


def window_sizes(tokens: int, window: int) -> list[int]:
    """Full windows, then powers of two for the rest, so that nothing is padded."""
    rest = tokens % window
    return [window] * (tokens // window) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def fill_windows(lengths: list[int], sources: list, shares: dict, carried: dict, window: int, piece: int) -> list[tuple[int, int, int, int, int]]:
    """Cut documents into windows by deficit round-robin over the queues of their sources.

    A window credits each source with its share of the window. Sources with credit are
    served in turn: one piece of at most the credit, or ``piece`` tokens if that is more.
    Debts and credits pass on to the next window. ``carried`` has those at the start.
    Returns ``(document, start, length, window, offset)`` for each piece.
    """
    queues: dict = {}
    for n, source in enumerate(sources):
        queues.setdefault(source, deque()).append([n, 0])
    credit = {s: carried.get(s, 0.0) for s in queues}
    turn, out = deque(queues), []
    for number, size in enumerate(window_sizes(sum(lengths), window)):
        for s in credit:
            credit[s] += shares.get(s, 0.0) * size
        offset = 0
        while offset < size:
            for _ in range(len(turn)):
                if credit[turn[0]] > 0:
                    break
                turn.rotate(-1)
            else:  # the sources with credit have run dry: the one with the least debt goes on
                turn.rotate(-max(range(len(turn)), key=lambda i: credit[turn[i]]))
            source = turn[0]
            queue, allowed = queues[source], min(size - offset, max(piece, int(credit[source])))
            while allowed and queue:
                document, start = queue[0]
                length = min(allowed, lengths[document] - start)
                if out and out[-1][0] == document and out[-1][3] == number and out[-1][4] + out[-1][2] == offset:
                    out[-1] = (document, out[-1][1], out[-1][2] + length, number, out[-1][4])
                else:
                    out.append((document, start, length, number, offset))
                offset, allowed, queue[0][1] = offset + length, allowed - length, start + length
                credit[source] -= length
                if queue[0][1] == lengths[document]:
                    queue.popleft()
            turn.rotate(-1)
            if not queue:
                turn.remove(source)
    return out


def pack_sequences(docs: DataFrame, tokenizer_file: str, window: int = WINDOW_TOKENS, piece: int = PIECE_TOKENS, group_tokens: int = GROUP_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pack whole documents into sequences of at most ``window`` tokens.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored. Returns
    ``(doc_id, start, length, ids, doc_tokens, sequence_id, offset)``, one row per piece of a
    document. ``ids`` holds its token ids as little-endian 32-bit integers. Each id of a
    document, with the end id behind it, lies in exactly one piece. Pieces fill a sequence
    without gaps. All sequences are full, except that each group ends in a few whose
    lengths are powers of two.

    Every window follows the sources' shares of all tokens. Documents are dealt at random to
    groups of about ``group_tokens``, packed side by side. What the groups before have over- or
    underserved of a source is known from their token counts, and starts the next one's account.

    A null or empty text gives a document of one token, the end id. A null source has a queue
    of its own. Repeated rows are packed as often as they occur. An empty table gives no rows.
    """
    rows = stored(tokenized(docs, tokenizer_file, end_id), "tokenized")
    total = rows.agg(F.sum("tokens")).first()[0] or 0
    groups = max(1, -(-total // group_tokens))
    rows = rows.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)))
    counts = rows.groupBy("group", "source").agg(F.sum("tokens").alias("tokens"))
    shares = counts.groupBy("source").agg((F.sum("tokens") / F.lit(float(max(total, 1)))).alias("share"))
    sizes = counts.groupBy("group").agg(F.sum("tokens").alias("size"))
    earlier = Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))  # one row per group
    accounts = (
        counts.withColumn("served", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
        .join(shares.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")))
        .join(sizes, "group")
        .select("group", "source", "share", (F.col("share") * F.col("before") - F.col("served")).alias("carried"))
    )
    accounts = stored(accounts, "source-accounts")

    def pack(documents: pa.Table, account: pa.Table) -> pa.Table:
        documents = documents.sort_by("row")
        named = account["source"].to_pylist()
        lengths, ids = documents["tokens"].to_pylist(), documents["ids"]
        width = len(ids[0].as_buffer()) // lengths[0]
        cut = fill_windows(lengths, documents["source"].to_pylist(), dict(zip(named, account["share"].to_pylist())), dict(zip(named, account["carried"].to_pylist())), window, piece)
        at = pa.array([c[0] for c in cut], pa.int64())
        first = documents["group"][0].as_py() << 32
        return pa.table({
            "doc_id": documents["doc_id"].take(at),
            "start": pa.array([c[1] for c in cut], pa.int64()),
            "length": pa.array([c[2] for c in cut], pa.int64()),
            "ids": pa.array([np.frombuffer(ids[c[0]].as_buffer(), f"<u{width}", c[2], width * c[1]).astype("<u4").tobytes() for c in cut], pa.binary()),
            "doc_tokens": documents["tokens"].take(at),
            "sequence_id": pa.array([first + c[3] for c in cut], pa.int64()),
            "offset": pa.array([c[4] for c in cut], pa.int64()),
        })

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return rows.groupBy("group").cogroup(accounts.groupBy("group")).applyInArrow(pack, schema)


def default_tokenizer() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def packed_digest(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """The pieces of the packed sequences, with a checksum in place of their ids."""
    pieces = pack_sequences(docs, tokenizer_file or default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All of ``documents``, packed into sequences of at most 4096 tokens."""
    return packed_digest(read_folder_table(spark, folder, "documents"))
