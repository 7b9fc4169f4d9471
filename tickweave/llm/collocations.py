"""Collocations: phrases whose words stand together more often than their parts stand apart."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweave.llm.stages import read_folder_table, stored
from tickweave.llm.tries import DoubleArrayTrie

MAX_WORDS = 4
MIN_COUNT = 30
TOP = 2000
COVERED_PERCENT = 80
CHUNK_BYTES = 1 << 20
BATCH_TEXTS = 1024
COUNTED_HASHES = 1 << 22
FILTER_BITS = 27
TRIE_BYTES = 1 << 23

BREAK = 255  # a byte that no UTF-8 text holds
_FOLD = bytes(BREAK if b in b".,;:!?\n\v\f\r" else 32 if b == 9 else b for b in bytes(range(256)).lower())


class _Words:
    """Texts as compact bytes: one space behind each word and ``BREAK`` between pieces."""

    def __init__(self, folded: bytes):
        data = np.frombuffer(folded + b" \xff", np.uint8)
        word = (data != 32) & (data != BREAK)
        keep = word | (data == BREAK)
        keep[1:] |= word[:-1]
        self.text = data[keep]
        self.in_word = (self.text != 32) & (self.text != BREAK)
        self.start = np.flatnonzero(self.in_word & ~np.append(False, self.in_word[:-1]))
        self.stop = np.flatnonzero(self.text == 32) + 1
        self.piece = np.cumsum(self.text == BREAK)[self.start]

    def phrases(self, seed: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For 1, 2, ... words: the length, and the first word and hash of every phrase within a piece."""
        begin = np.zeros(len(self.text), np.int64)
        begin[self.start] = self.start
        offset = np.arange(len(self.text)) - np.maximum.accumulate(begin)
        power = np.multiply.accumulate(np.full(offset.max() + 1, 0x9E3779B97F4A7C15, np.uint64))
        word = np.where(self.in_word, self.text + np.uint64(1), np.uint64(0)) * power[offset]
        word = np.add.reduceat(word, self.start) if len(self.start) else np.zeros(0, np.uint64)
        phrase = np.full(len(word), seed, np.uint64)
        for k in range(1, min(MAX_WORDS, len(word)) + 1):
            phrase = (phrase[: len(word) - k + 1] ^ word[k - 1 :]) * np.uint64(0xBF58476D1CE4E5B9)
            phrase ^= phrase >> np.uint64(31)
            at = np.flatnonzero(self.piece[: len(phrase)] == self.piece[k - 1 :])
            yield k, at, phrase[at]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, _Words]]:
    """The texts of each language in chunks of bounded size, cut between pieces."""
    for batch in (whole.slice(at, BATCH_TEXTS) for whole in batches for at in range(0, whole.num_rows, BATCH_TEXTS)):
        texts: dict[str, list[bytes]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            texts.setdefault(lang, []).append(text.as_py().encode())
        for lang, parts in texts.items():
            folded, at = b"\n".join(parts).translate(_FOLD).replace(b"\xff", b" \xff"), 0
            while at < len(folded):
                cut = folded.find(b"\xff", at + CHUNK_BYTES)
                cut = len(folded) if cut < 0 else cut
                yield lang, _Words(folded[at:cut])
                at = cut + 1


def _listed(hashes: np.ndarray, likely: np.ndarray) -> np.ndarray:
    """Which hashes are set in a bit table."""
    bit = hashes >> np.uint64(64 - FILTER_BITS)
    return (likely[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) > 0


def _open_phrases(words: _Words, lang: str, longest: int, likely: np.ndarray | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The phrases of 2 to ``longest`` words whose shorter parts may all be frequent.

    ``likely`` is a bit table of the hashes of frequent phrases. Others can share their bits,
    so it never rules out a frequent phrase.
    """
    before = np.ones(len(words.start), bool)  # by first word: the phrase one word shorter may be frequent
    for k, at, hashes in words.phrases(xxhash.xxh3_64_intdigest(lang)):
        if k == 1:
            continue
        open_ = before[at] & before[at + 1]
        at, hashes = at[open_], hashes[open_]
        yield k, at, hashes
        if k == longest:
            return
        before = np.zeros(len(words.start), bool)
        before[at[_listed(hashes, likely)]] = True


def _hash_counts(length: int, likely: Broadcast | None) -> Callable:
    """Count the hashes of open phrases of a length, combined over many texts before they are shuffled."""

    def combined(held: list[np.ndarray]) -> pa.RecordBatch:
        hashes, counts = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], ["hash", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for lang, words in _chunks(batches):
            held += [hashes for k, _, hashes in _open_phrases(words, lang, length, likely and likely.value) if k == length]
            size += len(held[-1]) if held else 0
            if size >= COUNTED_HASHES:
                yield combined(held)
                held, size = [], 0
        if held:
            yield combined(held)

    return count


def _bit_table(hashes: DataFrame) -> Broadcast:
    """The hashes as a bit table, whose size doesn't depend on their number."""
    bit = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    bits = hashes.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(bit, F.lit(64)).cast("int"))).alias("bits")).toArrow()
    table = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    table[bits["at"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    return hashes.sparkSession.sparkContext.broadcast(table)


def _likely_phrases(likely: Broadcast) -> Callable:
    """The open phrases whose own hash is in the bit table, as text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _chunks(batches):
            text, found = words.text.tobytes(), {}
            for k, at, hashes in _open_phrases(words, lang, MAX_WORDS, likely.value):
                on = _listed(hashes, likely.value)
                at = at[on]
                spans = zip(words.start[at].tolist(), words.stop[at + k - 1].tolist(), hashes[on].view(np.int64).tolist())
                found.update({text[a : b - 1]: h for a, b, h in spans})
            columns = [pa.array([lang] * len(found), pa.string()), pa.array(list(found), pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "hash"])

    return find


def _trie_counts(shared: Broadcast) -> Callable:
    """Count the phrases of a trie in a share of the texts, and all words by language under -1."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, numbers = shared.value
        totals, words_of = np.zeros(len(numbers), np.int64), {}
        for lang, words in _chunks(batches):
            words_of[lang] = words_of.get(lang, 0) + len(words.start)
            state = trie.follow(lang.encode() + b"\xff")
            if state >= 0:
                totals += trie.count(words.text, words.start, state, len(numbers))
        hit = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(numbers[hit]), pa.nulls(len(hit), pa.string()), pa.array(totals[hit])], ["number", "lang", "a"])
        yield pa.RecordBatch.from_arrays([pa.array([-1] * len(words_of), pa.int64()), pa.array(words_of, pa.string()), pa.array(words_of.values(), pa.int64())], ["number", "lang", "a"])

    return count


def _passes(sizes: dict[str, int]) -> list[tuple[list[str], int, int]]:
    """Deal the phrases of all languages to tries of about ``TRIE_BYTES``: ``(languages, part, parts)`` for each.

    Smaller languages share tries of even size, and only a larger one is split. So a text is
    counted again only if its own language needs more than one trie.
    """
    small = sorted((-size, lang) for lang, size in sizes.items() if size <= TRIE_BYTES)
    shares = [(0, []) for _ in range(-(sum(size for size, _ in small) // TRIE_BYTES))]
    for less, lang in small:
        at = min(range(len(shares)), key=lambda n: shares[n][0])
        if shares[at][0] - less > TRIE_BYTES:
            at = len(shares)
            shares.append((0, []))
        shares[at] = (shares[at][0] - less, [*shares[at][1], lang])
    large = {lang: -(-size // TRIE_BYTES) for lang, size in sizes.items() if size > TRIE_BYTES}
    return [([lang], part, parts) for lang, parts in large.items() for part in range(parts)] + [(langs, 0, 1) for _, langs in shares]


def phrase_counts(texts: DataFrame, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """Exact counts in ``texts(lang, text)`` of all phrases with ``min_count`` places or more.

    Returns phrases of up to ``MAX_WORDS`` words and the single words in them,
    ``(lang, phrase, a)``, some rarer ones among them, and the number of all words of each
    language that has such phrases, ``(lang, n)``.

    Counting by hash finds the candidates. A phrase is looked at only if its shorter parts
    are frequent. The candidates are then counted by their text in tries of bounded size,
    which are broadcast one after the other, each to the texts of its own languages.
    """
    spark = texts.sparkSession

    def frequent(length: int, likely: Broadcast | None) -> DataFrame:
        counted = texts.mapInArrow(_hash_counts(length, likely), "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
        return stored(counted.where(F.col("n") >= min_count).select("hash"), "frequent-hashes")

    hot = frequent(2, None)
    for length in range(3, MAX_WORDS + 1):
        hot = hot.union(frequent(length, _bit_table(hot)))
    likely = _bit_table(hot)
    phrases = texts.mapInArrow(_likely_phrases(likely), "lang string, phrase string, hash long").distinct().join(hot, "hash", "left_semi").select("lang", "phrase")
    phrases = stored(phrases, "candidate-phrases")
    keys = phrases.union(phrases.select("lang", F.explode(F.split("phrase", " ")))).distinct().withColumn("number", F.monotonically_increasing_id())
    keys = stored(keys, "candidate-keys")
    sizes = keys.groupBy("lang").agg(F.sum(F.octet_length("lang") + F.octet_length("phrase") + 2))
    counts = []
    for langs, part, parts in _passes(dict(sizes.collect())):
        own = F.col("lang").isin(langs)
        chosen = keys.where(own & (F.pmod(F.xxhash64("phrase"), F.lit(parts)) == part)).toArrow()
        trie = DoubleArrayTrie([lang.encode() + b"\xff" + phrase.encode() + b" " for lang, phrase in zip(chosen["lang"].to_pylist(), chosen["phrase"].to_pylist())])
        shared = spark.sparkContext.broadcast((trie, chosen["number"].to_numpy()))
        found = texts.where(own).mapInArrow(_trie_counts(shared), "number long, lang string, a long").groupBy("number", "lang").agg(F.sum("a").alias("a"))
        counts.append(stored(found, "phrase-counts"))
        shared.destroy()
    if not counts:
        return spark.createDataFrame([], "lang string, phrase string, a long"), spark.createDataFrame([], "lang string, n long")
    every = counts[0]
    for more in counts[1:]:
        every = every.union(more)
    return keys.join(every.where("number >= 0").select("number", "a"), "number").select("lang", "phrase", "a"), every.where("number < 0").selectExpr("lang", "a AS n").distinct()


def mine_collocations(
    docs: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    min_count: int = MIN_COUNT,
    covered_percent: int = COVERED_PERCENT,
    top: int = TOP,
) -> DataFrame:
    """The strongest collocations of each language: ``(lang, rank, phrase, a, l, r, n, score)``.

    Candidates are phrases of two to four words with ``min_count`` places ``a`` or more. They
    stay within a piece, a text between punctuation marks or line breaks. Every cut of a phrase
    gives the counts ``l`` and ``r`` of its parts; the cut with the least score counts, the first
    one on a tie. A phrase inside a longer candidate that accounts for ``covered_percent`` of its
    places or more is left out. ``n`` counts all words of the language.

    A null language counts as ``und``, a null text as empty. Repeated rows count each time. An
    empty table or one without candidates gives an empty result; other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counts, totals = phrase_counts(texts, min_count)
    words = F.split("phrase", " ")
    candidates = counts.where((F.col("a") >= min_count) & F.contains("phrase", F.lit(" "))).withColumn("words", words)
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")

    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size("words")).alias("right"))
    cuts = cuts.join(counts.selectExpr("lang", "phrase AS left", "a AS l"), ["lang", "left"]).join(counts.selectExpr("lang", "phrase AS right", "a AS r"), ["lang", "right"])
    cuts = cuts.withColumn("score", F.expr("(CAST(2000000 AS DECIMAL(10,0)) * a) div (l + r)"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = candidates.withColumn("size", F.explode(F.expr("sequence(2, size(words) - 1)"))).where("size BETWEEN 2 AND size(words) - 1")
    inner = inner.withColumn("start", F.explode(F.expr("sequence(1, size(words) - size + 1)")))
    inner = inner.groupBy("lang", part(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    alone = scored.join(inner, ["lang", "phrase"], "left").where(F.coalesce(F.expr(f"100 * longer < {int(covered_percent)} * a"), F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of every language in ``documents``."""
    return mine_collocations(read_folder_table(spark, folder, "documents"))
