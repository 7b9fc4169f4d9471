"""A hidden Markov language model: learned on all training texts, scoring every text exactly."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.llm.stages import read_folder_table, stored

STATES = 8
ROUNDS = 4
RARE_SHARE = 1 << 20
ENDINGS = 4096
ENDING_BYTES = 3
SEGMENT_TOKENS = 128
BLOCK_TOKENS = 1 << 19
BATCH_TEXTS = 512
COUNTED_WORDS = 1 << 19
END = b""  # the token behind every text; no word is empty


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training; one without an id is not."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 7 == 2, F.lit(False))


def _words(text: pa.Scalar) -> list[bytes]:
    return (text.as_py() or "").encode().lower().split()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column("text"):
            counts.update(_words(text))
            counts[END] += 1
            if len(counts) >= COUNTED_WORDS:
                yield pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "c"])
                counts.clear()
    yield pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "c"])


@dataclass
class Units:
    """What the states emit: each common word by itself, and rare words by a hash of their ending.

    A word is common if it makes up ``1 / RARE_SHARE`` of the training tokens, so there are at
    most ``RARE_SHARE`` of them, however much text there is. ``count`` holds the training
    tokens of each unit, the endings first, and ``kinds`` the different words of each ending.
    """

    common: dict[bytes, int]
    count: np.ndarray
    kinds: np.ndarray
    tokens: int
    words: int

    @property
    def fresh(self) -> float:
        """How often a word is new, by the different words in the training tokens."""
        return self.words / (self.tokens + self.words) if self.tokens else 1.0

    def of(self, word: bytes) -> int:
        unit = self.common.get(word)
        return zlib.crc32(word[-ENDING_BYTES:]) % ENDINGS if unit is None else unit


def _learn_units(counts: DataFrame) -> Units:
    tokens, words = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    common = (F.col("c") * RARE_SHARE >= tokens) | (F.col("word") == F.lit(END))
    own = counts.where(common).toArrow()
    ending = F.expr(f"crc32(substring(word, greatest(length(word) - {ENDING_BYTES - 1}, 1))) % {ENDINGS}")
    rest = counts.where(~common).groupBy(ending.alias("ending")).agg(F.sum("c").alias("c"), F.count("*").alias("kinds")).toArrow()
    count, kinds = np.zeros(ENDINGS + len(own), np.int64), np.zeros(ENDINGS, np.int64)
    count[ENDINGS:] = own["c"].to_numpy()
    count[rest["ending"].to_numpy()], kinds[rest["ending"].to_numpy()] = rest["c"].to_numpy(), rest["kinds"].to_numpy()
    names = {bytes(word): ENDINGS + n for n, word in enumerate(own["word"].to_pylist())}
    if END not in names:  # nothing to learn from
        names[END], count = len(count), np.append(count, 0)
    return Units(names, count, kinds, tokens, words)


def _encode(shared: Broadcast) -> Callable:
    """Texts as units, with what the common words add to the scores and the rare words listed."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units: Units = shared.value
        base = np.log10((units.count + 1) / (units.tokens + units.words + 1))
        base[:ENDINGS] = -np.log10(units.tokens + units.words + 1)  # the words' own counts follow by a join
        within = np.append(-np.log10(np.bincount(np.arange(ENDINGS), units.count[:ENDINGS] + units.kinds + 1)), np.zeros(len(units.count) - ENDINGS))
        for batch in (whole.slice(at, BATCH_TEXTS) for whole in batches for at in range(0, whole.num_rows, BATCH_TEXTS)):
            codes, rare, sums = [], [], []
            for text in batch.column("text"):
                words = [*_words(text), END]
                code = np.fromiter(map(units.of, words), np.int32, len(words))
                few = np.flatnonzero(code < ENDINGS)
                codes.append(code.tobytes())
                rare.append([words[i] for i in few.tolist()])
                sums.append((len(words), len(words) - len(few) if units.tokens else 0, base[code].sum(), within[code].sum()))
            columns = [batch.column("row"), batch.column("doc_id"), batch.column("held_out"), pa.array(codes, pa.binary()), pa.array(rare, pa.list_(pa.binary()))]
            columns += [pa.array([s[k] for s in sums], kind) for k, kind in enumerate([pa.int64(), pa.int64(), pa.float64(), pa.float64()])]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "held_out", "units", "rare", "n_tokens", "n_known", "base", "within"])

    return encode


@dataclass
class HiddenMarkov:
    """Start, transition and emission probabilities of the states; ``emit`` is (unit, state)."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def first_guess(cls, units: Units, states: int) -> HiddenMarkov:
        """States that last long and differ a little at random, so that each takes on a kind of text."""
        noise = np.random.default_rng(11).uniform(0.5, 1.5, (len(units.count), states))
        move = np.full((states, states), 0.05 / max(1, states - 1)) + np.eye(states) * (0.95 - 0.05 / max(1, states - 1))
        return cls.estimated(np.ones(states), move, (units.count[:, None] + 1) * noise, units)

    @classmethod
    def estimated(cls, start: np.ndarray, move: np.ndarray, emit: np.ndarray, units: Units) -> HiddenMarkov:
        """Probabilities from expected counts. As far as words are new, emissions follow the whole corpus."""
        usual = ((units.count + 1) / (units.count + 1).sum())[:, None]
        emit = (1 - units.fresh) * (emit + usual) / (emit.sum(axis=0) + 1) + units.fresh * usual
        start, move = start + 0.1, move + 0.1 / len(start)
        return cls(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit)

    def expected_counts(self, units: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How often the states start, follow each other and emit each unit, by the forward-backward method.

        ``units`` holds sequences of the given lengths, one after the other. They are computed side by side.
        """
        size, states = len(self.emit), len(self.start)
        at = np.cumsum(lengths) - lengths
        step = np.arange(lengths.max())[:, None]
        code = np.where(step < lengths, units[np.minimum(at + step, len(units) - 1)], size)
        emitted = np.vstack([self.emit, np.ones(states)]).astype(np.float32)[code]  # a sure event behind the end changes nothing
        ahead = np.empty_like(emitted)
        scale = np.empty(emitted.shape[:2], np.float32)
        now, onward = np.broadcast_to(self.start.astype(np.float32), emitted.shape[1:]), self.move.astype(np.float32)
        for t in range(len(emitted)):
            now = (now if t == 0 else now @ onward) * emitted[t]
            scale[t] = now.sum(axis=1)
            now = ahead[t] = now / scale[t][:, None]
        behind, move = np.ones(emitted.shape[1:], np.float32), np.zeros((states, states))
        for t in range(len(emitted) - 1, 0, -1):
            seen = emitted[t] * behind / scale[t][:, None]
            inside = (t < lengths)[:, None]
            move += (ahead[t - 1] * inside).T @ seen
            ahead[t] *= behind
            behind = seen @ onward.T
        ahead[0] *= behind
        flat = code.ravel()
        emit = np.stack([np.bincount(flat, ahead[:, :, k].ravel(), size + 1)[:size] for k in range(states)], axis=1)
        return ahead[0].sum(axis=0), move * self.move, emit

    def log10_likelihoods(self, units: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The log10 probability of every sequence, by the scaled forward recursion over its whole length."""
        order = np.argsort(-lengths, kind="stable")
        at, left = (np.cumsum(lengths) - lengths)[order], np.sort(lengths)[::-1]
        total, now = np.zeros(len(order)), np.tile(self.start, (len(order), 1))
        open_ = np.searchsorted(-left, -np.arange(left.max(initial=0)), "left")
        for t, count in enumerate(open_.tolist()):
            now = (now[:count] if t == 0 else now[:count] @ self.move) * self.emit[units[at[:count] + t]]
            scale = now.sum(axis=1)
            total[:count] += np.log10(scale)
            now /= scale[:, None]
        result = np.empty(len(order))
        result[order] = total
        return result


def _expectations(shared: Broadcast) -> Callable:
    """Baum-Welch counts of a share of the texts: states of a unit, or of a row of the other tables below 0."""

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: HiddenMarkov = shared.value
        states = len(model.start)
        emit, other = np.zeros(model.emit.shape), np.zeros((states + 1, states))
        for batch in batches:
            codes = [np.frombuffer(x.as_buffer(), np.int32) for x in batch.column("units")]
            pieces = [code[k : k + SEGMENT_TOKENS] for code in codes for k in range(0, len(code), SEGMENT_TOKENS)]
            pieces.sort(key=len)
            many = BLOCK_TOKENS // SEGMENT_TOKENS
            for block in (pieces[k : k + many] for k in range(0, len(pieces), many)):
                start, move, found = model.expected_counts(np.concatenate(block), np.array([len(p) for p in block]))
                other += np.vstack([start, move])
                emit += found
        seen = np.flatnonzero(emit.any(axis=1))
        unit, table = np.concatenate([-1 - np.arange(states + 1), seen]), np.vstack([other, emit[seen]])
        yield pa.RecordBatch.from_arrays([pa.array(unit), *[pa.array(table[:, k]) for k in range(states)]], ["unit", *[f"s{k}" for k in range(states)]])

    return expect


def learn_states(encoded: DataFrame, units: Units, states: int = STATES, rounds: int = ROUNDS) -> HiddenMarkov:
    """Baum-Welch training: every round sums the expected counts of all training texts over all tasks."""
    model, names = HiddenMarkov.first_guess(units, states), [f"s{k}" for k in range(states)]
    texts = encoded.where("NOT held_out").select("units")
    for _ in range(rounds if units.tokens else 0):
        shared = encoded.sparkSession.sparkContext.broadcast(model)
        counts = texts.mapInArrow(_expectations(shared), ", ".join(["unit long", *[f"{s} double" for s in names]]))
        counts = counts.groupBy("unit").agg(*[F.sum(s).alias(s) for s in names]).toArrow()
        unit, table = counts["unit"].to_numpy(), np.stack([counts[s].to_numpy() for s in names], axis=1)
        emit, other = np.zeros((len(units.count), states)), np.zeros((states + 1, states))
        emit[unit[unit >= 0]], other[-1 - unit[unit < 0]] = table[unit >= 0], table[unit < 0]
        model = HiddenMarkov.estimated(other[0], other[1:], emit, units)
        shared.destroy()
    return model


def _likelihoods(shared: Broadcast) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, BATCH_TEXTS) for whole in batches for at in range(0, whole.num_rows, BATCH_TEXTS)):
            codes = [np.frombuffer(x.as_buffer(), np.int32) for x in batch.column("units")]
            found = shared.value.log10_likelihoods(np.concatenate(codes), np.array([len(c) for c in codes]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found)], [*batch.schema.names[:-1], "forward"])

    return score


def score_texts(docs: DataFrame, held: Column, id_col: str = "doc_id", text_col: str = "text", states: int = STATES, rounds: int = ROUNDS) -> DataFrame:
    """Score every text with a hidden Markov model learned from those that are not ``held``.

    Returns one row per input row: ``(doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score, score)``. Tokens are runs without ASCII white space, with A-Z lower-cased, and one
    end per text. ``base_score`` is the log10 probability by add-one word frequencies, ``score`` that of
    the model: the states emit units, and a unit that stands for the rare words with an
    ending emits the word by add-one frequency. So unseen words count in both scores.

    Training takes all texts in segments of ``SEGMENT_TOKENS``; scoring runs over whole texts.
    Null and empty texts hold the end alone. Repeated rows are learned from and scored each time. If
    there is nothing to learn from, all units are equally likely. An empty table gives an empty result;
    other columns are ignored.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"), held.alias("held_out"), F.col(text_col).alias("text"))
    counts = rows.where("NOT held_out").select("text").mapInArrow(_count_words, "word binary, c long")
    counts = stored(counts.groupBy("word").agg(F.sum("c").alias("c")), "word-counts")
    units = _learn_units(counts)
    context = docs.sparkSession.sparkContext
    schema = "row long, doc_id long, held_out boolean, units binary, rare array<binary>, n_tokens long, n_known long, base double, within double"
    encoded = stored(rows.mapInArrow(_encode(context.broadcast(units)), schema), "encoded-texts")
    model = learn_states(encoded, units, states, rounds)

    scored = encoded.select("row", "doc_id", "held_out", "n_tokens", "n_known", "base", "within", "units")
    scored = scored.mapInArrow(_likelihoods(context.broadcast(model)), "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, within double, forward double")
    rare = encoded.select("row", F.explode("rare").alias("word")).join(counts, "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("seen"), F.sum(F.log10(F.col("c") + 1)).alias("more"))
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        F.lit(units.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + more).alias("base_score"),
        (F.col("forward") + F.col("within") + more).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every text of ``documents``, learned from six sevenths of them."""
    return score_texts(read_folder_table(spark, folder, "documents"), held_out())
