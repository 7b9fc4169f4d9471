"""Language identification with string kernels: Nyström landmarks and ridge regression."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.llm.stages import read_folder_table

GRAM_SIZES = (2, 3, 4)
BUCKET_BITS = 16
TRAINING_ROWS = 2000
LANDMARKS = 256
RIDGE = 0.01
CHUNK_CHARS = 1 << 20
BATCH_ROWS = 64
UNDETERMINED = "und"

_LETTERS = np.frombuffer(bytes(chr(c).isalpha() for c in range(0x110000)), bool)


def grams_present(text: str | None) -> np.ndarray:
    """Which n-grams occur in the whole text, one flag per hash bucket; none if it has no letter.

    Case is folded and every run without letters separates words like a space.
    """
    present = np.zeros(1 << BUCKET_BITS, bool)
    text, any_letter = text or "", False
    for at in range(0, len(text), CHUNK_CHARS):
        piece = text[max(0, at - max(GRAM_SIZES)) : at + CHUNK_CHARS].lower()
        codes = np.frombuffer(f" {piece} ".encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _LETTERS[codes]
        any_letter = any_letter or bool(letter.any())
        codes = np.where(letter, codes, np.uint32(32))
        codes = codes[letter | np.concatenate([[True], letter[:-1]])]  # one space per run
        for size in GRAM_SIZES:
            if len(codes) >= size:
                mixed = np.full(len(codes) - size + 1, size, np.uint32)
                for k in range(size):
                    mixed = (mixed ^ codes[k : len(codes) - size + 1 + k]) * np.uint32(0x9E3779B1)
                present[mixed >> np.uint32(32 - BUCKET_BITS)] = True
    return present if any_letter else np.zeros_like(present)


@dataclass(frozen=True)
class LanguageModel:
    """One-versus-rest scores of a text: its presence vector times ``weights`` over its norm, plus ``bias``."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The best language of each text and a score from 0 to 1; ``und`` and 0 without letters."""
        names, scores = [], np.zeros(len(texts))
        for at in range(0, len(texts), BATCH_ROWS):
            present = np.stack([grams_present(x) for x in texts[at : at + BATCH_ROWS]])
            norm = np.sqrt(present.sum(1))
            values = present.astype(np.float32) @ self.weights / np.maximum(norm, 1)[:, None] + self.bias
            best = values.argmax(1)
            scores[at : at + len(best)] = np.where(norm > 0, np.clip((values.max(1) + 1) / 2, 0, 1), 0)
            names += [self.languages[b] if n > 0 else UNDETERMINED for b, n in zip(best, norm)]
        return names, scores


def _unit_rows(packed: list[bytes]) -> np.ndarray:
    present = np.unpackbits(np.frombuffer(b"".join(packed), np.uint8).reshape(len(packed), -1), axis=1).astype(np.float32)
    return present / np.sqrt(np.maximum(present.sum(1, keepdims=True), 1))


def fit_kernel_ridge(packed: list[bytes], labels: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel:
    """Fit one ridge regression per language on Nyström features of the presence kernel.

    ``packed`` holds the packed presence flags of each text. The kernel of two texts is the
    number of n-grams both hold, over the root of the product of their own numbers. It is
    linear in the presence vectors, so the landmark products fold into one weight per n-gram
    and language.
    """
    languages = sorted(set(labels))
    marks = _unit_rows([packed[i] for i in np.linspace(0, len(packed) - 1, min(landmarks, len(packed))).astype(int)])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    useful = values > 1e-6 * values[-1]
    root = vectors[:, useful] / np.sqrt(values[useful])
    kernel = np.concatenate([_unit_rows(packed[a : a + BATCH_ROWS]) @ marks.T for a in range(0, len(packed), BATCH_ROWS)])
    features = kernel @ root
    targets = np.where(np.array(labels)[:, None] == np.array(languages)[None, :], 1.0, -1.0)
    centre, bias = features.mean(0), targets.mean(0)
    features = features - centre
    solved = np.linalg.solve(features.T @ features + ridge * np.eye(features.shape[1]), features.T @ (targets - bias))
    return LanguageModel(languages, (marks.T @ (root @ solved)).astype(np.float32), (bias - centre @ solved).astype(np.float32))


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", training_rows: int = TRAINING_ROWS) -> LanguageModel | None:
    """Fit a model on a sample of about ``training_rows`` rows, as many of each language.

    The sample is drawn by a hash of the text, and twice ``training_rows`` is its hard bound.
    Rows without a label or without a letter teach nothing. Returns None if no row is left.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            flags = [np.packbits(grams_present(x.as_py())).tobytes() for x in part.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(flags, pa.binary()), part.column(1)], ["grams", "lang"])

    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where("lang IS NOT NULL AND text IS NOT NULL")
    counts = rows.groupBy("lang").count()
    share = training_rows / max(1, counts.count())
    # One row per language, far less than the model of one weight per n-gram and language.
    drawn = rows.withColumn("draw", F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))).join(F.broadcast(counts), "lang").where(F.col("draw") * F.col("count") < share)
    sample = drawn.select("text", "lang").limit(2 * training_rows).mapInArrow(batches, "grams binary, lang string").toPandas()
    sample = sample[sample.grams.map(any).astype(bool)].sort_values(["grams", "lang"])
    return fit_kernel_ridge([bytes(x) for x in sample.grams], sample.lang.tolist()) if len(sample) else None


def identify_language(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` plus ``lang_pred`` and ``score``, from the whole text alone.

    A null text, one without a letter, and every text if there is no model get ``und`` and 0.
    Columns of ``docs`` with the two new names are replaced. Repeated rows stay.
    """
    spark = docs.sparkSession
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")])
    if model is None:
        return kept.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    shared = spark.sparkContext.broadcast(model)
    at = kept.columns.index(text_col)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            names, scores = shared.value.predict(part.column(at).to_pylist())
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names, pa.string()), pa.array(scores)], [*part.schema.names, "lang_pred", "score"])

    schema = kept.withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0)}).schema
    return kept.mapInArrow(batches, schema)


def held_out(id_col: str = "doc_id") -> Column:
    """True for the fifth of all ids that no model learns from."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every row of ``documents``, learned from the rows not held out."""
    docs = read_folder_table(spark, folder, "documents")
    model = learn_languages(docs.where(~held_out()))
    found = identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def keep_known_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The documents whose language can be told; those without a letter are rejected. Same columns.

    Without a model, every document with a letter stays.
    """
    if model is None:
        at = docs.columns.index("text")

        def lettered(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in parts:
                yield part.filter(pa.array([any(map(str.isalpha, x.as_py() or "")) for x in part.column(at)], pa.bool_()))

        return docs.mapInArrow(lettered, docs.schema)
    rows = docs.select(F.struct("*").alias("row"), F.col("text").alias("text"))
    return identify_language(rows, model).where(F.col("lang_pred") != UNDETERMINED).select("row.*")
