"""Training-set preparation: per-symbol scalers, sliding-window samples, ordered splits.

The scaler statistics are whole-partition window aggregates over the symbol's rows, so
fitting and applying them share the feature table's exchange on ``symbol`` instead of a
separate ``groupBy`` plus join. Samples are formed from feature rows inside that same
partitioning and never shuffled: a sample repeats each value ``L`` times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from tickweave.operators.indicators import FEATURE_ORDER, feature_rows
from tickweave.sources.bars import daily_bars_load
from tickweave.operators.indicators import _with_features

SEQUENCE_LENGTH = 60
HORIZON = 5
TRAIN_RATIO = 0.8
VAL_RATIO = 0.1
#: Spread up to which values count as equal, relative to the larger of them or to 1.
ROUNDING = 1e-12


def _per_feature_sql(features: DataFrame, columns: Sequence[str], keys: Sequence[str], stats: dict[str, str], tail: str) -> DataFrame:
    """One grouped aggregate of ``stats`` per column, stacked to one row per (keys, feature)."""
    part = ", ".join(f"`{k}`" for k in keys)
    aggs = ", ".join(f"{fn.format(c=f'`{c}`')} AS `{c}__{name}`" for c in columns for name, fn in stats.items())
    entries = ", ".join(
        "struct('{f}' AS feature, {vals})".format(f=c, vals=", ".join(f"`{c}__{name}` AS {name}" for name in stats)) for c in columns
    )
    sql = f"SELECT {part}, feature, {tail} FROM (SELECT {part}, inline(array({entries})) FROM (SELECT {part}, {aggs} FROM {{f}} GROUP BY {part}))"
    return features.sparkSession.sql(sql, f=features)


def minmax_scaler(features: DataFrame, columns: Sequence[str] = FEATURE_ORDER, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Min-max scaler per symbol and feature: data_min, data_max, scale = 1/range, offset = -min*scale.

    A zero range counts as 1. All features are fitted in one aggregate pass.
    """
    scale = "1.0D / CASE WHEN data_max - data_min = 0 THEN 1.0D ELSE data_max - data_min END"
    return _per_feature_sql(
        features, columns, keys, {"data_min": "min({c})", "data_max": "max({c})"},
        f"data_min, data_max, {scale} AS scale, -data_min * ({scale}) AS offset",
    )


def training_row_scaler(
    features: DataFrame, length: int = SEQUENCE_LENGTH, horizon: int = HORIZON, columns: Sequence[str] = FEATURE_ORDER, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Min-max scaler fitted on training rows alone, so later prices don't leak into the input.

    Training rows reach up to the target of the last training sample. A range that is only
    rounding noise counts as 1. Series without a training sample have no scaler.
    """
    samples = F.greatest(F.col("_n") - (length + horizon - 1), F.lit(0)).cast("double")
    train = F.floor(samples * F.lit(TRAIN_RATIO))
    rows = _indexed(features, keys).where((train >= 1) & (F.col("_i") <= train + length + horizon - 1))
    noise = f"{ROUNDING} * greatest(1.0D, abs(data_min), abs(data_max))"
    scale = f"1.0D / CASE WHEN data_max - data_min <= {noise} THEN 1.0D ELSE data_max - data_min END"
    return _per_feature_sql(
        rows, columns, keys, {"data_min": "min({c})", "data_max": "max({c})", "n_rows": "count(*)"},
        f"data_min, data_max, {scale} AS scale, -data_min * ({scale}) AS offset, n_rows",
    )


def train_only_scaler(spark: SparkSession, folder: str) -> DataFrame:
    """Min-max scaling fitted per symbol on the training part of the feature table."""
    return training_row_scaler(feature_rows(daily_bars_load(spark, folder)))


def standard_scaler(features: DataFrame, columns: Sequence[str] = FEATURE_ORDER, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Z-score scaler per symbol and feature in scale/offset form (population std; 1 when std is 0)."""
    scale = "CASE WHEN std = 0 THEN 1.0D ELSE 1.0D / std END"
    return _per_feature_sql(
        features, columns, keys, {"mean": "avg({c})", "std": "stddev_pop({c})"},
        f"mean, std, {scale} AS scale, -mean * ({scale}) AS offset",
    )


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Z-score scaling fitted per symbol over the feature table."""
    return standard_scaler(feature_rows(daily_bars_load(spark, folder)))


def scaled_in_place(features: DataFrame, columns: Sequence[str] = FEATURE_ORDER, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Min-max scale each feature with its symbol's whole-series min and max (window aggregates)."""
    whole = Window.partitionBy(*keys)
    out: list[Column] = []
    for c in columns:
        lo = F.min(c).over(whole)
        rng = F.max(c).over(whole) - lo
        out.append(((F.col(c) - lo) / F.when(rng == 0, F.lit(1.0)).otherwise(rng)).alias(f"_s_{c}"))
    return features.select("*", *out)


def split_label(seq_no: Column, n: Column, train: float = TRAIN_RATIO, val: float = VAL_RATIO) -> Column:
    """Ordered split of sample ``seq_no`` out of ``n``, cut points computed in double arithmetic."""
    n_d = n.cast("double")
    cut_train = F.floor(n_d * F.lit(float(train)))
    cut_val = F.floor(n_d * (F.lit(float(train)) + F.lit(float(val))))
    return F.when(seq_no < cut_train, F.lit("train")).when(seq_no < cut_val, F.lit("val")).otherwise(F.lit("test"))


def _indexed(features: DataFrame, keys: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("ts")
    return features.withColumn("_i", F.row_number().over(w)).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))


def sample_frame(
    features: DataFrame,
    length: int = SEQUENCE_LENGTH,
    horizon: int = HORIZON,
    columns: Sequence[str] = FEATURE_ORDER,
    keys: Sequence[str] = ("symbol",),
    with_x: bool = True,
) -> DataFrame:
    """Sliding-window samples of scaled features with their label and split.

    Sample ``seq_no = s`` covers rows ``s+1 .. s+L``; ``y`` is the scaled close ``h`` rows
    after its last row. Rows are anchored at the window's last row, so ``x`` is a
    ``collect_list`` over a trailing ``L``-row frame and ``y`` a ``lead`` - one pass,
    no self-join. ``_last_close`` is the (float) scaled close of the window's last row.
    """
    scaled = scaled_in_place(_indexed(features, keys), columns, keys)
    w = Window.partitionBy(*keys).orderBy("_i")
    vec = F.array(*[F.col(f"_s_{c}").cast(FloatType()) for c in columns])
    target = f"_s_{columns[0]}"
    cols: list[Column] = [
        *[F.col(k) for k in keys],
        (F.col("_i") - F.lit(length)).cast("long").alias("seq_no"),
        F.col("ts").alias("end_ts"),
        F.lead("ts", horizon).over(w).alias("target_ts"),
        F.lead(target, horizon).over(w).cast(FloatType()).alias("y"),
        F.col(target).cast(FloatType()).alias("_last_close"),
        (F.col("_n") - F.lit(length + horizon - 1)).alias("_n_samples"),
        F.col("_i"),
        F.col("_n"),
    ]
    if with_x:
        cols.insert(len(keys) + 3, F.collect_list(vec).over(w.rowsBetween(-(length - 1), 0)).alias("x"))
    anchored = scaled.select(*cols)
    kept = anchored.where((F.col("_i") >= length) & (F.col("_i") + horizon <= F.col("_n")))
    return kept.withColumn("split", split_label(F.col("seq_no"), F.col("_n_samples"))).drop("_i", "_n")


def training_samples(features: DataFrame, length: int = SEQUENCE_LENGTH, horizon: int = HORIZON) -> DataFrame:
    """The sample table: symbol, seq_no, end_ts, target_ts, x, y, split."""
    return sample_frame(features, length, horizon).select("symbol", "seq_no", "end_ts", "target_ts", "x", "y", "split")


def training_data_build(spark: SparkSession, folder: str) -> DataFrame:
    """Scaled, labelled sliding-window samples with an ordered split per symbol."""
    return training_samples(feature_rows(daily_bars_load(spark, folder)))


def write_training_data(features: DataFrame, samples_path: str, scaler_path: str) -> None:
    """Write the scaler table and the sample table (both overwritten)."""
    minmax_scaler(features).write.mode("overwrite").parquet(scaler_path)
    training_samples(features).write.mode("overwrite").parquet(samples_path)


def persistence_split_loss(features: DataFrame, length: int = SEQUENCE_LENGTH, horizon: int = HORIZON) -> DataFrame:
    """Per symbol and split, the MSE of predicting each sample's label by its last input close.

    Uses the same float-rounded values the sample table stores, without materialising ``x``.
    """
    samples = sample_frame(features, length, horizon, with_x=False)
    err = F.col("_last_close").cast("double") - F.col("y").cast("double")
    return samples.groupBy("symbol", "split").agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"))


def split_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Mean squared error of a persistence forecast on each split of each symbol's samples."""
    return persistence_split_loss(feature_rows(daily_bars_load(spark, folder)))


def dataset_fingerprints(bars: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """An 8-hex-digit tag per symbol that depends on every row's values but not their order.

    Each row hashes to a 64-bit value; the tag digests the exact (decimal) sum and the
    count of those hashes. Sums commute, so any row order, file split or partitioning
    gives the same tag; partial sums combine map-side.
    """
    h = F.xxhash64("ts", "open", "high", "low", "close", "volume").cast("decimal(38,0)")
    agg = bars.groupBy(*keys).agg(F.sum(h).alias("_h"), F.count(F.lit(1)).alias("n_rows"))
    tag = F.substring(F.md5(F.concat_ws(":", F.col("_h").cast("string"), F.col("n_rows").cast("string"))), 1, 8)
    return agg.select(*keys, tag.alias("fingerprint"), "n_rows")


def dataset_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Order-independent version tag of each symbol's clean bars."""
    return dataset_fingerprints(daily_bars_load(spark, folder))


# Reference SQL (DuckDB) for the scaling and persistence-loss queries.

_LONG_FEATURES = " UNION ALL ".join(f"SELECT symbol, ts, '{c}' AS feature, {c} AS value FROM features" for c in FEATURE_ORDER)

STANDARD_SCALE_SQL = _with_features(
    f", long AS ({_LONG_FEATURES})"
    + """
SELECT symbol, feature, avg(value) AS mean, stddev_pop(value) AS std,
    CASE WHEN stddev_pop(value) = 0 THEN 1.0 ELSE 1.0 / stddev_pop(value) END AS scale,
    -avg(value) * CASE WHEN stddev_pop(value) = 0 THEN 1.0 ELSE 1.0 / stddev_pop(value) END AS offset
FROM long GROUP BY symbol, feature
"""
)

TRAIN_ONLY_SCALER_SQL = _with_features(
    f", long AS ({_LONG_FEATURES})"
    + """
, i AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, feature ORDER BY ts) AS i,
        floor((count(*) OVER (PARTITION BY symbol, feature) - 64) * 0.8) AS k
    FROM long
), s AS (
    SELECT symbol, feature, min(value) AS lo, max(value) AS hi, count(*) AS n FROM i WHERE k >= 1 AND i <= k + 64 GROUP BY symbol, feature
), r AS (SELECT *, CASE WHEN hi - lo <= 1e-12 * greatest(1.0, abs(lo), abs(hi)) THEN 1.0 ELSE 1.0 / (hi - lo) END AS scale FROM s)
SELECT symbol, feature, lo AS data_min, hi AS data_max, scale, -lo * scale AS offset, n AS n_rows FROM r
"""
)

SPLIT_LOSS_SQL = _with_features(
    """
, sc AS (
    SELECT symbol, ts,
        row_number() OVER (PARTITION BY symbol ORDER BY ts) AS i, count(*) OVER (PARTITION BY symbol) AS n,
        CAST((close - min(close) OVER (PARTITION BY symbol)) /
            CASE WHEN max(close) OVER (PARTITION BY symbol) = min(close) OVER (PARTITION BY symbol) THEN 1.0
                 ELSE max(close) OVER (PARTITION BY symbol) - min(close) OVER (PARTITION BY symbol) END AS FLOAT) AS c
    FROM features
), smp AS (
    SELECT symbol, i - 60 AS s, n - 64 AS m, CAST(c AS DOUBLE) AS pred,
        CAST(lead(c, 5) OVER (PARTITION BY symbol ORDER BY i) AS DOUBLE) AS y, i, n
    FROM sc
), lab AS (
    SELECT *, CASE WHEN s < floor(m * 0.8) THEN 'train' WHEN s < floor(m * (0.8 + 0.1)) THEN 'val' ELSE 'test' END AS split
    FROM smp WHERE i >= 60 AND i + 5 <= n
)
SELECT symbol, split, count(*) AS n, avg((pred - y) * (pred - y)) AS mse FROM lab GROUP BY symbol, split
"""
)
