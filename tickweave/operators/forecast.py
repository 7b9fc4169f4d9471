"""Forecasting: scoring stored LSTM forecasters, publishing forecasts, scoring them against
realised closes, and the model table.

Scoring windows of feature rows is a NumPy forward pass inside grouped tasks. Each
symbol's feature rows are cut into chunks of bounded length that carry the
``sequence_length - 1`` rows of history their first windows need; a chunk is co-grouped
with the symbol's checkpoints, so one task loads a model once and scores thousands of
windows in one batched pass, and no task ever holds a whole long series.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType, TimestampType

from tickweave.functions.chunks import halo_chunks
from tickweave.functions.lstm import lstm_forward, weights_from_rows
from tickweave.functions.timecols import date_to_utc_ts, utc_date
from tickweave.operators.indicators import FEATURE_ORDER, feature_rows
from tickweave.sources.bars import CLEAN_BARS_CTE, daily_bars_load, trailing_period
from tickweave.sources.requests import PREDICT, load_requests
from tickweave.sources.schemas import TABLES
from tickweave.sources.tables import read_table, scratch_path, table_exists, written

CHUNK_ROWS = 4096
WINDOW_BATCH = 256
HORIZONS = (1, 30)
DISCLAIMER = "Esta predição NÃO constitui recomendação de investimento."
LOOKBACK_MONTHS = 6

CHECKPOINT_FIELDS = (
    "symbol",
    "version",
    "hidden_size",
    "num_layers",
    "bidirectional",
    "sequence_length",
    "prediction_horizon",
    "feature_columns",
    "scaler",
    "weights",
)


def distinct_checkpoints(ckpts: DataFrame) -> DataFrame:
    """Checkpoints once per (symbol, version); repeated rows are copies."""
    return ckpts.dropDuplicates(["symbol", "version"])


def latest_checkpoints(ckpts: DataFrame) -> DataFrame:
    """Each symbol's highest-version checkpoint."""
    best = ckpts.groupBy("symbol").agg(F.max_by(F.struct(*[F.col(c) for c in CHECKPOINT_FIELDS if c != "symbol"]), "version").alias("_c"))
    return best.select("symbol", *[F.col(f"_c.{c}").alias(c) for c in CHECKPOINT_FIELDS if c != "symbol"])


def scaled_matrix(frame: pd.DataFrame, ckpt) -> tuple[np.ndarray, float, float]:
    """The model's scaled input columns, and the scale and offset of the close."""
    cols = list(ckpt["feature_columns"])
    scaler = {e["feature"]: e for e in ckpt["scaler"]}
    mat = np.column_stack([frame[c].to_numpy(dtype=np.float64) * scaler[c]["scale"] + scaler[c]["offset"] for c in cols])
    close = scaler["close"]
    return mat, float(close["scale"]), float(close["offset"])


def model_outputs(windows: np.ndarray, ckpt) -> np.ndarray:
    """The model's output for every scaled window (window, step, feature), a few hundred at a time."""
    weights, layers, both = weights_from_rows(ckpt["weights"]), int(ckpt["num_layers"]), bool(ckpt["bidirectional"])
    parts = [lstm_forward(windows[at : at + WINDOW_BATCH], weights, layers, both) for at in range(0, len(windows), WINDOW_BATCH)]
    return np.concatenate(parts) if parts else np.empty(0)


def score_windows(frame: pd.DataFrame, ckpt, first_end: int) -> tuple[np.ndarray, np.ndarray]:
    """Outputs and prices for windows ending at rows ``first_end..`` of a time-ordered frame."""
    length = int(ckpt["sequence_length"])
    mat, scale, offset = scaled_matrix(frame, ckpt)
    ends = np.arange(max(first_end, length - 1), len(frame))
    if len(ends) == 0:
        return ends, np.empty(0)
    windows = np.lib.stride_tricks.sliding_window_view(mat, (length, mat.shape[1]))[:, 0]
    return ends, model_outputs(windows[ends[0] - (length - 1) :], ckpt)


_SCORE_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("version", IntegerType()),
        StructField("end_ts", TimestampType()),
        StructField("output", DoubleType()),
        StructField("predicted_price", DoubleType()),
        StructField("base", DoubleType()),
        StructField("actual", DoubleType()),
    ]
)


def _score_chunk(rows: pd.DataFrame, models: pd.DataFrame) -> pd.DataFrame:
    if rows.empty or models.empty:
        return pd.DataFrame(columns=[f.name for f in _SCORE_SCHEMA.fields])
    rows = rows.sort_values("_i").reset_index(drop=True)
    own = ~rows["_halo"].to_numpy()
    idx, close = rows["_i"].to_numpy(), rows["close"].to_numpy(dtype=np.float64)
    parts = []
    for _, ckpt in models.iterrows():
        length = int(ckpt["sequence_length"])
        ends, out = score_windows(rows, ckpt, 0)
        keep = own[ends] & (idx[ends] >= length)
        ends, out = ends[keep], out[keep]
        scaler = {e["feature"]: e for e in ckpt["scaler"]}
        price = (out - scaler["close"]["offset"]) / scaler["close"]["scale"]
        later = ends + int(ckpt["prediction_horizon"])
        actual = np.where(later < len(close), close[np.minimum(later, len(close) - 1)], np.nan)
        parts.append(
            pd.DataFrame(
                {
                    "symbol": rows["symbol"].iloc[ends].to_numpy(),
                    "version": int(ckpt["version"]),
                    "end_ts": rows["ts"].iloc[ends].to_numpy(),
                    "output": out,
                    "predicted_price": price,
                    "base": close[ends],
                    "actual": actual,
                }
            )
        )
    return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=[f.name for f in _SCORE_SCHEMA.fields])


def score_feature_windows(features: DataFrame, ckpts: DataFrame, chunk: int = CHUNK_ROWS) -> DataFrame:
    """Every checkpoint's output for every full window of its symbol's feature rows."""
    return _scored_windows(features, ckpts, chunk, outcomes=False).drop("base", "actual")


def scored_outcomes(features: DataFrame, ckpts: DataFrame, chunk: int = CHUNK_ROWS) -> DataFrame:
    """The scored windows whose forecast day is known: adds ``base``, the close at their end, and ``actual``.

    ``actual`` is the close ``prediction_horizon`` feature rows later. Chunks carry that many
    rows of the next one, so no join is needed.
    """
    return _scored_windows(features, ckpts, chunk, outcomes=True).where("actual > 0")


def _scored_windows(features: DataFrame, ckpts: DataFrame, chunk: int, outcomes: bool) -> DataFrame:
    grouped = model_chunks(features, ckpts, chunk, outcomes)
    if grouped is None:
        return features.sparkSession.createDataFrame([], _SCORE_SCHEMA)
    return grouped.applyInPandas(_score_chunk, _SCORE_SCHEMA)


def model_chunks(features: DataFrame, ckpts: DataFrame, chunk: int, outcomes: bool, extra: DataFrame | None = None) -> PandasCogroupedOps | None:
    """Chunks of each series grouped with the symbol's forecasters; None if there are none.

    Chunks carry the rows before them that windows need and, for ``outcomes``, those after them.
    ``extra`` adds columns per symbol to the forecasters.
    """
    ckpts = distinct_checkpoints(ckpts)
    halo, ahead = ckpts.agg(F.max("sequence_length"), F.max("prediction_horizon")).first()
    if halo is None:
        return None
    halo, ahead = max(int(halo) - 1, 0), int(ahead) if outcomes else 0
    chunk = max(chunk, halo, ahead)
    w = Window.partitionBy("symbol").orderBy("ts")
    cols = ["symbol", "ts", *FEATURE_ORDER]
    modelled = features.join(ckpts.select("symbol").distinct(), "symbol", "left_semi")
    numbered = modelled.select(*cols).withColumn("_i", F.row_number().over(w))
    chunks = halo_chunks(numbered, ["symbol"], "_i", chunk, halo, ahead)
    keys = chunks.select(F.col("symbol").alias("_ks"), F.col("_chunk").alias("_kc")).distinct()
    models = ckpts.select(*CHECKPOINT_FIELDS)
    models = models if extra is None else models.join(extra, "symbol")
    models = models.join(keys, F.col("symbol") == F.col("_ks")).withColumnRenamed("_kc", "_chunk").drop("_ks")
    return chunks.groupBy("symbol", "_chunk").cogroup(models.groupBy("symbol", "_chunk"))


def lstm_score(spark: SparkSession, folder: str) -> DataFrame:
    """Scaled output and price forecast of every stored forecaster for every full window."""
    features = feature_rows(daily_bars_load(spark, folder))
    return score_feature_windows(features, read_table(spark, folder, "checkpoints"))


def backtest(features: DataFrame, ckpts: DataFrame) -> DataFrame:
    """Each forecaster's errors over its symbol's history, before and after the model was made.

    ``naive_mae`` is the error of a forecast that the price stays as it is. A forecaster without
    a window whose outcome is known gives no row.
    """
    made = distinct_checkpoints(ckpts).select("symbol", "version", "created_at")
    known = scored_outcomes(features, ckpts).join(made, ["symbol", "version"])
    known = known.withColumn("period", F.when(F.col("end_ts") < F.col("created_at"), "before").otherwise("after"))
    error = F.col("predicted_price") - F.col("actual")
    hit = F.signum(F.col("predicted_price") - F.col("base")) == F.signum(F.col("actual") - F.col("base"))
    return known.groupBy("symbol", "version", "period").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        (100 * F.avg(F.abs(error / F.col("actual")))).alias("mape"),
        F.avg(F.abs(F.col("base") - F.col("actual"))).alias("naive_mae"),
        F.avg(hit.cast("double")).alias("direction_accuracy"),
    )


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest of every saved forecaster against a forecast of no change."""
    return backtest(feature_rows(daily_bars_load(spark, folder)), read_table(spark, folder, "checkpoints"))


# ---------------------------------------------------------------- publishing

_PUBLISH_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("as_of", TimestampType()),
        StructField("current_price", DoubleType()),
        StructField("predicted_price", DoubleType()),
        StructField("output", DoubleType()),
        StructField("horizon_days", IntegerType()),
        StructField("model_version", StringType()),
        StructField("status", StringType()),
    ]
)


def _publish_one(rows: pd.DataFrame, models: pd.DataFrame) -> pd.DataFrame:
    cols = [f.name for f in _PUBLISH_SCHEMA.fields]
    if models.empty:
        return pd.DataFrame(columns=cols)
    ckpt = models.iloc[0]
    length = int(ckpt["sequence_length"])
    base = {
        "symbol": ckpt["symbol"],
        "as_of": ckpt["as_of"],
        "horizon_days": int(ckpt["prediction_horizon"]),
        "model_version": str(int(ckpt["version"])),
    }
    if len(rows) < length:
        return pd.DataFrame([{**base, "current_price": None, "predicted_price": None, "output": None, "status": "insufficient_data"}], columns=cols)
    rows = rows.sort_values("ts").reset_index(drop=True).iloc[-length:].reset_index(drop=True)
    ends, out = score_windows(rows, ckpt, length - 1)
    scaler = {e["feature"]: e for e in ckpt["scaler"]}
    price = float((out[-1] - scaler["close"]["offset"]) / scaler["close"]["scale"])
    current = float(rows["close"].iloc[-1])
    return pd.DataFrame([{**base, "current_price": current, "predicted_price": price, "output": float(out[-1]), "status": "ok"}], columns=cols)


def publish_forecasts(bars: DataFrame, ckpts: DataFrame, months: int = LOOKBACK_MONTHS) -> DataFrame:
    """Next-price forecast of every symbol with a saved model, from its trailing ``months`` of bars.

    Indicators are recomputed on the trailing period alone, so the warm-up restarts there.
    Symbols whose period yields fewer feature rows than the model's window get status
    ``insufficient_data`` instead of failing the job.
    """
    models = latest_checkpoints(distinct_checkpoints(ckpts))
    modelled = bars.join(models.select("symbol"), "symbol", "left_semi")
    as_of = modelled.groupBy("symbol").agg(F.max("ts").alias("as_of"))
    recent = trailing_period(modelled, months)
    feats = feature_rows(recent)
    lengths = models.select("symbol", "sequence_length")
    w = Window.partitionBy("symbol").orderBy(F.col("ts").desc())
    tail = feats.join(lengths, "symbol").withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= F.col("sequence_length"))
    tail = tail.select("symbol", "ts", *FEATURE_ORDER)
    model_rows = models.join(as_of, "symbol", "left")
    scored = tail.groupBy("symbol").cogroup(model_rows.groupBy("symbol")).applyInPandas(_publish_one, _PUBLISH_SCHEMA)
    variation = F.round((F.col("predicted_price") / F.col("current_price") - 1) * 100, 4)
    return scored.select(
        "symbol",
        "as_of",
        "current_price",
        "predicted_price",
        variation.alias("variation_percent"),
        "horizon_days",
        "model_version",
        "status",
        F.lit(DISCLAIMER).alias("disclaimer"),
    )


def batch_forecast_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast of every symbol with a saved model from its last six months of clean bars."""
    return publish_forecasts(daily_bars_load(spark, folder), read_table(spark, folder, "checkpoints"))


# ---------------------------------------------------------------- replay


def bars_known_on(days: DataFrame, bars: DataFrame, months: int = LOOKBACK_MONTHS) -> DataFrame:
    """As-of join: for each ``(symbol, day)``, the bars before that day and within ``months`` of it.

    Both sides meet by symbol and calendar month, so a bar is only compared with the days
    of the next months, however long its symbol's history or list of days is.
    """
    month = lambda date: F.year(date) * 12 + F.month(date)
    since = F.add_months("day", -months)
    asked = days.withColumn("_month", F.explode(F.sequence(month(since), month(F.col("day")))))
    known = bars.withColumn("_month", month(utc_date(F.col("ts")))).join(asked, ["symbol", "_month"])
    return known.where((F.col("ts") < date_to_utc_ts(F.col("day"))) & (F.col("ts") > date_to_utc_ts(since))).drop("_month")


def _score_days(rows: pd.DataFrame, models: pd.DataFrame) -> pd.DataFrame:
    """One symbol's forecasts for the days of a month, scored together; a broken model gives none."""
    if rows.empty or models.empty:
        return pd.DataFrame(columns=["symbol", "day", "predicted_price"])
    ckpt, rows = models.iloc[0], rows.sort_values(["day", "ts"])
    try:
        matrix, scale, offset = scaled_matrix(rows, ckpt)
        price = (model_outputs(matrix.reshape(-1, int(ckpt["sequence_length"]), matrix.shape[1]), ckpt) - offset) / scale
    except (KeyError, IndexError, ValueError, TypeError):
        return pd.DataFrame(columns=["symbol", "day", "predicted_price"])
    return pd.DataFrame({"symbol": ckpt["symbol"], "day": rows["day"].drop_duplicates().to_numpy(), "predicted_price": price})


def answers_by_day(days: DataFrame, bars: DataFrame, ckpts: DataFrame) -> DataFrame:
    """What the service answers for each distinct ``(symbol, day)``, from what was known that morning.

    ``http_status`` is 503 without a model, 404 without bars, 500 when the model can't score
    them, as with too few, and else 200 with the forecast.
    """
    models = latest_checkpoints(distinct_checkpoints(ckpts))
    served = days.join(models.select("symbol", "sequence_length", F.col("version").cast("string").alias("model_version")), "symbol", "left")
    known = bars_known_on(served.where("model_version IS NOT NULL"), bars)
    last = known.groupBy("symbol", "day").agg(F.max_by(F.struct(F.col("ts").alias("as_of"), F.col("close").alias("current_price")), "ts").alias("last"))

    newest = Window.partitionBy("symbol", "day").orderBy(F.desc("ts"))
    rows = feature_rows(known, ("symbol", "day")).join(models.select("symbol", "sequence_length"), "symbol")
    rows = rows.withColumns({"_r": F.row_number().over(newest), "_n": F.count(F.lit(1)).over(Window.partitionBy("symbol", "day"))})
    rows = rows.where("_r <= sequence_length AND _n >= sequence_length").select("symbol", F.trunc("day", "month").alias("month"), "day", "ts", *FEATURE_ORDER)
    needed = days.select("symbol", F.trunc("day", "month").alias("month")).distinct().join(models, "symbol")
    keys = ["symbol", "month"]
    scored = rows.groupBy(*keys).cogroup(needed.groupBy(*keys)).applyInPandas(_score_days, "symbol string, day date, predicted_price double")

    answers = served.join(last, ["symbol", "day"], "left").join(scored, ["symbol", "day"], "left")
    status = F.when(F.col("model_version").isNull(), 503).when(F.col("last").isNull(), 404).when(F.col("predicted_price").isNull(), 500).otherwise(200)
    return answers.select("symbol", "day", status.alias("http_status"), "last.as_of", "last.current_price", "predicted_price", "model_version")


def replay_requests(requests: DataFrame, bars: DataFrame, ckpts: DataFrame) -> DataFrame:
    """Answer every forecast request of the loaded log as on its day.

    Requests with a horizon out of bounds are refused with 422. Each ticker and day is
    answered once, however many requests ask for it.
    """
    asked = requests.where(F.col("endpoint") == PREDICT).select("request_id", "ticker", "day", F.col("horizon_days").between(*HORIZONS).alias("valid"))
    days = asked.where("valid").select(F.col("ticker").alias("symbol"), "day").distinct()
    answers = answers_by_day(days, bars, ckpts).withColumnRenamed("symbol", "ticker")
    joined = asked.join(answers.withColumn("valid", F.lit(True)), ["ticker", "day", "valid"], "left")
    given = lambda name: F.when(F.col("http_status") == 200, F.col(name)).alias(name)
    return joined.select("request_id", "ticker", F.coalesce("http_status", F.lit(422)).alias("http_status"), *[given(c) for c in ("as_of", "current_price", "predicted_price", "model_version")])


def forecast_requests_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged forecast request answered as the service would have on its day."""
    requests = load_requests(read_table(spark, folder, "requests").where(F.col("endpoint") == PREDICT))
    return replay_requests(requests, daily_bars_load(spark, folder), read_table(spark, folder, "checkpoints"))


def append_forecast_log(published: DataFrame, bars: DataFrame, log_path: str) -> DataFrame:
    """Append one row per published forecast to the log at ``log_path``; return the rows added.

    New ids follow the highest one in the log. A symbol without a forecast keeps its last
    close as the current price. Earlier rows stay as they are.
    """
    spark, last = published.sparkSession, None
    if table_exists(spark, log_path):
        last = spark.read.schema(TABLES["forecasts"]).parquet(log_path).agg(F.max("forecast_id")).first()[0]
    closes = bars.select("symbol", F.col("ts").alias("as_of"), "close")
    rows = published.join(closes, ["symbol", "as_of"]).withColumns({
        "forecast_id": F.monotonically_increasing_id() + ((last or 0) + 1),
        "made_at": F.current_timestamp(),
        "current_price": F.col("close"),
    })
    added = written(rows.select(*TABLES["forecasts"].names), "new-forecasts")
    added.write.mode("append").parquet(log_path)
    return added


# ---------------------------------------------------------------- verification


def verified_forecasts(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """Forecasts whose realised close is known: ``horizon_days`` clean bars after ``as_of``.

    ``as_of`` must be a clean bar of the symbol. Both lookups are equi-joins on
    (symbol, bar number), which keeps a heavily forecast symbol spread over bar numbers.
    """
    w = Window.partitionBy("symbol").orderBy("ts")
    numbered = bars.select("symbol", "ts", "close", F.row_number().over(w).alias("_n"))
    start = numbered.select("symbol", F.col("ts").alias("as_of"), F.col("close").alias("base"), F.col("_n").alias("_n0"))
    target = numbered.select("symbol", F.col("_n").alias("_nt"), F.col("close").alias("actual"))
    f = forecasts.where(F.col("predicted_price").isNotNull()).join(start, ["symbol", "as_of"])
    f = f.withColumn("_nt", F.col("_n0") + F.col("horizon_days"))
    return f.join(target, ["symbol", "_nt"]).drop("_nt", "_n0")


def forecast_errors(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """MAE, RMSE and MAPE (percent, over nonzero actuals) per model version."""
    v = verified_forecasts(forecasts, bars)
    err = F.col("predicted_price") - F.col("actual")
    ape = F.when(F.col("actual") != 0, F.abs((F.col("actual") - F.col("predicted_price")) / F.col("actual")))
    return v.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.lit(100.0) * F.avg(ape)).alias("mape"),
    )


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Published forecasts scored against realised closes per model version."""
    return forecast_errors(read_table(spark, folder, "forecasts"), daily_bars_load(spark, folder))


def direction_accuracy(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """Per symbol: verified count, share of correct directions, and the latest forecast's error."""
    v = verified_forecasts(forecasts, bars)
    hit = F.signum(F.col("predicted_price") - F.col("base")) == F.signum(F.col("actual") - F.col("base"))
    last = F.max_by(F.struct("forecast_id", F.abs(F.col("predicted_price") - F.col("actual")).alias("e")), F.struct("made_at", "forecast_id"))
    agg = v.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_verified"),
        F.avg(hit.cast("double")).alias("direction_accuracy"),
        last.alias("_last"),
    )
    return agg.select("symbol", "n_verified", "direction_accuracy", F.col("_last.e").alias("last_abs_error"), F.col("_last.forecast_id").alias("last_forecast_id"))


def forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Latest verified error and cumulative direction accuracy per symbol."""
    return direction_accuracy(read_table(spark, folder, "forecasts"), daily_bars_load(spark, folder))


# ---------------------------------------------------------------- model table


def write_model_table(ckpts: DataFrame, path: str) -> None:
    """Store forecasters as plain table rows keyed by (symbol, version); no serialised objects."""
    distinct_checkpoints(ckpts).repartition("symbol").sortWithinPartitions("symbol", "version").write.mode("overwrite").parquet(path)


def restore_models(table: DataFrame) -> DataFrame:
    """Per symbol, the highest version with everything needed to score it."""
    return latest_checkpoints(table).select(*CHECKPOINT_FIELDS)


def model_store(spark: SparkSession, folder: str) -> DataFrame:
    """Round trip of the forecasters through the model table; latest version per symbol."""
    path = scratch_path(spark, "model-table")
    write_model_table(read_table(spark, folder, "checkpoints"), path)
    return restore_models(spark.read.parquet(path))



# Reference SQL (DuckDB) for scoring published forecasts against realised closes.

_VERIFIED = (
    "WITH "
    + CLEAN_BARS_CTE
    + """
, nb AS (SELECT symbol, ts, close, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS n FROM clean_bars),
vf AS (
    SELECT f.*, s.close AS base, t.close AS actual
    FROM forecasts f JOIN nb s ON s.symbol = f.symbol AND s.ts = f.as_of
    JOIN nb t ON t.symbol = f.symbol AND t.n = s.n + f.horizon_days
    WHERE f.predicted_price IS NOT NULL
)
"""
)

REGRESSION_METRICS_SQL = (
    _VERIFIED
    + """
SELECT model_version, count(*) AS n, avg(abs(predicted_price - actual)) AS mae,
    sqrt(avg((predicted_price - actual) * (predicted_price - actual))) AS rmse,
    100 * avg(abs((actual - predicted_price) / actual)) FILTER (WHERE actual <> 0) AS mape
FROM vf GROUP BY model_version
"""
)

FORECAST_ACCURACY_SQL = (
    _VERIFIED
    + """
SELECT symbol, count(*) AS n_verified,
    avg(CASE WHEN sign(predicted_price - base) = sign(actual - base) THEN 1.0 ELSE 0.0 END) AS direction_accuracy,
    arg_max(abs(predicted_price - actual), (made_at, forecast_id)) AS last_abs_error,
    arg_max(forecast_id, (made_at, forecast_id)) AS last_forecast_id
FROM vf GROUP BY symbol
"""
)
