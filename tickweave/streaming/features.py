"""Streaming technical indicators (and forecasts) as daily bars arrive.

Bars are grouped by symbol in ``applyInPandasWithState``. Each symbol's state is what
the indicators need to continue - the last 49 closes and 19 volumes, the five smoothers,
the last close, the bar count and the last accepted day - so history is never
recomputed. Within a micro-batch a symbol's rows are taken in ``(ingested_at, ts)``
order. A row is accepted when its prices are positive numbers, its volume a number at
least 0 and its UTC day later than the last accepted day; everything else (replays,
restatements, late backfills, broken rows) goes to the rejected side output.

When a model table is given, every feature row that closes a full window also gets the
symbol's latest forecaster's output: the state then also keeps the last
``sequence_length - 1`` feature rows. Each Python worker loads a symbol's model from the
table once a micro-batch, so a new version counts from the next batch on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tickweave.functions.lstm import lstm_forward, weights_from_rows
from tickweave.functions.timecols import utc_day_number
from tickweave.operators.indicators import FEATURE_ORDER, WARMUP
from tickweave.sources.schemas import BARS
from tickweave.streaming.files import file_stream, run_to_end

MICROS_PER_DAY = 86_400_000_000
#: Windows scored in one pass of the network.
WINDOWS = 1024

_OUT_FIELDS = [
    StructField("kind", StringType()),
    StructField("symbol", StringType()),
    StructField("day", LongType()),
    *[StructField(c, DoubleType()) for c in FEATURE_ORDER],
    StructField("reason", StringType()),
    StructField("raw_ts", TimestampType()),
    StructField("ingested_at", TimestampType()),
    StructField("version", IntegerType()),
    StructField("output", DoubleType()),
    StructField("predicted_price", DoubleType()),
]
OUTPUT_SCHEMA = StructType(_OUT_FIELDS)

STATE_SCHEMA = StructType(
    [
        StructField("last_day", LongType()),
        StructField("count", LongType()),
        StructField("last_close", DoubleType()),
        StructField("ema12", DoubleType()),
        StructField("ema26", DoubleType()),
        StructField("avg_gain", DoubleType()),
        StructField("avg_loss", DoubleType()),
        StructField("signal", DoubleType()),
        StructField("closes", ArrayType(DoubleType())),
        StructField("volumes", ArrayType(DoubleType())),
        StructField("recent", ArrayType(ArrayType(DoubleType()))),
    ]
)

_SMOOTHED = ("last_close", "ema12", "ema26", "avg_gain", "avg_loss", "signal")
A12, A26, A_RSI, A_SIG = 2.0 / 13.0, 2.0 / 27.0, 1.0 / 14.0, 0.2


def _reasons(bars: pd.DataFrame) -> np.ndarray:
    """Why each bar is broken, by its first bad column, or None."""
    prices = ("open", "high", "low", "close")
    broken = [*(~(bars[c].to_numpy() > 0) for c in prices), ~(bars["volume"].to_numpy() >= 0)]
    return np.select(broken, [*(f"{c}_not_positive" for c in prices), "volume_negative"], None)


_MODEL_CACHE: dict[tuple, object] = {}


def _model_for(table: str | None, symbol: str):
    """The symbol's highest-version model in the model table, read and decoded once per worker and micro-batch."""
    if table is None:
        return None
    batch = TaskContext.get().getLocalProperty("sql.streaming.queryId"), TaskContext.get().getLocalProperty("streaming.sql.batchId")
    key = (table, symbol, *batch)
    if key not in _MODEL_CACHE:
        for old in [k for k in _MODEL_CACHE if k[2:] != batch]:
            del _MODEL_CACHE[old]
        import pyarrow.dataset as ds

        data = ds.dataset(table, format="parquet").to_table(filter=ds.field("symbol") == symbol)
        rows = data.to_pylist()
        latest = max(rows, key=lambda r: r["version"]) if rows else None
        _MODEL_CACHE[key] = latest and {**latest, "weights": weights_from_rows(latest["weights"])}
    return _MODEL_CACHE[key]


def _smoothers(state: dict, closes: list[float]) -> list[tuple[float, ...]]:
    """Advance the five smoothers close by close; return ``(ema_12, ema_26, rsi_14, macd_signal)`` after each."""
    last, ema12, ema26, avg_gain, avg_loss, signal = (state[k] for k in _SMOOTHED)
    out = []
    for close in closes:
        if last is None:
            ema12 = ema26 = close
            avg_gain = avg_loss = signal = 0.0
        else:
            change = close - last
            ema12 = (1 - A12) * ema12 + A12 * close
            ema26 = (1 - A26) * ema26 + A26 * close
            avg_gain = (1 - A_RSI) * avg_gain + A_RSI * max(change, 0.0)
            avg_loss = (1 - A_RSI) * avg_loss + A_RSI * max(-change, 0.0)
            signal = (1 - A_SIG) * signal + A_SIG * (ema12 - ema26)
        last = close
        out.append((ema12, ema26, 100.0 if avg_loss == 0 else 100.0 - 100.0 / (1.0 + avg_gain / avg_loss), signal))
    state.update(zip(_SMOOTHED, (last, ema12, ema26, avg_gain, avg_loss, signal)))
    return out


def _advance(state: dict, closes: list[float], volumes: list[float]) -> list[dict]:
    """Advance one symbol's state by accepted bars; return the features of each bar with a full longest frame."""
    smoothed = _smoothers(state, closes)
    closes, volumes = state["closes"] + closes, state["volumes"] + volumes
    state.update(count=state["count"] + len(smoothed), closes=closes[-(WARMUP - 1):], volumes=volumes[-19:])
    if len(closes) < WARMUP:
        return []
    full = len(closes) - WARMUP + 1
    close, volume = np.array(closes), np.array(volumes)
    last20 = sliding_window_view(close, 20)[-full:]
    ema12, ema26, rsi, signal = np.array(smoothed[-full:]).T
    sma20, sd20 = last20.mean(axis=1), last20.std(axis=1)
    ratio = close[-full:] / close[-full - 1 : -1]
    columns = {
        "close": close[-full:],
        "volume": volume[-full:],
        "sma_20": sma20,
        "sma_50": sliding_window_view(close, 50).mean(axis=1),
        "ema_12": ema12,
        "ema_26": ema26,
        "rsi_14": rsi,
        "macd": ema12 - ema26,
        "macd_signal": signal,
        "bollinger_upper": sma20 + 2 * sd20,
        "bollinger_lower": sma20 - 2 * sd20,
        "volume_sma_20": sliding_window_view(volume, 20)[-full:].mean(axis=1),
        "daily_return": ratio - 1.0,
        "log_return": np.array([math.log(r) for r in ratio.tolist()]),
    }
    return [dict(zip(columns, row)) for row in zip(*(c.tolist() for c in columns.values()))]


def _forecasts(features: list[dict], state: dict, model: dict) -> list[dict]:
    """The model's output for every full window that ends at one of the new feature rows, many windows at once."""
    length, kept = int(model["sequence_length"]), state["recent"]
    recent = kept + [[math.nan if f[c] is None else f[c] for c in FEATURE_ORDER] for f in features]
    state["recent"] = recent[-(length - 1):] if length > 1 else []
    ends = np.arange(max(length - 1, len(kept)), len(recent))
    scaler = {e["feature"]: e for e in model["scaler"]}
    scale, offset = (np.array([scaler[c][part] for c in model["feature_columns"]]) for part in ("scale", "offset"))
    scaled = np.array(recent)[:, [FEATURE_ORDER.index(c) for c in model["feature_columns"]]] * scale + offset
    out = []
    for at in range(0, len(ends), WINDOWS):
        some = ends[at : at + WINDOWS]
        x = scaled[some[:, None] + np.arange(1 - length, 1)]
        for end, y in zip(some, lstm_forward(x, model["weights"], int(model["num_layers"]), bool(model["bidirectional"])).tolist()):
            price = (y - scaler["close"]["offset"]) / scaler["close"]["scale"]
            row = features[end - len(kept)]
            out.append({"kind": "forecast", "symbol": row["symbol"], "day": row["day"], "version": int(model["version"]), "output": y, "predicted_price": price})
    return out


def _make_updater(model_table: str | None):
    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        symbol = key[0]
        if state.exists:
            s = state.get
            st = {
                "last_day": s[0], "count": s[1], "last_close": s[2], "ema12": s[3], "ema26": s[4],
                "avg_gain": s[5], "avg_loss": s[6], "signal": s[7],
                "closes": list(s[8] or []), "volumes": list(s[9] or []), "recent": [list(r) for r in (s[10] or [])],
            }
        else:
            st = {"last_day": None, "count": 0, "last_close": None, "ema12": None, "ema26": None, "avg_gain": None,
                  "avg_loss": None, "signal": None, "closes": [], "volumes": [], "recent": []}
        pdf = pd.concat(list(batches), ignore_index=True)
        pdf = pdf.sort_values(["ingested_at", "ts"], kind="mergesort")
        model = _model_for(model_table, symbol)
        reasons, accepted = _reasons(pdf), []
        for n, day in enumerate(pdf["_day"].astype("int64").tolist()):
            if reasons[n] is None and st["last_day"] is not None and day <= st["last_day"]:
                reasons[n] = "not_newer"
            if reasons[n] is None:
                st["last_day"] = day
                accepted.append(n)
        closes, volumes, days = (pdf[c].to_numpy()[accepted].tolist() for c in ("close", "volume", "_day"))
        features = _advance(st, closes, volumes)
        for row, day in zip(features, days[len(days) - len(features):]):
            row.update(kind="feature", symbol=symbol, day=day)
        rest = [n for n, reason in enumerate(reasons) if reason is not None]
        rejected = zip(reasons[rest], pdf["ts"].iloc[rest], pdf["ingested_at"].iloc[rest])
        rows = features + [{"kind": "rejected", "symbol": symbol, "reason": reason, "raw_ts": ts, "ingested_at": at} for reason, ts, at in rejected]
        if model is not None and features:
            rows += _forecasts(features, st, model)
        state.update((st["last_day"], st["count"], st["last_close"], st["ema12"], st["ema26"], st["avg_gain"],
                      st["avg_loss"], st["signal"], st["closes"], st["volumes"], st["recent"]))
        out = pd.DataFrame(rows, columns=[f.name for f in _OUT_FIELDS])
        for c, kind in (("reason", object), ("raw_ts", "datetime64[us]"), ("ingested_at", "datetime64[us]")):
            out[c] = out[c].astype(kind)  # without rejected rows it is a float column of NaN
        yield out

    return update


def feature_stream(spark: SparkSession, source: str, work: str, model_table: str | None = None, files_per_batch: int | None = None) -> dict[str, DataFrame]:
    """Run the bar stream in ``source`` to the end and return its side outputs.

    Returns ``{"feature": ..., "rejected": ..., "forecast": ...}`` read back from the table at
    ``{work}/out``, which is partitioned by kind. Restarts neither lose nor repeat rows.
    """
    stream = file_stream(spark, BARS, source, files_per_batch).withColumn("_day", utc_day_number(F.col("ts")))
    out = stream.groupBy("symbol").applyInPandasWithState(
        _make_updater(model_table), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    run_to_end(out, f"{work}/out", f"{work}/checkpoint", ("kind",))
    every = spark.read.schema(OUTPUT_SCHEMA).parquet(f"{work}/out")
    every = every.withColumn("ts", F.timestamp_micros(F.col("day") * F.lit(MICROS_PER_DAY)))
    return {k: every.where(F.col("kind") == k) for k in ("feature", "rejected", "forecast")}


def stream_feature_rows(outputs: dict[str, DataFrame]) -> DataFrame:
    return outputs["feature"].select("symbol", "ts", *FEATURE_ORDER)


def stream_forecast_rows(outputs: dict[str, DataFrame]) -> DataFrame:
    return outputs["forecast"].select("symbol", "ts", "version", "output", "predicted_price")
