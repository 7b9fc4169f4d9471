"""Numeric building blocks checked against direct computations on small data built here."""

from __future__ import annotations

import math
import statistics

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickweave.functions.chunks import slices
from tickweave.functions.lstm import lstm_forward
from tickweave.functions.normal import normal_quantile
from tickweave.functions.quantiles import exact_quantiles
from tickweave.functions.recurrence import exponential_smoothing
from tickweave.operators.stats import adf, mackinnon_p
from tickweave.streaming import features


def _direct_ema(x, a):
    e = np.empty(len(x))
    e[0] = x[0]
    for i in range(1, len(x)):
        e[i] = (1 - a) * e[i - 1] + a * x[i]
    return e


def test_exact_quantiles_equal_percentile(spark):
    rng = np.random.default_rng(5)
    shares = [i / 10 for i in range(1, 10)] + [0.0, 1.0, 0.999]
    for values in (rng.lognormal(size=3001).tolist(), rng.integers(0, 4, 500).astype(float).tolist(), [1e-300, 5.0, 5.0, 1e300], [2.5], [*rng.normal(size=70).tolist(), None, float("nan")]):
        rows = spark.createDataFrame([(v,) for v in values], "v double")
        want = rows.where("v IS NOT NULL AND NOT isnan(v)").agg(F.percentile("v", F.array(*map(F.lit, shares)))).first()[0]
        assert exact_quantiles(rows, "v", shares) == want
    assert exact_quantiles(rows.limit(0), "v", shares) == []


def test_blocked_smoothing_matches_recurrence(spark):
    rng = np.random.default_rng(7)
    rows = []
    series = {"long": 1500 + rng.normal(0, 5, 1300).cumsum(), "short": rng.normal(0, 1, 3), "flat": np.full(600, 20.99)}
    for sym, xs in series.items():
        rows += [(sym, i + 1, float(v)) for i, v in enumerate(xs)]
    df = spark.createDataFrame(rows, "symbol string, rn long, x double").withColumn("x1", F.first("x").over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.partitionBy("symbol").orderBy("rn")))
    out = exponential_smoothing(df, [("x", 2 / 13, "e12"), ("x", 0.01, "slow")], ["symbol"], "rn", anchors={"x": "x1"}).toPandas()
    for sym, xs in series.items():
        got = out[out.symbol == sym].sort_values("rn")
        for col, a in (("e12", 2 / 13), ("slow", 0.01)):
            np.testing.assert_allclose(got[col].to_numpy(), _direct_ema(xs, a), rtol=1e-11)
    flat = out[out.symbol == "flat"]
    assert flat.e12.nunique() == 1 and flat.slow.nunique() == 1


def test_normal_quantile_matches_python(spark):
    ps = [1e-10, 0.001, 0.02425, 0.1, 0.3175, 0.5, 0.77, 0.975, 0.999999]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r.z for r in df.select(normal_quantile(F.col("p")).alias("z")).collect()]
    want = [statistics.NormalDist().inv_cdf(p) for p in ps]
    np.testing.assert_allclose(got, want, rtol=1e-12, atol=1e-12)


def test_lstm_forward_matches_a_step_by_step_cell():
    rng = np.random.default_rng(0)
    shapes = {"lstm.weight_ih_l0": (8, 3), "lstm.weight_hh_l0": (8, 2), "lstm.bias_ih_l0": (8,), "lstm.bias_hh_l0": (8,), "fc.weight": (1, 2), "fc.bias": (1,)}
    w = {k: rng.normal(size=shape) for k, shape in shapes.items()}
    x = rng.normal(size=(4, 6, 3))
    h, c = np.zeros((4, 2)), np.zeros((4, 2))
    for t in range(6):
        gates = x[:, t] @ w["lstm.weight_ih_l0"].T + h @ w["lstm.weight_hh_l0"].T + w["lstm.bias_ih_l0"] + w["lstm.bias_hh_l0"]
        i, f, o = (1 / (1 + np.exp(-gates[:, a : a + 2])) for a in (0, 2, 6))
        c = f * c + i * np.tanh(gates[:, 4:6])
        h = o * np.tanh(c)
    np.testing.assert_allclose(lstm_forward(x, w, 1), h @ w["fc.weight"][0] + w["fc.bias"][0], rtol=1e-12)


def test_smoothed_ratio_survives_a_long_flat_stretch(spark):
    moves = np.concatenate([np.random.default_rng(5).normal(size=300), np.zeros(1300)])
    gain, loss = np.maximum(moves, 0), np.maximum(-moves, 0)
    rows = [("s", n + 1, float(g), float(v)) for n, (g, v) in enumerate(zip(gain, loss))]
    df = spark.createDataFrame(rows, "symbol string, rn long, gain double, loss double")
    out = exponential_smoothing(df, [("gain", 1 / 14, "up"), ("loss", 1 / 14, "down")], ["symbol"]).toPandas().sort_values("rn")
    up, down = _direct_ema(gain, 1 / 14), _direct_ema(loss, 1 / 14)
    with np.errstate(invalid="ignore", divide="ignore"):
        np.testing.assert_allclose(out.up / (out.up + out.down), up / (up + down), rtol=1e-9)


def test_adf_does_not_depend_on_the_scale():
    volumes = np.random.default_rng(1).normal(5, 2, 400)
    assert adf(volumes * 1e8)[0] == pytest.approx(adf(volumes)[0], rel=1e-6)
    assert adf(np.full(50, 3.0)) is None


def test_adf_separates_random_walk_and_noise():
    rng = np.random.default_rng(42)
    walk = rng.normal(size=500).cumsum()
    noise = rng.normal(size=500)
    assert adf(walk)[1] > 0.05
    assert adf(noise)[1] < 0.01
    assert abs(mackinnon_p(-2.86) - 0.05) < 0.005
    assert mackinnon_p(-20) == 0.0 and mackinnon_p(3) == 1.0
    assert adf(np.arange(3.0)) is None


def test_pandas_is_available():
    assert math.isfinite(float(pd.Series([1.0, 2.0]).mean()))


def test_slices_hold_all_rows_in_order_and_no_more_than_asked():
    batches = [pa.record_batch({"n": list(range(a, b))}) for a, b in ((0, 5), (5, 5), (5, 12))]
    parts = [part.column("n").to_pylist() for part in slices(batches, 3)]
    assert max(map(len, parts)) == 3 and sum(parts, []) == list(range(12))


def test_stream_windows_are_scored_together_as_one_by_one(monkeypatch):
    rng, calls = np.random.default_rng(4), []
    shapes = {"lstm.weight_ih_l0": (8, 2), "lstm.weight_hh_l0": (8, 2), "lstm.bias_ih_l0": (8,), "lstm.bias_hh_l0": (8,), "fc.weight": (1, 2), "fc.bias": (1,)}
    model = {"version": 1, "sequence_length": 4, "num_layers": 1, "bidirectional": False, "feature_columns": ["close", "volume"],
             "scaler": [{"feature": c, "scale": 0.5, "offset": 0.1} for c in ("close", "volume")], "weights": {name: rng.normal(size=shape) for name, shape in shapes.items()}}
    rows = [{"symbol": "A", "day": day, **dict.fromkeys(features.FEATURE_ORDER, float(rng.normal()))} for day in range(30)]
    monkeypatch.setattr(features, "lstm_forward", lambda x, *rest: calls.append(len(x)) or lstm_forward(x, *rest))
    together = features._forecasts(rows, {"recent": []}, model)
    assert calls == [27] and [r["day"] for r in together] == list(range(3, 30))
    state = {"recent": []}
    single = [forecast for row in rows for forecast in features._forecasts([row], state, model)]
    assert [r["day"] for r in single] == [r["day"] for r in together]
    np.testing.assert_allclose([r["output"] for r in single], [r["output"] for r in together], rtol=1e-12)


def test_stream_features_of_many_bars_equal_those_bar_by_bar(monkeypatch):
    rng, calls, windows = np.random.default_rng(5), [], features.sliding_window_view
    closes, volumes = rng.lognormal(3, 0.1, 130).tolist(), rng.integers(0, 9, 130).astype(float).tolist()
    start = {"count": 0, "closes": [], "volumes": [], **dict.fromkeys(features._SMOOTHED)}
    one, many = dict(start), dict(start)
    single = [row for bar in zip(closes, volumes) for row in features._advance(one, [bar[0]], [bar[1]])]
    monkeypatch.setattr(features, "sliding_window_view", lambda *a: calls.append(a) or windows(*a))
    assert features._advance(many, closes, volumes) == single and many == one
    assert len(calls) == 3 and len(single) == 130 - features.WARMUP + 1
    assert single[-1]["sma_50"] == np.mean(closes[-50:]) and single[-1]["volume_sma_20"] == np.mean(volumes[-20:])
    assert single[-1]["bollinger_upper"] == np.mean(closes[-20:]) + 2 * np.std(closes[-20:])


def test_stream_bars_are_rejected_for_their_first_bad_column():
    nan, inf = math.nan, math.inf
    bars = pd.DataFrame([(1, 1, 1, 1, 0), (0, nan, 1, 1, 1), (1, 1, 1, nan, -1), (1, 1, 1, 1, nan), (inf, 1, -1, 1, 1)], columns=["open", "high", "low", "close", "volume"])
    assert features._reasons(bars).tolist() == [None, "open_not_positive", "close_not_positive", "volume_negative", "low_not_positive"]
