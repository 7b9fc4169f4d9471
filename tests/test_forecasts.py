"""Forecasts, backtests and replayed requests on made-up bars and models with worked-out values."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickweave.functions.lstm import lstm_forward
from tickweave.operators import forecast
from tickweave.operators.ablation import feature_reliance
from tickweave.operators.forecast import backtest, publish_forecasts, replay_requests, score_feature_windows
from tickweave.operators.indicators import FEATURE_ORDER, feature_rows
from tickweave.sources.schemas import TABLES

START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _bars(spark, lengths: dict[str, int], until: datetime = START + timedelta(days=400)):
    rows = []
    for symbol, days in lengths.items():
        for n in range(days):
            close = 20.0 + n % 7 + 0.01 * n
            rows.append((symbol, until - timedelta(days=days - n), close, close + 1, close - 1, close, close, 1000.0 + n, "vendor_a", until))
    return spark.createDataFrame(rows, TABLES["bars"])


def _model(symbol: str, version: int, length: int = 5, horizon: int = 3, scale: float = 0.1, constant: float | None = None, created: datetime = START, seed: int = 1):
    """A tiny forecaster; with ``constant`` it always gives that output."""
    rng, hidden = np.random.default_rng(seed), 2
    shapes = {"lstm.weight_ih_l0": (8, 14), "lstm.weight_hh_l0": (8, hidden), "lstm.bias_ih_l0": (8,), "lstm.bias_hh_l0": (8,), "fc.weight": (1, hidden), "fc.bias": (1,)}
    values = {name: (rng.normal(size=shape) if constant is None else np.zeros(shape)).astype(np.float32) for name, shape in shapes.items()}
    if constant is not None:
        values["fc.bias"][:] = constant
    row = {
        "symbol": symbol, "version": version, "created_at": created, "hidden_size": hidden, "num_layers": 1, "bidirectional": False,
        "sequence_length": length, "prediction_horizon": horizon, "feature_columns": list(FEATURE_ORDER),
        "scaler": [{"feature": f, "data_min": 0.0, "data_max": 1.0, "scale": scale, "offset": -0.5} for f in FEATURE_ORDER],
        "weights": [{"name": n, "shape": list(shapes[n]), "values": v.ravel().tolist()} for n, v in values.items()],
    }
    return tuple(row[f.name] for f in TABLES["checkpoints"].fields)


def _plain_output(x, w) -> float:
    """One window through the network, number by number."""
    sigmoid = lambda v: 1 / (1 + math.exp(-v))
    size = w["lstm.weight_hh_l0"].shape[1]
    h, c = [0.0] * size, [0.0] * size
    for step in x:
        z = [sum(a * b for a, b in zip(w["lstm.weight_ih_l0"][k], step)) + sum(a * b for a, b in zip(w["lstm.weight_hh_l0"][k], h)) + w["lstm.bias_ih_l0"][k] + w["lstm.bias_hh_l0"][k] for k in range(4 * size)]
        c = [sigmoid(z[size + k]) * c[k] + sigmoid(z[k]) * math.tanh(z[2 * size + k]) for k in range(size)]
        h = [sigmoid(z[3 * size + k]) * math.tanh(c[k]) for k in range(size)]
    return sum(a * b for a, b in zip(w["fc.weight"][0], h)) + w["fc.bias"][0]


def test_scores_of_every_window(spark, monkeypatch):
    monkeypatch.setattr(forecast, "WINDOW_BATCH", 4)
    model = _model("A", 3, scale=0.001)
    ckpts = spark.createDataFrame([model, model], TABLES["checkpoints"])
    features = feature_rows(_bars(spark, {"A": 75, "B": 70}))
    rows = features.where("symbol = 'A'").orderBy("ts").collect()
    weights = {w["name"]: np.array(w["values"]).astype(np.float32).astype(float).reshape(w["shape"]) for w in model[-1]}
    got = {r.end_ts: r for r in score_feature_windows(features, ckpts, chunk=9).collect()}
    assert len(got) == len(rows) - 4
    for end in range(4, len(rows)):
        want = _plain_output([[rows[i][f] * 0.001 - 0.5 for f in FEATURE_ORDER] for i in range(end - 4, end + 1)], weights)
        found = got[rows[end].ts]
        assert (found.symbol, found.version) == ("A", 3)
        assert found.output == pytest.approx(want) and found.predicted_price == pytest.approx((want + 0.5) / 0.001)


@pytest.mark.parametrize("chunk", [6, 4096])
def test_backtest_of_a_constant_forecast(spark, monkeypatch, chunk):
    monkeypatch.setattr(forecast.scored_outcomes, "__defaults__", (chunk,))
    bars = _bars(spark, {"A": 80, "B": 52})
    closes = [(r.ts, r.close) for r in feature_rows(bars).where("symbol = 'A'").orderBy("ts").collect()]
    made = closes[15][0].replace(tzinfo=timezone.utc)
    ckpts = spark.createDataFrame([_model("A", 1, constant=1.8, created=made), _model("B", 1, constant=1.0)], TABLES["checkpoints"])
    got = {r.period: r for r in backtest(feature_rows(bars), ckpts).collect()}
    price, counted = 23.0, range(4, len(closes) - 3)  # (1.8 + 0.5) / 0.1
    assert set(got) == {"before", "after"}
    for period, r in got.items():
        pairs = [(closes[i][1], closes[i + 3][1]) for i in counted if (i < 15) == (period == "before")]
        sign = lambda v: (v > 0) - (v < 0)
        assert (r.symbol, r.version, r.n) == ("A", 1, len(pairs))
        assert r.mae == pytest.approx(np.mean([abs(price - a) for _, a in pairs]), rel=1e-6)
        assert r.rmse == pytest.approx(np.sqrt(np.mean([(price - a) ** 2 for _, a in pairs])), rel=1e-6)
        assert r.mape == pytest.approx(np.mean([100 * abs(price - a) / a for _, a in pairs]), rel=1e-6)
        assert r.naive_mae == pytest.approx(np.mean([abs(b - a) for b, a in pairs]))
        assert r.direction_accuracy == pytest.approx(np.mean([sign(price - b) == sign(a - b) for b, a in pairs]))


@pytest.mark.parametrize("chunk", [6, 4096])
def test_reliance_on_each_feature(spark, chunk):
    model = _model("A", 2, scale=0.01)
    features = feature_rows(_bars(spark, {"A": 66, "B": 70}))
    rows = features.where("symbol = 'A'").orderBy("ts").collect()
    weights = {w["name"]: np.array(w["values"]).astype(np.float32).astype(float).reshape(w["shape"]) for w in model[-1]}
    values = np.array([[r[f] for f in FEATURE_ORDER] for r in rows])

    def error(values):
        squares = []
        for end in range(4, len(rows) - 3):
            output = _plain_output((values[end - 4 : end + 1] * 0.01 - 0.5).tolist(), weights)
            squares.append(((output + 0.5) / 0.01 - rows[end + 3].close) ** 2)
        return math.sqrt(np.mean(squares))

    ckpts = spark.createDataFrame([model, model, _model("GONE", 1)], TABLES["checkpoints"])
    got = {r.feature: r for r in feature_reliance(features, ckpts, chunk).collect()}
    assert set(got) == set(FEATURE_ORDER)
    for at, feature in enumerate(FEATURE_ORDER):
        silent = values.copy()
        silent[:, at] = values[:, at].mean()
        assert (got[feature].symbol, got[feature].version) == ("A", 2)
        assert got[feature].rmse == pytest.approx(error(values), rel=1e-7)
        assert got[feature].rmse_without == pytest.approx(error(silent), rel=1e-7)
    assert feature_reliance(features, ckpts.limit(0)).count() == 0


def test_replayed_requests_get_the_answer_of_their_day(spark):
    bars = _bars(spark, {"A": 300, "SHORT": 40, "BROKEN": 200, "NOMODEL": 200})
    broken = list(_model("BROKEN", 1))
    broken[-1] = broken[-1][:3]
    ckpts = spark.createDataFrame([_model("A", 9, seed=2), _model("A", 10), _model("SHORT", 1), _model("GONE", 1), tuple(broken)], TABLES["checkpoints"])
    day, early = date(2025, 1, 20), date(2024, 12, 31)
    asked = [("A", day, 5), ("A", day, 30), ("A", early, 1), ("A", day, 31), ("A", day, 0), ("SHORT", day, 5), ("BROKEN", day, 5), ("NOMODEL", day, 5), ("GONE", day, 5), ("NOMODEL", day, 99)]
    table = spark.createDataFrame([(n, "/predict", *r) for n, r in enumerate(asked)] + [(99, "/agent", "A", day, 5)], "request_id long, endpoint string, ticker string, day date, horizon_days int")
    got = {r.request_id: r for r in replay_requests(table, bars, ckpts).collect()}
    assert [got[n].http_status for n in range(len(asked))] == [200, 200, 200, 422, 422, 500, 500, 503, 404, 422] and len(got) == len(asked)
    assert all(tuple(r)[3:] == (None,) * 4 for r in got.values() if r.http_status != 200)
    assert tuple(got[0])[2:] == tuple(got[1])[2:]
    for n, when in ((0, day), (2, early)):
        # The forecast published on that morning from half a year of bars. Publishing counts from the last bar.
        since = date(when.year - (when.month <= 6), (when.month + 5) % 12 + 1, 30 if when == early else when.day)
        known = bars.where((F.col("ts") < F.lit(when.isoformat() + " 00:00:00").cast("timestamp")) & (F.col("ts") > F.lit(since.isoformat() + " 00:00:00").cast("timestamp")))
        want = publish_forecasts(known, ckpts, months=12).where("symbol = 'A'").first()
        assert (got[n].as_of, got[n].current_price, got[n].model_version) == (want.as_of, want.current_price, "10")
        assert got[n].predicted_price == pytest.approx(want.predicted_price, rel=1e-9)
