"""Values of samples, rolling drift, snapshots, fingerprints, Q-Q lines and the chunk index, worked out directly on made-up rows."""

from __future__ import annotations

import statistics
from datetime import datetime, timedelta

import numpy as np
import pytest
from tickweave.operators.indicators import FEATURE_ORDER, snapshot
from tickweave.operators.prepare import dataset_fingerprints, training_samples
from tickweave.operators.stats import normal_qq
from tickweave.sources.bars import validate_bars
from tickweave.sources.schemas import TABLES

START = datetime(2024, 1, 1)


def _features(spark, values: np.ndarray):
    rows = [("A", START + timedelta(days=n), *map(float, row)) for n, row in enumerate(values)]
    return spark.createDataFrame(rows, ", ".join(["symbol string", "ts timestamp", *[f"{c} double" for c in FEATURE_ORDER]]))


def test_training_samples_hold_scaled_windows(spark):
    values = np.random.default_rng(2).normal(50, 9, (30, len(FEATURE_ORDER)))
    values[:, 3] = 7.0
    span = np.ptp(values, axis=0)
    scaled = (values - values.min(0)) / np.where(span == 0, 1, span)
    got = sorted(training_samples(_features(spark, values), length=6, horizon=2).collect(), key=lambda r: r.seq_no)
    count = 30 - 6 - 2 + 1
    assert [r.seq_no for r in got] == list(range(count))
    for s, r in enumerate(got):
        np.testing.assert_allclose(r.x, scaled[s : s + 6], rtol=1e-6, atol=1e-7)
        assert r.y == pytest.approx(scaled[s + 7, 0], rel=1e-6, abs=1e-7)
        assert (r.end_ts, r.target_ts) == (START + timedelta(days=s + 5), START + timedelta(days=s + 7))
        assert r.split == ("train" if s < int(count * 0.8) else "val" if s < int(count * (0.8 + 0.1)) else "test")


def _psi(ref: np.ndarray, cur: np.ndarray) -> float:
    edges = [-np.inf, *np.quantile(ref, np.arange(1, 10) / 10), np.inf]
    share = lambda side: np.array([((side >= a) & (side < b)).sum() + 1 for a, b in zip(edges, edges[1:])]) / (len(side) + 10)
    r, c = share(ref), share(cur)
    return float(((c - r) * np.log(c / r)).sum())


def _bars(spark, closes: list[float], days: int = 1):
    rows = [("A", START + timedelta(days=n * days), c, c, c, c, c, 10.0 * n, "made up", START) for n, c in enumerate(closes)]
    return spark.createDataFrame(rows, TABLES["bars"])


def test_snapshot_of_the_last_month(spark):
    closes = [float(n) for n in range(1, 61)]  # 1 January to 29 February
    row = snapshot(_bars(spark, closes)).first()
    recent = closes[29:]  # from 30 January on
    assert (row.last_ts, row.last_close, row.n_bars, row.sma_50) == (START + timedelta(days=59), 60.0, len(recent), None)
    assert (row.avg_close_20, row.avg_volume_20) == (statistics.mean(closes[-20:]), 10 * statistics.mean(range(40, 60)))
    assert row.change_pct == pytest.approx(100 / 59)
    assert row.change_since_start_pct == pytest.approx((60 / recent[0] - 1) * 100)


def test_fingerprint_depends_on_values_and_not_on_order(spark):
    bars = _bars(spark, [1.0, 2.0, 3.0])
    tag = lambda rows: tuple(dataset_fingerprints(rows).first())
    assert tag(bars) == tag(bars.orderBy("close", ascending=False).repartition(3))
    assert len({tag(bars)[1], tag(_bars(spark, [1.0, 2.0, 3.5]))[1], tag(bars.union(bars))[1], tag(bars.limit(2))[1]}) == 4


def test_qq_line_of_normal_quantiles_is_the_distribution(spark):
    n, normal = 99, statistics.NormalDist()
    places = [1 - 0.5 ** (1 / n), *[(i - 0.3175) / (n + 0.365) for i in range(2, n)], 0.5 ** (1 / n)]
    rows = spark.createDataFrame([("A", 3.0 + 2.0 * normal.inv_cdf(p)) for p in reversed(places)], "symbol string, daily_return double")
    got = sorted(normal_qq(rows).collect(), key=lambda r: r.i)
    assert [r.theoretical for r in got] == pytest.approx([normal.inv_cdf(p) for p in places], abs=1e-7)
    assert (got[0].slope, got[0].intercept) == (pytest.approx(2.0), pytest.approx(3.0))


def test_bars_without_rows_or_columns_are_refused(spark):
    bars = _bars(spark, [1.0])
    assert validate_bars(bars) is bars
    with pytest.raises(ValueError, match="volume"):
        validate_bars(bars.drop("volume"))
    with pytest.raises(ValueError, match="empty"):
        validate_bars(bars.limit(0))
