"""The feature contract on unscreened bars, and daily drift alerts, on rows built here."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from tickweave.operators.indicators import feature_quarantine, feature_violation_counts, unscreened_features

BARS = "symbol string, ts timestamp, open double, high double, low double, close double, adj_close double, volume double, source string, ingested_at timestamp"


def _wilder(closes: list[float]) -> float:
    gain = loss = 0.0
    for before, now in zip(closes, closes[1:]):
        gain += (max(now - before, 0.0) - gain) / 14
        loss += (max(before - now, 0.0) - loss) / 14
    return 100.0 - 100.0 / (1 + gain / loss)


def test_feature_contract_counts_bad_rows_and_skips_missing_closes(spark):
    start = datetime(2024, 1, 1)
    closes = [10.0 + (n * 7 % 5) for n in range(20)]
    closes[3], closes[5], closes[8] = None, float("nan"), -1.0
    volumes = [100.0] * 20
    volumes[8], volumes[9] = None, -5.0
    rows = [("A", start + timedelta(days=n), 1.0, 1.0, 1.0, closes[n], 1.0, volumes[n], "made up", start) for n in range(20)]
    found = unscreened_features(spark.createDataFrame(rows, BARS)).cache()
    counts = {r["rule"]: (r["violations"], r["rows"]) for r in feature_violation_counts(found).collect()}
    assert counts == {"close_positive": (3, 20), "volume_nonnegative": (2, 20), "rsi_range": (0, 20)}
    failed = {(r["ts"] - start).days: r["failed_rules"] for r in feature_quarantine(found).collect()}
    assert failed == {3: ["close_positive"], 5: ["close_positive"], 8: ["close_positive", "volume_nonnegative"], 9: ["volume_nonnegative"]}
    priced = [c for c in closes if c is not None and c == c]
    rsi = [r["rsi_14"] for r in found.orderBy("ts").collect()]
    assert rsi[:15] == [None] * 15 and None not in rsi[15:]  # two bars have no close
    assert rsi[-1] == pytest.approx(_wilder(priced), abs=1e-9)
