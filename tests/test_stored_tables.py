"""Tables that jobs replace, thin out or append to, on rows built here."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from tickweave.operators.forecast import append_forecast_log
from tickweave.operators.registry import promote_models
from tickweave.operators.retention import drop_expired, retention_report
from tickweave.sources.bars import write_clean_bars
from tickweave.sources.replaced import current_table, replace_table
from tickweave.sources.tables import scratch_path

DAY = datetime(2025, 6, 10)


def test_promotion_replaces_the_registry_once(spark):
    path = scratch_path(spark, "registry")
    versions = [("a", 1, "r1", "Production"), ("a", 2, "r2", "None"), ("b", 1, "r3", "Production"), ("b", 2, "r4", "Staging"), ("c", 1, "r5", "None")]
    registry = spark.createDataFrame([(*v, DAY) for v in versions], "model_name string, version int, run_id string, stage string, created_at timestamp")
    errors = {"r1": 2.0, "r2": 1.0, "r3": 1.0, "r4": 0.999}
    metrics = spark.createDataFrame([(r, "test_rmse", 1, v, DAY) for r, v in errors.items()], "run_id string, key string, step long, value double, logged_at timestamp")
    want = {("a", 1): "Production", ("a", 2): "Production", ("b", 1): "Production", ("b", 2): "Staging", ("c", 1): "Production"}
    for _ in range(2):
        assert {(r.model_name, r.version): r.stage for r in promote_models(registry, metrics, path).collect()} == want


def test_a_version_left_unfinished_is_not_read(spark):
    path = scratch_path(spark, "replaced")
    table = spark.range(3).toDF("n")
    assert current_table(spark, path, table.schema) is None
    replace_table(table, path)
    fail = F.udf(lambda n: 1 // (n - 2), "long")  # made to stop halfway
    with pytest.raises(Exception, match="division"):
        replace_table(table.select(fail("n").alias("n")), path)
    assert current_table(spark, path, table.schema).count() == 3
    replace_table(current_table(spark, path, table.schema).where("n > 0"), path)
    assert current_table(spark, path, table.schema).count() == 2


def test_retention_keeps_the_limit_and_removes_nothing_twice(spark):
    limit = datetime(2025, 6, 10, 12)
    times = [limit, limit - timedelta(microseconds=1), limit - timedelta(days=3), limit + timedelta(days=1), limit, None]
    rows = spark.createDataFrame([(t, n % 4) for n, t in enumerate(times)], "ts timestamp, n int")
    as_of, path = limit + timedelta(days=30), scratch_path(spark, "retention")
    report = {(r.day.isoformat(), r.stored, r.expired) for r in retention_report(rows, 30, as_of).collect()}
    assert report == {("2025-06-10", 3, 1), ("2025-06-07", 1, 1), ("2025-06-11", 1, 0)}
    kept = drop_expired(rows, 30, as_of, path)
    assert sorted(map(str, kept.collect())) == sorted(str(r) for r in rows.collect() if r.ts is None or r.ts >= limit)
    assert retention_report(kept, 30, as_of).where("expired > 0").count() == 0


def test_clean_bars_have_utc_years_in_every_session_zone(spark):
    at = F.timestamp_micros(F.lit(1735689600000000))  # 2025-01-01 00:00 UTC
    one = F.lit(1.0)
    raw = spark.range(1).select(F.lit("A").alias("symbol"), at.alias("ts"), *[one.alias(c) for c in ("open", "high", "low", "close", "adj_close", "volume")], F.lit("made up").alias("source"), at.alias("ingested_at"))
    zone, path = spark.conf.get("spark.sql.session.timeZone"), scratch_path(spark, "clean-bars")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        write_clean_bars(raw, path)
        assert [r.year for r in spark.read.parquet(path).collect()] == [2025]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_forecast_log_continues_its_ids(spark):
    path = scratch_path(spark, "log")
    published = spark.createDataFrame(
        [("A", DAY, 5.0, 6.0, 5, "3"), ("B", DAY, None, None, 5, "1")],
        "symbol string, as_of timestamp, current_price double, predicted_price double, horizon_days int, model_version string",
    )
    bars = spark.createDataFrame([("A", DAY, 5.0), ("B", DAY, 7.0), ("B", DAY - timedelta(days=1), 8.0)], "symbol string, ts timestamp, close double")
    for runs in (1, 2):
        added = append_forecast_log(published, bars, path)
        assert {(r.symbol, r.current_price, r.predicted_price) for r in added.collect()} == {("A", 5.0, 6.0), ("B", 7.0, None)}
        log = spark.read.parquet(path)
        assert log.count() == log.select("forecast_id").distinct().count() == 2 * runs
