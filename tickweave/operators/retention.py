"""Retention periods: how long logged rows may be kept, and rewriting tables without older ones."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.functions.timecols import utc_date
from tickweave.sources.replaced import replace_table
from tickweave.sources.tables import read_table, scratch_path

#: Days that the data-protection plan grants each log.
RETENTION_DAYS = {"requests": 30, "gauge_samples": 15}
AS_OF = datetime(2025, 7, 10, 12)


def expired(ts: Column, days: int, as_of: datetime) -> Column:
    """Whether ``ts`` lies more than ``days`` times 24 hours before ``as_of``, a time in UTC. No time never expires."""
    limit = (as_of - timedelta(days=days) - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    return F.coalesce(ts < F.timestamp_micros(F.lit(limit)), F.lit(False))


def retention_report(rows: DataFrame, days: int, as_of: datetime) -> DataFrame:
    """``(day, stored, expired)`` per UTC day of ``ts``; reads that column alone."""
    counted = rows.where("ts IS NOT NULL").groupBy(utc_date(F.col("ts")).alias("day"))
    return counted.agg(F.count("*").alias("stored"), F.count_if(expired(F.col("ts"), days, as_of)).alias("expired"))


def drop_expired(rows: DataFrame, days: int, as_of: datetime, path: str) -> DataFrame:
    """Write the rows still within their period as the next version of the table at ``path``.

    The table is partitioned by day, so later runs read no day that has expired whole. A day
    with very many rows is written by several tasks. Kept rows stay as they are, copies included.
    """
    kept = rows.where(~expired(F.col("ts"), days, as_of)).withColumn("day", utc_date(F.col("ts")))
    return replace_table(kept.hint("rebalance", "day"), path, ("day",)).drop("day")


def enforce_retention(tables: dict[str, DataFrame], out: str, as_of: datetime = AS_OF) -> DataFrame:
    """Apply each table's period: kept rows go to ``{out}/{name}``, the counts are returned.

    Returns ``(table_name, day, stored, expired)``. A second run on the kept rows with the same
    ``as_of`` removes nothing.
    """
    reports = None
    for name, rows in tables.items():
        drop_expired(rows, RETENTION_DAYS[name], as_of, f"{out}/{name}")
        report = retention_report(rows, RETENTION_DAYS[name], as_of).select(F.lit(name).alias("table_name"), "day", "stored", "expired")
        reports = report if reports is None else reports.union(report)
    return reports


def log_retention_run(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the request log and the scraped gauges without the rows past their retention period."""
    return enforce_retention({name: read_table(spark, folder, name) for name in RETENTION_DAYS}, scratch_path(spark, "retained-logs"))


RETENTION_SQL = """
SELECT 'requests' AS table_name, CAST(ts AS DATE) AS day, count(*) AS stored,
    count(*) FILTER (WHERE ts < TIMESTAMP '2025-06-10 12:00:00') AS expired
FROM requests GROUP BY ALL
UNION ALL
SELECT 'gauge_samples', CAST(ts AS DATE), count(*), count(*) FILTER (WHERE ts < TIMESTAMP '2025-06-25 12:00:00')
FROM gauge_samples GROUP BY ALL
"""
