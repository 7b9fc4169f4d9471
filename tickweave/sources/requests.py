"""The API request log: de-duplicated, normalised and appended idempotently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.functions.text import is_blank, strip_ws
from tickweave.functions.timecols import utc_date
from tickweave.sources.bars import DEFAULT_TICKER
from tickweave.sources.tables import read_table

DEFAULT_HORIZON = 5
PREDICT = "/predict"

REQUEST_COLUMNS = (
    "request_id",
    "ts",
    "received_at",
    "day",
    "endpoint",
    "ticker",
    "horizon_days",
    "status",
    "http_status",
    "latency_s",
    "model_version",
)


def normalise_ticker(ticker: Column, endpoint: Column) -> Column:
    """Trimmed, upper-cased ticker with ``.SA`` added when it has no dot.

    A null or blank ticker on a forecast request is the service default; elsewhere null.
    """
    t = F.upper(strip_ws(ticker))
    named = F.when(t.contains("."), t).otherwise(F.concat(t, F.lit(".SA")))
    blank = is_blank(ticker)
    return F.when(blank & (endpoint == PREDICT), F.lit(DEFAULT_TICKER)).when(blank, F.lit(None)).otherwise(named)


def distinct_requests(raw: DataFrame) -> DataFrame:
    """One row per request_id. Logged copies are identical, so any one is kept.

    ``dropDuplicates`` plans as a hash aggregate with a map-side partial step, so a
    request logged many times costs one row per task before the shuffle.
    """
    return raw.dropDuplicates(["request_id"])


def load_requests(raw: DataFrame) -> DataFrame:
    """The request log once per request with normalised ticker, default horizon and UTC day."""
    req = distinct_requests(raw)
    horizon = F.when(F.col("horizon_days").isNull() & (F.col("endpoint") == PREDICT), F.lit(DEFAULT_HORIZON)).otherwise(
        F.col("horizon_days")
    )
    return req.select(
        "request_id",
        "ts",
        "received_at",
        utc_date(F.col("ts")).alias("day"),
        "endpoint",
        normalise_ticker(F.col("ticker"), F.col("endpoint")).alias("ticker"),
        horizon.cast("int").alias("horizon_days"),
        "status",
        "http_status",
        "latency_s",
        "model_version",
    )


def request_log_load(spark: SparkSession, folder: str) -> DataFrame:
    """The request log loaded once per request_id and normalised."""
    return load_requests(read_table(spark, folder, "requests"))


def append_request_log(spark: SparkSession, raw: DataFrame, table_path: str) -> None:
    """Append newly seen requests to a day-partitioned table.

    Requests already stored are skipped with an anti-join on request_id, so re-loading
    the same log, or an overlapping one, adds nothing twice, and a rerun after a stop
    (Spark commits a write job's files atomically) only adds what is still missing.
    """
    fresh = load_requests(raw)
    jvm_fs = spark._jvm.org.apache.hadoop.fs
    hpath = jvm_fs.Path(table_path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        stored = spark.read.parquet(table_path).select("request_id")
        fresh = fresh.join(stored, "request_id", "left_anti")
    # Rebalancing gathers each day's rows and splits a busy day over several tasks by size.
    fresh.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(table_path)


# Reference SQL (DuckDB) for the request log rules.
REQUESTS_CTE = """
req AS (
    SELECT request_id, ts, received_at, CAST(timezone('UTC', ts) AS DATE) AS day, endpoint,
        CASE
            WHEN ticker IS NULL OR regexp_full_match(ticker, '\\s*') THEN CASE WHEN endpoint = '/predict' THEN 'QASGV3.SA' END
            WHEN contains(upper(trim(ticker)), '.') THEN upper(trim(ticker))
            ELSE upper(trim(ticker)) || '.SA'
        END AS ticker,
        CAST(CASE WHEN horizon_days IS NULL AND endpoint = '/predict' THEN 5 ELSE horizon_days END AS INTEGER) AS horizon_days,
        status, http_status, latency_s, model_version, raw_ticker, raw_horizon
    FROM (SELECT *, ticker AS raw_ticker, horizon_days AS raw_horizon,
            row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS k FROM requests) WHERE k = 1
)
"""

REQUEST_LOG_SQL = (
    "WITH " + REQUESTS_CTE + " SELECT request_id, ts, received_at, day, endpoint, ticker, horizon_days, status, "
    "http_status, latency_s, model_version FROM req"
)
