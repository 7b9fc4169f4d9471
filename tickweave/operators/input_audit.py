"""Published forecasts whose input bars have changed since they were made."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweave.functions.timecols import shift_months_utc, utc_date
from tickweave.operators.forecast import LOOKBACK_MONTHS
from tickweave.sources.bars import CLEAN_BARS_CTE, RULES_SQL, latest_versions
from tickweave.sources.tables import read_table


def superseded_bars(raw: DataFrame) -> DataFrame:
    """For each symbol and day, the spans of time in which the clean bar was another than it is now.

    ``since`` is null for the span before the day's first arrival, and ``until`` is when it ended.
    ``change`` tells what happened to the bar after it: added, corrected or withdrawn.
    """
    arrivals = Window.partitionBy("symbol", "ts").orderBy("ingested_at")
    whole = arrivals.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bar = F.when(F.expr(RULES_SQL), F.struct("close", "volume"))
    versions = latest_versions(raw, each_arrival=True).select("symbol", "ts", "ingested_at", bar.alias("bar"))
    before = lambda column: F.lag(column).over(arrivals)
    spans = versions.select("symbol", "ts", before("ingested_at").alias("since"), F.col("ingested_at").alias("until"), before("bar").alias("former"), F.last("bar").over(whole).alias("latest"))
    change = F.when(F.col("former").isNull(), "added").when(F.col("latest").isNull(), "withdrawn").otherwise("corrected")
    return spans.where("NOT former <=> latest").select("symbol", "ts", "since", "until", change.alias("change"))


def changed_inputs(forecasts: DataFrame, raw: DataFrame, months: int = LOOKBACK_MONTHS) -> DataFrame:
    """Forecasts with the days of their input that were added, corrected or withdrawn after ``made_at``.

    The input is the symbol's clean bars of the ``months`` up to ``as_of``. Forecasts and bars meet
    by symbol and calendar month, so neither a long history nor a much forecast symbol forms one group.
    """
    month = lambda ts: F.year(utc_date(ts)) * 12 + F.month(utc_date(ts))
    start = shift_months_utc(F.col("as_of"), -months)
    made = forecasts.select("forecast_id", "symbol", "as_of", "made_at", start.alias("_start"))
    made = made.withColumn("_month", F.explode(F.sequence(month(F.col("_start")), month(F.col("as_of")))))
    past = superseded_bars(raw).withColumn("_month", month(F.col("ts")))
    within = "ts > _start AND ts <= as_of AND made_at < until AND (since IS NULL OR since <= made_at)"
    days = made.join(past, ["symbol", "_month"]).where(within)
    count = lambda change: F.count_if(F.col("change") == change).alias(change)
    return days.groupBy("forecast_id", "symbol").agg(count("added"), count("corrected"), count("withdrawn"), F.min(utc_date(F.col("ts"))).alias("first_day"))


def forecast_input_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts to make again, because bars they rest on changed afterwards."""
    return changed_inputs(read_table(spark, folder, "forecasts"), read_table(spark, folder, "bars"))


# Reference SQL (DuckDB): the clean bars of each forecast's input as known then and as known now.


def _inputs(name: str, rows: str) -> str:
    """The clean bars among ``rows``, chosen for each forecast by itself."""
    own = CLEAN_BARS_CTE.replace("clean_bars AS", f"{name} AS").replace("FROM bars", f"FROM {rows}")
    return own.replace("SELECT symbol, to_timestamp", "SELECT forecast_id, symbol, to_timestamp").replace("PARTITION BY symbol", "PARTITION BY forecast_id, symbol")


CHANGED_INPUTS_SQL = f"""
WITH all_rows AS (
    SELECT b.*, f.forecast_id, f.made_at FROM forecasts f JOIN bars b ON b.symbol = f.symbol
        AND date_trunc('day', b.ts) > f.as_of - INTERVAL {LOOKBACK_MONTHS} MONTH AND date_trunc('day', b.ts) <= f.as_of
), known_rows AS (SELECT * FROM all_rows WHERE ingested_at <= made_at),
{_inputs("now_bars", "all_rows")}, {_inputs("then_bars", "known_rows")},
days AS (
    SELECT coalesce(n.forecast_id, t.forecast_id) AS forecast_id, coalesce(n.symbol, t.symbol) AS symbol, coalesce(n.ts, t.ts) AS ts,
        t.ts IS NULL AS added, n.ts IS NULL AS withdrawn, coalesce(n.close <> t.close OR n.volume <> t.volume, false) AS corrected
    FROM now_bars n FULL JOIN then_bars t ON t.forecast_id = n.forecast_id AND t.ts = n.ts
)
SELECT forecast_id, symbol, count(*) FILTER (added) AS added, count(*) FILTER (corrected) AS corrected,
    count(*) FILTER (withdrawn) AS withdrawn, CAST(min(ts) AS DATE) AS first_day
FROM days WHERE added OR corrected OR withdrawn GROUP BY ALL
"""
