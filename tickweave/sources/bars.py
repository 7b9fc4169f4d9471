"""Daily bars: landing raw vendor files as one clean bar per symbol and day, and reading them back.

Raw files are replayed, restated and backfilled, so a symbol-day can arrive many times.
The clean bar is the latest version (by ``ingested_at``) of each symbol and UTC day. The
choice is a ``max_by`` aggregate keyed on (symbol, day): it combines map-side before the
shuffle, so even a day that was replayed millions of times ships one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweave.functions.timecols import MICROS_PER_DAY, shift_months_utc, utc_date, utc_day_number, utc_ts_literal
from tickweave.sources.tables import read_table

OHLCV = ("open", "high", "low", "close", "volume")
BAR_COLUMNS = ("symbol", "ts", "open", "high", "low", "close", "adj_close", "volume", "source", "ingested_at")
DEFAULT_TICKER = "QASGV3.SA"


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


# The raw data contract, rule by rule: (rule name, column, lowest allowed value, bound included).
RAW_CONTRACT = (
    ("open_positive", "open", 0.0, False),
    ("high_positive", "high", 0.0, False),
    ("low_positive", "low", 0.0, False),
    ("close_positive", "close", 0.0, False),
    ("volume_nonnegative", "volume", 0.0, True),
)


def raw_rules() -> dict[str, Column]:
    """Rule name -> predicate that holds for a good row (null and NaN break every rule)."""
    rules = {}
    for name, col, bound, inclusive in RAW_CONTRACT:
        c = F.col(col)
        above = c >= bound if inclusive else c > bound
        rules[name] = F.coalesce(_finite(c) & above, F.lit(False))
    return rules


def failed_rules(rules: dict[str, Column] | None = None) -> Column:
    """Array of the names of the rules a row breaks (empty when it passes all)."""
    rules = rules or raw_rules()
    flags = F.array(*[F.when(~ok, F.lit(name)) for name, ok in rules.items()])
    return F.filter(flags, lambda x: x.isNotNull())


def passes_rules(rules: dict[str, Column] | None = None) -> Column:
    rules = rules or raw_rules()
    out = F.lit(True)
    for ok in rules.values():
        out = out & ok
    return out


def validate_bars(df: DataFrame) -> DataFrame:
    """Fail on a missing OHLCV column or an empty input; otherwise pass rows through."""
    missing = [c for c in OHLCV if c not in df.columns]
    if missing:
        raise ValueError(f"bars input lacks required columns: {missing}")
    if df.isEmpty():
        raise ValueError("bars input is empty")
    return df


def _rank_value(c: str) -> Column:
    """Sort key where null and NaN rank below every number."""
    return F.struct(
        F.when(_finite(F.col(c)), F.lit(1)).otherwise(F.lit(0)).alias("ok"),
        F.when(_finite(F.col(c)), F.col(c)).otherwise(F.lit(0.0)).alias("v"),
    )


def _rank_sql(c: str) -> str:
    ok = f"({c} IS NOT NULL AND NOT isnan({c}))"
    return f"struct(CASE WHEN {ok} THEN 1 ELSE 0 END AS ok, CASE WHEN {ok} THEN {c} ELSE 0.0 END AS v)"


def latest_versions(raw: DataFrame, each_arrival: bool = False) -> DataFrame:
    """One row per (symbol, UTC day): the version with the latest ``ingested_at``.

    With ``each_arrival``, one row per symbol, day and ``ingested_at``: every version a day has had.

    Ties on ``ingested_at`` go to the greatest close, then the greatest volume (null and
    NaN lowest); remaining ties are broken on the other columns so reruns agree.
    ``ts`` becomes 00:00 UTC of the day. No row is dropped here.
    """
    payload = ", ".join(c for c in BAR_COLUMNS if c != "symbol")
    order = ", ".join(
        ["ingested_at"] + [f"{_rank_sql(c)} AS {c[0]}" for c in ("close", "volume", "open", "high", "low", "adj_close")] + ["source", "ts"]
    )
    rest = ", ".join(f"_row.{c} AS {c}" for c in BAR_COLUMNS if c not in ("symbol", "ts"))
    sql = f"""
        SELECT symbol, timestamp_micros(_day * {MICROS_PER_DAY}) AS ts, {rest}
        FROM (
            SELECT symbol, _day, max_by(struct({payload}), struct({order})) AS _row
            FROM (SELECT *, floor(unix_micros(ts) / {MICROS_PER_DAY}) AS _day FROM {{raw}})
            GROUP BY symbol, _day{", ingested_at" if each_arrival else ""}
        )"""
    return raw.sparkSession.sql(sql, raw=raw)


RULES_SQL = " AND ".join(
    f"coalesce({col} {'>=' if inclusive else '>'} {bound} AND NOT isnan({col}), false)" for _, col, bound, inclusive in RAW_CONTRACT
)


def clean_bars(raw: DataFrame) -> DataFrame:
    """Clean bars: the latest version of each symbol-day, dropped when it breaks the contract.

    A dropped latest version does not bring back an older one. High below low is kept.
    """
    return latest_versions(raw).where(RULES_SQL)


def rejected_bars(raw: DataFrame) -> DataFrame:
    """Latest versions that break the raw contract, with the names of the broken rules."""
    latest = latest_versions(raw)
    return latest.withColumn("failed_rules", failed_rules()).where(F.size("failed_rules") > 0)


def daily_bars_load(spark: SparkSession, folder: str) -> DataFrame:
    """Clean daily bars from the landed ``bars`` table of ``folder``."""
    raw = validate_bars(read_table(spark, folder, "bars"))
    return clean_bars(raw)


def write_clean_bars(raw: DataFrame, out_path: str, quarantine_path: str | None = None) -> None:
    """Land raw bars: write the clean table partitioned by year (overwriting) and the quarantine.

    Within each year the rows are clustered by symbol and sorted by time, so per-symbol
    scans read few row groups and min/max statistics prune well. A rerun on the same
    input rewrites the same rows.
    """
    validate_bars(raw)
    latest = latest_versions(raw).withColumn("failed_rules", failed_rules())
    good = latest.where(F.size("failed_rules") == 0).drop("failed_rules")
    (
        good.withColumn("year", F.year(utc_date(F.col("ts"))))
        .repartition("year", "symbol")
        .sortWithinPartitions("symbol", "ts")
        .write.mode("overwrite")
        .partitionBy("year")
        .parquet(out_path)
    )
    if quarantine_path is not None:
        latest.where(F.size("failed_rules") > 0).write.mode("overwrite").parquet(quarantine_path)


def bars_scan(
    spark: SparkSession,
    folder: str,
    ticker: str = DEFAULT_TICKER,
    start: str = "2024-01-01",
    end: str = "2025-01-01",
) -> DataFrame:
    """Clean bars of one exact symbol with ``start <= ts < end`` (UTC dates); empty is an error.

    Raw rows are filtered on symbol and raw ``ts`` before the clean-up. That is exact,
    since a UTC day lies wholly inside or outside a midnight-aligned range, and it lets
    the Parquet scan prune by both columns.
    """
    raw = read_table(spark, folder, "bars")
    lo, hi = utc_ts_literal(start), utc_ts_literal(end)
    picked = raw.where((F.col("symbol") == F.lit(ticker)) & (F.col("ts") >= lo) & (F.col("ts") < hi))
    out = clean_bars(picked).select("symbol", "ts", "open", "high", "low", "close", "adj_close", "volume")
    if out.isEmpty():
        raise ValueError(f"no bars for {ticker} in [{start}, {end})")
    return out


def trailing_period(bars: DataFrame, months: int, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Each symbol's bars with ``ts`` after its own latest ``ts`` shifted back ``months``."""
    as_of = F.max("ts").over(Window.partitionBy(*keys))
    return (
        bars.withColumn("_as_of", as_of)
        .where(F.col("ts") > shift_months_utc(F.col("_as_of"), -months))
        .drop("_as_of")
    )


def bars_lookback(spark: SparkSession, folder: str, months: int = 6) -> DataFrame:
    """Each symbol's trailing ``months`` of clean bars, ending at its own latest bar."""
    bars = daily_bars_load(spark, folder)
    return trailing_period(bars, months).select("symbol", "ts", "open", "high", "low", "close", "volume")


WIDE_FIELDS = ("Open", "High", "Low", "Close", "Volume")


def wide_column(field: str, ticker: str) -> str:
    """Name of the wide table's column for one (field, ticker) header pair."""
    return f"{field}_{ticker}"


def bars_from_wide(wide: DataFrame, tickers: Sequence[str], ts_col: str = "ts") -> DataFrame:
    """Flatten a wide table (one column per field and ticker) into symbol-keyed bars.

    One output row per input row and ticker whose Close is present; the ticker becomes
    ``symbol``. Implemented as ``inline`` over an array of one struct per ticker, so it
    is a narrow, shuffle-free projection.
    """
    per_ticker = [
        F.struct(
            F.lit(t).alias("symbol"),
            *[F.col(f"`{wide_column(f, t)}`").cast("double").alias(f.lower()) for f in WIDE_FIELDS],
        )
        for t in tickers
    ]
    flat = wide.select(F.col(ts_col).alias("ts"), F.inline(F.array(*per_ticker)))
    return flat.where(F.col("close").isNotNull()).select("symbol", "ts", "open", "high", "low", "close", "volume")


def restatement_audit(raw: DataFrame) -> DataFrame:
    """Symbol-days whose landed values came in two or more distinct versions.

    A version is a distinct row once ``ts`` is reduced to its UTC day (identical copies
    are one; NaN equals NaN). First and last close belong to the rows with the least and
    greatest ``ingested_at`` (ties: greatest close, NaN and null lowest).
    """
    day = utc_day_number(F.col("ts"))
    cols = [c for c in BAR_COLUMNS if c not in ("symbol", "ts")]
    versions = raw.select("symbol", day.alias("_day"), *cols).distinct()
    close_key = _rank_value("close")
    agg = versions.groupBy("symbol", "_day").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.max_by("close", F.struct(F.col("ingested_at"), close_key)).alias("last_close"),
        F.max_by("close", F.struct((-F.unix_micros("ingested_at")).alias("i"), close_key)).alias("first_close"),
    )
    return agg.where(F.col("n_versions") >= 2).select(
        "symbol",
        F.date_from_unix_date(F.col("_day").cast("int")).alias("day"),
        "n_versions",
        "first_ingested_at",
        "last_ingested_at",
        "first_close",
        "last_close",
    )


def bars_restatement_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Bar days landed in more than one version, with their first and final close."""
    return restatement_audit(read_table(spark, folder, "bars"))


def contract_violation_counts(raw: DataFrame) -> DataFrame:
    """Rows breaking each raw-contract rule, over every stored row (copies included).

    One aggregate pass computes all five counts; the result always has all five rules.
    """
    rules = raw_rules()
    aggs = [F.count_if(~ok).alias(name) for name, ok in rules.items()]
    totals = raw.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    stacked = F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("violations")) for n in rules])
    return totals.select(F.inline(stacked), "rows").select("rule", "violations", "rows")


def contract_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw bar rows breaking each rule of the raw data contract."""
    return contract_violation_counts(read_table(spark, folder, "bars"))


def quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows that break at least one rule, with the array of failed rule names."""
    return raw.withColumn("failed_rules", failed_rules()).where(F.size("failed_rules") > 0)


# Reference SQL (DuckDB) for the clean-bar rules, used to check the Spark jobs.
CLEAN_BARS_CTE = """
clean_bars AS (
    SELECT symbol, to_timestamp(day * 86400) AS ts, open, high, low, close, adj_close, volume, source, ingested_at
    FROM (
        SELECT *, epoch_us(ts) // 86400000000 AS day,
            row_number() OVER (
                PARTITION BY symbol, epoch_us(ts) // 86400000000
                ORDER BY ingested_at DESC,
                    (close IS NOT NULL AND NOT isnan(close)) DESC,
                    CASE WHEN close IS NULL OR isnan(close) THEN 0 ELSE close END DESC,
                    (volume IS NOT NULL AND NOT isnan(volume)) DESC,
                    CASE WHEN volume IS NULL OR isnan(volume) THEN 0 ELSE volume END DESC,
                    (open IS NOT NULL AND NOT isnan(open)) DESC,
                    CASE WHEN open IS NULL OR isnan(open) THEN 0 ELSE open END DESC,
                    (high IS NOT NULL AND NOT isnan(high)) DESC,
                    CASE WHEN high IS NULL OR isnan(high) THEN 0 ELSE high END DESC,
                    (low IS NOT NULL AND NOT isnan(low)) DESC,
                    CASE WHEN low IS NULL OR isnan(low) THEN 0 ELSE low END DESC,
                    (adj_close IS NOT NULL AND NOT isnan(adj_close)) DESC,
                    CASE WHEN adj_close IS NULL OR isnan(adj_close) THEN 0 ELSE adj_close END DESC,
                    source DESC, ts DESC
            ) AS pick
        FROM bars
    )
    WHERE pick = 1
      AND open > 0 AND NOT isnan(open) AND high > 0 AND NOT isnan(high)
      AND low > 0 AND NOT isnan(low) AND close > 0 AND NOT isnan(close)
      AND volume >= 0 AND NOT isnan(volume)
)
"""

CLEAN_DAILY_BARS_SQL = "WITH " + CLEAN_BARS_CTE + " SELECT * FROM clean_bars"

BARS_SCAN_SQL = (
    "WITH " + CLEAN_BARS_CTE + """
SELECT symbol, ts, open, high, low, close, adj_close, volume FROM clean_bars
WHERE symbol = 'QASGV3.SA' AND ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2025-01-01 00:00:00+00'
"""
)

BARS_LOOKBACK_SQL = (
    "WITH " + CLEAN_BARS_CTE + """
, lim AS (SELECT symbol, max(ts) AS as_of FROM clean_bars GROUP BY symbol)
SELECT c.symbol, c.ts, c.open, c.high, c.low, c.close, c.volume
FROM clean_bars c JOIN lim USING (symbol)
WHERE c.ts > to_timestamp(epoch(CAST(CAST(timezone('UTC', lim.as_of) AS DATE) - INTERVAL 6 MONTH AS TIMESTAMP)))
"""
)

CONTRACT_VIOLATIONS_SQL = """
WITH t AS (
    SELECT count(*) AS n,
        count(*) FILTER (WHERE NOT coalesce(open > 0 AND NOT isnan(open), false)) AS open_positive,
        count(*) FILTER (WHERE NOT coalesce(high > 0 AND NOT isnan(high), false)) AS high_positive,
        count(*) FILTER (WHERE NOT coalesce(low > 0 AND NOT isnan(low), false)) AS low_positive,
        count(*) FILTER (WHERE NOT coalesce(close > 0 AND NOT isnan(close), false)) AS close_positive,
        count(*) FILTER (WHERE NOT coalesce(volume >= 0 AND NOT isnan(volume), false)) AS volume_nonnegative
    FROM bars
)
SELECT 'open_positive' AS rule, open_positive AS violations, n AS rows FROM t
UNION ALL SELECT 'high_positive', high_positive, n FROM t
UNION ALL SELECT 'low_positive', low_positive, n FROM t
UNION ALL SELECT 'close_positive', close_positive, n FROM t
UNION ALL SELECT 'volume_nonnegative', volume_nonnegative, n FROM t
"""

RESTATEMENT_AUDIT_SQL = """
WITH v AS (
    SELECT DISTINCT symbol, epoch_us(ts) // 86400000000 AS day, open, high, low, close, adj_close, volume, source, ingested_at
    FROM bars
), g AS (
    SELECT symbol, day, count(*) AS n_versions, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
        arg_min({'c': close}, (epoch_us(ingested_at), CASE WHEN close IS NULL OR isnan(close) THEN 1 ELSE 0 END, -CASE WHEN close IS NULL OR isnan(close) THEN 0 ELSE close END)).c AS first_close,
        arg_max({'c': close}, (epoch_us(ingested_at), CASE WHEN close IS NULL OR isnan(close) THEN 0 ELSE 1 END, CASE WHEN close IS NULL OR isnan(close) THEN 0 ELSE close END)).c AS last_close
    FROM v GROUP BY symbol, day
)
SELECT symbol, CAST(to_timestamp(day * 86400) AT TIME ZONE 'UTC' AS DATE) AS day, n_versions, first_ingested_at, last_ingested_at, first_close, last_close
FROM g WHERE n_versions >= 2
"""
