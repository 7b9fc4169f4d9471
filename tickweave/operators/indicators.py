"""Technical indicators per symbol: moving averages, EMAs, MACD, RSI, Bollinger bands, returns.

Windows count bars, not days, and include the current bar. Every finite frame and the
smoothing recurrences run over windows partitioned by symbol, so the whole feature
table costs one exchange on ``symbol``; the recurrences are the native blocked scan of
:mod:`tickweave.functions.recurrence`, not a Python pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweave.functions.recurrence import exponential_smoothing
from tickweave.sources.bars import CLEAN_BARS_CTE, daily_bars_load, latest_versions, trailing_period, validate_bars
from tickweave.sources.tables import read_table

# Model input features, in the model's column order (position 0 is the target).
FEATURE_ORDER = (
    "close",
    "volume",
    "sma_20",
    "sma_50",
    "ema_12",
    "ema_26",
    "rsi_14",
    "macd",
    "macd_signal",
    "bollinger_upper",
    "bollinger_lower",
    "volume_sma_20",
    "daily_return",
    "log_return",
)
INDICATORS = FEATURE_ORDER[2:]
# Features watched for drift.
MONITORED = ("close", "volume", "rsi_14", "macd", "sma_20")
# A row is visible once the longest frame (50 bars) is full.
WARMUP = 50

FEATURE_COLUMNS = ("symbol", "ts", "open", "high", "low", "close", "volume") + INDICATORS


def _frame(w: Window, n: int) -> Window:
    return w.rowsBetween(-(n - 1), 0)


def _frame_sql(keys: Sequence[str], rows: int | None = None) -> str:
    part = ", ".join(f"`{k}`" for k in keys)
    frame = f" ROWS BETWEEN {rows - 1} PRECEDING AND CURRENT ROW" if rows else ""
    return f"OVER (PARTITION BY {part} ORDER BY ts{frame})"


def technical_indicators(bars: DataFrame, keys: Sequence[str] = ("symbol",), rn: str = "rn") -> DataFrame:
    """All twelve indicators on every bar, plus the 1-based row number ``rn`` per series.

    Rows before a frame is full carry partial values; callers keep ``rn >= 50``. The
    plan is one Spark SQL statement: finite frames over the series window, then the
    blocked smoothing scans for the EMAs, the RSI averages and the MACD signal.
    """
    spark = bars.sparkSession
    w = _frame_sql(keys)
    prev = f"lag(close) {w}"
    base = f"""
        SELECT *,
            row_number() {w} AS `{rn}`,
            first(close) {_frame_sql(keys).replace("ORDER BY ts", "ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW")} AS _close_1,
            avg(close) {_frame_sql(keys, 20)} AS sma_20,
            stddev_pop(close) {_frame_sql(keys, 20)} AS _sd_20,
            avg(close) {_frame_sql(keys, 50)} AS sma_50,
            avg(volume) {_frame_sql(keys, 20)} AS volume_sma_20,
            try_divide(close, {prev}) AS _ratio,
            coalesce(greatest(close - {prev}, 0.0), 0.0) AS _gain,
            coalesce(greatest({prev} - close, 0.0), 0.0) AS _loss
        FROM {{bars}}"""
    staged = spark.sql(base, bars=bars)
    smoothed = exponential_smoothing(
        staged,
        [
            ("close", 2.0 / 13.0, "ema_12"),
            ("close", 2.0 / 27.0, "ema_26"),
            ("_gain", 1.0 / 14.0, "_avg_gain"),
            ("_loss", 1.0 / 14.0, "_avg_loss"),
        ],
        keys,
        rn,
        anchors={"close": "_close_1"},
    )
    with_macd = spark.sql("SELECT *, ema_12 - ema_26 AS macd FROM {s}", s=smoothed)
    signal = exponential_smoothing(with_macd, [("macd", 0.2, "macd_signal")], keys, rn)
    original = ", ".join(f"`{c}`" for c in bars.columns)
    final = f"""
        SELECT {original}, `{rn}`, sma_20, sma_50, ema_12, ema_26,
            CASE WHEN _avg_loss = 0 THEN 100.0 ELSE 100.0 - 100.0 / (1.0 + _avg_gain / _avg_loss) END AS rsi_14,
            macd, macd_signal,
            sma_20 + 2 * _sd_20 AS bollinger_upper, sma_20 - 2 * _sd_20 AS bollinger_lower,
            volume_sma_20, _ratio - 1.0 AS daily_return, ln(_ratio) AS log_return
        FROM {{s}}"""
    return spark.sql(final, s=signal)


def feature_rows(bars: DataFrame, keys: Sequence[str] = ("symbol",), keep_rn: bool = False) -> DataFrame:
    """The warm-up-free feature table: one row per bar from the 50th bar of its series on."""
    cols = [*keys, *FEATURE_COLUMNS[1:]] + (["rn"] if keep_rn else [])
    listed = ", ".join(f"`{c}`" for c in cols)
    return bars.sparkSession.sql(f"SELECT {listed} FROM {{t}} WHERE rn >= {WARMUP}", t=technical_indicators(bars, keys))


def feature_store_build(spark: SparkSession, folder: str) -> DataFrame:
    """Indicators for every symbol and day of the clean bars, warm-up rows removed."""
    return feature_rows(daily_bars_load(spark, folder))


#: Rules of the feature contract: a row breaks one whose condition is not true.
FEATURE_CONTRACT = {
    "close_positive": "coalesce(close > 0 AND NOT isnan(close), false)",
    "volume_nonnegative": "coalesce(volume >= 0 AND NOT isnan(volume), false)",
    "rsi_range": "rsi_14 IS NULL OR isnan(rsi_14) OR rsi_14 BETWEEN 0 AND 100",
}
RSI_BARS = 14


def unscreened_features(raw: DataFrame) -> DataFrame:
    """Each day's bar as landed, whatever its values, with the RSI over the bars that have a close.

    Bars without a close form a series of their own, so one pass gives all rows.
    """
    bars = latest_versions(raw).withColumn("_priced", F.col("close").isNotNull() & ~F.isnan("close"))
    rows = technical_indicators(bars, ["symbol", "_priced"])
    rsi = F.when(F.col("_priced") & (F.col("rn") >= RSI_BARS), F.col("rsi_14"))
    return rows.select(*bars.columns, rsi.alias("rsi_14")).drop("_priced")


def feature_violation_counts(rows: DataFrame) -> DataFrame:
    """Feature rows that break each rule of the feature contract; all rules are listed."""
    totals = rows.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(~F.expr(ok)).alias(name) for name, ok in FEATURE_CONTRACT.items()])
    stacked = F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("violations")) for n in FEATURE_CONTRACT])
    return totals.select(F.inline(stacked), "rows").select("rule", "violations", "rows")


def feature_quarantine(rows: DataFrame) -> DataFrame:
    """Feature rows that break a rule, with the names of all rules they break."""
    failed = F.array_compact(F.array(*[F.when(~F.expr(ok), F.lit(name)) for name, ok in FEATURE_CONTRACT.items()]))
    return rows.withColumn("failed_rules", failed).where(F.size("failed_rules") > 0)


def feature_contract_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count the feature rows of unscreened bars that break each rule of the feature contract."""
    return feature_violation_counts(unscreened_features(read_table(spark, folder, "bars")))


def write_feature_table(bars: DataFrame, out_path: str) -> None:
    """Validate bars, compute the feature table and overwrite it at ``out_path``.

    The output is bucketed-by-layout: clustered by symbol and sorted by ``ts``, so
    downstream per-symbol windows read it in order.
    """
    validate_bars(bars)
    feats = feature_rows(bars)
    feats.sortWithinPartitions("symbol", "ts").write.mode("overwrite").parquet(out_path)


def simple_rsi(bars: DataFrame, period: int = 14, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """RSI from plain rolling means of gains and losses over the last ``period`` bars.

    The first change counts as 0. Null before the ``period``-th bar; 100 when there are
    no losses; null for a flat window.
    """
    w = Window.partitionBy(*keys).orderBy("ts")
    change = F.coalesce(F.col("close") - F.lag("close").over(w), F.lit(0.0))
    frame = _frame(w, period)
    staged = bars.select(
        "*",
        F.row_number().over(w).alias("_rn"),
        F.greatest(change, F.lit(0.0)).alias("_g"),
        F.greatest(-change, F.lit(0.0)).alias("_l"),
    )
    gain = F.avg("_g").over(frame)
    loss = F.avg("_l").over(frame)
    rsi = F.when(F.col("_rn") >= period, F.lit(100.0) * F.try_divide(gain, gain + loss))
    return staged.select("*", rsi.alias("rsi")).drop("_rn", "_g", "_l")


def rsi_simple(spark: SparkSession, folder: str) -> DataFrame:
    """Simple-mean RSI(14) for every clean bar."""
    return simple_rsi(daily_bars_load(spark, folder)).select("symbol", "ts", "rsi")


SNAPSHOT_MONTHS = 1


def snapshot(bars: DataFrame, months: int = SNAPSHOT_MONTHS) -> DataFrame:
    """One-line market picture per symbol over its trailing ``months`` of bars.

    The simple RSI is computed on the trailing bars alone. Everything else is one
    aggregate over the bars ranked newest first.
    """
    recent = simple_rsi(trailing_period(bars, months))
    newest = Window.partitionBy("symbol").orderBy(F.col("ts").desc())
    ranked = recent.withColumn("_r", F.row_number().over(newest))
    r = F.col("_r")
    agg = ranked.groupBy("symbol").agg(
        F.max("ts").alias("last_ts"),
        F.max(F.when(r == 1, F.col("close"))).alias("last_close"),
        F.max(F.when(r == 2, F.col("close"))).alias("_prev"),
        F.avg(F.when(r <= 20, F.col("close"))).alias("avg_close_20"),
        F.avg(F.when(r <= 20, F.col("volume"))).alias("avg_volume_20"),
        F.avg(F.when(r <= 50, F.col("close"))).alias("_sma50"),
        F.max(F.when(r == 1, F.col("rsi"))).alias("rsi_14"),
        F.min_by("close", "ts").alias("_first"),
        F.count(F.lit(1)).alias("n_bars"),
    )
    change = F.when(F.col("_prev").isNull(), F.lit(0.0)).otherwise((F.col("last_close") / F.col("_prev") - 1) * 100)
    return agg.select(
        "symbol",
        "last_ts",
        "last_close",
        change.alias("change_pct"),
        "avg_close_20",
        "avg_volume_20",
        F.when(F.col("n_bars") >= 50, F.col("_sma50")).alias("sma_50"),
        "rsi_14",
        ((F.col("last_close") / F.col("_first") - 1) * 100).alias("change_since_start_pct"),
        "n_bars",
    )


def market_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Latest price, changes, short averages and simple RSI per symbol over one month."""
    return snapshot(daily_bars_load(spark, folder))


# Reference SQL (DuckDB) for the feature table: recurrences as a recursive CTE over row numbers.
FEATURES_CTE = """
fb AS (
    SELECT symbol, ts, open, high, low, close, volume,
        row_number() OVER (PARTITION BY symbol ORDER BY ts) AS rn,
        close - lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS chg,
        avg(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sma_20,
        avg(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS sma_50,
        stddev_pop(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sd_20,
        avg(volume) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS volume_sma_20,
        close / lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS ratio
    FROM clean_bars
),
fg AS (
    SELECT *, coalesce(greatest(chg, 0.0), 0.0) AS gain, coalesce(greatest(-chg, 0.0), 0.0) AS loss FROM fb
),
rec AS (
    SELECT symbol, rn, close AS e12, close AS e26, gain AS ag, loss AS al, 0.0::DOUBLE AS sig
    FROM fg WHERE rn = 1
    UNION ALL
    SELECT g.symbol, g.rn,
        (1 - 2.0/13) * r.e12 + (2.0/13) * g.close,
        (1 - 2.0/27) * r.e26 + (2.0/27) * g.close,
        (1 - 1.0/14) * r.ag + (1.0/14) * g.gain,
        (1 - 1.0/14) * r.al + (1.0/14) * g.loss,
        0.8 * r.sig + 0.2 * (((1 - 2.0/13) * r.e12 + (2.0/13) * g.close) - ((1 - 2.0/27) * r.e26 + (2.0/27) * g.close))
    FROM rec r JOIN fg g ON g.symbol = r.symbol AND g.rn = r.rn + 1
),
features AS (
    SELECT g.symbol, g.ts, g.open, g.high, g.low, g.close, g.volume, g.sma_20, g.sma_50,
        r.e12 AS ema_12, r.e26 AS ema_26,
        CASE WHEN r.al = 0 THEN 100.0 ELSE 100.0 - 100.0 / (1 + r.ag / r.al) END AS rsi_14,
        r.e12 - r.e26 AS macd, r.sig AS macd_signal,
        g.sma_20 + 2 * g.sd_20 AS bollinger_upper, g.sma_20 - 2 * g.sd_20 AS bollinger_lower,
        g.volume_sma_20, g.ratio - 1 AS daily_return, ln(g.ratio) AS log_return, g.rn
    FROM fg g JOIN rec r ON r.symbol = g.symbol AND r.rn = g.rn
    WHERE g.rn >= 50
)
"""


def _with_features(body: str) -> str:
    return "WITH RECURSIVE " + CLEAN_BARS_CTE + "," + FEATURES_CTE + body


FEATURE_TABLE_SQL = _with_features(
    " SELECT symbol, ts, open, high, low, close, volume, sma_20, sma_50, ema_12, ema_26, rsi_14, macd, macd_signal,"
    " bollinger_upper, bollinger_lower, volume_sma_20, daily_return, log_return FROM features"
)

SIMPLE_RSI_SQL = _with_features(
    """
, rs AS (
    SELECT symbol, ts, row_number() OVER w AS rn,
        coalesce(close - lag(close) OVER w, 0.0) AS chg
    FROM clean_bars WINDOW w AS (PARTITION BY symbol ORDER BY ts)
), rs2 AS (
    SELECT symbol, ts, rn,
        avg(greatest(chg, 0.0)) OVER w14 AS g, avg(greatest(-chg, 0.0)) OVER w14 AS l
    FROM rs WINDOW w14 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)
SELECT symbol, ts, CASE WHEN rn >= 14 AND g + l > 0 THEN 100.0 * g / (g + l) END AS rsi FROM rs2
"""
)
