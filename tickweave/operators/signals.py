"""What prices did after the usual trading signals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweave.operators.indicators import _with_features, feature_rows
from tickweave.sources.bars import daily_bars_load

AHEAD = 5
#: Condition of each signal and whether it calls for a rising (1) or a falling (-1) price. Lines closer than a billionth of the close are level.
SIGNALS = {
    "macd_buy": ("macd - macd_signal > 1e-9 * close", 1),
    "macd_sell": ("macd_signal - macd > 1e-9 * close", -1),
    "rsi_overbought": ("rsi_14 > 70", -1),
    "rsi_oversold": ("rsi_14 < 30", 1),
}


def signal_outcomes(features: DataFrame, ahead: int = AHEAD) -> DataFrame:
    """Per symbol and signal, the return over the next ``ahead`` rows against that of any row.

    A signal falls on the row where its condition starts to hold, never on the first one. Rows
    without ``ahead`` later rows count nowhere. All measures of a symbol come from one aggregate.
    """
    series = Window.partitionBy("symbol").orderBy("ts")
    holds = {name: F.coalesce(F.expr(condition), F.lit(False)) for name, (condition, _) in SIGNALS.items()}
    starts = {name: held & ~F.lag(held, 1, True).over(series) for name, held in holds.items()}
    change = (F.lead("close", ahead).over(series) / F.col("close") - 1).alias("change")
    rows = features.select("symbol", change, *[start.alias(name) for name, start in starts.items()]).where("change IS NOT NULL")

    def measured(name: str, way: int) -> Column:
        moves = F.when(F.col(name), F.col("change"))
        hit = F.when(F.col(name), (F.signum("change") == way).cast("double"))
        return F.struct(F.lit(name).alias("signal"), F.count(moves).alias("n"), F.avg(moves).alias("mean_return"), F.avg(hit).alias("hit_rate"))

    found = rows.groupBy("symbol").agg(F.avg("change").alias("base_return"), F.array(*[measured(name, way) for name, (_, way) in SIGNALS.items()]).alias("s"))
    return found.select("symbol", F.inline("s"), "base_return").where("n > 0")


def trading_signal_study(spark: SparkSession, folder: str) -> DataFrame:
    """Returns after MACD crossings and RSI extremes over every symbol's whole history."""
    return signal_outcomes(feature_rows(daily_bars_load(spark, folder)))


# Reference SQL (DuckDB) for the outcomes of each signal.
SIGNAL_OUTCOMES_SQL = _with_features(
    f"""
, rows AS (
    SELECT symbol, ts, close, macd, macd_signal, rsi_14, lead(close, {AHEAD}) OVER w / close - 1 AS change, row_number() OVER w AS k
    FROM features WINDOW w AS (PARTITION BY symbol ORDER BY ts)
), held AS (
"""
    + " UNION ALL ".join(f"SELECT *, '{name}' AS signal, {way} AS way, coalesce({condition}, false) AS holds FROM rows" for name, (condition, way) in SIGNALS.items())
    + """
), starts AS (SELECT *, holds AND NOT lag(holds, 1, true) OVER (PARTITION BY symbol, signal ORDER BY ts) AS starts FROM held),
base AS (SELECT symbol, avg(change) AS base_return FROM rows GROUP BY symbol)
SELECT symbol, signal, count(*) AS n, avg(change) AS mean_return, avg(CASE WHEN sign(change) = way THEN 1.0 ELSE 0.0 END) AS hit_rate, any_value(base_return) AS base_return
FROM starts JOIN base USING (symbol) WHERE starts AND change IS NOT NULL GROUP BY symbol, signal
"""
)
