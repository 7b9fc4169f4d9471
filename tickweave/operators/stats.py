"""Exploratory statistics per symbol: profiles, histograms, Q-Q points, moments,
correlations, outliers, seasonal decomposition, pooled quantiles and the ADF test.

Per-symbol results are aggregates or windows keyed on ``symbol``; where a statistic
needs a symbol-wide value on every row (edges, quartiles, trend) it is a whole-partition
window so the row-level and group-level work share one exchange.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from tickweave.functions.chunks import spread_groups
from tickweave.functions.normal import normal_quantile
from tickweave.operators.indicators import FEATURE_ORDER, feature_rows
from tickweave.sources.bars import daily_bars_load
from tickweave.operators.indicators import _with_features

PRICE_COLUMNS = ("open", "high", "low", "close", "volume")


def _long(df: DataFrame, keys: Sequence[str], columns: Sequence[str], name: str = "column_name", extra: Sequence[str] = ()) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias("value")) for c in columns])
    return df.select(*keys, *extra, F.inline(entries))


# ---------------------------------------------------------------- profile


def column_profile(bars: DataFrame, columns: Sequence[str] = PRICE_COLUMNS, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Row count, time span and count/mean/std/min/quartiles/max of each column per symbol."""
    long = _long(bars, keys, columns, extra=("ts",))
    q = F.percentile(F.col("value"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    agg = long.groupBy(*keys, "column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        q.alias("_q"),
        F.max("value").alias("max"),
    )
    return agg.select(
        *keys,
        "column_name",
        "rows",
        "first_ts",
        "last_ts",
        "count",
        "mean",
        "std",
        "min",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
        "max",
    )


def profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of each symbol's clean bars."""
    return column_profile(daily_bars_load(spark, folder))


# ---------------------------------------------------------------- histogram

HIST_BINS = 80


def density_histogram(values: DataFrame, value: str = "daily_return", bins: int = HIST_BINS, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Equal-width density histogram per symbol; every bin listed, the last one closed.

    A bin index from ``floor((x - min) / width)`` is corrected against the bin's own
    edges, so a value sitting on an edge lands in the bin the edges say it belongs to.
    """
    whole = Window.partitionBy(*keys)
    v = values.select(*keys, F.col(value).alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))
    lo0, hi0 = F.min("x").over(whole), F.max("x").over(whole)
    staged = v.select(
        "*",
        F.when(lo0 == hi0, lo0 - 0.5).otherwise(lo0).alias("_lo"),
        F.when(lo0 == hi0, hi0 + 0.5).otherwise(hi0).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(bins))

    def edge(k: Column) -> Column:
        return F.when(k >= bins, F.col("_hi")).otherwise(F.col("_lo") + k * F.col("_w"))

    i0 = F.least(F.greatest(F.floor((F.col("x") - F.col("_lo")) / F.col("_w")), F.lit(0)), F.lit(bins - 1))
    staged = staged.withColumn("_i0", i0)
    fixed = (
        F.when(F.col("x") < edge(F.col("_i0")), F.col("_i0") - 1)
        .when((F.col("x") >= edge(F.col("_i0") + 1)) & (F.col("_i0") != bins - 1), F.col("_i0") + 1)
        .otherwise(F.col("_i0"))
    )
    staged = staged.withColumn("_bin", fixed + 1)
    per_bin = staged.groupBy(*keys, "_bin").agg(
        F.count(F.lit(1)).alias("_c"), F.first("_lo").alias("_lo"), F.first("_hi").alias("_hi"), F.first("_w").alias("_w")
    )
    per_symbol = per_bin.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("_bin", "_c"))).alias("_m"),
        F.sum("_c").alias("_n"),
        F.first("_lo").alias("_lo"),
        F.first("_hi").alias("_hi"),
        F.first("_w").alias("_w"),
    )
    out = per_symbol.select(*keys, "_m", "_n", "_lo", "_hi", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    count = F.coalesce(F.col("_m")[F.col("bin")], F.lit(0)).cast("long")
    upper = F.when(F.col("bin") == bins, F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * F.col("_w"))
    return out.select(
        *keys,
        F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
        upper.alias("upper"),
        count.alias("count"),
        (count / (F.col("_n") * F.col("_w"))).alias("density"),
    )


def return_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """80-bin density histogram of each symbol's daily returns."""
    return density_histogram(feature_rows(daily_bars_load(spark, folder)))


CURVE_POINTS = 200


def normal_curve(values: DataFrame, value: str = "daily_return", points: int = CURVE_POINTS, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Density of the normal curve fitted to each group, at evenly spaced points over its range.

    Groups with fewer than two values or with equal values only have no curve.
    """
    v = values.where(F.col(value).isNotNull() & ~F.isnan(value))
    fit = v.groupBy(*keys).agg(F.avg(value).alias("_mean"), F.stddev_samp(value).alias("_std"), F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    at = fit.where("_lo < _hi AND _std > 0").withColumn("point", F.explode(F.sequence(F.lit(1), F.lit(points))))
    at = at.withColumn("x", F.when(F.col("point") == points, F.col("_hi")).otherwise(F.col("_lo") + (F.col("point") - 1) * (F.col("_hi") - F.col("_lo")) / (points - 1)))
    z = (F.col("x") - F.col("_mean")) / F.col("_std")
    return at.select(*keys, "point", "x", (F.exp(-z * z / 2) / (F.col("_std") * math.sqrt(2 * math.pi))).alias("density"))


def return_normal_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Normal curve fitted to each symbol's daily returns, to lay over their histogram."""
    return normal_curve(feature_rows(daily_bars_load(spark, folder)))


# ---------------------------------------------------------------- Q-Q


def normal_qq(values: DataFrame, value: str = "daily_return", keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Normal Q-Q points (Filliben plotting positions) and the least-squares line per symbol."""
    v = values.select(*keys, F.col(value).alias("sample")).where(F.col("sample").isNotNull() & ~F.isnan("sample"))
    ordered = Window.partitionBy(*keys).orderBy("sample")
    whole = Window.partitionBy(*keys)
    staged = v.select("*", F.row_number().over(ordered).cast("long").alias("i"), F.count(F.lit(1)).over(whole).alias("_n"))
    n = F.col("_n").cast("double")
    last = F.pow(F.lit(0.5), F.lit(1.0) / n)
    m = (
        F.when(F.col("i") == F.col("_n"), last)
        .when(F.col("i") == 1, F.lit(1.0) - last)
        .otherwise((F.col("i") - F.lit(0.3175)) / (n + F.lit(0.365)))
    )
    with_q = staged.withColumn("theoretical", normal_quantile(m))
    return with_q.select(
        *keys,
        "i",
        "theoretical",
        "sample",
        F.regr_slope("sample", "theoretical").over(whole).alias("slope"),
        F.regr_intercept("sample", "theoretical").over(whole).alias("intercept"),
    )


def qq_points(spark: SparkSession, folder: str) -> DataFrame:
    """Normal Q-Q points of each symbol's daily returns."""
    return normal_qq(feature_rows(daily_bars_load(spark, folder)))


# ---------------------------------------------------------------- moments


def corrected_moments(values: DataFrame, value: str = "daily_return", keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Bias-corrected sample skewness and excess kurtosis per symbol."""
    x = F.col(value)
    agg = values.where(x.isNotNull() & ~F.isnan(x)).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.var_pop(x).alias("_m2"), F.skewness(x).alias("_g1"), F.kurtosis(x).alias("_g2")
    )
    n = F.col("n").cast("double")
    skew = F.col("_g1") * F.sqrt(n * (n - 1)) / (n - 2)
    kurt = ((n + 1) * F.col("_g2") + 6) * (n - 1) / ((n - 2) * (n - 3))
    flat = F.col("_m2") == 0
    return agg.select(
        *keys,
        "n",
        F.when((F.col("n") >= 3) & ~flat, skew).alias("skewness"),
        F.when((F.col("n") >= 4) & ~flat, kurt).alias("kurtosis"),
    )


def return_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Skewness and excess kurtosis of each symbol's daily returns."""
    return corrected_moments(feature_rows(daily_bars_load(spark, folder)))


# ---------------------------------------------------------------- correlations

CORRELATION_FEATURES = FEATURE_ORDER[:-1]


def pearson_matrix(features: DataFrame, columns: Sequence[str] = CORRELATION_FEATURES, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """All ordered feature pairs' Pearson r per symbol from one aggregate.

    Two-pass form: values are centred on their symbol mean (a whole-partition window on
    the same exchange), then one aggregate sums every cross product, so
    ``r = sum(a*b) / sqrt(sum(a*a) * sum(b*b))``. A feature is constant when its min
    equals its max, which gives a null r, as does a symbol with fewer than two rows. Each
    unordered pair is computed once and mirrored, and the diagonal is exactly 1 where
    defined, so the matrix is symmetric by construction.
    """
    cols = list(columns)
    part = ", ".join(f"`{k}`" for k in keys)
    centred = ", ".join(f"`{c}` - avg(`{c}`) OVER (PARTITION BY {part}) AS _c{i}, `{c}` AS _x{i}" for i, c in enumerate(cols))
    sums = ", ".join(f"sum(_c{i} * _c{j}) AS _s{i}_{j}" for i in range(len(cols)) for j in range(i, len(cols)))
    flat = ", ".join(f"min(_x{i}) = max(_x{i}) AS _k{i}" for i in range(len(cols)))

    def r(i: int, j: int) -> str:
        a, b = min(i, j), max(i, j)
        ok = f"_n >= 2 AND NOT _k{a} AND NOT _k{b}"
        value = "1.0D" if a == b else f"_s{a}_{b} / sqrt(_s{a}_{a} * _s{b}_{b})"
        return f"CASE WHEN {ok} THEN {value} END"

    entries = ", ".join(
        f"struct('{cols[i]}' AS feature_a, '{cols[j]}' AS feature_b, {r(i, j)} AS r)" for i in range(len(cols)) for j in range(len(cols))
    )
    sql = f"""
        SELECT {part}, inline(array({entries}))
        FROM (
            SELECT {part}, count(*) AS _n, {sums}, {flat}
            FROM (SELECT {part}, {centred} FROM {{features}})
            GROUP BY {part}
        )"""
    return features.sparkSession.sql(sql, features=features)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every pair of the thirteen model features per symbol."""
    return pearson_matrix(feature_rows(daily_bars_load(spark, folder)))


def strong_pairs(matrix: DataFrame, columns: Sequence[str] = CORRELATION_FEATURES, low: float = 0.95) -> DataFrame:
    """Distinct unordered pairs with ``low < |r| < 1``, ranked by ``|r|`` within each symbol."""
    order = {c: i for i, c in enumerate(columns)}
    pos = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])
    staged = matrix.withColumn("_a", pos[F.col("feature_a")]).withColumn("_b", pos[F.col("feature_b")])
    kept = staged.where((F.col("_a") < F.col("_b")) & (F.abs("r") > low) & (F.abs("r") < 1))
    w = Window.partitionBy("symbol").orderBy(F.abs("r").desc(), F.col("_a"), F.col("_b"))
    return kept.select("symbol", "feature_a", "feature_b", "r", F.row_number().over(w).alias("rank"))


def correlated_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Nearly perfectly correlated feature pairs per symbol, strongest first."""
    return strong_pairs(pearson_matrix(feature_rows(daily_bars_load(spark, folder))))


# ---------------------------------------------------------------- outliers


def iqr_summary(features: DataFrame, columns: Sequence[str] = ("daily_return", "volume"), keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Box-plot statistics and the count of values beyond 1.5 IQR per symbol and column."""
    long = _long(features, keys, columns).where(F.col("value").isNotNull() & ~F.isnan("value"))
    grp = [*keys, "column_name"]
    quart = F.percentile(F.col("value"), F.array(F.lit(0.25), F.lit(0.75))).over(Window.partitionBy(*grp))
    staged = long.withColumn("_q", quart).select(
        *grp, "value", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3")
    )
    iqr = F.col("q3") - F.col("q1")
    staged = staged.withColumn("lower_fence", F.col("q1") - 1.5 * iqr).withColumn("upper_fence", F.col("q3") + 1.5 * iqr)
    inside = (F.col("value") >= F.col("lower_fence")) & (F.col("value") <= F.col("upper_fence"))
    agg = staged.groupBy(*grp).agg(
        F.count(F.lit(1)).alias("n"),
        F.first("q1").alias("q1"),
        F.first("q3").alias("q3"),
        F.first("lower_fence").alias("lower_fence"),
        F.first("upper_fence").alias("upper_fence"),
        F.min(F.when(inside, F.col("value"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("value"))).alias("whisker_high"),
        F.count_if(~inside).alias("n_outliers"),
    )
    return agg.select(
        *grp,
        "n",
        "q1",
        "q3",
        (F.col("q3") - F.col("q1")).alias("iqr"),
        "lower_fence",
        "upper_fence",
        "whisker_low",
        "whisker_high",
        "n_outliers",
        (F.lit(100.0) * F.col("n_outliers") / F.col("n")).alias("pct_outliers"),
    )


def iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics of daily returns and volume per symbol."""
    return iqr_summary(feature_rows(daily_bars_load(spark, folder)))


# ---------------------------------------------------------------- decomposition

PERIOD = 252


def multiplicative_decomposition(bars: DataFrame, period: int = PERIOD, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Trend (centred 2x``period`` moving average), seasonal index and residual of close.

    Only series with at least two full periods and all closes positive are decomposed.
    Every step is a window over the symbol (or symbol and phase), so one exchange serves all.
    """
    half = period // 2
    w = Window.partitionBy(*keys).orderBy("ts")
    whole = Window.partitionBy(*keys)
    staged = bars.select(
        *keys,
        "ts",
        "close",
        (F.row_number().over(w) - 1).alias("_row"),
        F.count(F.lit(1)).over(whole).alias("_n"),
        F.min("close").over(whole).alias("_min_close"),
        F.sum("close").over(w.rowsBetween(-half, half)).alias("_s"),
        F.lag("close", half).over(w).alias("_first"),
        F.lead("close", half).over(w).alias("_last"),
    ).where((F.col("_n") >= 2 * period) & (F.col("_min_close") > 0))
    trend = (F.col("_s") - 0.5 * (F.col("_first") + F.col("_last"))) / F.lit(float(period))
    staged = staged.withColumn("trend", F.when(F.col("_first").isNotNull() & F.col("_last").isNotNull(), trend))
    staged = staged.withColumn("_phase", F.pmod(F.col("_row"), F.lit(period)))
    by_phase = Window.partitionBy(*keys, "_phase")
    ratio = F.col("close") / F.col("trend")
    staged = staged.withColumn("_raw", F.avg(ratio).over(by_phase)).withColumn("_phase_n", F.count(F.lit(1)).over(by_phase))
    mean_raw = F.sum(F.col("_raw") / F.col("_phase_n")).over(whole) / F.lit(float(period))
    staged = staged.withColumn("seasonal", F.col("_raw") / mean_raw)
    return staged.select(
        *keys, "ts", "close", "trend", "seasonal", (F.col("close") / (F.col("trend") * F.col("seasonal"))).alias("resid")
    )


def seasonal_decompose(spark: SparkSession, folder: str) -> DataFrame:
    """Multiplicative decomposition of each symbol's close with a 252-bar period."""
    return multiplicative_decomposition(daily_bars_load(spark, folder))


# ---------------------------------------------------------------- pooled quantiles

POOLED_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approximate_quantiles(values: DataFrame, value: str = "daily_return", qs: Sequence[float] = POOLED_QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of one column pooled over all rows, from a mergeable sketch.

    ``percentile_approx`` keeps a bounded summary per task and merges them, so the data
    is never sorted or gathered; with ``accuracy`` = 10000 the rank error is at most n/10000.
    """
    x = F.col(value)
    agg = values.where(x.isNotNull() & ~F.isnan(x)).agg(
        F.percentile_approx(x, F.array(*[F.lit(q) for q in qs]), accuracy).alias("_v"), F.count(F.lit(1)).alias("n")
    )
    entries = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("value"))
    return agg.select(F.inline(entries), "n")


def pooled_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of daily returns pooled over every symbol."""
    return approximate_quantiles(feature_rows(daily_bars_load(spark, folder)))


# ---------------------------------------------------------------- ADF

ADF_SERIES = ("close", "daily_return", "rsi_14", "macd", "volume")
_ADF_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("series", StringType()),
        StructField("statistic", DoubleType()),
        StructField("p_value", DoubleType()),
        StructField("used_lag", IntegerType()),
        StructField("n_obs", LongType()),
        StructField("stationary", BooleanType()),
    ]
)


def _normal_cdf(x: float) -> float:
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def mackinnon_p(tau: float) -> float:
    """Approximate p-value of the ADF statistic with a constant (MacKinnon 1994, one series)."""
    if tau < -18.83:
        return 0.0
    if tau > 2.74:
        return 1.0
    if tau <= -1.61:
        z = 2.1659 + 1.4412 * tau + 0.038269 * tau**2
    else:
        z = 1.7339 + 0.93202 * tau - 0.12745 * tau**2 - 0.010368 * tau**3
    return _normal_cdf(z)


def _ols(y: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, float, np.ndarray] | None:
    lengths = np.sqrt((x**2).sum(0))
    if not lengths.all():
        return None
    q, r = np.linalg.qr(x / lengths)  # columns of one length: series of any magnitude are alike
    if np.linalg.matrix_rank(r) < x.shape[1]:
        return None
    back = np.linalg.inv(r) / lengths[:, None]
    beta = back @ (q.T @ y)
    resid = y - x @ beta
    return beta, float(resid @ resid), back @ back.T


def _design(x: np.ndarray, lag: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows usable with ``lag`` lagged differences: dy_t on [1, y_(t-1), dy_(t-1..t-lag)]."""
    dy = np.diff(x)
    rows = len(dy) - lag
    cols = [np.ones(rows), x[lag : lag + rows]]
    for k in range(1, lag + 1):
        cols.append(dy[lag - k : lag - k + rows])
    return dy[lag:], np.column_stack(cols)


def adf(x: np.ndarray) -> tuple[float, float, int, int] | None:
    """ADF with a constant and the lag chosen by AIC; None when undefined or singular."""
    n = len(x)
    maxlag = min(int(math.ceil(12.0 * (n / 100.0) ** 0.25)), n // 2 - 2)
    if maxlag < 0:
        return None
    y_full, x_full = _design(x, maxlag)
    nobs = len(y_full)
    if nobs <= 0:
        return None
    best: tuple[float, int] | None = None
    for p in range(maxlag + 1):
        fit = _ols(y_full, x_full[:, : p + 2])
        if fit is None:
            continue
        k = p + 2
        ssr = fit[1]
        if ssr <= 0:
            continue
        aic = nobs * math.log(ssr / nobs) + nobs * (1 + math.log(2 * math.pi)) + 2 * k
        if best is None or aic < best[0]:
            best = (aic, p)
    if best is None:
        return None
    lag = best[1]
    y, xs = _design(x, lag)
    fit = _ols(y, xs)
    if fit is None:
        return None
    beta, ssr, inv = fit
    dof = len(y) - xs.shape[1]
    if dof <= 0:
        return None
    se = math.sqrt(ssr / dof * inv[1, 1])
    if se == 0:
        return None
    tau = float(beta[1] / se)
    return tau, mackinnon_p(tau), lag, len(y)


def _adf_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("ts")
    values = pdf["value"].to_numpy(dtype="float64")
    values = values[np.isfinite(values)]
    res = adf(values) if len(values) else None
    if res is None:
        return pd.DataFrame(columns=[f.name for f in _ADF_SCHEMA.fields])
    tau, p, lag, nobs = res
    return pd.DataFrame(
        [[pdf["symbol"].iat[0], pdf["series"].iat[0], tau, p, lag, nobs, p < 0.05]],
        columns=[f.name for f in _ADF_SCHEMA.fields],
    )


def adf_tests(features: DataFrame, series: Sequence[str] = ADF_SERIES) -> DataFrame:
    """Augmented Dickey-Fuller test per symbol and series.

    Each (symbol, series) is one least-squares problem over a daily series, solved with
    NumPy inside its task; Spark spreads the groups over executors.
    """
    long = _long(features, ["symbol"], series, name="series", extra=("ts",))
    return spread_groups(long, ["symbol", "series"]).groupBy("symbol", "series").applyInPandas(_adf_group, _ADF_SCHEMA)


def adf_test(spark: SparkSession, folder: str) -> DataFrame:
    """ADF unit-root test of close, return, RSI, MACD and volume per symbol."""
    return adf_tests(feature_rows(daily_bars_load(spark, folder)))


# Reference SQL (DuckDB) for the per-symbol statistics, built on the feature-table SQL.

PROFILE_SQL = _with_features(
    """
, long AS (
    SELECT symbol, ts, 'open' AS column_name, open AS value FROM clean_bars
    UNION ALL SELECT symbol, ts, 'high', high FROM clean_bars
    UNION ALL SELECT symbol, ts, 'low', low FROM clean_bars
    UNION ALL SELECT symbol, ts, 'close', close FROM clean_bars
    UNION ALL SELECT symbol, ts, 'volume', volume FROM clean_bars
)
SELECT symbol, column_name, count(*) AS rows, min(ts) AS first_ts, max(ts) AS last_ts, count(value) AS count,
    avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
    quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM long GROUP BY symbol, column_name
"""
)

RETURN_MOMENTS_SQL = _with_features(
    """
, m AS (
    SELECT f.symbol, count(*) AS n,
        avg(power(daily_return - mu, 2)) AS m2, avg(power(daily_return - mu, 3)) AS m3, avg(power(daily_return - mu, 4)) AS m4
    FROM features f JOIN (SELECT symbol, avg(daily_return) AS mu FROM features GROUP BY symbol) a USING (symbol)
    GROUP BY f.symbol
)
SELECT symbol, n,
    CASE WHEN n >= 3 AND m2 > 0 THEN (m3 / power(m2, 1.5)) * sqrt(n * (n - 1.0)) / (n - 2) END AS skewness,
    CASE WHEN n >= 4 AND m2 > 0 THEN ((n + 1) * (m4 / (m2 * m2) - 3) + 6) * (n - 1.0) / ((n - 2.0) * (n - 3)) END AS kurtosis
FROM m
"""
)

NORMAL_CURVE_SQL = _with_features(
    """
, f AS (
    SELECT symbol, avg(daily_return) AS mu, stddev_samp(daily_return) AS sd, min(daily_return) AS lo, max(daily_return) AS hi
    FROM features GROUP BY symbol HAVING count(*) > 1 AND min(daily_return) < max(daily_return)
), g AS (SELECT *, lo + (i - 1) * (hi - lo) / 199 AS x FROM f, range(1, 201) t(i))
SELECT symbol, CAST(i AS INTEGER) AS point, x, exp(-0.5 * power((x - mu) / sd, 2)) / (sd * sqrt(2 * pi())) AS density FROM g
"""
)

IQR_OUTLIERS_SQL = _with_features(
    """
, long AS (
    SELECT symbol, 'daily_return' AS column_name, daily_return AS value FROM features
    UNION ALL SELECT symbol, 'volume', volume FROM features
), q AS (
    SELECT symbol, column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM long GROUP BY ALL
), f AS (
    SELECT q.*, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q
)
SELECT f.symbol, f.column_name, count(*) AS n, any_value(q1) AS q1, any_value(q3) AS q3, any_value(iqr) AS iqr,
    any_value(lower_fence) AS lower_fence, any_value(upper_fence) AS upper_fence,
    min(value) FILTER (WHERE value >= lower_fence AND value <= upper_fence) AS whisker_low,
    max(value) FILTER (WHERE value >= lower_fence AND value <= upper_fence) AS whisker_high,
    count(*) FILTER (WHERE value < lower_fence OR value > upper_fence) AS n_outliers,
    100.0 * count(*) FILTER (WHERE value < lower_fence OR value > upper_fence) / count(*) AS pct_outliers
FROM long JOIN f USING (symbol, column_name) GROUP BY f.symbol, f.column_name
"""
)

_CORR_FEATURES = CORRELATION_FEATURES
CORRELATION_MATRIX_SQL = _with_features(
    ", long AS ("
    + " UNION ALL ".join(f"SELECT symbol, ts, '{c}' AS feature, {c} AS value FROM features" for c in _CORR_FEATURES)
    + """
), pairs AS (
    SELECT a.symbol, a.feature AS feature_a, b.feature AS feature_b, a.value AS x, b.value AS y
    FROM long a JOIN long b ON a.symbol = b.symbol AND a.ts = b.ts
)
SELECT symbol, feature_a, feature_b,
    CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
         THEN CASE WHEN feature_a = feature_b THEN 1.0 ELSE covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END END AS r
FROM pairs GROUP BY symbol, feature_a, feature_b
"""
)

CORRELATED_PAIRS_SQL = (
    CORRELATION_MATRIX_SQL.replace("SELECT symbol, feature_a, feature_b,\n    CASE WHEN count(*)", ", mat AS (SELECT symbol, feature_a, feature_b,\n    CASE WHEN count(*)")
    .rstrip()
    + ")"
    + ", ord AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS feature, {i} AS pos" for i, c in enumerate(_CORR_FEATURES))
    + """
)
SELECT symbol, feature_a, feature_b, r,
    CAST(row_number() OVER (PARTITION BY symbol ORDER BY abs(r) DESC, oa.pos, ob.pos) AS INTEGER) AS rank
FROM mat JOIN ord oa ON oa.feature = feature_a JOIN ord ob ON ob.feature = feature_b
WHERE oa.pos < ob.pos AND abs(r) > 0.95 AND abs(r) < 1
"""
)

RETURN_HISTOGRAM_SQL = _with_features(
    """
, st AS (
    SELECT symbol, count(*) AS n,
        CASE WHEN min(daily_return) = max(daily_return) THEN min(daily_return) - 0.5 ELSE min(daily_return) END AS lo,
        CASE WHEN min(daily_return) = max(daily_return) THEN max(daily_return) + 0.5 ELSE max(daily_return) END AS hi
    FROM features GROUP BY symbol
), bins AS (
    SELECT symbol, n, lo, hi, (hi - lo) / 80 AS w, b AS bin FROM st, range(1, 81) t(b)
), edges AS (
    SELECT *, lo + (bin - 1) * w AS lower, CASE WHEN bin = 80 THEN hi ELSE lo + bin * w END AS upper FROM bins
)
SELECT e.symbol, CAST(e.bin AS INTEGER) AS bin, e.lower, e.upper,
    count(f.daily_return) AS count, count(f.daily_return) / (e.n * e.w) AS density
FROM edges e LEFT JOIN features f
    ON f.symbol = e.symbol AND f.daily_return >= e.lower AND (f.daily_return < e.upper OR (e.bin = 80 AND f.daily_return <= e.upper))
GROUP BY e.symbol, e.bin, e.lower, e.upper, e.n, e.w
"""
)

SEASONAL_DECOMPOSE_SQL = _with_features(
    """
, s AS (
    SELECT symbol, ts, close, row_number() OVER w - 1 AS r, count(*) OVER (PARTITION BY symbol) AS n,
        min(close) OVER (PARTITION BY symbol) AS mn,
        sum(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 126 PRECEDING AND 126 FOLLOWING) AS s,
        lag(close, 126) OVER w AS a, lead(close, 126) OVER w AS b
    FROM clean_bars WINDOW w AS (PARTITION BY symbol ORDER BY ts)
), t AS (
    SELECT *, CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN (s - 0.5 * (a + b)) / 252.0 END AS trend, r % 252 AS phase
    FROM s WHERE n >= 504 AND mn > 0
), ph AS (
    SELECT symbol, phase, avg(close / trend) AS raw FROM t GROUP BY symbol, phase
), norm AS (
    SELECT symbol, phase, raw / avg(raw) OVER (PARTITION BY symbol) AS seasonal FROM ph
)
SELECT t.symbol, t.ts, t.close, t.trend, norm.seasonal, t.close / (t.trend * norm.seasonal) AS resid
FROM t JOIN norm USING (symbol, phase)
"""
)
