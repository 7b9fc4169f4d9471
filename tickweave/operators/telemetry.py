"""Service metrics from the request log and gauge scrapes.

Counters, histograms and windowed rates are plain aggregates with map-side partial
aggregation, so a hot ticker or endpoint is combined inside each task before any
shuffle. Histogram quantiles are interpolated from cumulative bucket counts the way a
metrics dashboard does, entirely as column arithmetic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweave.sources.requests import PREDICT, load_requests
from tickweave.sources.tables import read_table
from tickweave.sources.requests import REQUESTS_CTE

# Forecast latency histogram upper bounds in seconds (the service's nine buckets, then +Inf).
LATENCY_BOUNDS = (0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0)
LATENCY_LABELS = ("0.01", "0.025", "0.05", "0.1", "0.25", "0.5", "1.0", "2.5", "5.0", "+Inf")
QUANTILES = (0.5, 0.95, 0.99)
WINDOW = "5 minutes"
WINDOW_SECONDS = 300


def request_counts_table(requests: DataFrame) -> DataFrame:
    """Counts at three levels: (ticker, status) of forecasts, (endpoint, status), status.

    One ``GROUPING SETS`` aggregate (an Expand feeding a partial hash aggregate) builds
    all three levels in a single shuffle.
    """
    ticker = F.when(F.col("endpoint") == PREDICT, F.col("ticker"))
    g = requests.select("endpoint", ticker.alias("ticker"), "status", (F.col("endpoint") == PREDICT).alias("_p"))
    sets = g.groupingSets(
        [["_p", "endpoint", "ticker", "status"], ["endpoint", "status"], ["status"]],
        "_p",
        "endpoint",
        "ticker",
        "status",
    ).agg(F.count(F.lit(1)).alias("requests"), F.grouping_id().alias("_gid"))
    level = (
        F.when(F.col("_gid") == 0, F.lit("ticker_status"))
        .when(F.col("_gid") == 0b1010, F.lit("endpoint_status"))
        .otherwise(F.lit("status"))
    )
    out = sets.select(level.alias("level"), "endpoint", "ticker", "status", "requests", "_p")
    return out.where((F.col("level") != "ticker_status") | F.col("_p")).drop("_p")


def request_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Request counters by ticker and status, endpoint and status, and status."""
    return request_counts_table(load_requests(read_table(spark, folder, "requests")))


def timed_forecasts(requests: DataFrame) -> Column:
    return (F.col("endpoint") == PREDICT) & (F.col("status") == "success") & F.col("latency_s").isNotNull()


def latency_buckets(requests: DataFrame) -> DataFrame:
    """Cumulative histogram rows (le, cumulative_count, total_sum, total_count) of timed forecasts."""
    timed = requests.where(timed_forecasts(requests))
    aggs = [F.count_if(F.col("latency_s") <= b).alias(f"_b{i}") for i, b in enumerate(LATENCY_BOUNDS)]
    agg = timed.agg(*aggs, F.count(F.lit(1)).alias("total_count"), F.sum("latency_s").alias("total_sum"))
    entries = F.array(
        *[F.struct(F.lit(lbl).alias("le"), F.col(f"_b{i}").alias("cumulative_count")) for i, lbl in enumerate(LATENCY_LABELS[:-1])],
        F.struct(F.lit("+Inf").alias("le"), F.col("total_count").alias("cumulative_count")),
    )
    return agg.select(F.inline(entries), F.coalesce(F.col("total_sum"), F.lit(0.0)).alias("total_sum"), "total_count")


def forecast_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Raw forecast requests. Copies are identical, so the filter can reach the scan before they are merged."""
    return read_table(spark, folder, "requests").where(F.col("endpoint") == PREDICT)


def latency_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative latency histogram of successful forecast requests."""
    return latency_buckets(load_requests(forecast_requests(spark, folder)))


def bucket_quantile(q: float, cumulative: Sequence[Column], total: Column, bounds: Sequence[float] = LATENCY_BOUNDS) -> Column:
    """Interpolated quantile from cumulative bucket counts; the +Inf bucket gives the top bound."""
    rank = F.lit(q) * total
    expr: Column = F.lit(bounds[-1])
    for i in reversed(range(len(bounds))):
        below = cumulative[i - 1] if i > 0 else F.lit(0)
        lower = F.lit(bounds[i - 1] if i > 0 else 0.0)
        value = lower + (F.lit(bounds[i]) - lower) * (rank - below) / (cumulative[i] - below)
        expr = F.when(cumulative[i] >= rank, value).otherwise(expr)
    return F.when(total > 0, expr)


def windowed_metrics(requests: DataFrame, window: str = WINDOW, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Per endpoint and epoch-aligned tumbling window: requests, rate, errors and latency quantiles."""
    timed = timed_forecasts(requests)
    buckets = [F.count_if(timed & (F.col("latency_s") <= b)).alias(f"_b{i}") for i, b in enumerate(LATENCY_BOUNDS)]
    agg = requests.groupBy("endpoint", F.window("ts", window).alias("w")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == "error").alias("errors"),
        F.count_if(timed).alias("_timed"),
        *buckets,
    )
    return finish_window_metrics(agg, seconds)


def finish_window_metrics(agg: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    cum = [F.col(f"_b{i}") for i in range(len(LATENCY_BOUNDS))]
    is_predict = F.col("endpoint") == PREDICT
    qs = [F.when(is_predict, bucket_quantile(q, cum, F.col("_timed"))).alias(f"p{int(round(q * 100))}") for q in QUANTILES]
    return agg.select(
        "endpoint",
        F.col("w.start").alias("window_start"),
        "requests",
        (F.col("requests") / F.lit(float(seconds))).alias("rate_per_s"),
        "errors",
        *qs,
    )


def service_metrics_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute request rate, errors and forecast latency quantiles per endpoint."""
    return windowed_metrics(load_requests(read_table(spark, folder, "requests")))


def ticker_ranking(requests: DataFrame, top: int = 10) -> DataFrame:
    """The most requested forecast tickers of each UTC day with their share of the day.

    Counts are a partial aggregate on (day, ticker); ranking runs over those counts, one
    row per ticker and day, and the ``rank <= top`` filter plans as a window group limit.
    """
    pred = requests.where(F.col("endpoint") == PREDICT)
    counts = pred.groupBy("day", "ticker").agg(F.count(F.lit(1)).alias("requests"))
    w = Window.partitionBy("day").orderBy(F.col("requests").desc(), F.col("ticker"))
    ranked = counts.select(
        "day",
        F.row_number().over(w).alias("rank"),
        "ticker",
        "requests",
        (F.col("requests") / F.sum("requests").over(Window.partitionBy("day"))).alias("share"),
    )
    return ranked.where(F.col("rank") <= top)


def top_tickers_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most requested forecast tickers per day."""
    return ticker_ranking(load_requests(forecast_requests(spark, folder)))


def request_validation(raw: DataFrame) -> DataFrame:
    """Forecast requests with defaults applied and the horizon bound checked (1..30)."""
    from tickweave.functions.text import is_blank
    from tickweave.sources.bars import DEFAULT_TICKER
    from tickweave.sources.requests import DEFAULT_HORIZON, distinct_requests

    pred = distinct_requests(raw.where(F.col("endpoint") == PREDICT))
    ticker = F.when(is_blank(F.col("ticker")), F.lit(DEFAULT_TICKER)).otherwise(F.col("ticker"))
    horizon = F.coalesce(F.col("horizon_days"), F.lit(DEFAULT_HORIZON))
    valid = horizon.between(1, 30)
    return pred.select(
        "request_id",
        ticker.alias("ticker"),
        horizon.alias("horizon_days"),
        valid.alias("valid"),
        F.when(~valid, F.lit("horizon_out_of_range")).alias("reason"),
    )


def request_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Defaults and bounds applied to every logged forecast request."""
    return request_validation(read_table(spark, folder, "requests"))


QUESTION_CHARS = (3, 4096)


def question_validation(traces: DataFrame, bounds: tuple[int, int] = QUESTION_CHARS) -> DataFrame:
    """Agent requests with the length of their question and whether the service accepts it.

    Only the length counts here, white space included; ``input_screen`` judges the content.
    """
    chars = F.length("question")
    valid = F.coalesce(chars.between(*bounds), F.lit(False))
    reason = F.when(chars.isNull(), F.lit("question_missing")).when(~valid, F.lit("question_length"))
    return traces.where(F.col("run_kind") == "api").select("trace_id", chars.alias("n_chars"), valid.alias("valid"), reason.alias("reason"))


def agent_request_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Length check of the question of every recorded agent request."""
    return question_validation(read_table(spark, folder, "agent_traces"))


# Gauge colour bands: metric -> (yellow from, red from).
GAUGE_BANDS = {"model_drift_psi": (0.1, 0.2), "prediction_error_absolute": (1.0, 3.0)}


def latest_gauge_values(samples: DataFrame) -> DataFrame:
    """Last sample (greatest ts, then sample_id) of each (metric, label) series with its band."""
    last = samples.groupBy("metric", "label").agg(
        F.max_by(F.struct("ts", "sample_id", "value"), F.struct("ts", "sample_id")).alias("_s")
    )
    v = F.col("_s.value")
    band: Column = F.lit(None).cast("string")
    for metric, (yellow, red) in GAUGE_BANDS.items():
        colour = F.when(v >= red, F.lit("red")).when(v >= yellow, F.lit("yellow")).otherwise(F.lit("green"))
        band = F.when((F.col("metric") == metric) & ~F.isnan(v), colour).otherwise(band)
    return last.select("metric", "label", F.col("_s.ts").alias("ts"), F.col("_s.sample_id").alias("sample_id"), v.alias("value"), band.alias("band"))


def latest_gauges(spark: SparkSession, folder: str) -> DataFrame:
    """Last scraped value of each gauge series with its dashboard colour."""
    return latest_gauge_values(read_table(spark, folder, "gauge_samples"))


# Reference SQL (DuckDB) for the request metrics.

REQUEST_VALIDATE_SQL = (
    "WITH " + REQUESTS_CTE + """
SELECT request_id,
    CASE WHEN raw_ticker IS NULL OR regexp_full_match(raw_ticker, '\\s*') THEN 'QASGV3.SA' ELSE raw_ticker END AS ticker,
    CAST(coalesce(raw_horizon, 5) AS INTEGER) AS horizon_days,
    coalesce(raw_horizon, 5) BETWEEN 1 AND 30 AS valid,
    CASE WHEN NOT (coalesce(raw_horizon, 5) BETWEEN 1 AND 30) THEN 'horizon_out_of_range' END AS reason
FROM req WHERE endpoint = '/predict'
"""
)

QUESTION_VALIDATE_SQL = """
SELECT trace_id, CAST(length(question) AS INTEGER) AS n_chars,
    question IS NOT NULL AND length(question) >= 3 AND length(question) <= 4096 AS valid,
    CASE WHEN question IS NULL THEN 'question_missing'
         WHEN length(question) < 3 OR length(question) > 4096 THEN 'question_length' END AS reason
FROM agent_traces WHERE run_kind = 'api'
"""

REQUEST_COUNTS_SQL = (
    "WITH " + REQUESTS_CTE + """
SELECT 'ticker_status' AS level, endpoint, ticker, status, count(*) AS requests FROM req WHERE endpoint = '/predict' GROUP BY ALL
UNION ALL SELECT 'endpoint_status', endpoint, NULL, status, count(*) FROM req GROUP BY endpoint, status
UNION ALL SELECT 'status', NULL, NULL, status, count(*) FROM req GROUP BY status
"""
)

LATENCY_HISTOGRAM_SQL = (
    "WITH " + REQUESTS_CTE + """
, t AS (SELECT latency_s FROM req WHERE endpoint = '/predict' AND status = 'success' AND latency_s IS NOT NULL),
b AS (SELECT * FROM (VALUES ('0.01', 0.01), ('0.025', 0.025), ('0.05', 0.05), ('0.1', 0.1), ('0.25', 0.25),
    ('0.5', 0.5), ('1.0', 1.0), ('2.5', 2.5), ('5.0', 5.0), ('+Inf', 'inf'::DOUBLE)) v(le, bound))
SELECT le, (SELECT count(*) FROM t WHERE latency_s <= bound) AS cumulative_count,
    (SELECT coalesce(sum(latency_s), 0.0) FROM t) AS total_sum, (SELECT count(*) FROM t) AS total_count
FROM b
"""
)

SERVICE_METRICS_SQL = (
    "WITH " + REQUESTS_CTE + """
, w AS (
    SELECT *, to_timestamp((epoch_us(ts) // 300000000) * 300) AS window_start,
        endpoint = '/predict' AND status = 'success' AND latency_s IS NOT NULL AS timed
    FROM req
), a AS (
    SELECT endpoint, window_start, count(*) AS requests, count(*) / 300.0 AS rate_per_s,
        count(*) FILTER (WHERE status = 'error') AS errors, count(*) FILTER (WHERE timed) AS tot,
        list_value(
            count(*) FILTER (WHERE timed AND latency_s <= 0.01), count(*) FILTER (WHERE timed AND latency_s <= 0.025),
            count(*) FILTER (WHERE timed AND latency_s <= 0.05), count(*) FILTER (WHERE timed AND latency_s <= 0.1),
            count(*) FILTER (WHERE timed AND latency_s <= 0.25), count(*) FILTER (WHERE timed AND latency_s <= 0.5),
            count(*) FILTER (WHERE timed AND latency_s <= 1.0), count(*) FILTER (WHERE timed AND latency_s <= 2.5),
            count(*) FILTER (WHERE timed AND latency_s <= 5.0)) AS cum
    FROM w GROUP BY endpoint, window_start
), q AS (
    SELECT a.*, qq.q, qq.q * tot AS rnk,
        list_position(list_transform(cum, lambda c: c >= qq.q * tot), true) AS k
    FROM a, (VALUES (0.5), (0.95), (0.99)) qq(q)
), v AS (
    SELECT endpoint, window_start, q,
        CASE WHEN endpoint <> '/predict' OR tot = 0 THEN NULL
             WHEN k IS NULL THEN 5.0
             ELSE [0.0, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5][k]
                + ([0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0][k] - [0.0, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5][k])
                * (rnk - CASE WHEN k = 1 THEN 0 ELSE cum[k - 1] END) / (cum[k] - CASE WHEN k = 1 THEN 0 ELSE cum[k - 1] END)
        END AS val
    FROM q
)
SELECT a.endpoint, a.window_start, a.requests, a.rate_per_s, a.errors,
    (SELECT val FROM v WHERE v.endpoint = a.endpoint AND v.window_start = a.window_start AND v.q = 0.5) AS p50,
    (SELECT val FROM v WHERE v.endpoint = a.endpoint AND v.window_start = a.window_start AND v.q = 0.95) AS p95,
    (SELECT val FROM v WHERE v.endpoint = a.endpoint AND v.window_start = a.window_start AND v.q = 0.99) AS p99
FROM a
"""
)

TOP_TICKERS_SQL = (
    "WITH " + REQUESTS_CTE + """
, c AS (SELECT day, ticker, count(*) AS requests FROM req WHERE endpoint = '/predict' GROUP BY ALL),
r AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY requests DESC, ticker) AS INTEGER) AS rank, ticker, requests,
    requests / sum(requests) OVER (PARTITION BY day) AS share FROM c)
SELECT * FROM r WHERE rank <= 10
"""
)

LATEST_GAUGES_SQL = """
SELECT metric, label, arg_max(ts, (ts, sample_id)) AS ts, max(sample_id) FILTER (WHERE ts = mx) AS sample_id,
    arg_max(value, (ts, sample_id)) AS value,
    CASE WHEN isnan(arg_max(value, (ts, sample_id))) THEN NULL
         WHEN metric = 'model_drift_psi' THEN CASE WHEN arg_max(value, (ts, sample_id)) >= 0.2 THEN 'red' WHEN arg_max(value, (ts, sample_id)) >= 0.1 THEN 'yellow' ELSE 'green' END
         WHEN metric = 'prediction_error_absolute' THEN CASE WHEN arg_max(value, (ts, sample_id)) >= 3 THEN 'red' WHEN arg_max(value, (ts, sample_id)) >= 1 THEN 'yellow' ELSE 'green' END
    END AS band
FROM (SELECT *, max(ts) OVER (PARTITION BY metric, label) AS mx FROM gauge_samples) GROUP BY metric, label
"""
