"""Streaming request metrics and latency drift over a growing request log.

Both jobs read the log folder as a file stream with a declared schema, de-duplicate
request ids inside the watermark, aggregate per event-time window and append only the
windows the watermark has closed, with progress kept in a checkpoint so a restart neither
loses nor double-counts rows. When a finite input has been fully processed
(``availableNow``), :func:`finish` closes the windows still open at the end of the input
from the same source, which is what an infinitely late watermark would have emitted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.functions.quantiles import exact_quantiles
from tickweave.functions.timecols import date_to_utc_ts, utc_date, utc_ts_literal
from tickweave.operators.drift import BINS, CRITICAL, MIN_VALUES, WARNING
from tickweave.operators.telemetry import LATENCY_BOUNDS, WINDOW, WINDOW_SECONDS, finish_window_metrics, timed_forecasts
from tickweave.sources.requests import PREDICT, load_requests, normalise_ticker
from tickweave.sources.schemas import REQUESTS
from tickweave.sources.tables import written
from tickweave.streaming.files import file_stream, run_to_end

METRICS_WATERMARK = "10 minutes"
DRIFT_WATERMARK = "1 day"
BASELINE_END = "2025-06-08"


def _normalised(stream: DataFrame) -> DataFrame:
    return stream.select(
        "request_id",
        "ts",
        "received_at",
        "endpoint",
        normalise_ticker(F.col("ticker"), F.col("endpoint")).alias("ticker"),
        "status",
        "latency_s",
    )


def _window_aggregate(df: DataFrame) -> DataFrame:
    timed = timed_forecasts(df)
    buckets = [F.count_if(timed & (F.col("latency_s") <= b)).alias(f"_b{i}") for i, b in enumerate(LATENCY_BOUNDS)]
    return df.groupBy("endpoint", F.window("ts", WINDOW).alias("w")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == "error").alias("errors"),
        F.count_if(timed).alias("_timed"),
        *buckets,
    )


def _after(closed: DataFrame, start: str, length: str) -> Column | None:
    """The condition on ``ts`` for rows after the last stored window, or None if none is stored."""
    last = closed.agg((F.max(start).cast("timestamp") + F.expr(f"INTERVAL {length}")).alias("end")).first()["end"]
    return None if last is None else F.col("ts") >= F.lit(last)


def request_metrics_stream(spark: SparkSession, source: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep five-minute request metrics current from the log files in ``source``.

    Closed windows are appended to ``{work}/windows``; the checkpoint lives in
    ``{work}/checkpoint``. Returns every window: the appended ones plus those the end of
    the input left open. Running it again without new files returns the same rows.
    """
    deduped = file_stream(spark, REQUESTS, source, files_per_batch).withWatermark("ts", METRICS_WATERMARK).dropDuplicates(["request_id", "ts"])
    windows = finish_window_metrics(_window_aggregate(_normalised(deduped)), WINDOW_SECONDS)
    run_to_end(windows, f"{work}/windows", f"{work}/checkpoint")
    closed = spark.read.schema(windows.schema).parquet(f"{work}/windows")
    return finish(closed, spark.read.schema(REQUESTS).parquet(source))


def finish(closed: DataFrame, source: DataFrame) -> DataFrame:
    """The stored windows plus the later ones, still open, computed from the source."""
    later = _after(closed, "window_start", f"{WINDOW_SECONDS} SECONDS")
    rows = load_requests(source if later is None else source.where(later))
    return closed.unionByName(finish_window_metrics(_window_aggregate(rows), WINDOW_SECONDS))


# ---------------------------------------------------------------- latency drift


def _timed(df: DataFrame) -> Column:
    return (F.col("endpoint") == PREDICT) & (F.col("status") == "success") & F.col("latency_s").isNotNull()


def baseline_edges(source: DataFrame, end: str = BASELINE_END) -> tuple[list[float], list[int], int]:
    """Quantile edges and per-bin counts of the fixed baseline (requests before ``end``).

    These are ``BINS - 1`` edges and ``BINS`` counts: a bounded summary, fine to hold
    on the driver and ship into the stream as literals.
    """
    base = load_requests(source).where(_timed(source) & (F.col("ts") < utc_ts_literal(end)))
    base = written(base.select("latency_s"), "baseline-latency")
    edges, n = exact_quantiles(base, "latency_s", [i / BINS for i in range(1, BINS)]), base.count()
    if n == 0:
        return edges, [0] * BINS, 0
    binned = base.select(F.size(F.filter(F.array(*[F.lit(e) for e in edges]), lambda e: e <= F.col("latency_s"))).alias("b"))
    counts = {r["b"]: r["count"] for r in binned.groupBy("b").count().collect()}
    return edges, [int(counts.get(b, 0)) for b in range(BINS)], n


def _day_psi(agg: DataFrame, base_counts: list[int], n_base: int) -> DataFrame:
    total: Column = F.lit(0.0)
    for b in range(BINS):
        r = (base_counts[b] + 1.0) / (n_base + BINS)
        c = (F.col(f"_c{b}") + 1) / (F.col("n_current") + BINS)
        total = total + (c - F.lit(r)) * F.ln(c / F.lit(r))
    sev = F.when(total > CRITICAL, F.lit("critical")).when(total > WARNING, F.lit("warning")).otherwise(F.lit("ok"))
    return agg.select(utc_date(F.col("w.start")).alias("day"), total.alias("psi"), sev.alias("severity"), "n_current")


def _day_counts(df: DataFrame, edges: list[float]) -> DataFrame:
    bin_no = F.size(F.filter(F.array(*[F.lit(e) for e in edges]), lambda e: e <= F.col("latency_s")))
    staged = df.withColumn("_bin", bin_no)
    return staged.groupBy(F.window("ts", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("n_current"), *[F.count_if(F.col("_bin") == b).alias(f"_c{b}") for b in range(BINS)]
    )


BASELINE_SCHEMA = "edges array<double>, counts array<bigint>, n bigint"
DAY_SCHEMA = "day date, psi double, severity string, n_current bigint"
GAUGE_METRIC = "forecast_latency_psi"


def psi_gauge_samples(days: DataFrame) -> DataFrame:
    """One gauge sample per scored day: the day's PSI, stamped with the day's start."""
    return days.where(F.col("n_current") >= MIN_VALUES).select(
        date_to_utc_ts(F.col("day")).alias("ts"),
        F.lit(PREDICT).alias("instance"),
        F.lit(GAUGE_METRIC).alias("metric"),
        F.col("day").cast("string").alias("label"),
        F.col("psi").alias("value"),
    )


def _stored_baseline(spark: SparkSession, source: str, path: str, end: str) -> tuple[list[float], list[int], int]:
    """The baseline of the first run, kept at ``path``, so that later arrivals don't change it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    if not place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place):
        summary = baseline_edges(spark.read.schema(REQUESTS).parquet(source), end)
        spark.createDataFrame([summary], BASELINE_SCHEMA).write.mode("overwrite").parquet(path)
    row = spark.read.schema(BASELINE_SCHEMA).parquet(path).first()
    return list(row["edges"]), list(row["counts"]), row["n"]


def latency_drift_stream(spark: SparkSession, source: str, work: str, baseline_end: str = BASELINE_END, files_per_batch: int | None = None) -> DataFrame:
    """Daily PSI of forecast latency against a fixed first-week baseline, as the log streams in.

    The baseline is computed once and kept in ``{work}/baseline``. Days that the watermark
    closed are appended to ``{work}/days``. Returns every scored day: the closed ones plus
    those the end of the input left open. Their gauge samples are written to
    ``{work}/psi_gauge``. Running it again without new files returns the same rows.
    """
    edges, base_counts, n_base = _stored_baseline(spark, source, f"{work}/baseline", baseline_end)
    if n_base < MIN_VALUES or not edges:
        return spark.createDataFrame([], DAY_SCHEMA)
    stream = file_stream(spark, REQUESTS, source, files_per_batch)
    scored = F.col("ts") >= utc_ts_literal(baseline_end)
    rows = stream.withWatermark("ts", DRIFT_WATERMARK).dropDuplicates(["request_id", "ts"]).where(_timed(stream) & scored)
    run_to_end(_day_psi(_day_counts(rows, edges), base_counts, n_base), f"{work}/days", f"{work}/checkpoint")
    closed = spark.read.schema(DAY_SCHEMA).parquet(f"{work}/days")
    later = _after(closed, "day", "1 DAY")
    static = spark.read.schema(REQUESTS).parquet(source).where(scored if later is None else scored & later)
    days = closed.unionByName(_day_psi(_day_counts(load_requests(static).where(_timed(static)), edges), base_counts, n_base))
    days = days.where(F.col("n_current") >= MIN_VALUES)
    psi_gauge_samples(days).write.mode("overwrite").parquet(f"{work}/psi_gauge")
    return days
