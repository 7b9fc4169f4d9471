"""End-to-end jobs: each reads the landed tables, runs its query and writes its outputs.

These are the pipeline stages a scheduler would run. Every job takes the landed-table
folder and an output folder and writes only below the output folder. Table writes
overwrite or append idempotently, so a rerun after a stop gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.operators.drift import drift_flags, drift_report
from tickweave.operators.evaluation import ab_grid, eval_dataset, grid_counts, parse_replies, retrieval_scores, summarise_retrieval, summarise_scores
from tickweave.operators.forecast import append_forecast_log, publish_forecasts, write_model_table
from tickweave.operators.indicators import feature_quarantine, feature_rows, unscreened_features, write_feature_table
from tickweave.operators.prepare import write_training_data
from tickweave.operators.registry import promote_models, register_runs
from tickweave.operators.retention import RETENTION_DAYS, enforce_retention
from tickweave.operators.retrieval import refresh_index
from tickweave.sources.bars import clean_bars, quarantine, validate_bars, write_clean_bars
from tickweave.sources.requests import append_request_log
from tickweave.sources.tables import read_table


def land_bars(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Clean bars to ``{out}/bars`` (partitioned by year) and their rejects to ``{out}/bars_quarantine``."""
    raw = read_table(spark, folder, "bars")
    write_clean_bars(raw, f"{out}/bars", f"{out}/bars_quarantine")
    quarantine(raw).write.mode("overwrite").parquet(f"{out}/bars_raw_violations")
    return spark.read.parquet(f"{out}/bars")


def load_request_log(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Append the request log to ``{out}/requests`` once per request_id."""
    append_request_log(spark, read_table(spark, folder, "requests"), f"{out}/requests")
    return spark.read.parquet(f"{out}/requests")


def build_feature_store(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """The warm-up-free feature table at ``{out}/features`` (overwritten)."""
    raw = validate_bars(read_table(spark, folder, "bars"))
    write_feature_table(clean_bars(raw), f"{out}/features")
    return spark.read.parquet(f"{out}/features")


def quarantine_features(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Feature rows of unscreened bars that break the feature contract, at ``{out}/features_quarantine``."""
    rows = unscreened_features(read_table(spark, folder, "bars"))
    feature_quarantine(rows).write.mode("overwrite").parquet(f"{out}/features_quarantine")
    return spark.read.parquet(f"{out}/features_quarantine")


def build_training_data(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Scaler table ``{out}/scaler`` and sample table ``{out}/samples`` from the feature rows."""
    feats = feature_rows(clean_bars(validate_bars(read_table(spark, folder, "bars"))))
    write_training_data(feats, f"{out}/samples", f"{out}/scaler")
    return spark.read.parquet(f"{out}/samples")


def run_drift_monitoring(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """PSI report rows, a JSON report per symbol, PSI gauge samples and a logged PSI run.

    Writes:
    - ``{out}/drift_report``: one JSON line per symbol with ``overall_drift``,
      ``retrain_needed``, ``any_drift`` and the per-feature results.
    - ``{out}/drift_gauges``: one ``model_drift_psi`` sample per symbol and feature.
    - ``{out}/drift_metrics``: the PSI values as run metrics keyed ``psi_<feature>``.
    """
    feats = feature_rows(clean_bars(read_table(spark, folder, "bars")))
    report = drift_report(feats)
    report.write.mode("overwrite").parquet(f"{out}/drift_rows")
    rows = spark.read.parquet(f"{out}/drift_rows")
    drift_flags(rows).write.mode("overwrite").json(f"{out}/drift_report")
    now = F.current_timestamp()
    rows.select(
        now.alias("ts"), F.col("symbol").alias("instance"), F.lit("model_drift_psi").alias("metric"),
        F.col("feature").alias("label"), F.col("psi").alias("value"),
    ).write.mode("overwrite").parquet(f"{out}/drift_gauges")
    rows.select(
        F.md5(F.concat(F.lit("drift|"), F.col("symbol"))).alias("run_id"), F.concat(F.lit("psi_"), F.col("feature")).alias("key"),
        F.lit(0).cast("long").alias("step"), F.col("psi").alias("value"), now.alias("logged_at"),
    ).write.mode("overwrite").parquet(f"{out}/drift_metrics")
    return rows


def promote_winning_models(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """The registry at ``{out}/registry`` with each winning challenger in production."""
    return promote_models(read_table(spark, folder, "model_versions"), read_table(spark, folder, "run_metrics"), f"{out}/registry")


def retain_logs(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """The logs without expired rows, one table each below ``{out}``; returns what was stored and removed per day."""
    return enforce_retention({name: read_table(spark, folder, name) for name in RETENTION_DAYS}, out)


def refresh_document_index(spark: SparkSession, folder: str, out: str, force: bool = False) -> DataFrame:
    """The chunk index at ``{out}/index``: reused when present unless ``force``."""
    return refresh_index(spark, read_table(spark, folder, "doc_files"), f"{out}/index", force=force)


def run_judge_evaluation(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Per-reply scores and the per-variant summary, both written as JSON."""
    scores = parse_replies(read_table(spark, folder, "judge_replies"))
    scores.write.mode("overwrite").json(f"{out}/judge_scores")
    summary = summarise_scores(spark.read.json(f"{out}/judge_scores", schema=scores.schema))
    summary.coalesce(1).write.mode("overwrite").json(f"{out}/judge_summary")
    return summary


def run_retrieval_evaluation(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Offline retrieval metrics per evaluation item and their means, both written as JSON."""
    scores = retrieval_scores(eval_dataset(spark, folder))
    scores.write.mode("overwrite").json(f"{out}/retrieval_scores")
    summary = summarise_retrieval(spark.read.json(f"{out}/retrieval_scores", schema=scores.schema))
    summary.coalesce(1).write.mode("overwrite").json(f"{out}/retrieval_summary")
    return spark.read.json(f"{out}/retrieval_summary", schema=summary.schema)


def run_prompt_ab_test(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """The A/B grid at ``{out}/ab_grid`` and its per-variant sample counts as JSON."""
    grid = ab_grid(read_table(spark, folder, "golden_items"))
    grid.write.mode("overwrite").parquet(f"{out}/ab_grid")
    grid_counts(spark.read.parquet(f"{out}/ab_grid")).coalesce(1).write.mode("overwrite").json(f"{out}/ab_counts")
    return spark.read.parquet(f"{out}/ab_grid")


def publish_batch_forecasts(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Forecasts of every modelled symbol, appended to ``{out}/forecast_log``."""
    bars = clean_bars(read_table(spark, folder, "bars"))
    result = publish_forecasts(bars, read_table(spark, folder, "checkpoints"))
    append_forecast_log(result, bars, f"{out}/forecast_log")
    return result


def store_models(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """The model table at ``{out}/models``, keyed by symbol and version."""
    write_model_table(read_table(spark, folder, "checkpoints"), f"{out}/models")
    return spark.read.parquet(f"{out}/models")


def register_finished_runs(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Append new registry rows and store run params, tags and metrics in long form.

    Registry rows whose run is already registered are skipped with an anti-join, so
    rerunning the job appends nothing twice.
    """
    runs = read_table(spark, folder, "train_runs")
    new = register_runs(runs, read_table(spark, folder, "model_versions"))
    registry_path = f"{out}/model_versions"
    jvm_fs = spark._jvm.org.apache.hadoop.fs
    hpath = jvm_fs.Path(registry_path)
    if hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath):
        new = new.join(spark.read.parquet(registry_path).select("run_id"), "run_id", "left_anti")
    new.write.mode("append").parquet(registry_path)
    long_params = runs.select("run_id", F.lit("param").alias("kind"), F.inline("params"))
    long_tags = runs.select("run_id", F.lit("tag").alias("kind"), F.inline("tags"))
    long_params.unionByName(long_tags).write.mode("overwrite").parquet(f"{out}/run_attributes")
    read_table(spark, folder, "run_metrics").dropDuplicates().write.mode("overwrite").parquet(f"{out}/run_metrics")
    return spark.read.parquet(registry_path)
