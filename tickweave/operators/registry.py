"""Training runs, logged metrics and the model registry.

Per-run replays (early stopping, the plateau learning-rate schedule) fold over a run's
few hundred logged losses with ``aggregate`` on a sorted array, built by a grouped
``collect_list`` per run: each run's history is bounded by its epoch budget. Lookups
between versions, runs and metrics are equi-joins on small keyed tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweave.sources.replaced import current_table, replace_table
from tickweave.sources.schemas import TABLES
from tickweave.sources.tables import read_table, scratch_path

PATIENCE = 15
MIN_DELTA = 0.0
LR_FACTOR = 0.5
LR_PATIENCE = 10
LR_THRESHOLD = 1e-4
MIN_IMPROVEMENT = 0.005


def _nan_safe_gt(a: Column, b: Column) -> Column:
    """IEEE ``a > b``: false whenever either side is NaN (Spark orders NaN above numbers)."""
    return ~F.isnan(a) & ~F.isnan(b) & (a > b)


def loss_series(metrics: DataFrame, key: str = "val_loss") -> DataFrame:
    """``(run_id, losses)``: one value per step of ``key`` (repeated identical rows once), in step order."""
    rows = metrics.where(F.col("key") == key).select("run_id", "step", "value").distinct()
    return rows.groupBy("run_id").agg(F.array_sort(F.collect_list(F.struct("step", "value"))).alias("losses"))


def early_stopping(metrics: DataFrame, patience: int = PATIENCE, min_delta: float = MIN_DELTA) -> DataFrame:
    """Replay early stopping on each run's validation losses.

    The first loss sets the best; a later loss counts as bad when it exceeds
    ``best - min_delta`` (so a tie resets the count, and NaN - which never compares
    greater - becomes the best). ``stop_step`` is the first step where ``patience`` bad
    losses in a row are reached.
    """
    series = loss_series(metrics)
    init = F.struct(
        F.lit(None).cast("double").alias("best"),
        F.lit(0).alias("bad"),
        F.lit(None).cast("long").alias("stop"),
        F.lit(True).alias("first"),
    )

    def step(acc: Column, x: Column) -> Column:
        worse = _nan_safe_gt(x["value"], acc["best"] - F.lit(min_delta))
        bad = F.when(acc["first"], F.lit(0)).when(worse, acc["bad"] + 1).otherwise(F.lit(0))
        best = F.when(acc["first"] | ~worse, x["value"]).otherwise(acc["best"])
        stop = F.when(acc["stop"].isNull() & (bad >= patience), x["step"]).otherwise(acc["stop"])
        return F.struct(best.alias("best"), bad.alias("bad"), stop.alias("stop"), F.lit(False).alias("first"))

    replay = F.aggregate(F.col("losses"), init, step)
    finite = F.filter(F.col("losses"), lambda x: ~F.isnan(x["value"]))
    best_loss = F.array_min(F.transform(finite, lambda x: x["value"]))
    best_step = F.element_at(F.filter(finite, lambda x: x["value"] == best_loss), 1)["step"]
    return series.select(
        "run_id",
        F.size("losses").cast("long").alias("epochs"),
        best_loss.alias("best_loss"),
        best_step.alias("best_step"),
        replay["stop"].alias("stop_step"),
    )


def early_stop_epochs(spark: SparkSession, folder: str) -> DataFrame:
    """Early-stopping replay of each run's logged validation losses."""
    return early_stopping(read_table(spark, folder, "run_metrics"))


def param_value(params: Column, key: str) -> Column:
    """A run parameter (stored as text) by key, or null."""
    hit = F.filter(params, lambda p: p["key"] == key)
    return F.element_at(hit, 1)["value"]


def plateau_schedule(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Replay a reduce-on-plateau schedule on each run's validation losses.

    Start with best = infinity, bad = 0 and the run's ``learning_rate`` parameter. A loss
    below ``best * (1 - 1e-4)`` resets; anything else (NaN included) is bad, and more than
    10 bad steps halve the rate and reset the count. ``expected_lr`` is the rate in force
    before the step's update; ``logged_lr`` the logged ``learning_rate`` at that step.
    """
    series = loss_series(metrics)
    lr0 = runs.select("run_id", param_value(F.col("params"), "learning_rate").try_cast("double").alias("lr0"))
    staged = series.join(lr0, "run_id", "left")
    out_type = "array<struct<step:bigint,expected_lr:double>>"
    init = F.struct(
        F.lit(float("inf")).alias("best"),
        F.lit(0).alias("bad"),
        F.col("lr0").alias("lr"),
        F.array().cast(out_type).alias("out"),
    )

    def step(acc: Column, x: Column) -> Column:
        v = x["value"]
        better = ~F.isnan(v) & (v < acc["best"] * F.lit(1.0 - LR_THRESHOLD))
        bad = F.when(better, F.lit(0)).otherwise(acc["bad"] + 1)
        cut = bad > LR_PATIENCE
        return F.struct(
            F.when(better, v).otherwise(acc["best"]).alias("best"),
            F.when(cut, F.lit(0)).otherwise(bad).alias("bad"),
            F.when(cut, acc["lr"] * F.lit(LR_FACTOR)).otherwise(acc["lr"]).alias("lr"),
            F.array_append(acc["out"], F.struct(x["step"].alias("step"), acc["lr"].alias("expected_lr"))).alias("out"),
        )

    replay = staged.select("run_id", F.inline(F.aggregate(F.col("losses"), init, step)["out"]))
    logged = (
        metrics.where(F.col("key") == "learning_rate")
        .groupBy("run_id", "step")
        .agg(F.max_by("value", "logged_at").alias("logged_lr"))
    )
    return replay.join(logged, ["run_id", "step"], "left").select("run_id", "step", "expected_lr", "logged_lr")


def plateau_lr_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Expected plateau learning rate beside the logged one, per run and step."""
    return plateau_schedule(read_table(spark, folder, "train_runs"), read_table(spark, folder, "run_metrics"))


def _last_at_max_step(key: str) -> Column:
    v = F.when(F.col("key") == key, F.struct(F.col("step"), F.col("value")))
    return F.max(v)["value"].alias(f"_{key}")


def summarise_runs(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """One row per run: status, epochs, final and best losses, test metrics, key params."""
    once = metrics.select("run_id", "key", "step", "value").dropDuplicates(["run_id", "key", "step"])
    agg = once.groupBy("run_id").agg(
        F.count_if(F.col("key") == "train_loss").alias("epochs"),
        _last_at_max_step("train_loss"),
        _last_at_max_step("val_loss"),
        F.min(F.when((F.col("key") == "val_loss") & ~F.isnan("value"), F.col("value"))).alias("best_val_loss"),
        _last_at_max_step("test_mae"),
        _last_at_max_step("test_rmse"),
        _last_at_max_step("test_mape"),
    )
    base = runs.select(
        "run_id",
        "model_name",
        "status",
        param_value(F.col("params"), "learning_rate").try_cast("double").alias("learning_rate"),
        param_value(F.col("params"), "hidden_size").try_cast("double").try_cast("int").alias("hidden_size"),
    )
    j = base.join(agg, "run_id", "left")
    return j.select(
        "run_id",
        "model_name",
        "status",
        F.coalesce(F.col("epochs"), F.lit(0)).cast("long").alias("epochs"),
        F.col("_train_loss").alias("final_train_loss"),
        F.col("_val_loss").alias("final_val_loss"),
        "best_val_loss",
        F.col("_test_mae").alias("test_mae"),
        F.col("_test_rmse").alias("test_rmse"),
        F.col("_test_mape").alias("test_mape"),
        "learning_rate",
        "hidden_size",
    )


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summary row per training run."""
    return summarise_runs(read_table(spark, folder, "train_runs"), read_table(spark, folder, "run_metrics"))


def distinct_versions(versions: DataFrame) -> DataFrame:
    """The registry once per (model_name, version); repeated rows are copies."""
    return versions.dropDuplicates(["model_name", "version"])


def register_runs(runs: DataFrame, versions: DataFrame) -> DataFrame:
    """New registry rows for finished runs without a version, numbered after each model's highest."""
    versions = distinct_versions(versions)
    known = versions.select("run_id").distinct()
    cands = runs.where(F.col("status") == "FINISHED").join(known, "run_id", "left_anti")
    top = versions.groupBy("model_name").agg(F.max("version").alias("_top"))
    w = Window.partitionBy("model_name").orderBy("started_at", "run_id")
    numbered = cands.join(top, "model_name", "left").select(
        "model_name",
        (F.coalesce(F.col("_top"), F.lit(0)) + F.row_number().over(w)).cast("int").alias("version"),
        "run_id",
        F.lit("None").alias("stage"),
        F.col("ended_at").alias("created_at"),
    )
    return numbered


def run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Next model versions for finished, unregistered runs."""
    return register_runs(read_table(spark, folder, "train_runs"), read_table(spark, folder, "model_versions"))


def _latest_metric(metrics: DataFrame, key: str, alias: str) -> DataFrame:
    rows = metrics.where(F.col("key") == key)
    return rows.groupBy("run_id").agg(F.max_by("value", F.struct("logged_at", "step")).alias(alias))


def version_metrics(versions: DataFrame, metrics: DataFrame) -> DataFrame:
    v = distinct_versions(versions)
    for key, alias in (("test_mae", "mae"), ("test_rmse", "rmse"), ("test_mape", "mape")):
        v = v.join(_latest_metric(metrics, key, alias), "run_id", "left")
    return v


def newest_versions(versions: DataFrame, metrics: DataFrame, top: int = 5) -> DataFrame:
    """Each model's ``top`` highest versions with stage, creation time and test metrics."""
    v = version_metrics(versions, metrics)
    w = Window.partitionBy("model_name").orderBy(F.col("version").desc())
    ranked = v.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top)
    return ranked.select("model_name", "version", "stage", "created_at", "run_id", "mae", "rmse", "mape")


def latest_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Five newest versions of each model with their test metrics."""
    return newest_versions(read_table(spark, folder, "model_versions"), read_table(spark, folder, "run_metrics"))


def promotion_decisions(versions: DataFrame, metrics: DataFrame, min_improvement: float = MIN_IMPROVEMENT) -> DataFrame:
    """Should each model's newest version replace its production champion (on test RMSE)?"""
    v = version_metrics(versions, metrics).withColumn(
        "rmse", F.when(~F.isnan("rmse"), F.col("rmse"))
    )
    per_model = v.groupBy("model_name").agg(
        F.max_by(F.struct("version", "rmse"), "version").alias("_ch"),
        F.max_by(F.struct("version", "rmse"), F.when(F.col("stage") == "Production", F.col("version"))).alias("_pr"),
        F.max(F.when(F.col("stage") == "Production", F.col("version"))).alias("_prv"),
    )
    chall_v, chall_r = F.col("_ch.version"), F.col("_ch.rmse")
    champ_v = F.col("_prv")
    champ_r = F.when(champ_v.isNotNull(), F.col("_pr.rmse"))
    computable = chall_r.isNotNull() & champ_r.isNotNull() & (champ_r != 0)
    ratio = F.when(computable, (champ_r - chall_r) / champ_r)
    promote = F.when(champ_v.isNull(), F.lit(True)).when(~computable, F.lit(False)).otherwise(ratio >= min_improvement)
    out = per_model.where(champ_v.isNull() | (chall_v != champ_v))
    return out.select(
        "model_name",
        chall_v.alias("challenger_version"),
        champ_v.alias("champion_version"),
        chall_r.alias("challenger_rmse"),
        champ_r.alias("champion_rmse"),
        ratio.alias("improvement"),
        promote.alias("promote"),
    )


def champion_challenger(spark: SparkSession, folder: str) -> DataFrame:
    """Promotion decision of each model's newest version against its production champion."""
    return promotion_decisions(read_table(spark, folder, "model_versions"), read_table(spark, folder, "run_metrics"))


def promoted_versions(versions: DataFrame, metrics: DataFrame) -> DataFrame:
    """The whole registry with every winning challenger in production; the former champions stay there."""
    wins = promotion_decisions(versions, metrics).where("promote").select("model_name", F.col("challenger_version").alias("version"), F.lit("Production").alias("_won"))
    moved = distinct_versions(versions).join(wins, ["model_name", "version"], "left")
    return moved.withColumn("stage", F.coalesce("_won", "stage")).select(*versions.columns)


def promote_models(versions: DataFrame, metrics: DataFrame, path: str) -> DataFrame:
    """Promote the winners in the registry at ``path``, which starts as ``versions``; return the new registry.

    The new registry is written beside the old one and then takes its place, so a stop halfway
    changes nothing. Running it again changes no stage.
    """
    before = current_table(versions.sparkSession, path, TABLES["model_versions"])
    return replace_table(promoted_versions(versions if before is None else before, metrics), path)


def model_promotion_run(spark: SparkSession, folder: str) -> DataFrame:
    """The model registry after moving each winning challenger to production."""
    tables = (read_table(spark, folder, name) for name in ("model_versions", "run_metrics"))
    return promote_models(*tables, scratch_path(spark, "model-registry"))


# Reference SQL (DuckDB) for the run and registry queries.
EARLY_STOP_SQL = """
WITH RECURSIVE o AS (
    SELECT run_id, step, value, row_number() OVER (PARTITION BY run_id ORDER BY step) AS i
    FROM (SELECT DISTINCT run_id, step, value FROM run_metrics WHERE key = 'val_loss')
), r AS (
    SELECT run_id, i, step, value AS best, 0 AS bad FROM o WHERE i = 1
    UNION ALL
    SELECT o.run_id, o.i, o.step,
        CASE WHEN NOT isnan(o.value) AND NOT isnan(r.best) AND o.value > r.best - 0.0 THEN r.best ELSE o.value END,
        CASE WHEN NOT isnan(o.value) AND NOT isnan(r.best) AND o.value > r.best - 0.0 THEN r.bad + 1 ELSE 0 END
    FROM r JOIN o ON o.run_id = r.run_id AND o.i = r.i + 1
), fin AS (
    SELECT run_id, min(value) FILTER (WHERE NOT isnan(value)) AS best_loss, count(*) AS epochs FROM o GROUP BY run_id
)
SELECT fin.run_id, fin.epochs, fin.best_loss,
    (SELECT min(step) FROM o WHERE o.run_id = fin.run_id AND o.value = fin.best_loss) AS best_step,
    (SELECT min(step) FROM r WHERE r.run_id = fin.run_id AND r.bad >= 15) AS stop_step
FROM fin
"""

PLATEAU_SQL = """
WITH RECURSIVE o AS (
    SELECT run_id, step, value, row_number() OVER (PARTITION BY run_id ORDER BY step) AS i
    FROM (SELECT DISTINCT run_id, step, value FROM run_metrics WHERE key = 'val_loss')
), lr0 AS (
    SELECT run_id, TRY_CAST(list_filter(params, lambda p: p.key = 'learning_rate')[1].value AS DOUBLE) AS lr0 FROM train_runs
), r AS (
    SELECT o.run_id, o.i, o.step, lr0.lr0 AS expected_lr,
        CASE WHEN NOT isnan(o.value) AND o.value < 'inf'::DOUBLE THEN o.value ELSE 'inf'::DOUBLE END AS best,
        CASE WHEN NOT isnan(o.value) AND o.value < 'inf'::DOUBLE THEN 0 ELSE 1 END AS bad0
    FROM o LEFT JOIN lr0 USING (run_id) WHERE o.i = 1
    UNION ALL
    SELECT o.run_id, o.i, o.step,
        CASE WHEN r.bad0 > 10 THEN r.expected_lr * 0.5 ELSE r.expected_lr END,
        CASE WHEN NOT isnan(o.value) AND o.value < r.best * (1 - 0.0001) THEN o.value ELSE r.best END,
        CASE WHEN NOT isnan(o.value) AND o.value < r.best * (1 - 0.0001) THEN 0
             ELSE (CASE WHEN r.bad0 > 10 THEN 0 ELSE r.bad0 END) + 1 END
    FROM r JOIN o ON o.run_id = r.run_id AND o.i = r.i + 1
), logged AS (
    SELECT run_id, step, arg_max(value, logged_at) AS logged_lr FROM run_metrics WHERE key = 'learning_rate' GROUP BY ALL
)
SELECT r.run_id, r.step, r.expected_lr, logged.logged_lr FROM r LEFT JOIN logged USING (run_id, step)
"""

RUN_LOG_SQL = """
WITH v AS (SELECT DISTINCT ON (model_name, version) * FROM model_versions),
c AS (SELECT * FROM train_runs WHERE status = 'FINISHED' AND run_id NOT IN (SELECT run_id FROM v)),
top AS (SELECT model_name, max(version) AS top FROM v GROUP BY model_name)
SELECT c.model_name, CAST(coalesce(top.top, 0) + row_number() OVER (PARTITION BY c.model_name ORDER BY c.started_at, c.run_id) AS INTEGER) AS version,
    c.run_id, 'None' AS stage, c.ended_at AS created_at
FROM c LEFT JOIN top USING (model_name)
"""

_VERSION_METRICS = """
v AS (SELECT DISTINCT ON (model_name, version) * FROM model_versions),
m AS (
    SELECT run_id,
        arg_max({'x': value}, (logged_at, step)) FILTER (WHERE key = 'test_mae').x AS mae,
        arg_max({'x': value}, (logged_at, step)) FILTER (WHERE key = 'test_rmse').x AS rmse,
        arg_max({'x': value}, (logged_at, step)) FILTER (WHERE key = 'test_mape').x AS mape
    FROM run_metrics GROUP BY run_id
),
vm AS (SELECT v.*, m.mae, m.rmse, m.mape FROM v LEFT JOIN m USING (run_id))
"""

LATEST_VERSIONS_SQL = (
    "WITH " + _VERSION_METRICS + """
SELECT model_name, version, stage, created_at, run_id, mae, rmse, mape FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY version DESC) AS k FROM vm) WHERE k <= 5
"""
)

CHAMPION_SQL = (
    "WITH " + _VERSION_METRICS + """
, x AS (SELECT *, CASE WHEN isnan(rmse) THEN NULL ELSE rmse END AS r FROM vm),
ch AS (SELECT model_name, arg_max({'v': version, 'r': r}, version) AS c FROM x GROUP BY model_name),
pr AS (SELECT model_name, arg_max({'v': version, 'r': r}, version) AS p FROM x WHERE stage = 'Production' GROUP BY model_name),
j AS (SELECT ch.model_name, c.v AS challenger_version, p.v AS champion_version, c.r AS challenger_rmse, p.r AS champion_rmse
      FROM ch LEFT JOIN pr USING (model_name))
SELECT model_name, challenger_version, champion_version, challenger_rmse, champion_rmse,
    CASE WHEN challenger_rmse IS NOT NULL AND champion_rmse IS NOT NULL AND champion_rmse <> 0
         THEN (champion_rmse - challenger_rmse) / champion_rmse END AS improvement,
    CASE WHEN champion_version IS NULL THEN true
         WHEN challenger_rmse IS NULL OR champion_rmse IS NULL OR champion_rmse = 0 THEN false
         ELSE (champion_rmse - challenger_rmse) / champion_rmse >= 0.005 END AS promote
FROM j WHERE champion_version IS NULL OR challenger_version <> champion_version
"""
)

PROMOTED_REGISTRY_SQL = f"""
WITH d AS ({CHAMPION_SQL})
SELECT DISTINCT ON (v.model_name, v.version) v.model_name, v.version, run_id,
    CASE WHEN d.promote THEN 'Production' ELSE stage END AS stage, created_at
FROM model_versions v LEFT JOIN d ON d.model_name = v.model_name AND d.challenger_version = v.version
"""

RUN_SUMMARY_SQL = """
WITH m AS (SELECT DISTINCT ON (run_id, key, step) run_id, key, step, value FROM run_metrics),
a AS (
    SELECT run_id,
        count(*) FILTER (WHERE key = 'train_loss') AS epochs,
        arg_max({'x': value}, step) FILTER (WHERE key = 'train_loss').x AS final_train_loss,
        arg_max({'x': value}, step) FILTER (WHERE key = 'val_loss').x AS final_val_loss,
        min(value) FILTER (WHERE key = 'val_loss' AND NOT isnan(value)) AS best_val_loss,
        arg_max({'x': value}, step) FILTER (WHERE key = 'test_mae').x AS test_mae,
        arg_max({'x': value}, step) FILTER (WHERE key = 'test_rmse').x AS test_rmse,
        arg_max({'x': value}, step) FILTER (WHERE key = 'test_mape').x AS test_mape
    FROM m GROUP BY run_id
)
SELECT t.run_id, t.model_name, t.status, coalesce(a.epochs, 0) AS epochs, a.final_train_loss, a.final_val_loss, a.best_val_loss,
    a.test_mae, a.test_rmse, a.test_mape,
    TRY_CAST(list_filter(t.params, lambda p: p.key = 'learning_rate')[1].value AS DOUBLE) AS learning_rate,
    CAST(TRY_CAST(list_filter(t.params, lambda p: p.key = 'hidden_size')[1].value AS DOUBLE) AS INTEGER) AS hidden_size
FROM train_runs t LEFT JOIN a USING (run_id)
"""
