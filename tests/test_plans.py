"""End-to-end jobs write their outputs and are safe to rerun (sf0.001 tables)."""

from __future__ import annotations

import os
import tempfile

from tickweave.plans import jobs


def test_jobs_write_and_rerun_idempotently(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    first = jobs.land_bars(spark, folder, out).count()
    assert jobs.land_bars(spark, folder, out).count() == first > 0

    once = jobs.load_request_log(spark, folder, out).count()
    twice = jobs.load_request_log(spark, folder, out)
    assert twice.count() == once == twice.select("request_id").distinct().count()

    reg = jobs.register_finished_runs(spark, folder, out).count()
    assert jobs.register_finished_runs(spark, folder, out).count() == reg

    rows = jobs.run_drift_monitoring(spark, folder, out)
    report = spark.read.json(f"{out}/drift_report")
    assert report.count() == rows.select("symbol").distinct().count()
    assert {"overall_drift", "retrain_needed", "any_drift"} <= set(report.columns)

    summary = jobs.run_judge_evaluation(spark, folder, out)
    assert summary.count() == spark.read.json(f"{out}/judge_summary").count()

    metrics = jobs.run_retrieval_evaluation(spark, folder, out).first()
    assert metrics.n_samples == spark.read.json(f"{out}/retrieval_scores").count() > 0

    grid = jobs.run_prompt_ab_test(spark, folder, out)
    counts = {r.variant: r.n_samples for r in spark.read.json(f"{out}/ab_counts").collect()}
    assert sum(counts.values()) == grid.count()

    built = jobs.refresh_document_index(spark, folder, out).count()
    assert jobs.refresh_document_index(spark, folder, out).count() == built
