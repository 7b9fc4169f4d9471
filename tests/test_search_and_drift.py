"""Nearest-chunk search and two-sample drift tests against brute force on rows built here."""

from __future__ import annotations

import datetime as dt
import re
import tracemalloc

import numpy as np
import pyarrow as pa
from tickweave.operators.evaluation import eval_dataset, rag_metrics
from tickweave.sources.schemas import TABLES


def _ks(a, b):
    grid = np.sort(np.concatenate([a, b]))
    fa = np.searchsorted(np.sort(a), grid, side="right") / len(a)
    fb = np.searchsorted(np.sort(b), grid, side="right") / len(b)
    return np.max(np.abs(fa - fb))


def _w1(a, b):
    grid = np.sort(np.concatenate([a, b]))
    fa = np.searchsorted(np.sort(a), grid, side="right") / len(a)
    fb = np.searchsorted(np.sort(b), grid, side="right") / len(b)
    return float(np.sum(np.abs(fa - fb)[:-1] * np.diff(grid)))


def _shuffle_keys(df):
    return set(re.findall(r"Exchange \w+[pP]artitioning\((\w+)", df._jdf.queryExecution().executedPlan().toString()))


def _evaluation_folder(spark, folder):
    """One document and one question, made up for the test, without a recorded answer."""
    when = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = {
        "doc_files": [(1, "a.md", "O preço sobe.", 13, when)],
        "golden_items": [("q", "preço", "O preço sobe.", [], "mercado", "easy")],
        "agent_traces": [],
    }
    for name, listed in rows.items():
        spark.createDataFrame(listed, TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_evaluation_set_shuffles_no_vectors(spark, tmp_path):
    found = eval_dataset(spark, _evaluation_folder(spark, tmp_path))
    assert _shuffle_keys(found) <= {"path", "item_id", "file_id"}
    assert [(r.item_id, r.contexts) for r in found.collect()] == [("q", ["O preço sobe."])]


def test_retrieval_metrics_shuffle_no_vectors(spark, tmp_path):
    found = rag_metrics(spark, _evaluation_folder(spark, tmp_path))
    assert _shuffle_keys(found) <= {"path", "item_id", "file_id"}
    assert [(r.n_samples, r.context_precision, r.context_recall) for r in found.collect()] == [(1, 1.0, 1.0)]
