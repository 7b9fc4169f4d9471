"""Stream jobs against their batch twins, and restarts without new files."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest
from tickweave.operators.telemetry import service_metrics_rollup
from tickweave.sources.schemas import TABLES
from tickweave.sources.tables import read_table, scratch_path
from tickweave.streaming.features import feature_stream
from tickweave.streaming.index import index_stream
from tickweave.streaming.metrics import latency_drift_stream, request_metrics_stream


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def _arrived(spark, folder, table):
    path = scratch_path(spark, table)
    read_table(spark, folder, table).coalesce(1).write.parquet(path)
    return path


def test_index_stream_needs_no_connection_back_to_python(spark, monkeypatch):
    """Made-up files that arrive in two runs, where nothing may open a port for calls from the JVM."""

    def refused(*_):
        raise OSError("no port may be opened")

    monkeypatch.setattr("pyspark.java_gateway.ensure_callback_server_started", refused)
    source, work = scratch_path(spark, "doc_files"), scratch_path(spark, "index")
    for files, want in (([(2, "a.md", "um")], [("a.md", 2)]), ([(1, "a.md", "um"), (3, "b.md", "dois")], [("a.md", 1), ("b.md", 3)])):
        rows = [(*file, None, datetime(2024, 1, 1)) for file in files]
        spark.createDataFrame(rows, TABLES["doc_files"]).coalesce(1).write.mode("append").parquet(source)
        assert sorted((r.path, r.file_id) for r in index_stream(spark, source, work).collect()) == want


def test_request_metrics_stream_equals_the_rollup(spark, folder):
    source, work = _arrived(spark, folder, "requests"), scratch_path(spark, "metrics")
    got = request_metrics_stream(spark, source, work)
    first = _rows(got)
    assert first == _rows(service_metrics_rollup(spark, folder).select(*got.columns))
    assert _rows(request_metrics_stream(spark, source, work)) == first


@pytest.mark.parametrize(("table", "job"), [("requests", latency_drift_stream), ("bars", lambda *a: feature_stream(*a)["feature"])])
def test_restart_without_new_files_changes_nothing(spark, folder, table, job):
    source, work = _arrived(spark, folder, table), scratch_path(spark, "restart")
    first = _rows(job(spark, source, work))
    assert _rows(job(spark, source, work)) == first


def test_a_new_model_version_counts_from_the_next_batch(spark):
    """Two made-up models that always answer with their bias: version 2 arrives between two batches."""
    source, work, models = (scratch_path(spark, name) for name in ("bars", "forecasts", "models"))
    start, names = datetime(2024, 1, 1), ["close", "volume"]

    def model(version: int, answer: float) -> tuple:
        shapes = {"lstm.weight_ih_l0": [4, 2], "lstm.weight_hh_l0": [4, 1], "lstm.bias_ih_l0": [4], "lstm.bias_hh_l0": [4], "fc.weight": [1, 1], "fc.bias": [1]}
        weights = [(name, shape, [answer if name == "fc.bias" else 0.0] * math.prod(shape)) for name, shape in shapes.items()]
        return ("A", version, start, 1, 1, False, 2, 1, names, [(name, 0.0, 1.0, 0.5, 0.0) for name in names], weights)

    def bars(first: int, last: int) -> None:
        rows = [("A", start + timedelta(days=n), *[10.0 + n % 3] * 5, 100.0, "made up", start + timedelta(days=n)) for n in range(first, last)]
        spark.createDataFrame(rows, TABLES["bars"]).coalesce(1).write.mode("append").parquet(source)

    spark.createDataFrame([model(1, 1.0)], TABLES["checkpoints"]).write.parquet(models)
    bars(0, 52)
    feature_stream(spark, source, work, models)
    spark.createDataFrame([model(2, 3.0)], TABLES["checkpoints"]).write.mode("append").parquet(models)
    bars(52, 54)
    got = feature_stream(spark, source, work, models)["forecast"].orderBy("ts").collect()
    assert [(r.version, r.output, r.predicted_price) for r in got] == [(1, 1.0, 2.0)] * 2 + [(2, 3.0, 6.0)] * 2
