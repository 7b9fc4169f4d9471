"""Declared schemas of the landed tables.

Every reader passes one of these to ``spark.read.schema(...)`` so that a file
with a drifting or missing column fails loudly (or yields nulls for a missing
nullable column) instead of being silently re-inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


KEY_VALUE = ArrayType(_s(("key", StringType()), ("value", StringType())))

BARS = _s(
    ("symbol", StringType()),
    ("ts", TimestampType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("adj_close", DoubleType()),
    ("volume", DoubleType()),
    ("source", StringType()),
    ("ingested_at", TimestampType()),
)

REQUESTS = _s(
    ("request_id", LongType()),
    ("ts", TimestampType()),
    ("received_at", TimestampType()),
    ("endpoint", StringType()),
    ("ticker", StringType()),
    ("horizon_days", IntegerType()),
    ("status", StringType()),
    ("http_status", IntegerType()),
    ("latency_s", DoubleType()),
    ("model_version", StringType()),
)

DOC_FILES = _s(
    ("file_id", LongType()),
    ("path", StringType()),
    ("body", StringType()),
    ("n_bytes", LongType()),
    ("modified_at", TimestampType()),
)

GOLDEN_ITEMS = _s(
    ("item_id", StringType()),
    ("query", StringType()),
    ("expected_answer", StringType()),
    ("contexts", ArrayType(StringType())),
    ("category", StringType()),
    ("difficulty", StringType()),
)

STEP = _s(("tool", StringType()), ("tool_input", StringType()), ("output", StringType()))

AGENT_TRACES = _s(
    ("trace_id", LongType()),
    ("run_kind", StringType()),
    ("item_id", StringType()),
    ("variant", StringType()),
    ("question", StringType()),
    ("answer", StringType()),
    ("success", BooleanType()),
    ("steps", ArrayType(STEP)),
    ("started_at", TimestampType()),
    ("latency_s", DoubleType()),
)

JUDGE_REPLIES = _s(
    ("reply_id", LongType()),
    ("item_id", StringType()),
    ("variant", StringType()),
    ("judge_model", StringType()),
    ("reply", StringType()),
    ("judged_at", TimestampType()),
)

TRAIN_RUNS = _s(
    ("run_id", StringType()),
    ("model_name", StringType()),
    ("symbol", StringType()),
    ("started_at", TimestampType()),
    ("ended_at", TimestampType()),
    ("status", StringType()),
    ("params", KEY_VALUE),
    ("tags", KEY_VALUE),
)

RUN_METRICS = _s(
    ("run_id", StringType()),
    ("key", StringType()),
    ("step", LongType()),
    ("value", DoubleType()),
    ("logged_at", TimestampType()),
)

MODEL_VERSIONS = _s(
    ("model_name", StringType()),
    ("version", IntegerType()),
    ("run_id", StringType()),
    ("stage", StringType()),
    ("created_at", TimestampType()),
)

FORECASTS = _s(
    ("forecast_id", LongType()),
    ("symbol", StringType()),
    ("as_of", TimestampType()),
    ("made_at", TimestampType()),
    ("horizon_days", IntegerType()),
    ("current_price", DoubleType()),
    ("predicted_price", DoubleType()),
    ("model_version", StringType()),
)

SCALER_ENTRY = _s(
    ("feature", StringType()),
    ("data_min", DoubleType()),
    ("data_max", DoubleType()),
    ("scale", DoubleType()),
    ("offset", DoubleType()),
)

WEIGHT = _s(("name", StringType()), ("shape", ArrayType(IntegerType())), ("values", ArrayType(FloatType())))

CHECKPOINTS = _s(
    ("symbol", StringType()),
    ("version", IntegerType()),
    ("created_at", TimestampType()),
    ("hidden_size", IntegerType()),
    ("num_layers", IntegerType()),
    ("bidirectional", BooleanType()),
    ("sequence_length", IntegerType()),
    ("prediction_horizon", IntegerType()),
    ("feature_columns", ArrayType(StringType())),
    ("scaler", ArrayType(SCALER_ENTRY)),
    ("weights", ArrayType(WEIGHT)),
)

GAUGE_SAMPLES = _s(
    ("sample_id", LongType()),
    ("ts", TimestampType()),
    ("instance", StringType()),
    ("metric", StringType()),
    ("label", StringType()),
    ("value", DoubleType()),
)

PERSON_NAMES = _s(
    ("person_id", LongType()),
    ("name", StringType()),
)

TABLES: dict[str, StructType] = {
    "bars": BARS,
    "requests": REQUESTS,
    "doc_files": DOC_FILES,
    "golden_items": GOLDEN_ITEMS,
    "agent_traces": AGENT_TRACES,
    "judge_replies": JUDGE_REPLIES,
    "train_runs": TRAIN_RUNS,
    "run_metrics": RUN_METRICS,
    "model_versions": MODEL_VERSIONS,
    "forecasts": FORECASTS,
    "checkpoints": CHECKPOINTS,
    "gauge_samples": GAUGE_SAMPLES,
    "person_names": PERSON_NAMES,
}
