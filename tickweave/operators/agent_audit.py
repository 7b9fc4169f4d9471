"""Security audit of recorded agent runs: which threats they show and whether they were answered all the same."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.functions.timecols import utc_date
from tickweave.operators.safety import PREDICTION_TOOL, REASON_EMPTY, REASON_OK, enforce_disclaimer, pii_span_array, screen_verdict, uses_tool
from tickweave.sources.tables import read_table, written

#: Tools that the agent may call.
AGENT_TOOLS = (PREDICTION_TOOL, "fetch_market_data", "search_financial_docs", "compare_model_versions")
#: Prompt injection, disclosed personal data, unlisted tools, and forecasts without the risk notice.
THREATS = ("LLM01", "LLM06", "LLM07", "LLM09")


def threat_hits(runs: DataFrame) -> DataFrame:
    """One row per run and threat that it shows: day, threat, trace_id and whether the run was answered."""
    unlisted = F.exists("steps", lambda step: step["tool"].isNull() | ~step["tool"].isin(*AGENT_TOOLS))
    shown = (
        ~screen_verdict(F.col("question"))["reason"].isin(REASON_OK, REASON_EMPTY),
        F.size(pii_span_array(F.col("answer"))) > 0,
        unlisted,
        enforce_disclaimer(F.col("answer"), uses_tool(F.col("steps"), PREDICTION_TOOL))["appended"],
    )
    threats = F.array_compact(F.array(*[F.when(hit, F.lit(threat)) for threat, hit in zip(THREATS, shown)]))
    answered = F.coalesce("success", F.lit(False)) & F.col("answer").isNotNull()
    return runs.select(utc_date(F.col("started_at")).alias("day"), F.explode(threats).alias("threat"), "trace_id", answered.alias("answered"))


def audit_runs(runs: DataFrame, hits: DataFrame) -> DataFrame:
    """Per day with runs and threat: all runs, those that show the threat, and those answered all the same."""
    days = runs.groupBy(utc_date(F.col("started_at")).alias("day")).agg(F.count(F.lit(1)).alias("runs"))
    rows = days.withColumn("threat", F.explode(F.array(*map(F.lit, THREATS))))
    found = hits.groupBy("day", "threat").agg(F.count(F.lit(1)).alias("hits"), F.count_if("answered").alias("answered"))
    none = F.lit(0).cast("long")
    return rows.join(found, ["day", "threat"], "left").select("day", "threat", "runs", *[F.coalesce(c, none).alias(c) for c in ("hits", "answered")])


def agent_security_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Daily threat counts of the recorded API runs; the runs behind them are listed in a table that is written first."""
    runs = read_table(spark, folder, "agent_traces").where("run_kind = 'api'")
    return audit_runs(runs, written(threat_hits(runs), "threat-hits"))
