"""Evaluation tables: the evaluation set, parsed judge verdicts and their summaries, the
prompt A/B grid, and normalised agent traces.

Judge replies are parsed with ``try_parse_json`` into a VARIANT: a reply counts only when
its whole (trimmed) text is one JSON object, and a score counts only when its JSON type is
a number, which the variant's own type tells apart from a numeric string.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweave.functions.text import strip_ws
from tickweave.functions.timecols import utc_date
from tickweave.operators.retrieval import current_chunks, embed, nearest_chunks, question_vectors
from tickweave.sources.tables import read_table

CRITERIA = ("technical_correctness", "relevance", "clarity", "investor_utility", "risk_disclaimers")
VARIANTS = ("baseline", "detailed_instructions", "concise")
FALLBACK_ANSWER = "Erro ao processar a pergunta."
SAMPLES = 5
OUTPUT_CHARS = 500


def _json_number(v: Column, path: str) -> Column:
    node = F.try_variant_get(v, path, "variant")
    kind = F.schema_of_variant(node)
    numeric = kind.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$")
    return F.when(node.isNotNull() & numeric, F.try_variant_get(node, "$", "double"))


def _json_string(v: Column, path: str) -> Column:
    node = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(node) == "STRING", F.try_variant_get(node, "$", "string"))


def parse_replies(replies: DataFrame) -> DataFrame:
    """Parsed judge replies: five criterion scores, the overall score and the feedback text.

    A reply counts only if its whole text is one JSON object. JSON parsing stops after the
    first value, so the text is read as the first of two array elements with nothing between.
    """
    framed = F.try_parse_json(F.concat(F.lit("["), strip_ws(F.col("reply")), F.lit(',"end"]')))
    whole = (F.try_variant_get(framed, "$[1]", "string") == "end") & F.try_variant_get(framed, "$[2]", "variant").isNull()
    v = F.when(whole, F.try_variant_get(framed, "$[0]", "variant"))
    staged = replies.withColumn("_v", v).where(F.col("_v").isNotNull() & F.schema_of_variant(F.col("_v")).startswith("OBJECT"))
    return staged.select(
        "reply_id",
        "item_id",
        "variant",
        *[_json_number(F.col("_v"), f"$.{c}.score").alias(c) for c in CRITERIA],
        _json_number(F.col("_v"), "$.overall_score").alias("overall_score"),
        _json_string(F.col("_v"), "$.overall_feedback").alias("feedback"),
    )


def judge_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each parseable judge reply as five rubric scores and an overall score."""
    return parse_replies(read_table(spark, folder, "judge_replies"))


def summarise_scores(scores: DataFrame, by: Sequence[str] = ("variant",)) -> DataFrame:
    """Mean of each criterion over the replies that have it, mean overall score, count."""
    return scores.groupBy(*by).agg(
        *[F.avg(c).alias(f"avg_{c}") for c in CRITERIA],
        F.avg("overall_score").alias("avg_overall"),
        F.count(F.lit(1)).alias("n_evaluated"),
    )


def judge_evaluation_run(spark: SparkSession, folder: str) -> DataFrame:
    """Rubric and overall score means per prompt variant."""
    return summarise_scores(judge_scores(spark, folder))


def scores_by_category(scores: DataFrame, items: DataFrame) -> DataFrame:
    """Judged quality per question category and difficulty (replies of unknown items dropped)."""
    j = scores.join(items.select("item_id", "category", "difficulty"), "item_id")
    return j.groupBy("category", "difficulty").agg(
        F.count(F.lit(1)).alias("n_replies"),
        F.avg("overall_score").alias("avg_overall"),
        F.avg("risk_disclaimers").alias("avg_risk_disclaimers"),
    )


def judge_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Judged answer quality across question categories and difficulty levels."""
    return scores_by_category(judge_scores(spark, folder), read_table(spark, folder, "golden_items"))


def ab_grid(items: DataFrame, n: int = SAMPLES, variants: Sequence[str] = VARIANTS) -> DataFrame:
    """The first ``n`` items by id (byte order) paired with each prompt variant.

    The pairing is an ``explode`` of the variant list on each of the ``n`` rows, not a join.
    """
    first = items.select("item_id", "query").orderBy("item_id").limit(n)
    return first.select(F.explode(F.array(*[F.lit(v) for v in variants])).alias("variant"), "item_id", "query")


def prompt_ab_test_run(spark: SparkSession, folder: str) -> DataFrame:
    """The prompt A/B grid: first golden items times the three prompt variants."""
    return ab_grid(read_table(spark, folder, "golden_items"))


def grid_counts(grid: DataFrame) -> DataFrame:
    return grid.groupBy("variant").agg(F.count(F.lit(1)).alias("n_samples"))


def assemble_eval_set(items: DataFrame, hits: DataFrame, chunks: DataFrame, traces: DataFrame) -> DataFrame:
    """Per golden item: question, retrieved contexts in rank order, recorded answer, ground truth."""
    ctx = hits.join(chunks.select("file_id", "chunk_no", "text"), ["file_id", "chunk_no"]).groupBy("item_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "text"))).alias("_c")
    )
    answers = traces.where(F.col("run_kind") == "eval").groupBy("item_id").agg(
        F.max_by("answer", F.struct("started_at", "trace_id")).alias("_a")
    )
    j = items.join(ctx, "item_id", "left").join(answers, "item_id", "left")
    return j.select(
        "item_id",
        F.col("query").alias("question"),
        F.coalesce(F.transform("_c", lambda x: x["text"]), F.array().cast("array<string>")).alias("contexts"),
        F.coalesce(F.col("_a"), F.lit(FALLBACK_ANSWER)).alias("answer"),
        F.col("expected_answer").alias("ground_truth"),
    )


def eval_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """The evaluation set with retrieved contexts and recorded answers."""
    items = read_table(spark, folder, "golden_items")
    chunks = current_chunks(read_table(spark, folder, "doc_files"))
    hits = nearest_chunks(question_vectors(items), embed(chunks, out_col="vec", single=False))
    return assemble_eval_set(items, hits, chunks, read_table(spark, folder, "agent_traces"))


# ---------------------------------------------------------------- retrieval metrics

SUPPORT_SHARE = 0.5
_NOT_TOKEN = r"[^\p{L}\p{Nd}]+"
_STATEMENT_END = r"[.!?]+[ \t\n\x0B\f\r]+"


def text_tokens(text: Column) -> Column:
    """Distinct lower-cased tokens (runs of letters or decimal digits), as the encoder cuts them."""
    return F.array_distinct(F.filter(F.split(F.lower(text), _NOT_TOKEN), lambda t: F.length(t) > 0))


def statements(text: Column) -> Column:
    """Sentences of ``text`` (cut after ``.``, ``!`` or ``?`` and ASCII white space) that hold a token."""
    return F.filter(F.split(F.trim(text), _STATEMENT_END), lambda s: F.size(text_tokens(s)) > 0)


def supported(statement: Column, reference_tokens: Column, share: float = SUPPORT_SHARE) -> Column:
    """Offline verdict: at least ``share`` of the statement's tokens occur in the reference."""
    toks = text_tokens(statement)
    return F.size(F.array_intersect(toks, reference_tokens)) >= F.lit(share) * F.size(toks)


def _supported_share(stmts: Column, reference_tokens: Column) -> Column:
    hits = F.aggregate(F.transform(stmts, lambda s: supported(s, reference_tokens).cast("double")), F.lit(0.0), lambda a, x: a + x)
    return F.when(F.size(stmts) > 0, hits / F.size(stmts))


def _context_precision(relevant: Column) -> Column:
    """Mean of precision@k over the relevant ranks k; 0 when no context is relevant."""
    at_k = F.transform(
        relevant,
        lambda r, i: F.when(r, F.size(F.filter(F.slice(relevant, 1, i + 1), lambda x: x)) / (i + 1)).otherwise(F.lit(0.0)),
    )
    n_rel = F.size(F.filter(relevant, lambda x: x))
    total = F.aggregate(at_k, F.lit(0.0), lambda a, x: a + x)
    return F.when(relevant.isNull() | (F.size(relevant) == 0), F.lit(None)).when(n_rel == 0, F.lit(0.0)).otherwise(total / n_rel)


def retrieval_scores(eval_set: DataFrame, encoder=None) -> DataFrame:
    """Per evaluation item: faithfulness, answer relevancy, context precision and recall.

    Verdicts are token overlap, not a judge model: a statement is supported when at
    least half of its tokens occur in the reference text.

    - faithfulness: share of answer statements supported by all retrieved contexts;
    - context_recall: share of ground-truth statements supported by all contexts;
    - context_precision: a context is relevant when it alone supports a ground-truth
      statement; the mean of precision@k over the relevant ranks (0 if none);
    - answer_relevancy: cosine of the question's and the answer's encoder vectors.

    All four are per-row array expressions, so the job is one map stage plus the encoder.
    """
    from tickweave.functions.encoder import hashed_counts

    enc = encoder or hashed_counts
    ctx_tokens = F.array_distinct(F.flatten(F.transform("contexts", text_tokens)))
    truth = statements(F.col("ground_truth"))
    relevant = F.transform("contexts", lambda c: F.exists(truth, lambda s: supported(s, text_tokens(c))))
    scored = eval_set.select(
        "item_id",
        "question",
        "answer",
        _supported_share(statements(F.col("answer")), ctx_tokens).alias("faithfulness"),
        _context_precision(F.when(F.size(truth) > 0, relevant)).alias("context_precision"),
        _supported_share(truth, ctx_tokens).alias("context_recall"),
    )
    vecs = embed(embed(scored, "question", "_qv", enc, single=False), "answer", "_av", enc, single=False)
    cosine = F.aggregate(F.zip_with("_qv", "_av", lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
    return vecs.select("item_id", "faithfulness", cosine.alias("answer_relevancy"), "context_precision", "context_recall")


def summarise_retrieval(scores: DataFrame) -> DataFrame:
    """Mean of each metric over the items that have it, with the number of items."""
    metrics = ("faithfulness", "answer_relevancy", "context_precision", "context_recall")
    return scores.agg(F.count(F.lit(1)).alias("n_samples"), *[F.avg(m).alias(m) for m in metrics])


def rag_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Offline retrieval metrics of the evaluation set, averaged over its items."""
    return summarise_retrieval(retrieval_scores(eval_dataset(spark, folder)))


def trace_step_rows(traces: DataFrame) -> DataFrame:
    """One row per tool step of successful traces: tool, input, output cut to 500 characters."""
    ok = traces.where(F.col("success") == F.lit(True))
    tools = F.transform("steps", lambda s: s["tool"])
    steps = ok.select("trace_id", tools.alias("tools_used"), F.posexplode("steps").alias("step_no", "s"))
    return steps.select(
        "trace_id",
        F.col("step_no").cast("int").alias("step_no"),
        F.col("s.tool").alias("tool"),
        F.col("s.tool_input").alias("tool_input"),
        F.substring(F.col("s.output"), 1, OUTPUT_CHARS).alias("output"),
        "tools_used",
    )


def trace_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised tool steps of the recorded successful agent traces."""
    return trace_step_rows(read_table(spark, folder, "agent_traces"))


def daily_tool_usage(traces: DataFrame) -> DataFrame:
    """Calls of each tool per UTC day of successful traces, the traces that made them, and their share of the day.

    Calls are counted per trace first, so no distinct count is needed.
    """
    ok = traces.where(F.col("success") == F.lit(True))
    steps = ok.select("trace_id", utc_date(F.col("started_at")).alias("day"), F.explode("steps.tool").alias("tool"))
    per_trace = steps.groupBy("day", "tool", "trace_id").agg(F.count(F.lit(1)).alias("n"))
    usage = per_trace.groupBy("day", "tool").agg(F.sum("n").alias("calls"), F.count(F.lit(1)).alias("traces"))
    return usage.withColumn("share", F.col("calls") / F.sum("calls").over(Window.partitionBy("day")))


def agent_tool_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Daily use of each tool by the recorded successful agent runs."""
    return daily_tool_usage(read_table(spark, folder, "agent_traces"))


# Reference SQL (DuckDB) for judge parsing, the A/B grid and trace steps.
def _score(path: str) -> str:
    return (
        f"CASE WHEN json_type(j, '{path}') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') "
        f"THEN CAST(json_extract(j, '{path}') AS DOUBLE) END"
    )


JUDGE_SCORES_SQL = (
    "WITH p AS (SELECT *, regexp_replace(reply, '^\\s+|\\s+$', '', 'g') AS j FROM judge_replies "
    "WHERE reply IS NOT NULL AND json_valid(regexp_replace(reply, '^\\s+|\\s+$', '', 'g'))), "
    "o AS (SELECT * FROM p WHERE json_type(j) = 'OBJECT') SELECT reply_id, item_id, variant, "
    + ", ".join(f"{_score(f'$.{c}.score')} AS {c}" for c in CRITERIA)
    + f", {_score('$.overall_score')} AS overall_score, "
    "CASE WHEN json_type(j, '$.overall_feedback') = 'VARCHAR' THEN json_extract_string(j, '$.overall_feedback') END AS feedback FROM o"
)

JUDGE_SUMMARY_SQL = (
    "WITH s AS (" + JUDGE_SCORES_SQL + ") SELECT variant, "
    + ", ".join(f"avg({c}) AS avg_{c}" for c in CRITERIA)
    + ", avg(overall_score) AS avg_overall, count(*) AS n_evaluated FROM s GROUP BY variant"
)

JUDGE_BY_CATEGORY_SQL = (
    "WITH s AS (" + JUDGE_SCORES_SQL + ") SELECT g.category, g.difficulty, count(*) AS n_replies, "
    "avg(s.overall_score) AS avg_overall, avg(s.risk_disclaimers) AS avg_risk_disclaimers "
    "FROM s JOIN golden_items g USING (item_id) GROUP BY g.category, g.difficulty"
)

AB_GRID_SQL = """
WITH f AS (SELECT item_id, query FROM golden_items ORDER BY item_id LIMIT 5)
SELECT v.variant, f.item_id, f.query FROM f, (VALUES ('baseline'), ('detailed_instructions'), ('concise')) v(variant)
"""

TRACE_STEPS_SQL = """
SELECT trace_id, CAST(i - 1 AS INTEGER) AS step_no, steps[i].tool AS tool, steps[i].tool_input AS tool_input,
    substr(steps[i].output, 1, 500) AS output, list_transform(steps, lambda s: s.tool) AS tools_used
FROM agent_traces, range(1, len(steps) + 1) t(i)
WHERE success
"""

TOOL_USAGE_SQL = """
WITH s AS (
    SELECT trace_id, CAST(make_timestamp(epoch_us(started_at)) AS DATE) AS day, unnest(list_transform(steps, lambda x: x.tool)) AS tool
    FROM agent_traces WHERE success
)
SELECT day, tool, count(*) AS calls, count(DISTINCT trace_id) AS traces,
    count(*) / CAST(sum(count(*)) OVER (PARTITION BY day) AS DOUBLE) AS share
FROM s GROUP BY day, tool
"""
