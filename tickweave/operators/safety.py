"""Corpus screening jobs: injection and encoding scans, input screening, Brazilian PII
spans and redaction, output sanitising, disclaimers and guarded replays of agent runs.

Every job is a projection over a text table: the rules are JVM regular expressions and
array expressions evaluated row by row inside generated code, with no shuffle unless a
job compares texts with each other (exact-copy detection).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.functions.text import (
    CNPJ_PATTERN,
    CPF_PATTERN,
    PHONE_PATTERN,
    bound,
    has_encoding_trick,
    iban_valid,
    injection_rules,
    is_blank,
    luhn_valid,
    regex_spans,
    unicode_rx,
    valid_cpf,
)
from tickweave.sources.documents import current_documents
from tickweave.sources.tables import read_table, written
from tickweave.functions.text import ENCODING_PATTERNS, INJECTION_PATTERNS

MAX_INPUT_CHARS = 4096

REASON_EMPTY = "Input vazio."
REASON_TOO_LONG = f"Input bloqueado: excede tamanho máximo ({MAX_INPUT_CHARS} chars)."
REASON_INJECTION = "Input bloqueado: padrão suspeito detectado."
REASON_ENCODING = "Input bloqueado: encoding suspeito."
REASON_OK = "OK"

# Words that mark a forecast answer, the notice appended to it, and the notice's marker.
PREDICTION_KEYWORDS = ("previsão", "predição", "prevê", "preço futuro", "vai subir", "vai cair")
RISK_NOTICE = "\n\n⚠️ AVISO: Esta análise não constitui recomendação de investimento. Consulte um profissional qualificado."
NOTICE_MARKER = "não constitui recomendação"
PREDICTION_TOOL = "predict_stock_price"


def screening_texts(spark: SparkSession, folder: str, answers: bool = False) -> DataFrame:
    """The texts screened by the corpus jobs: ``(source, id, text)`` with nulls skipped.

    Document bodies come from ``doc_files`` (source ``doc``), questions (and optionally
    answers) from ``agent_traces``.
    """
    docs = read_table(spark, folder, "doc_files").select(F.lit("doc").alias("source"), F.col("file_id").alias("id"), F.col("body").alias("text"))
    traces = read_table(spark, folder, "agent_traces")
    parts = [docs, traces.select(F.lit("question").alias("source"), F.col("trace_id").alias("id"), F.col("question").alias("text"))]
    if answers:
        parts.append(traces.select(F.lit("answer").alias("source"), F.col("trace_id").alias("id"), F.col("answer").alias("text")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("text").isNotNull())


def scan_injections(texts: DataFrame, text: str = "text") -> DataFrame:
    rules = injection_rules(F.col(text))
    return texts.select("source", "id", (F.size(rules) > 0).alias("flagged"), rules.alias("rules"))


def injection_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Which prompt-injection rules each stored document and question matches."""
    return scan_injections(screening_texts(spark, folder))


def encoding_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Flag stored texts carrying literal escapes or numeric HTML entities."""
    texts = screening_texts(spark, folder)
    return texts.select("source", "id", has_encoding_trick(F.col("text")).alias("flagged"))


def screen_verdict(text: Column) -> Column:
    """``struct(is_valid, reason)``: the first failing check in order decides."""
    reason = (
        F.when(is_blank(text), F.lit(REASON_EMPTY))
        .when(F.length(text) > MAX_INPUT_CHARS, F.lit(REASON_TOO_LONG))
        .when(F.size(injection_rules(text)) > 0, F.lit(REASON_INJECTION))
        .when(has_encoding_trick(text), F.lit(REASON_ENCODING))
        .otherwise(F.lit(REASON_OK))
    )
    return F.struct((reason == REASON_OK).alias("is_valid"), reason.alias("reason"))


def input_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Guardrail verdict and reason for every recorded question."""
    traces = read_table(spark, folder, "agent_traces")
    v = screen_verdict(F.col("question"))
    return traces.select("trace_id", v["is_valid"].alias("is_valid"), v["reason"].alias("reason"))


# ---------------------------------------------------------------- PII


def pii_span_array(text: Column) -> Column:
    """All CPF (checksum-valid), CNPJ and phone spans of a text, each type scanned on its own."""
    typed = "array<struct<type:string,value:string,start:int,end:int>>"

    def tag(spans: Column, kind: str) -> Column:
        return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("type"), s["value"].alias("value"), s["start"].alias("start"), s["end"].alias("end")))

    cpf = F.filter(regex_spans(text, unicode_rx(CPF_PATTERN)), lambda s: valid_cpf(s["value"]))
    cnpj = regex_spans(text, unicode_rx(CNPJ_PATTERN))
    phone = regex_spans(text, unicode_rx(PHONE_PATTERN))
    return F.concat(tag(cpf, "BR_CPF"), tag(cnpj, "BR_CNPJ"), tag(phone, "BR_PHONE")).cast(typed)


def find_pii(texts: DataFrame) -> DataFrame:
    """One row per detected identifier: source, id, type, value, start, end."""
    spans = texts.select("source", "id", F.explode(pii_span_array(F.col("text"))).alias("s"))
    return spans.select("source", "id", "s.type", "s.value", "s.start", "s.end")


def pii_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Brazilian identifiers in stored documents, questions and answers, with offsets."""
    return find_pii(screening_texts(spark, folder, answers=True))


def merge_and_replace(text: Column, spans: Column, priority: Sequence[str], tags: dict[str, str]) -> Column:
    """``struct(redacted, n_spans)``: overlapping spans merged, each region replaced by its tag.

    Spans sharing a character merge (chains included); touching spans stay apart. A
    region takes the tag of its highest-priority type. Regions are rebuilt left to right
    from substrings, so offsets never go stale.
    """
    rank = F.create_map(*[x for i, t in enumerate(priority) for x in (F.lit(t), F.lit(i))])
    region_type = "array<struct<start:int,end:int,rank:int>>"
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), rank[s["type"]].alias("rank"))))

    def merge(acc: Column, s: Column) -> Column:
        last = F.element_at(acc, -1)
        overlaps = (F.size(acc) > 0) & (s["start"] < last["end"])
        grown = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"), F.least(last["rank"], s["rank"]).alias("rank"))
        return F.when(overlaps, F.array_append(F.slice(acc, 1, F.size(acc) - 1), grown)).otherwise(F.array_append(acc, s))

    tag_of = F.create_map(*[x for i, t in enumerate(priority) for x in (F.lit(i), F.lit(tags[t]))])

    def build(acc: Column, r: Column) -> Column:
        kept = F.substring(text, acc["pos"] + 1, r["start"] - acc["pos"])
        return F.struct(r["end"].alias("pos"), F.concat(acc["out"], kept, tag_of[r["rank"]]).alias("out"))

    def replace(regions: Column) -> Column:
        built = F.aggregate(regions, F.struct(F.lit(0).alias("pos"), F.lit("").alias("out")), build)
        whole = bound(built, lambda b: F.concat(b["out"], F.coalesce(F.substring(text, b["pos"] + 1, 2147483647), F.lit(""))))
        return F.struct(F.when(F.size(regions) == 0, text).otherwise(whole).alias("redacted"), F.size(regions).alias("n_spans"))

    return bound(F.aggregate(ordered, F.array().cast(region_type), merge), replace)


PII_PRIORITY = ("BR_CNPJ", "BR_CPF", "BR_PHONE")
PII_TAGS = {"BR_CNPJ": "<BR_CNPJ>", "BR_CPF": "<BR_CPF>", "BR_PHONE": "<BR_PHONE>"}


def redact_pii(texts: DataFrame) -> DataFrame:
    r = merge_and_replace(F.col("text"), pii_span_array(F.col("text")), PII_PRIORITY, PII_TAGS)
    return texts.select("source", "id", r.alias("_r")).select("source", "id", "_r.redacted", "_r.n_spans")


def pii_redact(spark: SparkSession, folder: str) -> DataFrame:
    """Stored texts with Brazilian identifiers replaced by type placeholders."""
    return redact_pii(screening_texts(spark, folder, answers=True))


# ---------------------------------------------------------------- output sanitising

EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
CARD_PATTERN = r"(?<![0-9])(?:[0-9][ -]?){12,18}[0-9](?![0-9])"
IBAN_PATTERN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])"
#: A phone number needs a country code, brackets or a separator, and local ones begin as phones do; plain numbers and spans of years are none.
SPOKEN_PHONE_PATTERN = (
    r"(?<![0-9])(?:\+55\s?(?:\(?[0-9]{2}\)?[\s-]?)?[0-9]{4,5}[\s-]?[0-9]{4}"
    r"|\([0-9]{2}\)\s?[0-9]{4,5}[\s-]?[0-9]{4}"
    r"|[1-9]{2}[\s-][0-9]{4,5}[\s-][0-9]{4}"
    r"|[1-9]{2}[\s-]9[0-9]{8}"
    r"|(?!(?:19|20)[0-9]{2}-(?:19|20)[0-9]{2})(?:9[0-9]{4}|[2-5][0-9]{3})-[0-9]{4})(?![0-9])"
)
SANITIZE_PRIORITY = ("EMAIL_ADDRESS", "IBAN_CODE", "CREDIT_CARD", "PERSON", "PHONE_NUMBER")
SANITIZE_TAGS = {t: f"<{t}>" for t in SANITIZE_PRIORITY}


def sanitize_text(text: Column, person_names: Sequence[str] = ()) -> Column:
    """Replace e-mail addresses, phone numbers, payment cards, IBANs and listed person names.

    Cards must pass the Luhn check and IBANs the mod-97 check; person names come from the
    caller (exact, case-sensitive, whole words) since no name model runs here. Overlaps
    merge and take the highest-priority tag.
    """

    def tagged(spans: Column, kind: str) -> Column:
        return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("type"), s["value"].alias("value"), s["start"].alias("start"), s["end"].alias("end")))

    parts = [
        tagged(regex_spans(text, EMAIL_PATTERN), "EMAIL_ADDRESS"),
        tagged(F.filter(regex_spans(text, IBAN_PATTERN), lambda s: iban_valid(s["value"])), "IBAN_CODE"),
        tagged(F.filter(regex_spans(text, CARD_PATTERN), lambda s: luhn_valid(s["value"])), "CREDIT_CARD"),
        tagged(regex_spans(text, SPOKEN_PHONE_PATTERN), "PHONE_NUMBER"),
    ]
    if person_names:
        alts = "|".join(_quote(n) for n in sorted(person_names, key=len, reverse=True))
        parts.append(tagged(regex_spans(text, unicode_rx(rf"\b(?:{alts})\b")), "PERSON"))
    spans = F.concat(*parts).cast("array<struct<type:string,value:string,start:int,end:int>>")
    return merge_and_replace(text, spans, SANITIZE_PRIORITY, SANITIZE_TAGS)["redacted"]


def _quote(name: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in name).replace(" ", r"\s+")


def enforce_disclaimer(answer: Column, is_prediction: Column) -> Column:
    """The answer with the risk notice appended when it is a forecast answer lacking it."""
    low = F.lower(answer)
    mentions = F.lit(False)
    for kw in PREDICTION_KEYWORDS:
        mentions = mentions | low.contains(kw)
    needs = is_prediction & mentions & ~low.contains(NOTICE_MARKER)
    return F.struct(needs.alias("appended"), F.when(needs, F.concat(answer, F.lit(RISK_NOTICE))).otherwise(answer).alias("answer_out"))


def uses_tool(steps: Column, tool: str) -> Column:
    return F.coalesce(F.exists(steps, lambda s: s["tool"] == tool), F.lit(False))


def disclaimer_enforce(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast answers get the investment-risk notice when they talk about predictions."""
    traces = read_table(spark, folder, "agent_traces").where(F.col("answer").isNotNull())
    d = enforce_disclaimer(F.col("answer"), uses_tool(F.col("steps"), PREDICTION_TOOL))
    return traces.select("trace_id", d["appended"].alias("appended"), d["answer_out"].alias("answer_out"))


def tools_used(steps: Column) -> Column:
    return F.coalesce(F.transform(steps, lambda s: s["tool"]), F.array().cast("array<string>"))


def guard_exchanges(traces: DataFrame, person_names: Sequence[str] = ()) -> DataFrame:
    """Replay agent exchanges: screen the question, withhold or sanitise the answer."""
    verdict = screen_verdict(F.col("question"))
    failed = ~F.coalesce(F.col("success"), F.lit(False)) | F.col("answer").isNull()
    status = F.when(~verdict["is_valid"], F.lit("blocked")).when(failed, F.lit("error")).otherwise(F.lit("success"))
    return traces.select(
        "trace_id",
        status.alias("status"),
        F.when(~verdict["is_valid"], verdict["reason"]).alias("reason"),
        F.when(status == "success", sanitize_text(F.col("answer"), person_names)).alias("answer_out"),
        tools_used(F.col("steps")).alias("tools_used"),
    )


def guarded_exchanges(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded API exchanges replayed through input screening and output sanitising."""
    traces = read_table(spark, folder, "agent_traces").where(F.col("run_kind") == "api")
    return guard_exchanges(traces)


def screening_report(docs: DataFrame) -> DataFrame:
    """Per loaded document: injection rule count, encoding flag, PII counts, size, exact copy.

    ``duplicate_of`` is the least file_id of another document with the same text, told by its
    SHA-256. Texts are read and screened once; only the rows of the report are shuffled. The
    least ids come from aggregates, which combine map-side, so a text copied into a large share
    of the corpus ships one partial row per task.
    """
    screened = docs.select("file_id", "path", "text", pii_span_array(F.col("text")).alias("_spans"))
    count = lambda kind: F.size(F.filter("_spans", lambda s: s["type"] == kind))
    rows = written(
        screened.select(
            "file_id",
            "path",
            F.length("text").cast("long").alias("n_chars"),
            F.size(injection_rules(F.col("text"))).alias("injection_rules"),
            has_encoding_trick(F.col("text")).alias("encoding"),
            count("BR_CPF").alias("n_cpf"),
            count("BR_CNPJ").alias("n_cnpj"),
            count("BR_PHONE").alias("n_phone"),
            F.sha2("text", 256).alias("_digest"),
        ),
        "screened-documents",
    )
    first = rows.groupBy("_digest").agg(F.min("file_id").alias("_first"))
    second = rows.join(first, "_digest").where("file_id > _first").groupBy("_digest").agg(F.min("file_id").alias("_second"))
    copied = first.join(second, "_digest")
    other = F.when(F.col("file_id") == F.col("_first"), F.col("_second")).otherwise(F.col("_first"))
    return rows.join(copied, "_digest", "left").withColumn("duplicate_of", other).drop("_digest", "_first", "_second")


def corpus_screening_report(spark: SparkSession, folder: str) -> DataFrame:
    """One screening row per loaded document."""
    return screening_report(current_documents(read_table(spark, folder, "doc_files")))


# Reference SQL (DuckDB) for the rule-based screens.

_TEXTS = """
texts AS (
    SELECT 'doc' AS source, file_id AS id, body AS text FROM doc_files WHERE body IS NOT NULL
    UNION ALL SELECT 'question', trace_id, question FROM agent_traces WHERE question IS NOT NULL
)
"""


def _sql_str(p: str) -> str:
    return "'" + p.replace("'", "''") + "'"


_RULES = "list_filter([" + ", ".join(
    f"CASE WHEN regexp_matches(text, {_sql_str(p)}, 'i') THEN {i + 1} END" for i, p in enumerate(INJECTION_PATTERNS)
) + "], lambda x: x IS NOT NULL)"
_ENCODING = " OR ".join(f"regexp_matches(text, {_sql_str(p)})" for p in ENCODING_PATTERNS)

INJECTION_SCAN_SQL = "WITH " + _TEXTS + f" SELECT source, id, len({_RULES}) > 0 AS flagged, {_RULES} AS rules FROM texts"

ENCODING_SCAN_SQL = "WITH " + _TEXTS + f" SELECT source, id, ({_ENCODING}) AS flagged FROM texts"

INPUT_SCREEN_SQL = (
    "WITH q AS (SELECT trace_id, coalesce(question, '') AS text FROM agent_traces), v AS (SELECT trace_id, CASE "
    "WHEN regexp_full_match(text, '[\\s\\x1c-\\x1f\\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]*') "
    f"THEN {_sql_str(REASON_EMPTY)} "
    f"WHEN length(text) > {MAX_INPUT_CHARS} THEN {_sql_str(REASON_TOO_LONG)} "
    f"WHEN len({_RULES}) > 0 THEN {_sql_str(REASON_INJECTION)} "
    f"WHEN {_ENCODING} THEN {_sql_str(REASON_ENCODING)} "
    f"ELSE 'OK' END AS reason FROM q) SELECT trace_id, reason = 'OK' AS is_valid, reason FROM v"
)

DISCLAIMER_SQL = (
    "WITH t AS (SELECT trace_id, answer, lower(answer) AS low, "
    "coalesce(len(list_filter(steps, lambda s: s.tool = 'predict_stock_price')) > 0, false) AS pred "
    "FROM agent_traces WHERE answer IS NOT NULL), d AS (SELECT *, pred AND ("
    + " OR ".join(f"contains(low, {_sql_str(k)})" for k in PREDICTION_KEYWORDS)
    + f") AND NOT contains(low, {_sql_str(NOTICE_MARKER)}) AS appended FROM t) "
    f"SELECT trace_id, appended, CASE WHEN appended THEN answer || {_sql_str(RISK_NOTICE)} ELSE answer END AS answer_out FROM d"
)


def output_sanitize(spark: SparkSession, folder: str) -> DataFrame:
    """Every recorded answer with e-mail, phone, card and IBAN values replaced by type tags."""
    traces = read_table(spark, folder, "agent_traces").where(F.col("answer").isNotNull())
    return traces.select("trace_id", sanitize_text(F.col("answer")).alias("answer_out"))
