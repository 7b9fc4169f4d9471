"""Chat formatting: records of several layouts become canonical turns and one marked-up text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<s>", "<|text|>", "</s>"
#: Strings that a text may not hold as they are: the marks above and those of other common templates.
CONTROLS = (TURN, BODY, END, "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
LEARNED_ROLE = "assistant"
_TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """How records with exactly these nested fields give turns.

    ``fields`` lists the field names, nested as in the record and each level sorted. ``turns``
    is a SQL expression over the record ``r`` (a variant) that gives an array of (role, text).
    """

    name: str
    fields: str
    turns: str


def _pair(user: str, assistant: str) -> str:
    return f"array(struct('user', {user}), struct('assistant', try_variant_get(r, '$.{assistant}', 'string')))"


def _list(path: str, role: str, text: str) -> str:
    named = f"CASE m.{role} WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.{role} END"
    return f"transform(try_variant_get(r, '$.{path}', 'array<struct<{role}:string,{text}:string>>'), m -> struct({named}, m.{text}))"


_PROMPT, _ASKED = "try_variant_get(r, '$.prompt', 'string')", "try_variant_get(r, '$.instruction', 'string')"
LAYOUTS = (
    Layout("messages", "{messages[{content,role}]}", _list("messages", "role", "content")),
    Layout("no messages", "{messages[]}", _list("messages", "role", "content")),
    Layout("conversations", "{conversations[{from,value}]}", _list("conversations", "from", "value")),
    Layout("prompt and completion", "{completion,prompt}", _pair(_PROMPT, "completion")),
    Layout("prompt and response", "{prompt,response}", _pair(_PROMPT, "response")),
    Layout("instruction", "{instruction,output}", _pair(_ASKED, "output")),
    Layout("instruction with input", "{input,instruction,output}", _pair(f"concat_ws('\\n\\n', {_ASKED}, nullif(try_variant_get(r, '$.input', 'string'), ''))", "output")),
)


def nested_fields(record: Column) -> Column:
    """The nested field names of a variant, such as ``{messages[{content,role}]}``, without types."""
    shape = F.schema_of_variant(record)
    for pattern, written in ((r"OBJECT<", "{"), (r"ARRAY<", "["), (r"(: |(?<=\[))(?![{\[])[A-Z]+(\([0-9,]+\))?", ""), (r": ", ""), (r", ", ",")):
        shape = F.regexp_replace(shape, pattern, written)
    # What is left of the closing brackets follows from the opening ones; both kinds read '>'.
    return F.regexp_replace(shape, ">+$", "")


def _key(fields: str) -> Column:
    return F.xxhash64(F.lit(fields.rstrip("]}").replace("}", ">").replace("]", ">")))


def _rest_of_controls() -> str:
    return "|".join(c[1:].replace("|", r"\|").replace("]", r"\]").replace("[", r"\[") for c in CONTROLS)


def escaped(text: Column) -> Column:
    """The text with doubled backslashes, and one behind the first character of each control string."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), rf"([<\[])(?={_rest_of_controls()})", r"$1\\")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.replace(F.regexp_replace(text, rf"([<\[])\\(?={_rest_of_controls()})", "$1"), F.lit("\\\\"), F.lit("\\"))


def format_records(records: DataFrame, record_col: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Format JSON chat records: all other columns, and ``layout``, ``formatted`` and ``learned``.

    The hash of a record's nested field names selects the layout that maps it to turns.
    ``formatted`` marks each turn as ``<s>role<|text|>text</s>``. Control strings inside roles
    and texts are escaped, so they never read as marks. ``learned`` lists the spans
    (``start`` from 0, ``length``, in characters) of the assistant texts, the loss mask.

    Null texts and roles count as empty. A record that is null, no JSON or of no known layout
    stays, with null in the three columns. Repeated records stay. Existing columns with the
    new names are replaced.
    """
    rows = records.select(F.struct(*[F.col(f"`{c}`") for c in records.columns if c not in (record_col, "layout", "formatted", "learned")]).alias("kept"), F.try_parse_json(F.col(record_col)).alias("r"))
    rows = rows.withColumn("key", F.xxhash64(nested_fields(F.col("r"))))
    layout, turns = F.lit(None).cast("string"), F.lit(None).cast(_TURNS)
    for known in reversed(layouts):
        layout = F.when(F.col("key") == _key(known.fields), known.name).otherwise(layout)
        turns = F.when(F.col("key") == _key(known.fields), F.expr(known.turns).cast(_TURNS)).otherwise(turns)
    safe = F.transform(
        turns,
        lambda t: F.struct(
            F.concat(F.lit(TURN), escaped(F.coalesce(t["role"], F.lit(""))), F.lit(BODY)).alias("head"),
            escaped(F.coalesce(t["text"], F.lit(""))).alias("text"),
            F.coalesce(t["role"] == LEARNED_ROLE, F.lit(False)).alias("learned"),
        ),
    )
    rows = rows.select("kept", layout.alias("layout"), safe.alias("turns"))
    none = F.array().cast("array<struct<start:bigint,length:bigint>>")

    def advance(done: Column, t: Column) -> Column:
        start, length = done["at"] + F.length(t["head"]), F.length(t["text"]).cast("long")
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct((start + length + len(END)).alias("at"), F.when(t["learned"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    spans = F.aggregate("turns", F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans")), advance, lambda done: done["spans"])
    formatted = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit(END))), "")
    return rows.select("kept.*", "layout", formatted.alias("formatted"), spans.alias("learned"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted chat."""
    parts = F.split(formatted, END)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda x: _read_turn(F.split(x, BODY.replace("|", r"\|"))))


def _read_turn(parts: Column) -> Column:
    return F.struct(unescaped(F.substr(parts[0], F.lit(len(TURN) + 1))).alias("role"), unescaped(parts[1]).alias("text"))


def learned_text(formatted: Column, learned: Column) -> Column:
    """All text under the loss mask, in order."""
    return F.array_join(F.transform(learned, lambda s: unescaped(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def conversation_chats(conversations: DataFrame) -> DataFrame:
    """One formatted chat per ``conv_id`` from rows of (conv_id, turn, role, text), in order of ``turn``.

    Rows with the same turn are ordered by role and text. A null text is empty. Each turn is a
    record of its own, as long conversations exceed the size limit of a variant. Returns
    ``(conv_id, formatted, loss)``; ``loss`` is all text under the loss mask.
    """
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    message = F.struct("role", F.col("text").alias("content"))
    turns = format_records(rows.withColumn("record", F.to_json(F.struct(F.array(message).alias("messages")))))
    turn = F.struct("turn", "role", "text", "formatted", learned_text(F.col("formatted"), F.col("learned")).alias("loss"))
    joined = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return joined.select("conv_id", F.array_join("turns.formatted", "").alias("formatted"), F.array_join("turns.loss", "").alias("loss"))


def conversation_digest(conversations: DataFrame) -> DataFrame:
    """Format every conversation, read the result back and return counts and checksums of it."""
    turns = F.col("turns")
    read = conversation_chats(conversations).select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), "loss")
    joined = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(joined, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
