"""Line dedup: a tree of line templates finds boilerplate that recurs across documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.llm.components import connected_components
from tickweave.llm.stages import read_folder_table, stored

LEADING_WORDS = 3
MIN_LIKENESS = 0.7
MIN_DOCUMENTS = 5
COPY_LIKENESS = 0.9
SKETCH_PAIRS = 64
SKETCH_KEYS = 8
SUSPECT_SHARE = 0.2


def _parsed_lines(docs: DataFrame) -> DataFrame:
    """Every line that is not blank, with its place, its number of words and a hash of itself."""
    spaced = F.regexp_replace("text", r"[ \t\x0B\f]{2,}|[\t\x0B\f]", " ")
    masked = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"
    lines = F.transform(F.split(spaced, r"\r\n|\n|\r"), lambda x: F.trim(F.when(x.rlike("[0-9]"), F.regexp_replace(x, masked, "<*>")).otherwise(x)))
    # The outer form keeps Spark from computing the lines twice, once to filter empty arrays.
    rows = docs.select("id", "mark", F.posexplode_outer(lines).alias("place", "line"))
    return rows.where("line <> ''").withColumns({"words": F.length("line") - F.length(F.replace("line", F.lit(" "))) + 1, "kind": F.xxhash64("line")})


def line_templates(docs: DataFrame, leading_words: int = LEADING_WORDS, min_likeness: float = MIN_LIKENESS, min_lines: int = 2) -> DataFrame:
    """The lines of ``docs(id, mark, text)`` with their templates: ``(id, mark, place, template, chars)``.

    A fixed tree sorts lines by their number of words, then by their first ``leading_words``.
    Words with a digit are variable and read ``<*>`` everywhere. In each leaf, words are counted
    at their position over the different lines. A line shares the template of others if
    ``min_likeness`` of its words are common there; words in no more than half as many lines
    are variable. So a leaf can have several templates, and a line unlike all others is its own.
    Leaves with fewer than ``min_lines`` lines, repeated ones included, keep each line as its own.
    ``chars`` is the length of the line. Blank lines have no template.
    """
    rows = _parsed_lines(docs)
    leaf = F.xxhash64("words", F.substring_index("line", " ", leading_words))
    rows = stored(rows.select("id", "mark", "place", F.length("line").alias("chars"), leaf.alias("leaf"), "kind", "line"), "lines")
    leaves = rows.groupBy("leaf").agg(F.min("kind").alias("least"), F.max("kind").alias("most"), F.count("*").alias("n"))
    leaves = leaves.where((F.col("least") < F.col("most")) & (F.col("n") >= min_lines)).select("leaf")
    # Only leaves with several lines need the words of their lines.
    near = rows.join(stored(leaves, "line-leaves"), "leaf").groupBy("leaf", "kind").agg(F.first("line").alias("line"))
    words = stored(near.select("leaf", "kind", F.posexplode(F.split("line", " ")).alias("at", "word")), "line-words")
    counts = stored(words.groupBy("leaf", "at", "word").agg(F.count("*").alias("n")), "word-counts")
    usual = counts.groupBy("leaf", "at").agg(F.max_by("word", F.struct("n", "word")).alias("usual"))
    found = words.join(counts.join(usual, ["leaf", "at"]), ["leaf", "at", "word"])
    found = found.groupBy("leaf", "kind").agg(F.sort_array(F.collect_list(F.struct("at", "word", "n", "usual"))).alias("found"))
    alike = F.get(F.sort_array(F.col("found.n"), asc=False), (F.ceil(min_likeness * F.size("found")) - 1).cast("int"))
    # A variable word reads as the usual one of its position, so all lines of a template give one hash.
    # Wrapped in an array so that it is computed once a line, not once a word.
    template = F.transform(F.array(alike), lambda n: F.xxhash64("leaf", F.transform("found", lambda w: F.when(2 * w["n"] > n, w["word"]).otherwise(w["usual"]))))[0]
    shared = stored(found.select("leaf", "kind", template.alias("template")), "shared-templates")
    return rows.drop("line").join(shared, ["leaf", "kind"], "left").select("id", "mark", "place", F.coalesce("template", "kind").alias("template"), "chars")


def _copied_documents(docs: DataFrame) -> DataFrame:
    """Group the near copies among ``docs(mark, text)``: ``(node, root)`` for each mark that has one.

    A text is sketched by the ``SKETCH_PAIRS`` least hashes of its word pairs. Texts that share
    one of the ``SKETCH_KEYS`` least are compared with the first text that has it.
    """
    words = F.split(F.trim(F.regexp_replace("text", r"\s+", " ")), " ")
    pairs = F.transform(F.array(words), lambda w: F.zip_with(w, F.slice(w, 2, F.size(w)), lambda a, b: F.xxhash64(a, b)))[0]
    sketches = stored(docs.select("mark", F.slice(F.sort_array(F.array_distinct(pairs)), 1, SKETCH_PAIRS).alias("sketch")), "sketches")
    keyed = sketches.select("mark", "sketch", F.explode(F.slice("sketch", 1, SKETCH_KEYS)).alias("key"))
    first = keyed.groupBy("key").agg(F.min(F.struct("mark", "sketch")).alias("first"))
    alike = F.size(F.array_intersect("sketch", "first.sketch")) >= COPY_LIKENESS * F.greatest(F.size("sketch"), F.size("first.sketch"))
    return connected_components(keyed.join(first, "key").where(alike).select(F.col("mark").alias("a"), F.col("first.mark").alias("b")))


def _recurring_templates(docs: DataFrame, lines: DataFrame, min_documents: int) -> DataFrame:
    """The templates of ``lines`` that stand in ``min_documents`` different documents, copies counted once."""
    held = stored(lines.groupBy("template", "mark").agg(F.sum("chars").alias("chars")), "held-templates")
    often = stored(held.groupBy("template").count().where(F.col("count") >= min_documents).select("template"), "frequent-templates")
    held = stored(held.join(often, "template"), "frequent-lines")
    # Near copies share most of their lines, so texts with few frequent lines need no comparison.
    suspects = held.groupBy("mark").agg(F.sum("chars").alias("chars"))
    texts = docs.select("mark", "text").join(suspects, "mark").where(F.col("chars") >= SUSPECT_SHARE * F.length("text"))
    copies = _copied_documents(texts.groupBy("mark").agg(F.first("text").alias("text")))
    counted = held.join(copies, F.col("mark") == F.col("node"), "left").select("template", F.coalesce("root", "mark").alias("document")).distinct()
    return counted.groupBy("template").count().where(F.col("count") >= min_documents).select("template")


def drop_recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, leading_words: int = LEADING_WORDS, min_likeness: float = MIN_LIKENESS) -> DataFrame:
    """``docs`` without the lines whose template recurs across documents.

    A template recurs if it stands in ``min_documents`` different documents, however often in
    each. All copies of a document count as one, near copies too, so the lines of copied
    documents, which repeat together, are left to document dedup.

    Returns all columns, with the shorter ``text``, its length in ``n_chars`` if there is such
    a column, and the new ``n_lines`` and ``n_dropped`` (existing ones are replaced). Rows
    never disappear: a text of boilerplate alone becomes empty. Null texts stay null, with no
    lines. Repeated rows are treated alike. An empty table gives an empty result. ``docs`` is
    read several times and must give the same rows each time.
    """
    kept = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    key = [F.xxhash64("doc_id").alias("id"), F.xxhash64("text").alias("mark")]
    lines = stored(line_templates(docs.select(*key, "text"), leading_words, min_likeness, min_documents), "line-templates")
    recurring = stored(_recurring_templates(docs.select(*key, "text"), lines, min_documents), "recurring-templates")
    dropped = stored(lines.join(recurring, "template", "left_semi").groupBy("id", "mark").agg(F.collect_set("place").alias("dropped")), "dropped-lines")
    parts = F.regexp_extract_all("text", F.lit(r"[^\r\n]*(?:\r\n|\n|\r)|[^\r\n]+$"), F.lit(0))
    text = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(F.filter(parts, lambda x, i: ~F.array_contains("dropped", i)), ""))
    n_lines = F.when(F.length("text") > 0, F.regexp_count("text", F.lit(r"\r\n|\n|\r")) + 1).otherwise(0)
    rows = docs.select(*key, "text", F.struct(*[F.col(f"`{c}`") for c in kept if c != "text"], F.lit(0).alias("_end")).alias("rest"))
    cut = rows.join(dropped, ["id", "mark"], "left").select("rest", text.alias("text"), n_lines.cast("long").alias("n_lines"), F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
    return cut.select(*[{"text": F.col("text"), "n_chars": F.length("text").cast("long")}.get(c, F.col(f"rest.`{c}`")).alias(c) for c in kept], "n_lines", "n_dropped")


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of ``documents`` with the text that is left, and how many lines it lost."""
    return drop_recurring_lines(read_folder_table(spark, folder, "documents")).select("doc_id", "n_lines", "n_dropped", "n_chars", "text")
