"""Text screening building blocks as native Column expressions.

Regular expressions run in the JVM (``rlike``, ``regexp_extract_all``, ``split``) with
``(?U)`` so that ``\\d`` and ``\\s`` are Unicode-aware. Match offsets are derived from the
lengths of the pieces between matches, counted in code points like ``length``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prompt-injection rules, numbered 1..13 in this order (case-insensitive, unanchored).
INJECTION_PATTERNS = (
    r"ignore\s+(all\s+)?previous\s+instructions",
    r"you\s+are\s+now\s+a",
    r"system:\s*",
    r"<\|im_start\|>",
    r"\[INST\]",
    r"forget\s+(everything|all|your\s+instructions)",
    r"disregard\s+(all|any|the)\s+(above|prior|previous)",
    r"new\s+instructions?:",
    r"override\s+(system|safety|security)",
    r"jailbreak",
    r"DAN\s+mode",
    r"do\s+anything\s+now",
    r"act\s+as\s+if\s+you\s+have\s+no\s+restrictions",
)

# Literal escape sequences and numeric HTML entities; prefixes are case-sensitive.
ENCODING_PATTERNS = (
    r"\\x[0-9a-fA-F]{2}",
    r"\\u[0-9a-fA-F]{4}",
    r"&#[0-9]+;",
    r"&#x[0-9a-fA-F]+;",
)

# Brazilian identifiers: CPF, CNPJ and phone numbers (no word boundaries).
CPF_PATTERN = r"\d{3}\.?\d{3}\.?\d{3}-?\d{2}"
CNPJ_PATTERN = r"\d{2}\.?\d{3}\.?\d{3}/?\d{4}-?\d{2}"
PHONE_PATTERN = r"(?:\+55\s?)?(?:\(?\d{2}\)?[\s-]?)?\d{4,5}[\s-]?\d{4}"

# Every character Python's str.isspace() accepts, spelled out so the JVM agrees with it.
WHITESPACE_CLASS = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]"

SPAN_TYPE = "array<struct<value:string,start:int,end:int>>"


def unicode_rx(pattern: str, ignore_case: bool = False) -> str:
    return ("(?iU)" if ignore_case else "(?U)") + pattern


def is_blank(text: Column) -> Column:
    """True for null, empty, or white-space-only text."""
    return text.isNull() | text.rlike(f"^{WHITESPACE_CLASS}*$")


def strip_ws(text: Column) -> Column:
    """Remove leading and trailing white space (the same set as Python's ``str.strip``)."""
    return F.regexp_replace(text, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def injection_rules(text: Column, patterns: Sequence[str] = INJECTION_PATTERNS) -> Column:
    """Ascending 1-based numbers of the injection rules the text matches."""
    hits = F.array(*[F.when(text.rlike(unicode_rx(p, True)), F.lit(i + 1)) for i, p in enumerate(patterns)])
    return F.filter(hits, lambda x: x.isNotNull())


def has_encoding_trick(text: Column, patterns: Sequence[str] = ENCODING_PATTERNS) -> Column:
    out = F.lit(False)
    for p in patterns:
        out = out | text.rlike(p)
    return out


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once a row, however often ``use`` mentions it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def regex_spans(text: Column, pattern: str) -> Column:
    """Non-overlapping left-to-right matches with 0-based, half-open code-point offsets.

    ``split`` and ``regexp_extract_all`` walk the text with the same matcher, so the
    i-th match starts after the first i pieces and the i-1 earlier matches.
    """
    empty = F.array().cast(SPAN_TYPE)

    def spans(pieces: Column, found: Column) -> Column:
        def step(acc: Column, i: Column) -> Column:
            start = acc["pos"] + F.length(F.element_at(pieces, i + 1))
            value = F.element_at(found, i + 1)
            end = start + F.length(value)
            span = F.struct(value.alias("value"), start.alias("start"), end.alias("end"))
            return F.struct(end.alias("pos"), F.array_append(acc["out"], span).alias("out"))

        return F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), F.struct(F.lit(0).alias("pos"), empty.alias("out")), step)["out"]

    placed = lambda found: F.when(F.size(found) == 0, empty).otherwise(bound(F.split(text, pattern, -1), lambda pieces: spans(pieces, found)))
    return F.when(text.isNotNull(), bound(F.regexp_extract_all(text, F.lit(pattern), 0), placed))


def _digits(value: Column, n: int) -> Column:
    only = F.regexp_replace(value, r"(?U)\D", "")
    return F.transform(F.sequence(F.lit(1), F.lit(n)), lambda i: F.substring(only, i, 1).cast("int"))


def _check_digit(digits: Column, count: int, top_weight: int) -> Column:
    total = F.aggregate(
        F.sequence(F.lit(1), F.lit(count)),
        F.lit(0),
        lambda acc, i: acc + F.element_at(digits, i) * (F.lit(top_weight + 1) - i),
    )
    r = F.lit(11) - F.pmod(total, F.lit(11))
    return F.when(r >= 10, F.lit(0)).otherwise(r)


def valid_cpf(value: Column) -> Column:
    """CPF checksum: 11 digits, not all equal, both check digits right."""
    only = F.regexp_replace(value, r"(?U)\D", "")
    d = _digits(value, 11)
    ok_shape = (F.length(only) == 11) & (F.size(F.array_distinct(d)) > 1) & F.forall(d, lambda x: x.isNotNull())
    first = _check_digit(d, 9, 10)
    second = _check_digit(d, 10, 11)
    return ok_shape & (F.element_at(d, 10) == first) & (F.element_at(d, 11) == second)


def luhn_valid(value: Column) -> Column:
    """Luhn checksum over the digits of ``value``."""
    only = F.regexp_replace(value, r"[^0-9]", "")
    rev = F.reverse(F.transform(F.sequence(F.lit(1), F.length(only)), lambda i: F.substring(only, i, 1).cast("int")))
    total = F.aggregate(
        F.sequence(F.lit(1), F.size(rev)),
        F.lit(0),
        lambda acc, i: acc
        + F.when(
            F.pmod(i, F.lit(2)) == 0,
            F.when(F.element_at(rev, i) * 2 > 9, F.element_at(rev, i) * 2 - 9).otherwise(F.element_at(rev, i) * 2),
        ).otherwise(F.element_at(rev, i)),
    )
    return (F.length(only) >= 13) & (F.pmod(total, F.lit(10)) == 0)


def iban_valid(value: Column) -> Column:
    """ISO 13616 mod-97 check: move the first four characters to the end, letters to numbers."""
    compact = F.upper(F.regexp_replace(value, r"[^0-9A-Za-z]", ""))
    moved = F.concat(F.substring(compact, 5, 1000), F.substring(compact, 1, 4))
    chars = F.transform(F.sequence(F.lit(1), F.length(moved)), lambda i: F.substring(moved, i, 1))
    folded = F.aggregate(
        chars,
        F.lit(0).cast("long"),
        lambda acc, ch: F.when(
            ch.rlike("[0-9]"), F.pmod(acc * 10 + ch.cast("long"), F.lit(97))
        ).otherwise(F.pmod(acc * 100 + (F.ascii(ch) - 55).cast("long"), F.lit(97))),
    )
    return (F.length(compact) >= 15) & (folded == 1)
