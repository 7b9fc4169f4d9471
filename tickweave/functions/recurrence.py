"""Exponential smoothing (EMA-type recurrences) with native window functions only.

Spark SQL has no recursive window function, and a grouped pandas pass would have to
hold a whole series in one Python worker. Instead the recurrence

    e[1] = x[1],  e[t] = q * e[t-1] + a * x[t],  q = 1 - a

is evaluated as a blocked affine scan. Rows of a series are cut into blocks of ``B``
consecutive row numbers. Inside a block the smoothed value with a zero carry-in is a
running sum of ``a * x[i] * q**-(pos_i)`` rescaled by ``q**pos_t`` (``pos`` is the position
within the block, so the exponents stay small). Each block's end value ``F_b`` is the
same sum over the whole block.
The carry into a block folds
the end values of all blocks before it, oldest first:

    E[0] = x[1],  E[b] = q**B * E[b-1] + F_b

No history is dropped, however small its weight: a ratio of two smoothed values depends on
it after a long flat stretch. A series has one end value per ``B`` rows to fold.

All of it is aggregates over windows partitioned by the series key, so the plan stays in
the JVM and shares the series' exchange.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

_MAX_BLOCK = 256


def block_size(alpha: float) -> int:
    """Largest block (at most 256) whose in-block rescaling ``q**-B`` stays far from overflow."""
    q = 1.0 - alpha
    if q <= 0.0:
        return 1
    bound = int(600.0 / -math.log(q))
    return max(1, min(_MAX_BLOCK, bound))


def _part(keys: Sequence[str], extra: str = "") -> str:
    cols = ", ".join([f"`{k}`" for k in keys] + ([extra] if extra else []))
    return f"PARTITION BY {cols}"


def smoothing_sql(
    source: str,
    columns: Sequence[str],
    specs: Sequence[tuple[str, float, str]],
    keys: Sequence[str],
    rn: str = "rn",
    anchors: dict[str, str] | None = None,
) -> str:
    """SQL that adds one smoothed column per ``(input, alpha, output)`` spec to ``source``.

    ``source`` is a table expression (a view name or ``{df}`` placeholder) whose columns
    are ``columns``; the result has those columns plus the outputs. See the module notes
    for the blocked scan. ``anchors`` maps an input to a column holding its series' first
    value: the recurrence then runs on ``x - x[1]`` and adds ``x[1]`` back (smoothing
    commutes with a constant shift), which keeps a flat series exactly flat.
    """
    anchors = anchors or {}
    block = min(block_size(a) for _, a, _ in specs)
    staged = [f"floor((`{rn}` - 1) / {block}) AS _ema_blk", f"(`{rn}` - 1) - floor((`{rn}` - 1) / {block}) * {block} AS _ema_pos"]
    for src, _, out in specs:
        dev = f"`{src}` - `{anchors[src]}`" if src in anchors else f"`{src}`"
        staged.append(f"({dev}) AS _dev_{out}")
    in_block = f"OVER ({_part(keys, '_ema_blk')} ORDER BY `{rn}`"
    local = []
    for _, alpha, out in specs:
        q = 1.0 - alpha
        term = f"({alpha!r} * _dev_{out} * power({q!r}, -_ema_pos))"
        local.append(f"power({q!r}, _ema_pos) * sum({term}) {in_block} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _loc_{out}")
    series = f"OVER ({_part(keys)} ORDER BY `{rn}`"
    finals = []
    for src, alpha, out in specs:
        q = 1.0 - alpha
        ends = f"collect_list(CASE WHEN _ema_pos = {block - 1} THEN _loc_{out} END) {series} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        first = f"first(_dev_{out}) {series} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
        carry = f"aggregate({ends}, cast({first} AS double), (e, f) -> {q**block!r} * e + f)"
        value = f"power({q!r}, _ema_pos + 1) * {carry} + _loc_{out}"
        if src in anchors:
            value = f"`{anchors[src]}` + ({value})"
        finals.append(f"{value} AS `{out}`")
    cols = ", ".join(f"`{c}`" for c in columns)
    return (
        f"SELECT {cols}, {', '.join(finals)} FROM ("
        f"SELECT *, {', '.join(local)} FROM (SELECT *, {', '.join(staged)} FROM {source}))"
    )


def exponential_smoothing(
    df: DataFrame,
    specs: Sequence[tuple[str, float, str]],
    keys: Sequence[str],
    rn: str = "rn",
    anchors: dict[str, str] | None = None,
) -> DataFrame:
    """Add one smoothed column per ``(input_col, alpha, output_col)`` spec.

    ``rn`` must be the 1-based row number of each row within its series (``keys``),
    and the inputs must be non-null. The first row of a series seeds the recurrence.
    The plan is generated as one SQL statement (see :func:`smoothing_sql`).
    """
    if not specs:
        return df
    return df.sparkSession.sql(smoothing_sql("{src}", df.columns, specs, keys, rn, anchors), src=df)
