"""Exact quantiles of one column over all rows, found by counting instead of gathering values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 1024


def exact_quantiles(rows: DataFrame, column: str, shares: Sequence[float]) -> list[float]:
    """The linearly interpolated quantiles of ``column``, equal to those of Spark's ``percentile``.

    Counts the rows in equal parts of the value range, then splits only the parts that hold a
    wanted rank, until these hold a single value. Each pass returns at most ``PARTS`` counts for
    every wanted rank, whatever the number of rows or distinct values, and the passes grow with
    the logarithm of the rows. ``rows`` are read in every pass, so they should be stored. Null
    and NaN are left out; without other values the result is empty.
    """
    x = F.col(column).cast("double")
    values = rows.select(x.alias("x")).where(x.isNotNull() & ~F.isnan(x))
    total, low, high = values.agg(F.count("*"), F.min("x"), F.max("x")).first()
    if not total:
        return []
    wanted = {rank for p in shares for rank in (math.floor(p * (total - 1)), math.ceil(p * (total - 1)))}
    spans, value_at = [(low, high, 0, total)], {}
    while spans:
        inside = [[rank for rank in wanted if before <= rank < before + count] for _, _, before, count in spans]
        value_at |= {rank: low for (low, high, _, _), ranks in zip(spans, inside) if low == high for rank in ranks}
        spans = [span for span, ranks in zip(spans, inside) if ranks and span[0] < span[1]]
        if not spans:
            break
        places = [
            F.when(F.col("x").between(low, high), F.struct(F.lit(n).alias("span"), F.least(F.floor((F.col("x") - low) / (high - low) * PARTS), F.lit(PARTS - 1)).alias("part")))
            for n, (low, high, _, _) in enumerate(spans)
        ]
        counted = values.groupBy(F.coalesce(*places).alias("place")).agg(F.min("x"), F.max("x"), F.count("*")).where("place IS NOT NULL")
        before, parts = [span[2] for span in spans], []
        for place, low, high, count in sorted(map(tuple, counted.collect())):
            parts.append((low, high, before[place.span], count))
            before[place.span] += count
        spans = parts
    result = []
    for p in shares:
        at = p * (total - 1)
        lower, upper = value_at[math.floor(at)], value_at[math.ceil(at)]
        result.append(lower if lower == upper else (math.ceil(at) - at) * lower + (at - math.floor(at)) * upper)
    return result
