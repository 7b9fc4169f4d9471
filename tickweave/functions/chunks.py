"""Bounded pieces of work for Python: chunks of long ordered series and slices of record batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def slices(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, at most ``rows`` at a time, so that what is made of them stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def halo_chunks(df: DataFrame, keys: Sequence[str], rn: str, chunk: int, halo: int, ahead: int = 0) -> DataFrame:
    """Cut each series into chunks of ``chunk`` row numbers, with rows of history and of the future.

    Every row lands in its own chunk (``_halo = false``). The last ``halo`` rows before a
    chunk and the first ``ahead`` rows after it are in that chunk too (``_halo = true``).
    Grouping by ``(keys, _chunk)`` then bounds every group by ``chunk + halo + ahead`` rows,
    so a very long (hot) series is spread over many tasks.
    """
    if max(halo, ahead) > chunk:
        raise ValueError("halo and ahead must not exceed the chunk length")
    own = F.floor((F.col(rn) - 1) / F.lit(chunk))
    pos = (F.col(rn) - 1) - own * F.lit(chunk)
    shifts = F.array(F.lit(0), F.when(pos >= F.lit(chunk - halo), F.lit(1)), F.when((pos < F.lit(ahead)) & (own > 0), F.lit(-1)))
    exploded = df.withColumn("_own", own).withColumn("_shift", F.explode(F.array_compact(shifts)))
    return exploded.withColumns({"_halo": F.col("_shift") != 0, "_chunk": F.col("_own") + F.col("_shift")}).drop("_own", "_shift")


def spread_groups(df: DataFrame, keys: Sequence[str], per_core: int = 8) -> DataFrame:
    """Hash-partition by the group keys into a fixed, generous number of partitions.

    Python group stages are compute-heavy on little data, so adaptive execution would
    otherwise coalesce their input into a few partitions and run the groups one after
    another. An explicit partition count is kept as is, and the hash on the group keys
    already satisfies the grouping, so no further exchange is added.
    """
    n = max(64, df.sparkSession.sparkContext.defaultParallelism * per_core)
    return df.repartition(n, *keys)
