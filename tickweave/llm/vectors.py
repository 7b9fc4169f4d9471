"""Reading embedding columns as valid double vectors and as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable_vector(column: str) -> Column:
    """The column as ``array<double>``, or null if it is null, empty or has null or non-finite parts."""
    vector = F.col(column).cast("array<double>")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad & (F.size(vector) > 0), vector)


def matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    """An Arrow list column of equally long lists as a two-dimensional array."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)
