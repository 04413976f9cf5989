"""Columns of vectors as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """True for vectors without null, NaN or infinite components; false for a null vector."""
    whole = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(whole, F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray, width: int, kind: type = np.float64) -> np.ndarray:
    """A list column as rows of ``width`` components; shorter vectors are padded with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    length = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), kind)
    out[np.arange(width) < length[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out
