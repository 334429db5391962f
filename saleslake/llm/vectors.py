"""Vector columns: which vectors count, and their values as matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector is there, has components, and none of them is null, infinite or not a number."""
    values = vector.cast("array<double>")
    each = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(each & (F.size(values) > 0), F.lit(False))


def unit_rows(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length, none of them zero, as rows of length 1 in double precision."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    rows = flat.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(flat), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=0)  # squares of any finite value stay finite
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))
