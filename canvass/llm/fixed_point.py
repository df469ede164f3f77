"""Vectors as whole numbers, so that distances and means are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

#: Whole numbers for each unit of a component, and the largest component allowed.
#: Up to it, sums of squares over thousands of components fit into 64 bits.
SCALE, LARGEST_COMPONENT = 1024, 16_384


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def whole_numbers(vectors: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """``floor(SCALE * x)`` of every component, a row for each vector. Vectors shorter
    than ``length`` end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(x) and np.abs(x).max() > LARGEST_COMPONENT:
        raise ValueError(f"components beyond {LARGEST_COMPONENT} are too large for exact distances")
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    made = np.zeros((len(vectors), length), np.int64)
    made[np.arange(length) < sizes[:, None]] = np.floor(x * SCALE)
    return made
