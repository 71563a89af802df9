"""Vector columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    """The rows of a list column without missing parts, filled up with zeros to ``dimensions``."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if (sizes == dimensions).all():
        return flat.reshape(len(column), dimensions)
    out = np.zeros((len(column), dimensions), dtype=flat.dtype)
    out[np.arange(dimensions) < sizes[:, None]] = flat
    return out
