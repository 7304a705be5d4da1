"""Double-precision L2 normalization and random projections for embeddings."""

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite_nonzero(vector: Column) -> Column:
    """Return whether a vector is non-null, nonzero and finite, so that its cosine similarity is defined."""
    is_finite = F.forall(vector, lambda component: F.abs(component) < math.inf)
    return F.coalesce(
        is_finite & F.exists(vector, lambda component: component != 0), F.lit(False)
    )


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return vectors of equal dimension as a matrix of L2-normalized rows, avoiding overflow and underflow."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@lru_cache(maxsize=256)
def directions(dimensions: int, count: int, *seed: int) -> np.ndarray:
    """Return a projection matrix with `count` columns of i.i.d. standard normal entries, identical in every task."""
    return np.random.RandomState([dimensions, *seed]).standard_normal(
        (dimensions, count)
    )


def sign_bits(unit_vectors: np.ndarray, count: int, *seed: int) -> np.ndarray:
    """Pack the signs of `count` random projections of each vector into the bits of one integer."""
    return (unit_vectors @ directions(unit_vectors.shape[1], count, *seed) > 0) @ (
        1 << np.arange(count, dtype=np.int64)
    )


def same_sign_probability(cosine: float) -> float:
    """Return the probability that a random projection gives two vectors with this cosine similarity the same sign."""
    return 1 - math.acos(max(-1.0, min(1.0, cosine))) / math.pi
