"""Exact inner products of vectors whose components are scaled and rounded down to whole numbers."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Products of two vectors shorter than this, and usual bounds on them, stay where doubles hold whole numbers exactly.
LONG = 2.0**24
MOST = 2**63 - 1


def all_finite(embedding: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(embedding) > 0), F.lit(False))


def rows_of(embedding: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of doubles."""
    flat = embedding.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(embedding), -1)


def scaled(rows: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """floor(scale * x) of every component, and which rows are too long for exact products in doubles."""
    with np.errstate(over="ignore", invalid="ignore"):
        whole = np.floor(rows * scale)
        return whole, ~(np.linalg.norm(whole, axis=1) < LONG)


def exact_products(rows: np.ndarray, query: np.ndarray, scale: int) -> list[int]:
    """The inner products of unscaled rows with an unscaled query, as whole numbers of any size."""

    def whole(vector: np.ndarray) -> Sequence[int]:
        # From 2^53 on doubles are whole numbers, and scaling them first might overflow.
        return [int(x) * scale if abs(x) >= 2**53 else math.floor(x * scale) for x in vector.tolist()]

    asked = whole(query)
    return [sum(a * b for a, b in zip(whole(row), asked, strict=True)) for row in rows]


def as_long(score: int) -> int:
    """A whole number as the nearest one that a long holds."""
    return max(-MOST - 1, min(MOST, score))
