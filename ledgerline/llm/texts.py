"""Helpers that let tasks work on whole columns of texts as flat numpy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are runs of anything but these six ASCII white space characters.
WORD = r"[^\x20\x09-\x0D]+"

# Characters handled at once. Arrays over one slice stay at a few tens of MB.
SLICE_CHARS = 1 << 19


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id's decimal text modulo `divisor`: a fixed split of documents into folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def column_function(function: Callable[[list[str | None]], pa.Array], returns: str, once: bool = False) -> Callable[[Column], Column]:
    """A column function that tasks apply to slices of a text column.

    Slices end after about SLICE_CHARS characters, so a task's memory depends
    on neither the size of an Arrow batch nor the number of long texts in it.
    With `once`, Spark stores the result for all its uses; otherwise a use inside
    another Python function computes it again.
    """

    def run(texts: pa.Array) -> pa.Array:
        values = texts.to_pylist()
        parts = [function(values[i:j]) for i, j in slices([len(t or "") for t in values], SLICE_CHARS)]
        return pa.concat_arrays(parts) if parts else function([])

    column = F.arrow_udf(run, returns)
    return column.asNondeterministic() if once else column


def slices(sizes: Sequence[int], most: int) -> Iterator[tuple[int, int]]:
    """Ranges of positions whose sizes add up to about `most`; a larger single item has a range of its own."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > most:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts, each followed by a line feed, and where each text starts."""
    joined = "\n".join([*texts, ""])
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    return codes, np.cumsum(lengths) - lengths


@cache
def letter_table() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the runs of True."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], mask, [False])).view(np.int8)))
    return edges[::2], edges[1::2]
