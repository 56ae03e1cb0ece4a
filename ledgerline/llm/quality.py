"""Quality scores of documents from a factorisation machine over their words and structure.

A document is a sparse vector of hashed words, structure statistics and its
length class. Besides a weight, every feature has a short factor vector, and
two features interact by the product of theirs. The square of the summed
factors less the sum of squares gives all pairs at once, in linear time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import code_points, column_function, letter_table, runs

WORD_BUCKETS = 1 << 15
STATISTICS = 12
LENGTH_CLASSES = 24
FEATURES = WORD_BUCKETS + STATISTICS + LENGTH_CLASSES
FACTORS = 8
EPOCHS = 12
BATCH = 64


@dataclass
class QualityModel:
    bias: float
    weights: np.ndarray  # feature
    factors: np.ndarray  # feature x FACTORS


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse features of every text, as document positions (ascending), feature numbers and values.

    Word features share unit length within a document. An empty text has only
    its length class and zero statistics.
    """
    n = len(texts)
    codes, starts = code_points(texts)
    owner_sizes = np.diff(np.append(starts, len(codes)))
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    letters = letter_table()[codes]
    upper = letters & (((codes >= 65) & (codes <= 90)) | ((codes >= 0xC0) & (codes <= 0xDE)))
    digits = (codes >= 48) & (codes <= 57)
    begins, ends = runs(~space)
    owner = np.searchsorted(starts, begins, side="right") - 1
    words = np.bincount(owner, minlength=n)

    # A word's hash is the sum of its mixed characters, each weighted by its place in the word.
    place = np.arange(len(codes), dtype=np.uint32)
    if len(begins):
        place[begins[0] :] -= np.repeat(begins, np.diff(np.append(begins, len(codes)))).astype(np.uint32)
    mixed = (codes.astype(np.uint32) + np.uint32(0x7F4A7C15)) * (place * np.uint32(2) + np.uint32(0x9E3779B1))
    mixed ^= mixed >> np.uint32(13)
    mixed[space] = 0
    hashed = np.add.reduceat(mixed, begins, dtype=np.uint32) if len(begins) else np.empty(0, np.uint32)
    bucket = (hashed * np.uint32(0x85EBCA77) >> np.uint32(17)).astype(np.int64)
    key, counts = np.unique(owner * WORD_BUCKETS + bucket, return_counts=True)
    document, word = key // WORD_BUCKETS, key % WORD_BUCKETS
    value = np.sqrt(counts)
    value /= np.sqrt(words)[document]

    chars = np.maximum(owner_sizes - 1, 1)

    def per_text(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask.astype(np.float64), starts)

    distinct = np.bincount(document, minlength=n)
    repeated = np.bincount(owner[1:], (hashed[1:] == hashed[:-1]) & (owner[1:] == owner[:-1]), n) if len(owner) else np.zeros(n)
    marked = np.bincount(owner, ~letters[ends - 1], n) if len(owner) else np.zeros(n)
    lone = np.bincount(owner, (ends - begins == 1) & ~letters[begins], n) if len(owner) else np.zeros(n)
    symbols = ~(letters | digits | space)
    some = np.maximum(words, 1)
    statistics = np.stack([
        per_text(letters) / chars,
        per_text(upper) / chars,
        per_text(digits) / chars,
        per_text(symbols) / chars,
        np.minimum((per_text(codes == 10) - 1) / some, 1),
        np.minimum(per_text(~space) / some / 20, 1),
        distinct / some,
        repeated / some,
        marked / some,
        lone / some,
        np.minimum(per_text(symbols) / some, 3) / 3,
        1 / np.sqrt(some),
    ], axis=1)
    length = np.minimum(np.log2(chars).astype(int), LENGTH_CLASSES - 1)
    every = np.arange(n)
    rows = np.concatenate((document, np.repeat(every, STATISTICS), every))
    columns = np.concatenate((word, np.tile(np.arange(STATISTICS), n) + WORD_BUCKETS, length + WORD_BUCKETS + STATISTICS))
    values = np.concatenate((value, statistics.ravel(), np.full(n, 0.3)))
    order = np.argsort(rows, kind="stable")
    return rows[order], columns[order], values[order]


def margin(model: QualityModel, rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The raw score of every document, and its summed factors; every document has a feature."""
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    scaled = model.factors[columns] * values[:, None]
    summed = np.add.reduceat(scaled, starts)
    squares = np.add.reduceat((scaled * scaled).sum(axis=1), starts)
    linear = np.add.reduceat(model.weights[columns] * values, starts)
    return model.bias + linear + 0.5 * ((summed * summed).sum(axis=1) - squares), summed


def learn_quality(labelled: DataFrame, most_rows: int = 6000) -> QualityModel:
    """Learn from rows with doc_id, text and quality (0 or 1); rows with NULL quality are left out.

    At most `most_rows` rows are used, those with the smallest hash of doc_id. The
    machine is trained on the driver, which therefore never holds more than their features.
    """
    chosen = labelled.where("quality is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    sparse = column_function(_sparse, "struct<columns:array<int>,values:array<double>>")(F.col("text"))
    rows = chosen.select("quality", sparse.alias("x")).toArrow()
    labels = rows["quality"].to_numpy().astype(np.float64)
    x = rows["x"].combine_chunks()
    columns, values = [[a.as_py() for a in x.field(name)] for name in ("columns", "values")]
    return train(labels, [np.array(c) for c in columns], [np.array(v) for v in values])


def _sparse(texts: list[str | None]) -> pa.Array:
    rows, columns, values = features([t or "" for t in texts])
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
    arrays = [pa.ListArray.from_arrays(offsets, pa.array(a)) for a in (columns.astype(np.int32), values)]
    return pa.StructArray.from_arrays(arrays, ["columns", "values"])


def train(labels: np.ndarray, columns: list[np.ndarray], values: list[np.ndarray], seed: int = 7) -> QualityModel:
    """Fit by AdaGrad on the logistic loss, both labels weighing the same. One label alone gives a constant score."""
    rng = np.random.default_rng(seed)
    share = float(labels.mean()) if len(labels) else 0.5
    model = QualityModel(0.0, np.zeros(FEATURES), rng.normal(0, 0.05, (FEATURES, FACTORS)))
    if share in (0.0, 1.0) or not len(labels):
        return QualityModel(4 * (share * 2 - 1), model.weights, np.zeros_like(model.factors))
    importance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    seen_weights, seen_factors = np.full(FEATURES, 1e-2), np.full((FEATURES, FACTORS), 1e-2)
    for epoch in range(EPOCHS):
        rate = 0.15 / (1 + epoch / 4)
        for batch in np.array_split(rng.permutation(len(labels)), -(-len(labels) // BATCH)):
            column = np.concatenate([columns[i] for i in batch])
            value = np.concatenate([values[i] for i in batch])
            row = np.repeat(np.arange(len(batch)), [len(columns[i]) for i in batch])
            raw, summed = margin(model, row, column, value)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[batch]) * importance[batch]
            model.bias -= 0.05 * rate * error.mean()
            used, at = np.unique(column, return_inverse=True)
            pull = error[row] * value
            slope = np.bincount(at, pull) + 1e-4 * model.weights[used]
            seen_weights[used] += slope**2
            model.weights[used] -= rate * slope / np.sqrt(seen_weights[used])
            each = pull[:, None] * (summed[row] - model.factors[column] * value[:, None])
            bend = np.stack([np.bincount(at, e) for e in each.T], axis=1) + 1e-3 * model.factors[used]
            seen_factors[used] += bend**2
            model.factors[used] -= 0.3 * rate * bend / np.sqrt(seen_factors[used])
    return model


def quality_score(model: QualityModel, text: Column) -> Column:
    """A score from 0 to 1 for each text, higher where a label of 1 is likelier; NULL scores as an empty text."""

    def score(texts: list[str | None]) -> pa.Array:
        if not texts:
            return pa.array([], pa.float64())
        raw, _ = margin(model, *features([t or "" for t in texts]))
        return pa.array(1 / (1 + np.exp(-np.clip(raw, -30, 30))))

    return column_function(score, "double")(text)
