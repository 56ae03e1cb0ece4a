"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Every document gets a min-max signature: under each permutation of the shingles
both the smallest and the largest value are kept, so a signature needs half as
many permutations as one of minima alone. Documents that share a band of
signature values and resemble each other in a short sketch of the signature
form groups. Links are then confirmed on full shingle sets inside the groups.
No step returns the pairs of a group, only a tree that connects its members.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import component_roots
from ledgerline.llm.texts import SLICE_CHARS, code_points, column_function, runs, slices
from ledgerline.session import materialize

# 64 permutations give 128 values. For a similarity of 0.8 they form 32 bands of 4.
PERMUTATIONS = 64
# Bands are as long as they can be while a pair at the limit shares none with at most this probability.
MISSED = 1e-7
# Two bits of each value make a sketch of 256 bits. Documents whose sketches agree in
# fewer values than this many standard deviations below the mean of a pair at the
# limit are taken as dissimilar.
DEVIATIONS = 4.4
# Shingle hashes keep 44 bits, as 20 bits number the texts of a slice.
TEXT_BITS = 20
# Members of a group are compared in blocks of this size.
BLOCK_ROWS = 4096

_rng = np.random.default_rng(20240229)
_MULTIPLY = _rng.integers(1, 2**63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ADD = _rng.integers(0, 2**63, PERMUTATIONS, dtype=np.uint64)
_BASE, _WORD_BASE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class Similarity:
    """Documents are near duplicates if 100 * |intersection| >= percent * |union| of their word shingles."""

    words: int = 5
    percent: int = 80

    def band_values(self) -> int:
        """How many signature values make a band."""
        for values in (4, 2, 1):
            if (1 - (self.percent / 100) ** values) ** (2 * PERMUTATIONS // values) <= MISSED:
                return values
        raise ValueError(f"signatures are too short to find all pairs with a similarity of {self.percent} percent")

    def sketch_agrees(self) -> int:
        """In how many values the sketches of near duplicates agree at least; unequal values do so by chance in a quarter."""
        share = 0.25 + 0.75 * self.percent / 100
        return math.floor(2 * PERMUTATIONS * share - DEVIATIONS * math.sqrt(2 * PERMUTATIONS * share * (1 - share)))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0x7FB5D329728EA185)
    return (x ^ x >> np.uint64(27)) * np.uint64(0x81DADEF4BC2DD44D)


def shingles(texts: list[str], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of every text, and how many each text has; texts follow one another.

    Words are separated by ASCII white space, and A-Z count as a-z. A text with
    fewer words than a shingle needs has one of all its words.
    """
    codes, starts = code_points(texts)
    codes = np.where((codes >= 65) & (codes <= 90), codes + 32, codes).astype(np.uint64)
    begins, ends = runs(~((codes == 32) | ((codes >= 9) & (codes <= 13))))
    if len(begins) == 0:
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    # Word hashes: polynomials in the characters.
    sizes = ends - begins
    powers = np.cumprod(np.full(sizes.max(), _BASE))
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    letters = _mix(codes[np.repeat(begins, sizes) + place]) * powers[place]
    hashed = _mix(np.add.reduceat(letters, np.cumsum(sizes) - sizes))
    # Shingle hashes: polynomials in the words that follow in the same text.
    owner = np.searchsorted(starts, begins, side="right") - 1
    count = np.bincount(owner, minlength=len(texts))
    total, power = np.zeros_like(hashed), np.uint64(1)
    for i in range(words):
        power = np.uint64(int(power) * int(_WORD_BASE) % 2**64)
        following = np.zeros_like(hashed)
        following[: len(hashed) - i] = np.where(owner[i:] == owner[: len(owner) - i], hashed[i:], 0)
        total += following * power
    first = np.cumsum(count) - count
    place = np.arange(len(owner)) - first[owner]
    whole = place < np.maximum(count - words + 1, 1)[owner]
    # Sorted by text, then hash; the text's number takes the place of the hash's last bits.
    top = np.uint64(64 - TEXT_BITS)
    key = np.sort(owner[whole].astype(np.uint64) << top | _mix(total[whole]) >> np.uint64(TEXT_BITS))
    key = key[np.concatenate(([True], key[1:] != key[:-1]))]
    return key << np.uint64(TEXT_BITS), np.bincount((key >> top).astype(np.int64), minlength=len(texts))


SIGNATURE = "struct<n:long,set_a:long,set_b:long,bands:array<long>,sketch:binary>"


def signatures(texts: list[str | None], words: int, band_values: int) -> pa.Array:
    """For every text its number of shingles, two hashes of the whole set, band keys and sketch."""
    values, counts = shingles([t or "" for t in texts], words)
    values = _mix(values)
    some = np.flatnonzero(counts)
    starts = (np.cumsum(counts) - counts)[some]
    found = np.zeros((len(some), 2 * PERMUTATIONS), np.uint64)
    if len(some):
        for i in range(PERMUTATIONS):
            permuted = values * _MULTIPLY[i] + _ADD[i]
            found[:, 2 * i] = np.minimum.reduceat(permuted, starts)
            found[:, 2 * i + 1] = np.maximum.reduceat(permuted, starts)
    n_bands = 2 * PERMUTATIONS // band_values
    bands = np.zeros((len(some), n_bands), np.uint64)
    for i in range(band_values):
        bands = _mix(bands + found[:, i::band_values] + np.uint64(i))
    bands += np.arange(n_bands, dtype=np.uint64)
    low = (_mix(found) >> np.uint64(62)).astype(np.uint8)
    sketch = np.packbits(np.concatenate((low & 1, low >> 1), axis=1), axis=1)
    sets = [np.zeros(len(texts), np.int64) for _ in range(2)]
    for i in range(2 * bool(len(some))):
        sets[i][some] = np.add.reduceat(_mix(values + np.uint64(i + 1)), starts).view(np.int64)
    offsets = np.concatenate(([0], np.cumsum(np.where(counts > 0, n_bands, 0)))).astype(np.int32)
    sketches = np.full(len(texts), b"", object)
    sketches[some] = [row.tobytes() for row in sketch]
    columns = [
        pa.array(counts.astype(np.int64)),
        *map(pa.array, sets),
        pa.ListArray.from_arrays(offsets, pa.array(bands.ravel().view(np.int64))),
        pa.array(sketches, pa.binary()),
    ]
    return pa.StructArray.from_arrays(columns, ["n", "set_a", "set_b", "bands", "sketch"])


def local_roots(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest id that each position reaches over links between positions a and b."""
    root = ids.copy()
    while True:
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        if np.array_equal(before, root):
            return root


def alike_by_sketch(sketches: np.ndarray, ids: np.ndarray, agrees: int) -> np.ndarray:
    """The smallest id that each member of a bucket reaches over resembling sketches."""
    root = ids.copy()
    words = sketches.view(np.uint64)
    half = words.shape[1] // 2
    waiting = np.arange(len(ids))
    while len(waiting):
        # Spread from one member over all it reaches; each member is compared with all others once.
        front, waiting = waiting[:1], waiting[1:]
        name = ids[front[0]]
        reached = [front]
        while len(front) and len(waiting):
            near = np.zeros(len(waiting), bool)
            for i in front:
                apart = words[waiting] ^ words[i]
                differ = np.bitwise_count(apart[:, :half] | apart[:, half:]).sum(axis=1)
                near |= 2 * PERMUTATIONS - differ >= agrees
            front, waiting = waiting[near], waiting[~near]
            reached.append(front)
        members = np.concatenate(reached)
        root[members] = min(name, ids[members].min())
    return root


def sorted_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups from batches sorted by `key`, with the start of every group."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy(zero_copy_only=False)
        if len(keys) and keys[0] == keys[-1] and rest and rest[-1][key][-1].as_py() == keys[0]:
            rest.append(batch)
            continue
        cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        whole = pa.Table.from_batches([*rest, batch.slice(0, cut)]) if rest or cut else None
        if whole is not None and len(whole):
            yield whole, _group_starts(whole, key)
        rest = [batch.slice(cut)]
    if rest and (whole := pa.Table.from_batches(rest)):
        yield whole, _group_starts(whole, key)


def _group_starts(table: pa.Table, key: str) -> np.ndarray:
    keys = table[key].to_numpy()
    return np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))


def map_groups(df: DataFrame, key: str, function: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Edges (a, b) from each member of a group to its root, by function(group) -> root of each row.

    Rows are grouped by `key` and have an `id`; groups of one row have no edges.
    Tasks read their groups one after the other from sorted rows.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in sorted_groups(batches, key):
            ids, sizes = table["id"].to_numpy(), np.diff(np.append(starts, len(table)))
            a, b = [], []
            for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist(), strict=True):
                own, root = ids[start : start + size], function(table.slice(start, size))
                a.append(own[own != root])
                b.append(root[own != root])
            if a:
                yield pa.record_batch({"a": np.concatenate(a), "b": np.concatenate(b)})

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(run, "a long, b long")


def confirm_links(texts: list[str], ids: np.ndarray, similarity: Similarity) -> np.ndarray:
    """The smallest id that each text reaches over links confirmed on full shingle sets."""
    parts = [shingles(texts[i:j], similarity.words) for i, j in slices([len(t) for t in texts], SLICE_CHARS)]
    values, counts = map(np.concatenate, zip(*parts, strict=True))
    ends = np.cumsum(counts)
    _, shingle = np.unique(values, return_inverse=True)
    order = np.argsort(shingle, kind="stable")
    holder = np.repeat(np.arange(len(texts)), counts)[order]
    lists = np.append(np.searchsorted(shingle[order], np.arange(shingle.max() + 1)), len(order))
    root = ids.copy()
    a, b = [], []
    for i in range(len(texts)):
        own = shingle[ends[i] - counts[i] : ends[i]]
        sizes = lists[own + 1] - lists[own]
        at = np.repeat(lists[own] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        shared = np.bincount(holder[at], minlength=len(texts))
        linked = np.flatnonzero(100 * shared[:i] >= similarity.percent * (counts[i] + counts[:i] - shared[:i]))
        a.append(np.full(len(linked), i))
        b.append(linked)
    return local_roots(root, np.concatenate(a), np.concatenate(b))


def near_duplicates(documents: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Components of near-duplicate documents, from doc_id and text.

    Returns one row per input row: doc_id, `n_shingles`, `component_id` (the
    smallest doc_id reachable over links) and `kept` (whether that is the row's
    own). A NULL text, and one without words, links with nothing. Rows with a
    NULL doc_id link with nothing and are kept. Documents with equal shingle sets
    are compared once.
    """
    words, band_values, agrees = similarity.words, similarity.band_values(), similarity.sketch_agrees()
    sign = column_function(lambda texts: signatures(texts, words, band_values), SIGNATURE, once=True)
    signed = materialize(documents.select("doc_id", sign(F.col("text")).alias("s")).select("doc_id", "s.*"))
    sets = ["set_a", "set_b"]
    able = signed.where("n > 0 and doc_id is not null")
    classes = materialize(able.groupBy(*sets).agg(F.min("doc_id").alias("id")))

    bands = able.join(classes.select(F.col("id").alias("doc_id")), "doc_id").dropDuplicates(["doc_id"])
    bands = bands.select(F.explode("bands").alias("band"), F.col("doc_id").alias("id"), "sketch")

    def rough(group: pa.Table) -> np.ndarray:
        sketches = np.frombuffer(b"".join(group["sketch"].to_pylist()), np.uint8).reshape(len(group), -1)
        return alike_by_sketch(sketches, group["id"].to_numpy(), agrees)

    groups = component_roots(map_groups(bands, "band", rough))
    # A group larger than a block is compared block by block: each pair of blocks meets once.
    blocks = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    placed = groups.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    placed = placed.withColumn("other", other).select(
        F.col("node").alias("doc_id"),
        F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("block"),
    )
    # One plan for all sizes: broadcasting the groups would only suit small corpora.
    texts = documents.select("doc_id", "text").join(placed.hint("merge"), "doc_id").select("block", F.col("doc_id").alias("id"), "text")

    def confirmed(group: pa.Table) -> np.ndarray:
        return confirm_links(group["text"].to_pylist(), group["id"].to_numpy(), similarity)

    links = component_roots(map_groups(texts, "block", confirmed))
    named = classes.join(links, F.col("id") == F.col("node"), "left")
    named = named.select(*sets, F.coalesce("component", "id").alias("component_id"))
    plain = signed.select("doc_id", "n", *[F.when(F.col("n") > 0, F.col(c)).alias(c) for c in sets])
    out = plain.join(named, sets, "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )
    return out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
