"""Removing passages that an earlier document already holds, byte by byte.

A byte goes if a string of SPAN bytes that covers it also starts in a document
with a smaller id. Strings are grouped by their anchor, the q-gram with the
smallest hash among those they hold, so equal strings always meet. Neighbouring
strings with one anchor travel as one fragment. Inside a group, strings are told
apart as a suffix array is built: q-gram buckets are refined by sorting on the
buckets of later offsets, and the refined buckets serve the next refinement.

A passage that very many documents hold fills a group with its surroundings.
Such a group is split by documents: each part settles the strings it holds twice,
and the first holders that the parts found then meet by the hash of their string.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import slices

SPAN = 50
GRAM = 12
WINDOW = SPAN - GRAM + 1
MARGIN = (SPAN - GRAM) // 2
# Bytes of text cut into fragments at once, whose fragments form one group, and put together again at once.
SLICE_BYTES = 4 << 20
FRAGMENT_BYTES = 4 << 20
GROUP_BYTES = 8 << 20
# Fragments take about four times the room of their texts. Groups of twice that are split into parts of about that size.
PART_BYTES = 4 * FRAGMENT_BYTES
# Bytes of text from which group sizes are estimated; the estimate decides on the split only, never on what is removed.
SAMPLE_BYTES = 32 << 20

_CODEC = "zstd"
_LEVEL = 3
_ODD = np.uint64(0x9E3779B97F4A7C15)


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays as one compressed value, which takes far less room in a shuffle than rows do."""
    raw = pickle.dumps(arrays, protocol=5)
    return len(raw).to_bytes(8, "little") + pa.Codec(_CODEC, _LEVEL).compress(raw, asbytes=True)


def unpack(value: bytes) -> tuple[np.ndarray, ...]:
    return pickle.loads(pa.decompress(value[8:], int.from_bytes(value[:8], "little"), _CODEC, asbytes=True))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(32)


def _view_words(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on as one number, without a copy for each position."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.lib.stride_tricks.as_strided(padded[:8].view(np.uint64), (len(data),), (1,))


def _words(data: np.ndarray) -> np.ndarray:
    return _view_words(data).copy()


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of ranges, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def fragments(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts, which lie one after the other in `data`, into runs of strings with one anchor.

    Returns where each run starts, how many strings start in it, its anchor's
    offset and the anchor's hash.
    """
    words = _words(data)
    tail = np.uint64((1 << 8 * (GRAM - 8)) - 1)
    later = np.concatenate((words[8:], np.zeros(8, np.uint64)))[: len(words)]
    grams = _mix(words * _ODD + _mix(later & tail))
    # The hash above, the position below: one minimum finds both.
    least = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(data), dtype=np.uint64)
    width = 1
    while width < WINDOW:
        step = min(width, WINDOW - width)
        least[: len(least) - step] = np.minimum(least[: len(least) - step], least[step:])
        width += step
    begins = np.concatenate(([0], ends[:-1]))
    starts = _spread(begins, np.maximum(ends - begins - SPAN + 1, 0))
    anchor = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    sizes = np.diff(np.append(first, len(starts)))
    return starts[first], sizes, anchor[first] - starts[first], least[starts[first]] >> np.uint64(32)


def _meets_others(data: np.ndarray, sizes: np.ndarray, anchors: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Fragments that may share a string with another document; those alone in their buckets need no refinement.

    A string of SPAN bytes reaches at least MARGIN bytes beyond its anchor on one
    side, so fragments that share one also share a bucket of that longer gram.
    """
    lengths = sizes + SPAN - 1
    begins = np.cumsum(lengths) - lengths
    at, words = begins + anchors, _view_words(data)
    found = np.zeros(len(sizes), bool)
    for start in (at - MARGIN, at):
        rows = np.flatnonzero((start >= begins) & (start + MARGIN + GRAM <= begins + lengths))
        if len(rows) == 0:
            continue
        gram = np.zeros(len(rows), np.uint64)
        for offset in (0, 8, 16, MARGIN + GRAM - 8):
            gram = _mix(gram * _ODD + words[start[rows] + offset])
        order = np.argsort(gram)
        heads = np.flatnonzero(np.concatenate(([True], np.diff(gram[order]) != 0)))
        holder = documents[rows][order]
        several = np.minimum.reduceat(holder, heads) < np.maximum.reduceat(holder, heads)
        found[rows[order]] |= np.repeat(several, np.diff(np.append(heads, len(order))))
    return np.flatnonzero(found)


def already_held(data: np.ndarray, sizes: np.ndarray, anchors: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """For every string of the fragments, whether a document with a smaller id holds it.

    Fragments lie one after the other in `data`; each has `sizes` strings and so SPAN - 1 more bytes.
    """
    held = np.zeros(sizes.sum(), bool)
    shared = _meets_others(data, sizes, anchors, documents)
    if len(shared) == 0:
        return held
    lengths = sizes + SPAN - 1
    data = data[_spread((np.cumsum(lengths) - lengths)[shared], lengths[shared])]
    own, words = sizes[shared], _words(data)
    begins = np.cumsum(lengths[shared]) - lengths[shared]
    # Buckets of 16 bytes, then of 32 wherever a string or its last 32 bytes start, then of SPAN.
    later = np.concatenate((words[8:], np.zeros(8, np.uint64)))[: len(words)]
    grams = _mix(_mix(words) + later * _ODD)
    both = _spread(begins, own + SPAN - 32)
    refined = np.unique(_mix(grams[both]) + grams[both + 16] * _ODD, return_inverse=True)[1].astype(np.uint64)
    strings = _spread(np.cumsum(own + SPAN - 32) - (own + SPAN - 32), own)
    final = refined[strings] << np.uint64(32) | refined[strings + SPAN - 32]
    held[_spread((np.cumsum(sizes) - sizes)[shared], own)] = _held_before(final, np.repeat(documents[shared], own))
    return held


def _held_before(strings: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """For each string, given as a number, whether a document with a smaller id holds it too."""
    order = np.argsort(strings, kind="stable")
    heads = np.flatnonzero(np.concatenate(([True], np.diff(strings[order]) != 0)))
    first = np.minimum.reduceat(documents[order], heads)
    found = np.empty(len(strings), bool)
    found[order] = documents[order] > np.repeat(first, np.diff(np.append(heads, len(order))))
    return found


def covered(documents: np.ndarray, starts: np.ndarray, sizes: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, ...]:
    """Byte ranges that held strings cover, as documents, starts and lengths, joined within each fragment."""
    position = _spread(starts, sizes)[held]
    fragment = np.repeat(np.arange(len(sizes)), sizes)[held]
    first = np.flatnonzero((np.diff(position, prepend=-2) != 1) | (np.diff(fragment, prepend=-1) != 0))
    length = np.diff(np.append(first, len(position))) + SPAN - 1
    return documents[fragment[first]], position[first], length


def remove_held_passages(documents: DataFrame) -> DataFrame:
    """What is left of each text once passages of documents with smaller ids are gone.

    Takes doc_id and text; returns one row per input row: doc_id, `n_bytes` of the
    text in UTF-8, `removed` (the maximal byte ranges taken out, as start and end)
    and `kept` (the other bytes). All strings are judged on the texts as given. A
    NULL text counts as empty. Rows without a doc_id stay whole and count for no
    other. A doc_id stands for one text; rows that repeat it are treated alike.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    parts, fragment_parts = max(1, -(-total // GROUP_BYTES)), max(1, -(-total // FRAGMENT_BYTES))

    def part_of(ids: np.ndarray) -> np.ndarray:
        return (_mix(ids.astype(np.uint64) * _ODD) % np.uint64(parts)).astype(np.int64)

    def by_part(part: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
        order = np.argsort(part, kind="stable")
        cuts = np.flatnonzero(np.diff(part[order], prepend=-1))
        for rows in np.split(order, cuts[1:]) if len(order) else []:
            yield int(part[rows[0]]), tuple(c[rows] for c in columns)

    def emit(rows: list[tuple[int, bytes]]) -> pa.RecordBatch:
        parts, values = zip(*rows, strict=True) if rows else ((), ())
        return pa.record_batch({"part": pa.array(parts, pa.int64()), "packed": pa.array(values, pa.binary())})

    def ranges(found: tuple[np.ndarray, ...]) -> list[tuple[int, bytes]]:
        # Numbers below zero stand for parts of the texts, others for groups of strings.
        return [(-1 - part, pack(*columns)) for part, columns in by_part(part_of(found[0]), *found)]

    def cut(batches: Iterable[pa.RecordBatch], crowded: dict[int, tuple[int, int]]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch["doc_id"].is_valid()).sort_by("doc_id")
            for i, j in slices(pc.binary_length(batch["text"]).to_pylist(), SLICE_BYTES):
                ids, texts = batch["doc_id"][i:j].to_numpy(), batch["text"][i:j]
                data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
                ends = np.cumsum(pc.binary_length(texts).to_numpy())
                if len(data) < SPAN:
                    continue
                starts, sizes, anchors, hashed = fragments(data, ends)
                text = np.searchsorted(ends, starts, side="right")
                place = starts - np.concatenate(([0], ends[:-1]))[text]
                # Of equal fragments only the first document's travels on; later documents lose theirs here.
                again = _repeats(data, starts, sizes + SPAN - 1, ids[text])
                rows = []
                if again.any():
                    every = np.ones(sizes[again].sum(), bool)
                    own = covered(ids[text[again]], place[again], sizes[again], every)
                    rows += ranges(own)
                keep = np.flatnonzero(~again)
                for part, (at,) in by_part((hashed[keep] % np.uint64(fragment_parts)).astype(np.int64), keep):
                    own = data[_spread(starts[at], sizes[at] + SPAN - 1)]
                    delta = np.diff(ids[text[at]], prepend=0)
                    if part in crowded:
                        first, count = crowded[part]
                        part = first + int(_mix(ids[:1].astype(np.uint64) * _ODD)[0] % np.uint64(count))
                    rows.append((part, pack(own, delta, place[at].astype(np.int32), sizes[at].astype(np.uint8), anchors[at].astype(np.uint8))))
                yield emit(rows)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut(batches, {}):
            sizes = [int.from_bytes(value[:8], "little") for value in batch["packed"].to_pylist()]
            yield pa.record_batch({"part": batch["part"], "size": pa.array(sizes, pa.int64())})

    def find_crowded() -> dict[int, tuple[int, int]]:
        """For each group to split, the number of its first part and how many parts it gets."""
        share = max(1, total // SAMPLE_BYTES)
        sample = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0).mapInArrow(measure, "part long, size long")
        sizes = sample.where("part >= 0").groupBy("part").agg((F.sum("size") * share).alias("size"))
        found, free = {}, fragment_parts
        for part, size in sizes.where(F.col("size") > 2 * PART_BYTES).collect():
            found[part] = free, -(-size // PART_BYTES)
            free += found[part][1]
        return found

    def refine(key: tuple, table: pa.Table) -> pa.Table:
        part = key[0].as_py()
        if part < 0:  # ranges that are settled already
            return table
        data, deltas, places, sizes, anchors = zip(*map(unpack, table["packed"].to_pylist()), strict=True)
        ids = np.concatenate([np.cumsum(d) for d in deltas])
        places, sizes, anchors = (np.concatenate(c).astype(np.int64) for c in (places, sizes, anchors))
        data = np.concatenate(data)
        held = already_held(data, sizes, anchors, ids)
        rows = ranges(covered(ids, places, sizes, held))
        if part >= fragment_parts:  # other parts of the group may hold the remaining strings
            first, count = next((f, n) for f, n in crowded.values() if f <= part < f + n)
            lengths = sizes + SPAN - 1
            strings = _hashes(data, _spread(np.cumsum(lengths) - lengths, sizes)[~held])
            group = first + (strings % np.uint64(count)).astype(np.int64)
            open_strings = strings, np.repeat(ids, sizes)[~held], _spread(places, sizes)[~held].astype(np.int32)
            rows += [(number, pack(*columns)) for number, columns in by_part(group, *open_strings)]
        return pa.Table.from_batches([emit(rows)])

    def settle(key: tuple, table: pa.Table) -> pa.Table:
        if key[0].as_py() < 0:
            return table
        strings, ids, places = map(np.concatenate, zip(*map(unpack, table["packed"].to_pylist()), strict=True))
        held = _held_before(strings, ids)
        return pa.Table.from_batches([emit(ranges(covered(ids, places, np.ones(len(ids), np.int64), held)))])

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch["doc_id"].is_valid()
            ids = batch["doc_id"].fill_null(0).to_numpy()
            # Rows without an id are spread by their length.
            part = np.where(known.to_numpy(zero_copy_only=False), part_of(ids), pc.binary_length(batch["text"]).to_numpy() % parts)
            rows = []
            for number, (at,) in by_part(part, np.arange(len(batch))):
                own = batch.take(pa.array(at))
                rows.append((-1 - number, pack(own["doc_id"].to_pylist(), own["text"].to_pylist())))
            yield emit(rows)

    def clean(key: tuple, texts: pa.Table, found: pa.Table) -> pa.Table:
        ids, data = [list(chain.from_iterable(c)) for c in zip(*map(unpack, texts["packed"].to_pylist()), strict=True)] or ([], [])
        columns = [np.concatenate(c) for c in zip(*map(unpack, found["packed"].to_pylist()), strict=True)]
        owner, starts, lengths = columns or [np.empty(0, np.int64)] * 3
        order = np.lexsort((starts, owner))
        owner, starts, ends = owner[order], starts[order], (starts + lengths)[order]
        removed, kept = [], []
        for doc_id, text in zip(ids, data, strict=True):
            i, j = np.searchsorted(owner, [doc_id, doc_id + 1]) if doc_id is not None else (0, 0)
            runs = _joined(starts[i:j], ends[i:j])
            removed.append([{"start": s, "end": e} for s, e in runs])
            edges = [0, *(x for run in runs for x in run), len(text)]
            kept.append(b"".join(text[s:e] for s, e in zip(edges[::2], edges[1::2], strict=True)))
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        sizes = pa.array(map(len, data), pa.int64())
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "n_bytes": sizes, "removed": pa.array(removed, spans), "kept": pa.array(kept, pa.binary())})

    packed = "part long, packed binary"
    crowded = find_crowded()
    found = rows.mapInArrow(lambda batches: cut(batches, crowded), packed).groupBy("part").applyInArrow(refine, packed)
    if crowded:
        found = found.groupBy("part").applyInArrow(settle, packed)
    texts = rows.mapInArrow(gather, packed)
    schema = "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    return texts.groupBy("part").cogroup(found.groupBy("part")).applyInArrow(clean, schema)


def _hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of the SPAN bytes from each start on."""
    words, hashed = _view_words(data), np.zeros(len(starts), np.uint64)
    for offset in (*range(0, SPAN - 8, 8), SPAN - 8):
        hashed = _mix(hashed * _ODD + words[starts + offset])
    return hashed


def _repeats(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which fragments equal one of a document with a smaller id; fragments come by ascending id."""
    words, last = _view_words(data), lengths - 8
    hashed = lengths.astype(np.uint64)
    for offset in range(0, lengths.max(initial=0), 8):
        hashed = _mix(hashed * _ODD + words[starts + np.minimum(offset, last)])
    first, group = np.unique(hashed, return_index=True, return_inverse=True)[1:]
    return ids > ids[first[group]]


def _joined(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Ranges in order of their starts, with those that touch or overlap made one."""
    if len(starts) == 0:
        return []
    reach = np.maximum.accumulate(ends)
    first = np.concatenate(([True], starts[1:] > reach[:-1]))
    return list(zip(starts[first].tolist(), reach[np.append(np.flatnonzero(first)[1:] - 1, len(reach) - 1)].tolist(), strict=True))
