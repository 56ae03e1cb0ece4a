"""Byte-pair encoding and decoding of texts with a SentencePiece model.

The model file only supplies the vocabulary: encoding runs as merge rounds over
flat arrays of symbols. In every round each word finds the best-ranked pair of
neighbours, all words merge at once, and merged symbols are compacted away,
until no word has a pair left. Words are runs of characters that may meet
inside a piece, so no merge can ever cross from one to the next.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, filterfalse, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.llm.texts import column_function, slices

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"

# Runs of more symbols than this are merged from a priority queue: pieces of
# equal rank (as runs of spaces have) allow only one merge a round.
LONG_RUN = 256

# Words remembered by a task, so that frequent words are merged once.
REMEMBERED = 250_000

# Ids that a task turns into Python numbers at once when it decodes.
DECODED_IDS = 1 << 18

# Spaces stand at the start of a piece only, so a word ends before one.
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")

_NONE = np.iinfo(np.int32).max  # the rank of a pair that makes no piece
_UNKNOWN, _GONE = -1, -2  # a character without a piece; a symbol merged into its left neighbour


def model_path(folder: str | None = None) -> str:
    """The model file in `folder`, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


@dataclass
class PieceEncoder:
    """A vocabulary of pieces with merge ranks: texts to ids and back.

    Tasks get a copy with the job, so executors need no access to the model file.
    """

    pieces: list[str]
    scores: list[float]
    byte_start: int
    first_piece: int
    end_id: int

    @classmethod
    def load(cls, path: str) -> PieceEncoder:
        """Read the vocabulary of a BPE model with byte fallback and no normalization."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        bytes_at = [i for i in range(size) if model.is_byte(i)]
        if len(bytes_at) != 256 or model.decode(model.encode(" ﬁ  x ")) != " ﬁ  x ":
            raise ValueError("only models with byte fallback and no normalization can be used")
        return cls(
            [model.id_to_piece(i) for i in range(size)],
            [model.get_score(i) for i in range(size)],
            bytes_at[0],
            bytes_at[-1] + 1,
            model.eos_id(),
        )

    def __getstate__(self) -> tuple:
        return self.pieces, self.scores, self.byte_start, self.first_piece, self.end_id

    def __setstate__(self, state: tuple) -> None:
        self.pieces, self.scores, self.byte_start, self.first_piece, self.end_id = state

    @cached_property
    def ids(self) -> dict[str, int]:
        return {p: i for i, p in enumerate(self.pieces) if i >= self.first_piece}

    @cached_property
    def rank(self) -> np.ndarray:
        """Merge order of each piece: 0 is merged first; equal scores share a rank."""
        return np.unique(-np.array(self.scores), return_inverse=True)[1].astype(np.int32)

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Keys of all mergeable pairs of pieces in ascending order, and the piece each makes."""
        ids, made = self.ids, {}
        for piece, i in ids.items():
            for cut in range(1, len(piece)):
                left, right = ids.get(piece[:cut]), ids.get(piece[cut:])
                if left is not None and right is not None:
                    made[left << 32 | right] = i
        keys = np.fromiter(made, np.int64, len(made))
        order = np.argsort(keys)
        return keys[order], np.fromiter(made.values(), np.int32, len(made))[order]

    @cached_property
    def close_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """A table of what pairs of frequent characters make, and each symbol's place in it."""
        common = [i for piece, i in self.ids.items() if len(piece) == 1 and (ord(piece) < 0x180 or piece == SPACE)]
        places = np.full(len(self.pieces) + 1, len(common), np.int32)
        places[common] = np.arange(len(common))
        table = np.full((len(common), len(common)), _UNKNOWN, np.int32)
        keys, made = self.pairs
        left, right = places[keys >> 32], places[keys & 0xFFFFFFFF]
        both = (left < len(common)) & (right < len(common))
        table[left[both], right[both]] = made[both]
        return places, table

    @cached_property
    def settled(self) -> np.ndarray:
        """Pieces that no better or equally ranked piece can grow from: all their pairs may merge in one round."""
        keys, made = self.pairs
        out = np.ones(len(self.pieces), bool)
        for half in (keys >> 32, keys & 0xFFFFFFFF):
            out[half[self.rank[made] <= self.rank[half]]] = False
        return out

    @cached_property
    def meeting(self) -> np.ndarray:
        """Pairs of characters that occur inside some piece, as ascending keys."""
        return np.array(sorted({ord(a) << 32 | ord(b) for p in self.ids for a, b in pairwise(p)}))

    @cached_property
    def merges(self) -> dict[tuple[int, int], int]:
        """The piece that each mergeable pair makes, for runs merged one pair at a time."""
        keys, made = self.pairs
        return {(k >> 32, k & 0xFFFFFFFF): m for k, m in zip(keys.tolist(), made.tolist(), strict=True)}

    @cached_property
    def ranks(self) -> list[int]:
        return self.rank.tolist()

    @cached_property
    def words(self) -> dict[str, tuple[int, ...]]:
        """Ids of words already encoded by this task."""
        return {}

    @cached_property
    def piece_bytes(self) -> list[bytes]:
        """What each id stands for in a decoded text; control ids stand for nothing."""
        out = [p.replace(SPACE, " ").encode() for p in self.pieces]
        out[: self.first_piece] = [b""] * self.first_piece
        out[self.byte_start : self.byte_start + 256] = [bytes([b]) for b in range(256)]
        return out

    @cached_property
    def letters(self) -> np.ndarray:
        """The piece id of every code point, -1 where it has none."""
        out = np.full(0x110000, -1, np.int32)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                out[ord(piece)] = i
        return out

    def encode(self, texts: Sequence[str | None]) -> list[list[int]]:
        """The ids of every text, with the end id last; a NULL text is as an empty one."""
        split = [_WORDS.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        known = self.words
        new = list(set(filterfalse(known.__contains__, chain.from_iterable(split))))
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = list(set(chain.from_iterable(split)))
        known.update(zip(new, self.merge(new), strict=True))
        end = [self.end_id]
        return [list(chain(chain.from_iterable(map(known.__getitem__, words)), end)) for words in split]

    def merge(self, words: Sequence[str]) -> list[tuple[int, ...]]:
        """The ids of every word, by merge rounds over the symbols of all words at once."""
        if not words:
            return []
        text = "".join(words)
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        symbols = self.letters[codes]
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        first = np.zeros(len(codes), bool)
        first[0] = True
        first[ends[:-1]] = True
        if max(map(len, words)) > LONG_RUN:
            # Long words are cut where two characters never meet in a piece.
            met = codes[:-1] << 32 | codes[1:]
            at = np.minimum(np.searchsorted(self.meeting, met), len(self.meeting) - 1)
            first[1:] |= self.meeting[at] != met
            starts = np.append(np.flatnonzero(first), len(codes))
            for i in np.flatnonzero(np.diff(starts) > LONG_RUN):
                self._merge_long(symbols[starts[i] : starts[i + 1]])
                first[starts[i] : starts[i + 1]] = True
        self._merge_rounds(symbols, np.cumsum(first))

        unknown = np.flatnonzero(symbols == _UNKNOWN)
        spelled = "".join(text[i] for i in unknown).encode()
        tokens = (symbols != _GONE).astype(np.int64)
        tokens[unknown] = [len(text[i].encode()) for i in unknown]
        ids = np.repeat(symbols, tokens)
        ids[ids == _UNKNOWN] = np.frombuffer(spelled, np.uint8).astype(np.int32) + self.byte_start
        cuts = np.concatenate(([0], np.cumsum(tokens)[ends - 1])).tolist()
        flat = tuple(ids.tolist())  # unlike lists, tuples of numbers cost the garbage collector nothing
        return [flat[i:j] for i, j in zip(cuts, cuts[1:], strict=False)]

    def _merge_rounds(self, symbols: np.ndarray, run: np.ndarray) -> None:
        """Merge `symbols` in place; `run` numbers the run of each. Merged-away symbols become _GONE."""
        keys, made = self.pairs
        at, ids = np.arange(len(symbols)), symbols.copy()
        # The piece that each symbol makes with the next one; only pairs that changed are looked up again.
        joined, changed = self._first_pairs(symbols, run)
        growing_runs = np.zeros(int(run[-1]) + 1, bool)
        while len(at) > 1:
            key = ids[changed].astype(np.int64) << 32 | ids[changed + 1]
            found = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            fits = (keys[found] == key) & (run[changed] == run[changed + 1])
            joined[changed] = np.where(fits, made[found], _UNKNOWN)
            rank = np.where(joined >= 0, self.rank[joined], _NONE)
            heads = np.flatnonzero(np.diff(run, prepend=-1))
            sizes = np.diff(np.append(heads, len(run)))
            best = np.minimum.reduceat(rank, heads)
            wins = (rank == np.repeat(best, sizes)) & (rank != _NONE)
            pair = np.flatnonzero(wins)
            piece, owner = joined[pair], run[pair]
            # Of neighbouring winners every second one merges, from the left.
            chained = np.diff(pair, prepend=-2) == 1
            place = np.arange(len(pair))
            leftmost = (place - np.maximum.accumulate(np.where(chained, 0, place))) % 2 == 0
            # Where a merged piece might grow at once, only the run's first pair merges.
            leader = np.diff(owner, prepend=-1) != 0
            unsettled = owner[~self.settled[piece]]
            growing_runs[unsettled] = True
            growing = growing_runs[owner]
            growing_runs[unsettled] = False
            merge = np.where(growing, leader, leftmost)
            pair, piece = pair[merge], piece[merge]
            ids[pair] = piece
            symbols[at[pair]] = piece
            symbols[at[pair + 1]] = _GONE
            fresh = np.zeros(len(at), bool)
            fresh[pair] = True
            fresh[np.maximum(pair - 1, 0)] = True
            # Where the symbol before was merged away too, its owner has a new neighbour.
            fresh[np.maximum(pair - 2, 0)] = True
            keep = np.repeat(best != _NONE, sizes)
            keep[pair + 1] = False
            at, ids, run, joined = at[keep], ids[keep], run[keep], joined[keep]
            joined[-1:] = _UNKNOWN
            changed = np.flatnonzero(fresh[keep][:-1])

    def _first_pairs(self, symbols: np.ndarray, run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece each character makes with the next one, and the places still to look up: those beyond the table."""
        places, table = self.close_pairs
        place = places[symbols]  # an unknown character has the last place, which is outside the table
        inside = (place[:-1] < len(table)) & (place[1:] < len(table))
        joined = np.full(len(symbols), _UNKNOWN, np.int32)
        at = np.flatnonzero(inside & (run[:-1] == run[1:]))
        joined[at] = table[place[at], place[at + 1]]
        return joined, np.flatnonzero(~inside)

    def _merge_long(self, symbols: np.ndarray) -> None:
        """Merge one long run in place, taking pairs from a queue by rank and position."""
        ids = symbols.tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue: list[tuple[int, int, int, int, int]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < len(ids) and (piece := self.merges.get((ids[i], ids[j]))) is not None:
                heapq.heappush(queue, (self.ranks[piece], i, ids[i], ids[j], piece))

        for i in range(len(ids) - 1):
            offer(i, i + 1)
        while queue:
            _, i, left, right, piece = heapq.heappop(queue)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue  # one of the two has merged with another since
            ids[i], ids[j], after[i] = piece, _GONE, after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            offer(before[i], i)
            offer(i, after[i])
        symbols[:] = ids

    def decode(self, ids: Sequence[int]) -> str:
        """The text that ids stand for; control ids stand for nothing, broken byte sequences for U+FFFD."""
        text = b"".join(map(self.piece_bytes.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(" ")


def _id_arrays(ids: Sequence[Sequence[int]]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.fromiter(chain.from_iterable(ids), np.int32, offsets[-1]))


def encode_texts(encoder: PieceEncoder, text: Column) -> Column:
    """The ids of each text as array<int>, with the end id last; NULL is encoded as an empty text."""

    def encode(texts: list[str | None]) -> pa.Array:
        return _id_arrays(encoder.encode(texts))

    return column_function(encode, "array<int>", once=True)(text)


def encode_and_decode(encoder: PieceEncoder, text: Column) -> Column:
    """The ids of each text and the text that they stand for, as struct<ids, decoded>, found in one pass."""

    def both(texts: list[str | None]) -> pa.Array:
        ids = encoder.encode(texts)
        return pa.StructArray.from_arrays([_id_arrays(ids), pa.array(map(encoder.decode, ids), pa.string())], ["ids", "decoded"])

    return column_function(both, "struct<ids: array<int>, decoded: string>", once=True)(text)


def decode_ids(encoder: PieceEncoder, ids: Column) -> Column:
    """The text that each array of ids stands for; a NULL array gives an empty text.

    Ids become Python numbers for DECODED_IDS at a time, or for one longer array.
    """

    def decode(arrays: pa.Array) -> pa.Array:
        lengths = arrays.value_lengths().fill_null(0).to_numpy()
        ends, flat = np.cumsum(lengths), arrays.flatten().to_numpy()
        parts = []
        for i, j in slices(lengths.tolist(), DECODED_IDS):
            start = int(ends[i] - lengths[i])
            ids, cuts = flat[start : ends[j - 1]].tolist(), [0, *(ends[i:j] - start).tolist()]
            parts.append(pa.array([encoder.decode(ids[a:b]) for a, b in pairwise(cuts)], pa.string()))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return F.arrow_udf(decode, "string")(ids)
