"""Spelling variants: words one edit apart, found with k-d trees over letter counts.

One inserted, deleted or replaced letter changes a word's letter counts by at
most two in sum: one count may rise by one and one may fall by one. So only
words in neighbouring boxes of a k-d tree can be near, and letter order is
verified for those alone. The words of each length have a tree of their own.
Its upper levels, fitted on a sample of the words, deal words to cells that
tasks search independently; its lower levels are built inside the task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.cells import meet_in_cells
from ledgerline.session import materialize

LETTERS = r"A-Za-zÀ-ÿ"

# Words and bytes of words that one block of a cell holds, about.
CELL_WORDS = 16384
CELL_BYTES = 1 << 24
# Words that the upper levels of all trees are fitted on, at most.
SAMPLE_WORDS = 200_000
LEAF_WORDS = 64
# Bytes compared at once when letter order is verified.
VERIFIED_BYTES = 1 << 22

# a-z are counted one by one, other letters in six classes. Counts stop at MOST_COUNT.
CLASSES = 32
MOST_COUNT = 100


@dataclass(frozen=True)
class Spelling:
    """Which words take part, and how much commoner the form of a word has to be."""

    least_chars: int = 7
    least_count: int = 2
    times_commoner: int = 10


def letter_runs(text: Column, least_chars: int = 1) -> Column:
    """The unbroken runs of letters of a text, A-Z lower-cased, that have least_chars letters or more."""
    found = F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{least_chars},}}"), F.lit(0))
    return F.transform(found, lambda run: F.translate(run, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def letter_matrix(words: pa.Array, length: int) -> np.ndarray:
    """Words of one length as rows of letters; every letter fits in a byte."""
    joined = "".join(words.to_pylist()).encode("latin-1")
    return np.frombuffer(joined, np.uint8).reshape(len(words), length)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each class of letters occurs in each row."""
    plain = (letters >= 97) & (letters <= 122)
    group = np.where(plain, letters - 97, 26 + letters % 6).astype(np.int64)
    group += np.arange(len(letters))[:, None] * CLASSES
    counts = np.bincount(group.ravel(), minlength=len(letters) * CLASSES).reshape(-1, CLASSES)
    return np.minimum(counts, MOST_COUNT).astype(np.int16)


@dataclass
class Node:
    """A box of letter counts: a leaf with rows, or a split by the count of one class."""

    leaf: int = -1
    rows: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    letter: int = 0
    at: int = 0
    low: int = 0
    high: int = MOST_COUNT
    below: Node | None = None
    above: Node | None = None


def build_tree(counts: np.ndarray, leaf_rows: int) -> Node:
    """A k-d tree whose boxes are halved by the class that comes closest to it, down to leaf_rows."""
    leaves = 0

    def grow(rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> Node:
        nonlocal leaves
        if len(rows) > leaf_rows:
            own = np.sort(counts[rows], axis=0)
            middle = own[(len(rows) - 1) // 2]
            # Splitting above or below the median value: what share falls on the smaller side.
            upper = (own <= middle).sum(axis=0)
            lower = (own < middle).sum(axis=0)
            small = np.maximum(np.minimum(upper, len(rows) - upper), np.minimum(lower, len(rows) - lower))
            letter = int(small.argmax())
            if small[letter]:
                use_upper = min(upper[letter], len(rows) - upper[letter]) == small[letter]
                at = int(middle[letter]) if use_upper else int(middle[letter]) - 1
                under = counts[rows, letter] <= at
                node = Node(letter=letter, at=at, low=int(low[letter]), high=int(high[letter]))
                lower_high, upper_low = high.copy(), low.copy()
                lower_high[letter], upper_low[letter] = at, at + 1
                node.below = grow(rows[under], low, lower_high)
                node.above = grow(rows[~under], upper_low, high)
                return node
        leaves += 1
        return Node(leaf=leaves - 1, rows=rows)

    return grow(np.arange(len(counts)), np.zeros(CLASSES, np.int64), np.full(CLASSES, MOST_COUNT))


def leaves_in_reach(tree: Node, counts: np.ndarray, most_more: int, most_less: int) -> Iterator[tuple[Node, np.ndarray]]:
    """Each leaf with the rows of `counts` from which words in it may be one edit away.

    Such words have up to most_more letters that a row lacks, and lack up to most_less of its own.
    """
    zero = np.zeros(len(counts), np.int16)
    waiting = [(tree, np.arange(len(counts)), zero, zero)]
    while waiting:
        node, rows, more, less = waiting.pop()
        if len(rows) == 0:
            continue
        if node.leaf >= 0:
            yield node, rows
            continue
        own = counts[rows, node.letter]
        less_below = less + np.maximum(own - node.at, 0) - np.maximum(own - node.high, 0)
        more_above = more + np.maximum(node.at + 1 - own, 0) - np.maximum(node.low - own, 0)
        below, above = less_below <= most_less, more_above <= most_more
        waiting.append((node.above, rows[above], more_above[above], less[above]))
        waiting.append((node.below, rows[below], more[below], less_below[below]))


def one_edit_apart(longer: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether rows of letters differ by one replaced letter, or by one letter that only the longer row has."""
    if longer.shape[1] == other.shape[1]:
        return (longer != other).sum(axis=1) == 1
    start, end = longer[:, :-1] == other, longer[:, 1:] == other
    length = other.shape[1]
    prefix = np.where(start.all(axis=1), length, start.argmin(axis=1))
    suffix = np.where(end.all(axis=1), length, end[:, ::-1].argmin(axis=1))
    return prefix + suffix >= length


def near_pairs(tree: Node, counts: np.ndarray, letters: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows (of `asked`, of `letters`) one edit apart; asked rows are as long or one letter longer."""
    asked_counts = letter_counts(asked)
    same = asked.shape[1] == letters.shape[1]
    found: list[tuple[np.ndarray, np.ndarray]] = []
    step = max(1, VERIFIED_BYTES // asked.shape[1])
    squares, asked_squares = (np.square(c.astype(np.float32)).sum(axis=1) for c in (counts, asked_counts))
    for leaf, rows in leaves_in_reach(tree, asked_counts, int(same), 1):
        inner = asked_counts[rows].astype(np.float32) @ counts[leaf.rows].astype(np.float32).T
        a, b = np.nonzero(asked_squares[rows][:, None] + squares[leaf.rows] - 2 * inner <= 2)
        a, b = rows[a], leaf.rows[b]
        for i in range(0, len(a), step):
            p, q = a[i : i + step], b[i : i + step]
            near = one_edit_apart(asked[p], letters[q])
            found.append((p[near], q[near]))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate([p for p, _ in found]), np.concatenate([q for _, q in found])


def fit_trees(words: DataFrame) -> dict[int, Node]:
    """Upper tree levels for lengths with more than CELL_WORDS words, on a sample of up to SAMPLE_WORDS words."""
    sizes = words.groupBy("length").count().where(F.col("count") > CELL_WORDS)
    sizes = {r["length"]: r["count"] for r in sizes.orderBy(F.desc("count"), "length").limit(SAMPLE_WORDS // 64).collect()}
    total = sum(sizes.values())
    if not total:
        return {}
    share = min(1.0, SAMPLE_WORDS / 2 / total)
    picked = F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < int(share * (1 << 30))
    sample: dict[int, list[str]] = {}
    for row in words.where(picked & F.col("length").isin(list(sizes))).orderBy("word").limit(SAMPLE_WORDS).collect():
        sample.setdefault(row["length"], []).append(row["word"])
    return {
        length: build_tree(letter_counts(letter_matrix(pa.array(own), length)), max(16, CELL_WORDS * len(own) // sizes[length]))
        for length, own in sample.items()
    }


def _place(words: DataFrame, trees: dict[int, Node], visits: int | None) -> DataFrame:
    """Words with `tree` and `cell`: where they live, or else each cell of the tree `visits` letters shorter that they reach."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            lengths = table["length"].to_numpy()
            for length in np.unique(lengths).tolist():
                own = table.filter(pa.array(lengths == length))
                shorter = visits or 0
                tree = trees.get(length - shorter)
                rows, cells = np.arange(len(own)), np.zeros(len(own), np.int32)
                if tree is not None:
                    counts = letter_counts(letter_matrix(own["word"].combine_chunks(), length))
                    reach = (0, 0) if visits is None else (1 - shorter, 1)
                    reached = [(r, np.full(len(r), leaf.leaf, np.int32)) for leaf, r in leaves_in_reach(tree, counts, *reach)]
                    rows, cells = (np.concatenate(c) for c in zip(*reached, strict=True))
                placed = own.take(pa.array(rows)).append_column("tree", pa.array(np.full(len(rows), length - shorter, np.int32)))
                yield from placed.append_column("cell", pa.array(cells)).to_batches()

    return words.mapInArrow(run, "word string, n long, length int, tree int, cell int")


def near_words(words: DataFrame) -> DataFrame:
    """For each of the distinct `words` (word, n, length) that has near words: their number and the commonest one.

    Returns word, n_near, and `best` with the near word's negative count and
    the word, so that the smallest `best` is the commonest, ties to the first
    in code-point order.
    """
    trees = fit_trees(words)
    homes = materialize(_place(words, trees, None))
    visitors = _place(words, trees, 0).unionByName(_place(words, trees, 1))
    rows = F.greatest(F.count(F.lit(1)) / CELL_WORDS, F.count(F.lit(1)) * F.col("tree") / CELL_BYTES)
    blocks = materialize(homes.groupBy("tree", "cell").agg(F.ceil(rows).cast("int").alias("blocks")))
    homes = homes.join(blocks, ["tree", "cell"]).withColumn("block", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
    visitors = visitors.join(blocks, ["tree", "cell"]).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def commonest_first(table: pa.Table) -> pa.Table:
        return table.sort_by([("n", "descending"), ("word", "ascending")])

    def told(own: pa.Table, row: np.ndarray, others: pa.Table, other: np.ndarray) -> pa.Table:
        """Per row of `own` in a pair: how many others it has, and the first of them."""
        row, first, number = _first_of_each(row, other)
        best = others.take(pa.array(first))
        columns = [pa.array(-best["n"].to_numpy()), best["word"].combine_chunks()]
        return pa.table(
            {
                "word": own["word"].take(pa.array(row)),
                "n_near": pa.array(number, pa.int64()),
                "best": pa.StructArray.from_arrays(columns, ["minus_n", "word"]),
            }
        )

    def meet(home: pa.Table, asking: Iterator[pa.Table]) -> Iterator[pa.Table]:
        home = commonest_first(home)
        length = home["tree"][0].as_py()
        letters = letter_matrix(home["word"].combine_chunks(), length)
        counts = letter_counts(letters)
        tree = build_tree(counts, LEAF_WORDS)
        for batch in asking:
            sizes = batch["length"].to_numpy()
            for longer in (0, 1):
                own = commonest_first(batch.filter(pa.array(sizes == length + longer)))
                if len(own) == 0:
                    continue
                a, b = near_pairs(tree, counts, letters, letter_matrix(own["word"].combine_chunks(), length + longer))
                if len(a) == 0:
                    continue
                yield told(own, a, home, b)
                if longer:  # shorter words do not visit longer ones
                    yield told(home, b, own, a)

    found = meet_in_cells(
        homes.drop("blocks"), visitors.drop("blocks"), ["tree", "cell", "block"], meet,
        "word string, n_near long, best struct<minus_n: long, word: string>",
    )
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def _first_of_each(key: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys with their smallest value and number of values."""
    order = np.lexsort((value, key))
    key, value = key[order], value[order]
    starts = np.flatnonzero(np.diff(key, prepend=-1))
    return key[starts], value[starts], np.diff(np.append(starts, len(key)))


def follow_forms(forms: DataFrame) -> DataFrame:
    """The end of the chain of forms from each word that has one: (word, root), from (word, form).

    Every round doubles the steps that a word has gone. Forms are ever commoner, so chains have no loops.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        roots = moved.drop("next")
        if moved.where("next is not null").isEmpty():
            return roots


def spelling_variants(documents: DataFrame, spelling: Spelling | None = None) -> DataFrame:
    """Group the words of `documents` (text) with the commoner spellings that they are likely variants of.

    Words are unbroken runs of letters, A-Z lower-cased. Returns one row per
    word that is long and frequent enough: word, `form` (the commonest word one
    edit away if it is common enough, else NULL), `root` (the last form of the
    chain, or the word itself), n, `n_near` (words one edit away) and `form_n`.
    NULL and empty texts have no words; an empty table gives an empty result.
    Every row counts, repeated or not. Other columns are ignored.
    """
    spelling = spelling or Spelling()
    runs = documents.select(F.explode(letter_runs(F.col("text"), spelling.least_chars)).alias("word"))
    counted = runs.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= spelling.least_count)
    words = materialize(counted.withColumn("length", F.length("word")))
    form_n = -F.col("best.minus_n")
    common = form_n >= spelling.times_commoner * F.col("n")
    found = words.join(near_words(words), "word", "left").select(
        "word",
        F.when(common, F.col("best.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, form_n).alias("form_n"),
    )
    found = materialize(found)
    roots = follow_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
