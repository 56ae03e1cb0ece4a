"""Hard negatives: for each anchor and positive, the best rows of other labels in a window below the positive.

Scores are whole-number inner products. The anchors of a block are joined by
their shortest spanning tree. A candidate's score at an anchor differs from its
score at the parent by at most the length of the edge times the candidate's own
length, so the parent's scores bound those of the child, and only candidates
whose bounds overlap a window are scored again. Vectors stay in shards; anchors
visit every shard, twice: once for their positives, once for the negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.cells import meet_in_cells
from ledgerline.llm.whole_numbers import all_finite, as_long, exact_products, rows_of, scaled
from ledgerline.session import materialize

# Components that a shard's vectors have in all, about, and anchors in one tree.
SHARD_VALUES = 1 << 19
TREE_ANCHORS = 256


@dataclass(frozen=True)
class Mining:
    """How many positives and negatives to take, and the window of a negative's score in percent of the positive's."""

    positives: int = 5
    negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95
    scale: int = 256


Windows = list[tuple[float, float]]
Found = tuple[int, int, int, int]  # anchor row, window, candidate row, score


def spanning_tree(points: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """The shortest spanning tree: points from the root outwards, each one's parent (-1: none) and distance to it."""
    parent, distance = np.full(len(points), -1), np.full(len(points), np.inf)
    outside, order, at = np.ones(len(points), bool), [], 0
    while True:
        order.append(at)
        outside[at] = False
        if not outside.any():
            return order, parent, distance
        reach = np.linalg.norm(points - points[at], axis=1)
        closer = outside & (reach < distance)
        distance[closer], parent[closer] = reach[closer], at
        at = int(np.where(outside, distance, np.inf).argmin())


def best_by_tree(anchors: np.ndarray, rows: np.ndarray, allowed: np.ndarray, windows: list[Windows], k: int) -> Iterator[Found]:
    """The k best allowed rows inside each window of each anchor; of equal scores the first rows."""
    order, parent, distance = spanning_tree(anchors)
    children = np.bincount(parent[parent >= 0], minlength=len(anchors))
    norms = np.linalg.norm(rows, axis=1)
    bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for anchor in order:
        above = int(parent[anchor])
        if above < 0:
            low = rows @ anchors[anchor]
            high = low.copy()
        else:
            reach = distance[anchor] * norms * (1 + 1e-12) + 1  # with room for rounding
            low, high = bounds[above][0] - reach, bounds[above][1] + reach
            children[above] -= 1
            if not children[above]:
                del bounds[above]
        near = []
        for least, most in windows[anchor]:
            may = allowed[anchor] & (high >= least) & (low <= most)
            sure = low[may & (low >= least) & (high <= most)]
            if len(sure) > k:
                may &= high >= np.partition(sure, len(sure) - k)[len(sure) - k]
            near.append(may)
        if near:
            again = np.flatnonzero(np.logical_or.reduce(near) & (low < high))
            low[again] = high[again] = rows[again] @ anchors[anchor]
        for window, ((least, most), may) in enumerate(zip(windows[anchor], near, strict=True)):
            at = np.flatnonzero(may & (low >= least) & (low <= most))
            for row in at[np.argsort(-low[at], kind="stable")[:k]].tolist():
                yield anchor, window, row, int(low[row])
        if children[anchor]:
            bounds[anchor] = low, high


def best_one_by_one(anchor: int, scores: list[int], rows: np.ndarray, windows: Windows, k: int) -> Iterator[Found]:
    """The same for one anchor, from the exact scores of some rows."""
    for window, (least, most) in enumerate(windows):
        inside = [(-s, r) for s, r in zip(scores, rows.tolist(), strict=True) if least <= s <= most]
        for minus, row in sorted(inside)[:k]:
            yield anchor, window, row, as_long(-minus)


def _search(sharded: DataFrame, anchors: DataFrame, rule: Mining, same_label: bool) -> DataFrame:
    """(anchor_id, positive_score, vec_id, score): each shard's best rows for each anchor and window.

    Anchors hold `positive_scores`; where positives are searched, that is NULL and there is one open window.
    """
    k = rule.positives if same_label else rule.negatives

    def window(score: int) -> tuple[float, float]:
        return -(-rule.least_percent * score // 100), rule.most_percent * score // 100

    def meet(home: pa.Table, asking: Iterator[pa.Table]) -> Iterator[pa.Table]:
        home = home.sort_by("vec_id")
        ids, labels, raw = home["vec_id"].to_numpy(), np.array(home["label"].to_pylist(), object), rows_of(home["embedding"])
        whole, long_rows = scaled(raw, rule.scale)
        short, long = np.flatnonzero(~long_rows), np.flatnonzero(long_rows)
        for batch in asking:
            for i in range(0, len(batch), TREE_ANCHORS):
                block = batch.slice(i, TREE_ANCHORS)
                own, asked_raw = block["vec_id"].to_numpy(), rows_of(block["embedding"])
                asked, long_asked = scaled(asked_raw, rule.scale)
                own_labels = np.array(block["label"].to_pylist(), object)
                allowed = ((own_labels[:, None] == labels) == same_label) & (own[:, None] != ids)
                positives = [p or [] for p in block["positive_scores"].to_pylist()]
                windows = [[(-np.inf, np.inf)]] * len(own) if same_label else [[window(s) for s in p] for p in positives]
                found: list[Found] = []
                plain = np.flatnonzero(~long_asked)
                if len(plain) and len(short):
                    best = best_by_tree(asked[plain], whole[short], allowed[np.ix_(plain, short)], [windows[p] for p in plain], k)
                    found += [(int(plain[a]), w, int(short[r]), s) for a, w, r, s in best]
                for a in range(len(own)) if len(long) else np.flatnonzero(long_asked).tolist():
                    rest = np.arange(len(ids)) if long_asked[a] else long
                    rest = rest[allowed[a, rest]]
                    found += best_one_by_one(a, exact_products(raw[rest], asked_raw[a], rule.scale), rest, windows[a], k)
                rows = [(own[a], positives[a][w] if positives[a] else None, ids[r], s) for a, w, r, s in found]
                columns = list(zip(*rows, strict=True)) or [()] * 4
                names = ("anchor_id", "positive_score", "vec_id", "score")
                yield pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, columns, strict=True)})

    schema = "anchor_id long, positive_score long, vec_id long, score long"
    found = meet_in_cells(sharded, anchors, ["dimensions", "shard"], meet, schema)
    best_first = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, rule: Mining | None = None) -> DataFrame:
    """Mine negatives among `vectors` for each row of `anchors`; both have vec_id, embedding and label.

    An anchor's positives are the rows of its label with the highest scores.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score; ties go to the smaller vec_id. Positives without a
    negative in their window have no row, as have those with a negative score.

    Rows without vec_id, label or embedding, and vectors that are empty or hold
    a NULL or non-finite component, take no part. Vectors are compared only with
    anchors of as many components, and never with their own vec_id. A vec_id
    repeated in `vectors` may appear repeatedly; of anchors that share one, the
    smallest label and vector count. Scores that a long cannot hold are returned
    as the nearest long. Other columns are ignored.
    """
    rule = rule or Mining()
    able = all_finite(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    vectors, anchors = (
        df.where(able).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), "embedding")
        for df in (vectors, anchors)
    )
    values = vectors.agg(F.sum(F.size("embedding"))).first()[0] or 0
    shards = -(-values // SHARD_VALUES) or 1
    size = F.size("embedding").alias("dimensions")
    sharded = vectors.select("*", size, F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"))
    anchors = anchors.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("own")).select("vec_id", "own.*")
    anchors = materialize(anchors.select("*", size))

    def visiting(df: DataFrame) -> DataFrame:
        return df.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

    open_scores = F.lit(None).cast("array<long>").alias("positive_scores")
    positives = _search(sharded, visiting(anchors.select("*", open_scores)), rule, True)
    positives = materialize(positives.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    scores = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("positive_scores"))
    negatives = _search(sharded, visiting(anchors.join(scores, "vec_id")), rule, False)
    return positives.join(negatives, ["anchor_id", "positive_score"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
