"""Exact near-duplicate links between vectors of equal label, by a metric range join.

Unit vectors whose cosine reaches the threshold lie within a fixed distance r.
Pivots partition the vectors of a label: each lives in the cell of its nearest
pivot, and also visits every cell where a partner within r may live. By the
triangle inequality that needs a pivot at most 2r farther than the nearest one.
Cells are then joined independently, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import component_roots
from ledgerline.session import materialize

CELL_ROWS = 2048
# Pivots of all labels together, at most; tasks hold them all.
MOST_PIVOTS = 4096
# Rounding never keeps a vector from a cell it has to visit.
SLACK = 1e-6

KEY = ["label", "dimensions"]


def usable(embedding: Column) -> Column:
    """Whether a vector has a direction: finite components, not all of them zero."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


@dataclass
class Pivots:
    """Unit vectors by (label, number of components); labels without any have one cell."""

    of: dict[tuple[int, int], np.ndarray]
    reach: float

    def cells(self, key: tuple[int, int], unit: np.ndarray) -> tuple[np.ndarray, list[list[int]]]:
        """The cell where each vector lives, and all cells it belongs to, its own included."""
        pivots = self.of.get(key)
        if pivots is None:
            return np.zeros(len(unit), np.int32), [[0]] * len(unit)
        distance = np.sqrt(np.maximum(0, 2 - 2 * unit @ pivots.T))
        near = distance <= distance.min(axis=1, keepdims=True) + self.reach
        return distance.argmin(axis=1).astype(np.int32), [np.flatnonzero(n).tolist() for n in near]


def unit_rows(embedding: pa.ListArray) -> np.ndarray:
    """Vectors of one length as rows of norm 1, in double precision."""
    rows = embedding.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(embedding), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def choose_pivots(vectors: DataFrame, least_cosine: float) -> Pivots:
    """About one pivot for every CELL_ROWS vectors of a label, chosen by hash; labels that fit in a cell need none."""
    counts = vectors.groupBy(*KEY).count().where(F.col("count") > CELL_ROWS)
    large = counts.orderBy(F.desc("count"), *KEY).limit(MOST_PIVOTS // 2).collect()
    share = min(1.0, MOST_PIVOTS / 2 / max(1, sum(r["count"] / CELL_ROWS for r in large)))
    chosen = F.lit(False)
    for row in large:
        own = (F.col("label") == row["label"]) & (F.col("dimensions") == row["dimensions"])
        wanted = max(2.0, share * row["count"] / CELL_ROWS)
        chosen = chosen | (own & (F.pmod(F.xxhash64("rep"), F.lit(1 << 30)) < int(wanted / row["count"] * (1 << 30))))
    of: dict[tuple[int, int], list] = {}
    for row in vectors.where(chosen).orderBy("rep").limit(MOST_PIVOTS).collect() if large else []:
        of.setdefault((row["label"], row["dimensions"]), []).append(row["embedding"])
    units = {key: unit_rows(pa.array(rows, pa.list_(pa.float64()))) for key, rows in of.items()}
    return Pivots(units, 2 * float(np.sqrt(2 - 2 * least_cosine)) + SLACK)


def link_block(homes: np.ndarray, members: np.ndarray, home_ids: np.ndarray, member_ids: np.ndarray, copies: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links of a block: how many vectors each home links with, and the local root of each home and member."""
    linked = homes @ members.T >= least
    linked &= home_ids[:, None] != member_ids[None, :]
    links = linked @ copies
    home_root, member_root = home_ids.copy(), member_ids.copy()
    home, member = np.nonzero(linked)
    while True:
        before = home_root.copy(), member_root.copy()
        np.minimum.at(home_root, home, member_root[member])
        np.minimum.at(member_root, member, home_root[home])
        if np.array_equal(before[0], home_root) and np.array_equal(before[1], member_root):
            return links, home_root, member_root


def link_vectors(vectors: DataFrame, least_cosine: float = 0.93) -> DataFrame:
    """Links and components of vectors (vec_id, embedding, label) with equal labels and cosine >= least_cosine.

    Returns one row per input row: vec_id, `n_links` (other vectors linked
    directly), `component_id` (the smallest vec_id reachable by links) and `kept`
    (whether that is the row's own). Vectors without a direction, with a NULL
    label or without a vec_id link with nothing, as do vectors of different
    lengths. Equal vectors are compared once and counted as often as they occur.
    """
    vectors = vectors.select("vec_id", "label", "embedding", F.size("embedding").alias("dimensions"))
    able = vectors.where(usable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    classes = able.groupBy(*KEY, "embedding").agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"))
    classes = materialize(classes)
    pivots = choose_pivots(classes, least_cosine)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            keys = set(zip(table["label"].to_pylist(), table["dimensions"].to_pylist(), strict=True))
            for key in keys:
                own = table.filter((pc.field("label") == key[0]) & (pc.field("dimensions") == key[1]))
                home, cells = pivots.cells(key, unit_rows(own["embedding"].combine_chunks()))
                own = own.append_column("home", pa.array(home)).append_column("cells", pa.array(cells, pa.list_(pa.int32())))
                yield from own.to_batches()

    schema = "label int, dimensions int, embedding array<float>, rep long, copies long, home int, cells array<int>"
    placed = classes.select(F.col("label").cast("int"), "dimensions", F.col("embedding").cast("array<float>"), "rep", "copies")
    placed = materialize(placed.mapInArrow(place, schema))
    columns = [*KEY, "cell", "rep", "copies", "embedding"]
    homes = placed.withColumnRenamed("home", "cell").select(*columns)
    members = placed.withColumn("cell", F.explode("cells")).select(*columns)

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(*KEY, "cell").agg(F.ceil(F.count(F.lit(1)) / CELL_ROWS).cast("int").alias(name))

    sizes = blocks(homes, "home_blocks").join(blocks(members, "member_blocks"), [*KEY, "cell"])
    sizes = materialize(sizes)

    def dealt(rows: DataFrame, own: str, others: str, role: int) -> DataFrame:
        """Rows in a block of their own side, once for every block of the other side."""
        block = F.pmod(F.xxhash64("rep", F.lit(role)), F.col(f"{own}_blocks")).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.col(f"{others}_blocks") - 1))
        spread = rows.join(sizes, [*KEY, "cell"]).withColumn(f"{own}_block", block).withColumn(f"{others}_block", every)
        return spread.select(*columns, "home_block", "member_block", F.lit(role).alias("role"))

    sides = dealt(homes, "home", "member", 0).unionByName(dealt(members, "member", "home", 1))

    def link(table: pa.Table) -> pa.Table:
        role, ids = table["role"].to_numpy(), table["rep"].to_numpy()
        unit, copies = unit_rows(table["embedding"].combine_chunks()), table["copies"].to_numpy()
        h, m = role == 0, role == 1
        links, home_root, member_root = link_block(unit[h], unit[m], ids[h], ids[m], copies[m], least_cosine)
        nodes, roots = np.concatenate((ids[h], ids[m])), np.concatenate((home_root, member_root))
        counts = np.concatenate((links, np.zeros(m.sum(), np.int64)))
        some = (counts > 0) | (nodes != roots)
        return pa.table({"node": nodes[some], "root": roots[some], "links": counts[some]})

    found = sides.groupBy(*KEY, "cell", "home_block", "member_block").applyInArrow(link, "node long, root long, links long")
    found = materialize(found)
    roots = component_roots(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counted = found.groupBy("node").agg(F.sum("links").alias("links"))
    linked = classes.join(counted, F.col("rep") == F.col("node"), "left").drop("node")
    linked = linked.join(roots, F.col("rep") == F.col("node"), "left").select(
        "label",
        "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "rep").alias("component_id"),
    )
    able = able.select("vec_id", "label", "embedding").join(linked, ["label", "embedding"])
    unable = vectors.where(~usable(F.col("embedding")) | F.col("label").isNull() | F.col("vec_id").isNull())
    alone = unable.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    every = able.select("vec_id", "n_links", "component_id").unionByName(alone)
    return every.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
