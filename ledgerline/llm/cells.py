"""Joining rows that meet in cells, with memory bounded by one block of a cell."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Meet = Callable[[pa.Table, Iterator[pa.Table]], Iterator[pa.Table]]


def meet_in_cells(homes: DataFrame, visitors: DataFrame, cell: Sequence[str], meet: Meet, returns: str) -> DataFrame:
    """Call `meet` once per cell with its home rows and, batch by batch, with its visitors.

    `cell` names integer columns that both sides have. A task holds the homes of
    one cell at a time, so those are what a caller has to bound; visitors pass
    by in the order that sorting puts them. Cells without either side are
    skipped. Columns that one side lacks are NULL there.
    """
    sides = homes.withColumn("visits", F.lit(0)).unionByName(visitors.withColumn("visits", F.lit(1)), allowMissingColumns=True)
    dealt = sides.repartition(*cell).sortWithinPartitions(*cell, "visits")

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple[int, ...], pa.Table]]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            keys = np.stack([table[c].to_numpy() for c in (*cell, "visits")])
            cuts = [0, *(np.flatnonzero((np.diff(keys) != 0).any(axis=0)) + 1).tolist(), table.num_rows]
            for i, j in zip(cuts, cuts[1:], strict=False):
                if j > i:
                    yield tuple(keys[:, i].tolist()), table.slice(i, j - i)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, parts in groupby(pieces(batches), lambda piece: piece[0][:-1]):
            own = []
            for key, table in parts:
                if key[-1]:
                    rest = chain([table], (t for _, t in parts))
                    if own:
                        for found in meet(pa.concat_tables(own), rest):
                            yield from found.to_batches()
                    break
                own.append(table)

    return dealt.mapInArrow(run, returns)
