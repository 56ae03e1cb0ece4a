"""The sales cube: sums over all eight groupings of product, day and street."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.schemas import BATCH

CUBE_DIMENSIONS = ["product_id", "time_id", "location_id"]


def _nonempty_subsets(dims: Sequence[str]) -> list[list[str]]:
    out = []
    for size in range(len(dims), 0, -1):
        out.extend([list(c) for c in combinations(dims, size)])
    return out


def cube_sums(
    fact: DataFrame,
    batches: DataFrame,
    dims: Sequence[str] = CUBE_DIMENSIONS,
    measure: str | Column = "total_sales",
    out: str = "total_sales_sum",
    keys: Sequence[str] = (BATCH,),
) -> DataFrame:
    """Sum of `measure` per cell of every grouping of `dims`, per batch.

    A column left out of a grouping is NULL. Every batch listed in `batches`
    gets its grand-total row, with a NULL sum when it has no rows. Rows are
    first summed to the finest cells; sums of sums are the same sums and stay
    NULL when every value is NULL.

    Rows are dealt out once, by the last of `dims`, which should be the one with
    the most values: groupings that keep it have nearly as many cells as there
    are rows, and are summed where the rows are. Only the few cells of the other
    groupings move again.
    """
    dims = list(dims)
    keys = list(keys)
    value = F.col(measure) if isinstance(measure, str) else measure
    *others, last = dims
    dealt = fact.select(*keys, *dims, value.alias("_value")).repartition(*keys, last)
    cells = dealt.groupBy(*keys, *dims).agg(F.sum("_value").alias("_cell"))
    # Summing sums widens the decimal type again; the cells' type is the sum's type.
    cell_type = cells.schema["_cell"].dataType

    def total(c: str) -> Column:
        return F.sum(c).cast(cell_type).alias(out)

    def every_column(df: DataFrame) -> DataFrame:
        return df.select(*keys, *[F.col(d) if d in df.columns else F.lit(None).cast("string").alias(d) for d in dims], out)

    parts = [cells.withColumnRenamed("_cell", out)]
    kept = [s for s in _nonempty_subsets(others) if s != others]
    parts += [cells.groupBy(*keys, *s, last).agg(total("_cell")) for s in [*kept, []]]
    sets = [[*keys, *s] for s in _nonempty_subsets(others)]
    parts.append(cells.groupingSets(sets, *keys, *others).agg(total("_cell")))
    # Without keys this is a global aggregate, which returns its one row even on empty input.
    totals = fact.groupBy(*keys).agg(F.sum(value).cast(cell_type).alias(out))
    parts.append(batches.select(*keys).distinct().join(totals, keys, "left") if keys else totals)
    return reduce(DataFrame.unionByName, map(every_column, parts))


def restricted_cube(fact: DataFrame, required: Sequence[str], keys: Sequence[str], dims: Sequence[str] = CUBE_DIMENSIONS,
                    measure: str = "total_sales", out: str = "total_sales_sum") -> DataFrame:
    """Only the groupings that keep every column in `required` (a slice never keeps rolled-up ids)."""
    dims = list(dims)
    free = [d for d in dims if d not in required]
    sets = []
    for size in range(len(free), -1, -1):
        for c in combinations(free, size):
            sets.append([*keys, *[d for d in dims if d in required or d in c]])
    value_type = fact.schema[measure].dataType
    summed = fact.groupingSets(sets, *keys, *dims).agg(F.sum(measure).cast(value_type).alias(out))
    return summed.select(*keys, *dims, out)


def changed_cells(sales: DataFrame, before: DataFrame, dims: Sequence[str], load: Sequence[str], sign: int = 1) -> DataFrame:
    """The cells of all groupings of `dims` that each load's sales belong to, with their sum before and after.

    `load` names the columns that tell loads apart, the last one being their
    order; `before` holds the cells' total_sales_sum and valued_sales (the sales
    with a total) ahead of the first load. With `sign` -1 the sales leave the cells
    instead of joining them. The result adds `added_sales` and `added_values`, both
    signed, and `old_sum` and `new_sum`; a sum is NULL where nothing, or only NULL,
    has been summed.

    As in `cube_sums`, rows are dealt out once, by the last of `dims`: cells that keep
    it are summed, and put in order after what they held before, where the rows are.
    """
    *others, last = dims
    changes = ["added_sales", "added_values", "added"]
    totals = [F.sum(c).cast("decimal(31,2)" if c == "added" else "long").alias(c) for c in changes]
    new = sales.select(
        *load,
        *dims,
        F.lit(sign).cast("long").alias("added_sales"),
        F.when(F.col("total_sales").isNotNull(), sign).otherwise(0).cast("long").alias("added_values"),
        (F.lit(sign) * F.col("total_sales")).cast("decimal(31,2)").alias("added"),
    )
    # What a cell held before counts as a change ahead of all loads; without a load, it sorts first.
    held = before.select(
        *[F.lit(None).cast(sales.schema[c].dataType).alias(c) for c in load],
        *dims,
        F.lit(0).cast("long").alias("added_sales"),
        F.col("valued_sales").alias("added_values"),
        F.col("total_sales_sum").cast("decimal(31,2)").alias("added"),
    )

    def kept(some: Sequence[str]) -> Column:
        return F.struct(*[F.col(d) if d in some else F.lit(None).cast("string").alias(d) for d in others])

    dealt = new.unionByName(held.where(F.col(last).isNotNull())).repartition(last).groupBy(*load, *dims).agg(*totals)
    itself, rolled_up = F.array(kept(others)), F.array(*map(kept, [*_nonempty_subsets(others), []]))
    groupings = F.when(F.col(load[-1]).isNull(), itself).otherwise(rolled_up)
    fine = dealt.select(*load, last, *changes, F.inline(groupings)).groupBy(*load, *dims).agg(*totals)

    few = new.groupBy(*load, *others).agg(*totals)
    few = few.groupingSets([[*load, *s] for s in [*_nonempty_subsets(others), []]], *load, *others).agg(*totals)
    few = few.withColumn(last, F.lit(None).cast("string")).unionByName(held.where(F.col(last).isNull()))

    def in_order(cells: DataFrame, by: Sequence[str]) -> DataFrame:
        so_far = Window.partitionBy(*by).orderBy(load[-1]).rowsBetween(Window.unboundedPreceding, 0)
        held = cells.withColumns({"_values": F.sum("added_values").over(so_far), "_sum": F.sum("added").over(so_far)})
        # The sum before a load is the one after it without what the load added.
        old = F.when(F.col("_values") > F.col("added_values"), F.col("_sum") - F.coalesce("added", F.lit(0)))
        new = F.when(F.col("_values") > 0, F.col("_sum"))
        sums = [old.cast("decimal(31,2)").alias("old_sum"), new.cast("decimal(31,2)").alias("new_sum")]
        return held.where(F.col(load[-1]).isNotNull()).select(*load, *dims, "added_sales", "added_values", *sums)

    return in_order(fine, dims).unionByName(in_order(few, others))
