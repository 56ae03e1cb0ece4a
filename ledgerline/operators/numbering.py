"""Gap-free numbering and running totals over tables of any size.

A window with no partitioning runs on a single task, and a window partitioned
by a hot key runs that key on one task. Here rows are range-partitioned on the
ordering instead, so every task holds a contiguous slice of it; each slice is
counted, the small table of slice counts gives every slice its offset, and a
row's number is its offset plus its position inside the slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import materialize

_PART = "_slice"
_POS = "_slice_pos"


def _slices(df: DataFrame, keys: Sequence[str | Column], partitions: int | None) -> DataFrame:
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    tagged = ranged.withColumn(_PART, F.spark_partition_id()).withColumn(_POS, F.monotonically_increasing_id())
    # Positions come from the physical layout: store them once so that a
    # recomputation cannot change them.
    return materialize(tagged)


def running_total(
    df: DataFrame,
    value: Column,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    name: str = "running_total",
    partitions: int | None = None,
) -> DataFrame:
    """Add `name`: the sum of `value` over rows up to and including this one.

    Rows are ordered by `order_by` within each group of `partition_by`; the
    ordering must be unique within a group. NULL values count as 0.
    """
    keys = [*partition_by, *order_by]
    base = df.withColumn("_value", F.coalesce(value.cast("long"), F.lit(0)))
    tagged = _slices(base, keys, partitions)
    w_slice = Window.partitionBy(_PART, *partition_by).orderBy(_POS)
    # Totals inside a slice: rows of one slice and group are contiguous and
    # already sorted, and a slice is one task, so this window needs no other
    # shuffle than the one by slice.
    local = tagged.withColumn("_local", F.sum("_value").over(w_slice.rowsBetween(Window.unboundedPreceding, 0)))
    stats = tagged.groupBy(_PART, *partition_by).agg(F.sum("_value").alias("_slice_total"))
    w_groups = Window.partitionBy(*partition_by).orderBy(_PART) if partition_by else Window.orderBy(_PART)
    stats = stats.withColumn(
        "_before",
        F.coalesce(F.sum("_slice_total").over(w_groups.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_slice_total")
    joined = _add_offsets(local, stats, [_PART, *partition_by], few_groups=not partition_by)
    return joined.withColumn(name, F.col("_before") + F.col("_local")).drop(_PART, _POS, "_value", "_local", "_before")


def number_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    partition_by: Sequence[str] = (),
    name: str = "row_number",
    partitions: int | None = None,
    few_groups: bool = False,
) -> DataFrame:
    """Add `name`: 1..n without gaps in `order_by` order within each `partition_by` group.

    The ordering must be unique within a group, so the numbers do not depend on
    partitioning. No task ever holds more than one range slice of the rows. Say
    `few_groups` where the groups are as few as upload calls.
    """
    keys = [*partition_by, *order_by]
    tagged = _slices(df, keys, partitions)
    # Inside one slice the rows of a group are consecutive positions.
    stats = tagged.groupBy(_PART, *partition_by).agg(
        F.count(F.lit(1)).alias("_slice_rows"), F.min(_POS).alias("_first_pos")
    )
    w_groups = Window.partitionBy(*partition_by).orderBy(_PART) if partition_by else Window.orderBy(_PART)
    stats = stats.withColumn(
        "_before",
        F.coalesce(F.sum("_slice_rows").over(w_groups.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_slice_rows")
    joined = _add_offsets(tagged, stats, [_PART, *partition_by], few_groups=few_groups or not partition_by)
    numbered = joined.withColumn(name, F.col("_before") + F.col(_POS) - F.col("_first_pos") + 1)
    return numbered.drop(_PART, _POS, "_first_pos", "_before")


def _add_offsets(left: DataFrame, right: DataFrame, on: Sequence[str], few_groups: bool) -> DataFrame:
    """Join rows with the offsets of their slice and group, NULL matching NULL.

    With few groups there are hardly more offsets than slices; they are copied to the rows, which then stay where they are.
    """
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in on], *[c for c in right.columns if c not in on])
    renamed = F.broadcast(renamed) if few_groups else renamed
    cond = [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in on]
    return left.join(renamed, cond, "inner").drop(*[f"_r_{c}" for c in on])


def prior_max(
    df: DataFrame,
    value: Column,
    order_by: Sequence[str],
    name: str = "prior_max",
    partitions: int | None = None,
) -> DataFrame:
    """Add `name`: the largest `value` over all rows strictly before this one in `order_by` order.

    NULL for the first row and while every earlier value is NULL. Range
    slices keep the work spread over tasks; only the per-slice maxima meet.
    """
    base = df.withColumn("_value", value)
    tagged = _slices(base, list(order_by), partitions)
    w_slice = Window.partitionBy(_PART).orderBy(_POS).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("_local", F.max("_value").over(w_slice))
    stats = tagged.groupBy(_PART).agg(F.max("_value").alias("_slice_max"))
    stats = stats.withColumn(
        "_before", F.max("_slice_max").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1))
    ).drop("_slice_max")
    joined = local.join(F.broadcast(stats), _PART, "inner")
    return joined.withColumn(name, F.greatest(F.col("_before"), F.col("_local"))).drop(
        _PART, _POS, "_value", "_local", "_before"
    )
