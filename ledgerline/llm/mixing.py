"""Mixing document sources to target weights, by thresholds on a hash of each document.

Every document has a fixed hash. A source that must shrink keeps the documents
below a threshold, so a larger budget always keeps a superset of a smaller one.
Thresholds come from histograms of sizes over hash ranges: only the range in
which a budget runs out is split further. Documents are never sorted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.texts import WORD
from ledgerline.session import materialize

# Each histogram splits a hash range in 2^12 parts; three levels tell 2^36 documents of one source apart.
LEVEL_BITS = 12
LEVELS = 3
HASH_BITS = LEVEL_BITS * LEVELS


@dataclass(frozen=True)
class MixingRule:
    """Sources, by code point with NULL last, take `weights` in turn.

    `total_share` of all words is dealt out by weight; no source gets more
    than `most_repeats` times its own words, and what it leaves goes to the
    others by weight.
    """

    weights: Sequence[float] = (5, 2, 1)
    total_share: float = 1.0
    most_repeats: int = 3


def word_count(text: Column) -> Column:
    """Words in a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def document_hash(*columns: Column) -> Column:
    """A hash of HASH_BITS bits over what identifies a document; equal rows share it."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, rule: MixingRule) -> DataFrame:
    """Target words of every source, from (source, source_size) with one row per source.

    Sources are capped in order of size over weight: once a source is below
    its cap, so are all that follow.
    """
    n = len(rule.weights)
    weights = F.array(*[F.lit(float(w)) for w in rule.weights])
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighted = sizes.withColumn("weight", F.get(weights, (F.row_number().over(by_name) - 1) % n))
    weighted = weighted.withColumn("most", F.col("source_size") * rule.most_repeats)
    by_cap = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    capped_before = F.coalesce(F.sum("most").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    dealt = weighted.withColumn("total", F.sum("source_size").over(every) * rule.total_share)
    dealt = dealt.withColumn("rate", (F.col("total") - capped_before) / weight_left)
    # The rate of the first source below its cap holds for all after it.
    final = F.min(F.when(F.col("rate") * F.col("weight") < F.col("most"), F.struct("most_by_weight", "rate"))).over(every)
    dealt = dealt.withColumn("most_by_weight", F.col("most") / F.col("weight")).withColumn("final", final["rate"])
    target = F.least(F.col("most").cast("double"), F.coalesce(F.col("final") * F.col("weight"), F.col("most")))
    return dealt.select("source", "source_size", target.alias("target"))


def mixing_plan(documents: DataFrame, rule: MixingRule) -> DataFrame:
    """How much of each source to take, from (source, size, hash) of every document.

    Returns one row per source: its `source_size` and `target`, how many
    `whole` times all of it is taken, and the hash `threshold` below which a
    document is taken once more. Taken words miss the target by at most half
    the words of the one document at the threshold. A source without words has
    target 0 and is not taken; an empty table gives no rows.
    """
    first = documents.groupBy("source", _part(0).alias("part")).agg(F.sum("size").alias("size"))
    first = materialize(first)
    targets = source_targets(first.groupBy("source").agg(F.sum("size").alias("source_size")), rule)
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    plan = targets.withColumn("whole", whole.cast("int"))
    plan = plan.withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size"))
    plan = materialize(plan.withColumn("threshold", F.lit(0).cast("long")))
    for level in range(LEVELS):
        if level == 0:
            parts = first
        else:
            at = plan.select(F.col("source").alias("_source"), F.col("threshold").alias("_threshold"))
            inside = F.shiftright("hash", HASH_BITS - level * LEVEL_BITS) == F.shiftright(
                "_threshold", HASH_BITS - level * LEVEL_BITS
            )
            parts = documents.join(at, F.col("source").eqNullSafe(F.col("_source")) & inside)
            parts = parts.groupBy("source", _part(level).alias("part")).agg(F.sum("size").alias("size"))
        plan = materialize(_refine(plan, parts, level))
    return plan.drop("budget")


def _part(level: int) -> Column:
    """The part of its range that a hash falls in at a level."""
    return F.shiftright("hash", HASH_BITS - (level + 1) * LEVEL_BITS).bitwiseAND((1 << LEVEL_BITS) - 1)


def _refine(plan: DataFrame, parts: DataFrame, level: int) -> DataFrame:
    """Move each threshold to the part in which the budget runs out, and take what lies before off the budget."""
    up_to = F.sum("size").over(Window.partitionBy("source").orderBy("part"))
    sums = parts.withColumn("before", up_to - F.col("size")).select(F.col("source").alias("_source"), "part", "size", "before")
    joined = plan.join(sums, F.col("source").eqNullSafe(F.col("_source")), "left")
    if level < LEVELS - 1:
        fits = F.col("before") + F.col("size") <= F.col("budget")
    else:  # the last document is taken if that comes nearer to the target
        fits = F.col("before") + F.col("size") / 2 <= F.col("budget")
    fits = fits & (F.col("budget") > 0)
    width = 1 << (HASH_BITS - (level + 1) * LEVEL_BITS)
    columns = ["source", "source_size", "target", "whole"]
    taken = joined.groupBy(*columns, "budget", "threshold").agg(
        F.coalesce(F.min(F.when(~fits, F.col("part"))), F.lit(1 << LEVEL_BITS)).alias("parts"),
        F.coalesce(F.sum(F.when(fits, F.col("size"))), F.lit(0)).alias("words"),
    )
    return taken.select(
        *columns,
        (F.col("budget") - F.col("words")).alias("budget"),
        (F.col("threshold") + F.col("parts") * width).alias("threshold"),
    )


def with_copies(documents: DataFrame, plan: DataFrame, source: Column, hash_: Column) -> DataFrame:
    """Add `source_size`, `target` and `copies`, the times the mix takes each document (0: not at all)."""
    plan = plan.withColumnRenamed("source", "_source")
    joined = documents.withColumns({"_of": source, "_hash": hash_}).join(plan, F.col("_of").eqNullSafe(F.col("_source")), "left")
    copies = F.col("whole") + (F.col("_hash") < F.col("threshold")).cast("int")
    return joined.withColumn("copies", copies).drop("_of", "_hash", "_source", "whole", "threshold")


def mix_sources(documents: DataFrame, rule: MixingRule = MixingRule()) -> DataFrame:
    """The mixed corpus: rows of `documents` (doc_id, text, source, ...), each as often as the mix takes it.

    Rows without a source form a source of their own. Repeated rows are taken
    together, and documents without words go with their hash. Reruns take the same rows.
    """
    key = document_hash(F.col("doc_id"), F.col("text"))
    sized = materialize(documents.select("source", word_count(F.col("text")).alias("size"), key.alias("hash")))
    rows = documents.select(F.struct("*").alias("row"))
    key = document_hash(F.col("row.doc_id"), F.col("row.text"))
    taken = with_copies(rows, mixing_plan(sized, rule), F.col("row.source"), key)
    copied = taken.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies")))
    return copied.select("row.*")
