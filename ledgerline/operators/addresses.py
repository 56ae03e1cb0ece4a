"""Matching badly written addresses to the well-written ones they mean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 'street, city, ST 12345': street and city without commas or outer spaces.
STANDARD_ADDRESS = r"\A[^, ]([^,]*[^, ])?, [^, ]([^,]*[^, ])?, [A-Z]{2} [0-9]{5}\z"


def address_words(address: Column) -> Column:
    """The lower-cased words of an address; a last word 'usa' is no part of it."""
    words = F.filter(F.split(F.lower(address), "[, ]"), lambda w: w != "")
    return F.when(F.element_at(F.concat(F.array(F.lit("")), words), -1) == "usa", F.slice(words, 1, F.size(words) - 1)).otherwise(words)


def repair_addresses(lines: DataFrame) -> DataFrame:
    """Each distinct purchase_address with its lines and the standard_address it means, NULL if none or unclear.

    That is the standard address of the same words, however they are spaced,
    cased or punctuated. Without one, it is the standard address that only adds
    a zip code, unless such addresses have different zip codes. Of several
    matches, the most used one wins, then the first in binary order. Lines are
    counted per address first, so that a common one weighs as much as a rare one
    in the joins.
    """
    texts = lines.groupBy("purchase_address").agg(F.count(F.lit(1)).alias("lines"))
    texts = texts.withColumn("_words", address_words(F.col("purchase_address")))
    texts = texts.withColumn("_key", F.concat_ws(" ", "_words"))
    standard = texts.where(F.col("purchase_address").rlike(STANDARD_ADDRESS))
    best = F.min(F.struct(-F.col("lines"), "purchase_address"))["purchase_address"]
    same = standard.groupBy("_key").agg(best.alias("_same"))
    zip_code = F.element_at("_words", -1)
    zipless = F.concat_ws(" ", F.slice("_words", 1, F.size("_words") - 1))
    longer = standard.groupBy(zipless.alias("_key")).agg(F.when(F.min(zip_code) == F.max(zip_code), best).alias("_longer"))
    found = texts.join(same, "_key", "left").join(longer, "_key", "left")
    return found.select("purchase_address", F.coalesce("_same", "_longer").alias("standard_address"), "lines")
