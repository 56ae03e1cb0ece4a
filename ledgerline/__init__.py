"""ledgerline: a batch sales warehouse built on Spark DataFrames.

Raw order lines exported by shops are routed, repaired, deduplicated and typed,
normalized into calendar and address parts, turned into a star schema (a
price-versioned product dimension, a calendar tree and a place tree), valued
into a fact table, cubed, appended batch by batch to a Parquet warehouse and
sliced along the two hierarchies.

Every operator is a function from DataFrames to DataFrames written with
built-in Spark SQL expressions, so Catalyst plans and whole-stage codegen runs
all of it on the executors.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
