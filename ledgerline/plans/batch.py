"""One run of the batch load over a landing table holding one or many batches.

Each stage is built on first use and kept, so the stages a job needs share
one plan. The routed landing rows and the typed cleaned lines feed many
later stages, so they are stored once in the checkpoint folder; everything
else stays lazy and Catalyst plans it as a whole.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import trim_spaces
from ledgerline.operators import cleansing, cube, fact, hierarchies, normalize, products, routing
from ledgerline.schemas import BATCH, ROW
from ledgerline.session import materialize


class BatchRun:
    """Stages of the load for every batch (`load_id`) of a landing table."""

    def __init__(self, landing: DataFrame, batches: DataFrame | None = None):
        self.landing = landing
        self._batches = batches

    @cached_property
    def batches(self) -> DataFrame:
        """The batch keys, including batches with no lines."""
        if self._batches is not None:
            return self._batches.select(F.col(BATCH).cast("long").alias(BATCH)).distinct()
        return self.landing.select(BATCH).distinct()

    # Routing and cleansing ---------------------------------------------------

    @cached_property
    def routed(self) -> DataFrame:
        """Routed lines with their copies counted; stored once, as every later stage reads them."""
        # A line's position tells its file and number, so these need not travel with it.
        return materialize(routing.route_lines(self.landing.drop("file_name", "line_no"), cleansing.count_copies))

    @cached_property
    def cleansed(self) -> cleansing.Cleansed:
        return cleansing.Cleansed(self.routed)

    @cached_property
    def candidates(self) -> DataFrame:
        """Every line that would enter cleaned, typed; stored once, since filtering on the
        typed columns would otherwise repeat the typing expressions. The texts of typed
        columns are kept only for lines that go to quarantine, which alone shows them."""
        lines = self.cleansed.candidates
        parts = normalize.address_parts(trim_spaces(F.col("purchase_address")))
        rejected = ~(F.col("castable") & (parts["state"] != "") & (parts["zip_code"] != ""))
        typed = ["order_id", "quantity_ordered", "price_each", "order_date"]
        return materialize(lines.withColumns({c: F.when(rejected, F.col(c)) for c in typed}))

    @cached_property
    def cleaned(self) -> DataFrame:
        return cleansing.cleaned_lines(self.candidates)

    @cached_property
    def normalized(self) -> DataFrame:
        """Cleaned lines with their parts, which are quicker to derive again than to store."""
        return normalize.normalize(self.cleaned)

    @cached_property
    def quarantine(self) -> DataFrame:
        """Rejected lines with reason, 'address' included (lines that cannot be placed)."""
        base = cleansing.quarantine_lines(self.routed, self.cleansed, self.candidates)
        # The address is trimmed as in the cleaned lines, so the texts need no join with them.
        parts = normalize.address_parts(trim_spaces(F.col("purchase_address")))
        texts = fact.unplaced_lines(self.candidates.where("castable").withColumns(parts)).withColumn("reason", F.lit("address"))
        texts = texts.withColumn("order_id", F.when(F.col("rekeyed"), F.col("old_order_id")).otherwise(F.col("order_id")))
        return base.unionByName(texts.select(*cleansing.QUARANTINE_COLUMNS))

    # Dimensions ---------------------------------------------------------------

    @cached_property
    def points(self) -> DataFrame:
        return products.price_points(self.normalized)

    @cached_property
    def product_dim(self) -> DataFrame:
        """Stored once: the intervals, both facts and the catalog jobs read it."""
        return materialize(products.build_product_dimension(self.points))

    @cached_property
    def intervals(self) -> DataFrame:
        return products.price_intervals(self.product_dim)

    @cached_property
    def time_dim(self) -> DataFrame:
        return hierarchies.build_time_dimension(self.normalized)

    @cached_property
    def placed(self) -> DataFrame:
        return hierarchies.placed_lines(self.normalized)

    @cached_property
    def street_nodes(self) -> DataFrame:
        """Stored once: the place tree and the corrected fact both read it."""
        return materialize(hierarchies.street_nodes(self.placed))

    @cached_property
    def location_dim(self) -> DataFrame:
        return hierarchies.build_location_dimension(self.street_nodes)

    @cached_property
    def time_closure(self) -> DataFrame:
        return hierarchies.ancestors(self.time_dim)

    @cached_property
    def location_closure(self) -> DataFrame:
        return hierarchies.ancestors(self.location_dim)

    # Facts and cubes ----------------------------------------------------------

    @cached_property
    def fact(self) -> DataFrame:
        """Corrected fact: one row per placed line; stored once, as cubes, reports and loads reuse it."""
        return materialize(fact.build_fact_corrected(self.normalized, self.street_nodes, self.intervals))

    @cached_property
    def fact_reference(self) -> DataFrame:
        """Historical fact, weighted by `copies` (the repeats the historical load stored)."""
        return materialize(fact.build_fact_reference(self.normalized, self.intervals, self.location_dim))

    @cached_property
    def fact_reference_rows(self) -> DataFrame:
        """Historical fact with its repeated rows."""
        return fact.repeat_copies(self.fact_reference)

    @cached_property
    def distinct_sales(self) -> DataFrame:
        return fact.distinct_sales(self.fact_reference)

    @cached_property
    def cube(self) -> DataFrame:
        """Cube of the corrected fact per batch."""
        return cube.cube_sums(self.fact, self.batches)

    @cached_property
    def cube_reference(self) -> DataFrame:
        """Cube of the historical fact per batch, repeated rows included."""
        return cube.cube_sums(self.fact_reference, self.batches, measure=(F.col("total_sales") * F.col("copies")).cast("decimal(21,2)"))

