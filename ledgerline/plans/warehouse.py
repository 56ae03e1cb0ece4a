"""The Parquet warehouse that upload calls are appended to.

Each table is a folder under the warehouse folder. Every attempt to load a
group of calls writes folders of its own inside them, `attempt=...`, and
publishes them by writing one file to the manifest:

* `sales/`: the sales each call added, by natural keys and month;
* `repeats/`: the sales each call brought that an earlier call had stored;
* `cells/`: the cube cells those sales changed, from what sum to what;
* `versions/`, `places/`, `days/`: price versions of products, streets and
  calendar nodes with the call that first brought them, and their ids, which
  never change once stored;
* `brought/`: the price versions of each call's own batch;
* `reports/`, `uploads/`: each call's load report, and the uploads rows it used;
* `loads/`: the manifest, one file per published attempt, written last;
* `requests/`, `products/`, `rejected/`, `catalog/`: catalog requests, the
  product table after them, rejected ones, and the manifest of these tables;
* `cube/`: the cube as last rebuilt from all sales.

Readers only see attempts listed in a manifest. What a stopped attempt has left
behind stays unseen, whatever the next one loads, so a call is never half
published and never stored twice.

Taking a call back is an attempt too. It lists the call in the manifest as
withdrawn, which hides the sales stored under it, and stores those that other
calls also brought under the first of them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.keys import PRODUCT_ID_PREFIX, VERSION_KEY_PREFIX, format_key, key_number
from ledgerline.operators.catalog_history import merge_histories
from ledgerline.operators.cube import changed_cells, cube_sums
from ledgerline.operators.hierarchies import ancestors, build_time_dimension
from ledgerline.operators.numbering import number_rows, running_total
from ledgerline.operators.slicing import slice_cells
from ledgerline.plans.batch import BatchRun
from ledgerline.schemas import BATCH, PRODUCT_COLUMNS, PRODUCT_DIMENSION
from ledgerline.session import materialize, passing_tables, run_together
from ledgerline.sources import landing as landing_src
from ledgerline.sources.outputs import file_paths, path_exists, write_by

SALES_COLUMNS = ["order_id", "product_name", "location_name", "time_id", "quantity_ordered", "total_sales"]
SALES_SCHEMA = (
    f"{BATCH} long, order_id int, product_name string, location_name string, time_id string, "
    "quantity_ordered int, total_sales decimal(21,2)"
)
VERSIONS_SCHEMA = (
    f"{BATCH} long, product_key string, product_id string, product_name string, price_each decimal(10,2), "
    "last_update_date timestamp_ntz"
)
REPORT_SCHEMA = f"{BATCH} long, stage string, rows long"
PLACES_SCHEMA = f"{BATCH} long, state_key string, zip_code string, city string, street string, city_no long, street_no long"
DAYS_SCHEMA = f"{BATCH} long, node_id string, node_label string, level int, parent_id string"
BROUGHT_SCHEMA = f"{BATCH} long, key_no long, product_name string, price_each decimal(10,2), last_update_date timestamp_ntz"
CALLS_SCHEMA = f"{BATCH} long, apply_order long, first_uploaded_at timestamp_ntz, withdrawn boolean"
CUBE_DIMENSIONS = ["product_name", "time_id", "location_name"]
CELLS_SCHEMA = (
    f"{BATCH} long, apply_order long, product_name string, time_id string, location_name string, "
    "added_sales long, added_values long, old_sum decimal(31,2), new_sum decimal(31,2)"
)
REQUESTS_SCHEMA = "seq long, action string, product_name string, price_each decimal(10,2), requested_at timestamp_ntz"

# Lines of the calls published together, about. A job that stops repeats at most these. Each group
# costs dozens of small jobs and a scan of the lines and the stored months, so groups follow the
# lines and not the calls: many small calls are published at once.
LINES_PER_GROUP = 12_000_000


def month_of(time_id: Column) -> Column:
    """The month part of a day's id."""
    return F.substring(time_id, 2, 10)


def latest_sums(changes: DataFrame) -> DataFrame:
    """The current sum of each cube cell that holds sales, and how many of them have a total, from its changes."""
    cells = changes.groupBy(*CUBE_DIMENSIONS).agg(
        F.max_by("new_sum", "apply_order").alias("total_sales_sum"),
        F.sum("added_values").alias("valued_sales"),
        F.sum("added_sales").alias("_sales"),
    )
    return cells.where("_sales > 0").drop("_sales")


def brought_sales(sales: DataFrame, stored: DataFrame) -> DataFrame:
    """The sales that calls bring, one per natural key within a call, and whether each `is_new`.

    Of rows with the same keys, the one with the lowest quantity, then the lowest total
    is kept. It is new in the earliest call holding it, unless `stored` holds it too.
    New and stored rows are dealt out once, by their keys, and compared where they are.
    """
    keys = ["order_id", "product_name", "location_name", "time_id"]
    # Stored sales come before those of every call.
    known = stored.select(BATCH, *SALES_COLUMNS, F.lit(0).cast("long").alias("apply_order"))
    rows = sales.select(BATCH, *SALES_COLUMNS, "apply_order").unionByName(known).repartition(*keys)
    best = F.min(
        F.struct(
            F.col("quantity_ordered").alias("q"),
            F.col("total_sales").isNull().alias("n"),
            F.col("total_sales").alias("t"),
        )
    )
    kept = rows.groupBy(BATCH, "apply_order", *keys).agg(best.alias("_b")).select(
        BATCH, "apply_order", *keys, F.col("_b.q").alias("quantity_ordered"), F.col("_b.t").alias("total_sales")
    )
    place = F.row_number().over(Window.partitionBy(*SALES_COLUMNS).orderBy("apply_order"))
    return kept.withColumn("is_new", place == 1).where("apply_order > 0")


class Warehouse:
    """A warehouse folder and the operations that read and extend it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _path(self, name: str) -> str:
        return os.path.join(self.folder, name)

    def _exists(self, name: str) -> bool:
        return path_exists(self.spark, self._path(name))

    def _attempts(self, manifest: str) -> list[str]:
        """Published attempts, oldest first: those with a file in the manifest."""
        files = file_paths(self.spark, os.path.join(self._path(manifest), "attempt=*", "part-*"))
        return sorted(os.path.dirname(f).rpartition("attempt=")[2] for f in files)

    def _new_attempt(self, manifest: str) -> str:
        return f"a{len(self._attempts(manifest)):08d}_{uuid.uuid4().hex}"

    def _read(self, name: str, schema: str, attempts: list[str] | None = None, months: list[str] | None = None) -> DataFrame:
        """Rows of a table that published attempts (or those given) wrote; only some months of tables kept by month."""
        attempts = self._attempts("loads") if attempts is None else attempts
        if not attempts or not self._exists(name):
            return self.spark.createDataFrame([], schema)
        # The schema is declared, as a load that accepted nothing leaves no files to infer it from.
        rows = self.spark.read.schema(f"{schema}, attempt string, month string").parquet(self._path(name))
        rows = rows.where(F.col("attempt").isin(attempts))
        if months is not None:
            rows = rows.where(F.col("month").isNull() | F.col("month").isin(months))
        return rows.drop("attempt", "month")

    def _write(self, df: DataFrame, name: str, attempt: str) -> None:
        """Store the rows an attempt gives a table: by month where they have a day, else in as few files as they fill."""
        path = os.path.join(self._path(name), f"attempt={attempt}")
        if "time_id" in df.columns:
            write_by(df.withColumn("month", month_of(F.col("time_id"))), path, "month")
        else:
            df.hint("rebalance").write.parquet(path)

    def published(self) -> DataFrame:
        """(load_id, apply_order, first_uploaded_at) of every published call, also of those withdrawn since."""
        return self._read("loads", CALLS_SCHEMA).where("withdrawn IS NULL").drop("withdrawn")

    def withdrawn(self) -> DataFrame:
        """The load_id of every call taken back."""
        return self._read("loads", CALLS_SCHEMA).where("withdrawn").select(BATCH)

    def sales(self, months: list[str] | None = None) -> DataFrame:
        """Stored sales of published calls, of all months or those given."""
        return self._read("sales", SALES_SCHEMA, months=months).join(self.withdrawn(), BATCH, "left_anti")

    def late_uploads(self, uploads: DataFrame) -> DataFrame:
        """Rows of `uploads` that arrived after their call was published, and so were never loaded."""
        used = self._read("uploads", f"upload_id long, {BATCH} long").select("upload_id")
        return uploads.join(self.published().select(BATCH), BATCH, "left_semi").join(used, "upload_id", "left_anti")

    def load(self, order_lines: DataFrame, uploads: DataFrame, calls_per_group: int | None = None) -> None:
        """Publish every call of `uploads` not yet published, in groups in apply order.

        A group has `calls_per_group` calls; by default, as many as have about LINES_PER_GROUP lines.

        Calls apply after those already published, whenever they were made.
        """
        published = self.published()
        order = landing_src.load_order(uploads).join(published.select(BATCH), BATCH, "left_anti")
        waiting = number_rows(order.select(BATCH, "apply_order", "first_uploaded_at"), ["apply_order"], name="_n")
        last = self._last_step()
        waiting = waiting.withColumn("apply_order", F.col("_n") + last)
        if calls_per_group:
            waiting = waiting.withColumn("_group", F.floor((F.col("_n") - 1) / calls_per_group))
        else:
            waiting = self._group_by_lines(waiting, order_lines, uploads)
        waiting = materialize(waiting)
        groups = sorted(r["_group"] for r in waiting.select("_group").distinct().collect())
        for number in groups:
            group = waiting.where(F.col("_group") == number).drop("_n", "_group")
            with passing_tables(self.spark):
                self._publish(order_lines, uploads.join(group.select(BATCH), BATCH, "left_semi"), group)
        if groups and self._attempts("catalog"):
            self.maintain_catalog()

    @staticmethod
    def _group_by_lines(waiting: DataFrame, order_lines: DataFrame, uploads: DataFrame) -> DataFrame:
        """Add `_group`: how many times LINES_PER_GROUP lines come before a call, in the order `_n`."""
        files = order_lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("_lines"))
        lines = uploads.join(files, "file_name").groupBy(BATCH).agg(F.sum("_lines").alias("_lines"))
        sized = running_total(waiting.join(lines, BATCH, "left"), F.col("_lines"), ["_n"], name="_up_to")
        before = F.col("_up_to") - F.coalesce("_lines", F.lit(0))
        return sized.withColumn("_group", F.floor(before / LINES_PER_GROUP)).drop("_lines", "_up_to")

    def _last_step(self) -> int:
        """The apply_order of the last call published or taken back."""
        return self._read("loads", CALLS_SCHEMA).agg(F.max("apply_order")).first()[0] or 0

    def _publish(self, order_lines: DataFrame, calls: DataFrame, pending: DataFrame) -> None:
        attempt = self._new_attempt("loads")
        run = BatchRun(landing_src.upload_batches(order_lines, calls), batches=pending)
        from ledgerline.plans.loads import report

        counts = report(run)  # stores what the steps share
        run_together(
            [
                lambda: self._add_sales(run.fact, pending, attempt),
                lambda: self._add_versions(run, pending, attempt),
                lambda: self._add_places(run, pending, attempt),
                lambda: self._add_days(run, pending, attempt),
                lambda: self._write(counts, "reports", attempt),
                lambda: self._write(calls.select("upload_id", BATCH), "uploads", attempt),
            ]
        )
        # The manifest last, as one file: only now do readers see these calls.
        manifest = os.path.join(self._path("loads"), f"attempt={attempt}")
        pending.select(BATCH, "apply_order", "first_uploaded_at").coalesce(1).write.parquet(manifest)

    def _add_sales(self, fact: DataFrame, pending: DataFrame, attempt: str) -> None:
        """Store each call's new sales and the cube cells they change, reading only stored months that the calls touch."""
        order = pending.select(BATCH, "apply_order")
        # The calendar bounds this list: one entry a month.
        months = [r.month for r in fact.select(month_of(F.col("time_id")).alias("month")).distinct().collect()]
        brought = materialize(brought_sales(fact.join(order, BATCH), self.sales(months)))
        new = brought.where("is_new")
        run_together(
            [
                lambda: self._write(new.select(BATCH, *SALES_COLUMNS), "sales", attempt),
                lambda: self._write(brought.where("NOT is_new").select(BATCH, *SALES_COLUMNS), "repeats", attempt),
                lambda: self._change_cells(new, months, attempt),
            ]
        )

    def _change_cells(self, sales: DataFrame, months: list[str], attempt: str, sign: int = 1) -> None:
        """Store the cube cells that sales of some months change by joining the cube, or with `sign` -1 by leaving it."""
        before = latest_sums(self._read("cells", CELLS_SCHEMA, months=months))
        cells = changed_cells(sales, before, CUBE_DIMENSIONS, [BATCH, "apply_order"], sign)
        columns = [BATCH, "apply_order", *CUBE_DIMENSIONS, "added_sales", "added_values", "old_sum", "new_sum"]
        self._write(cells.select(*columns), "cells", attempt)

    def withdraw(self, load_id: int) -> None:
        """Take one published call back, as after a wrong file; a later load does not bring it in again.

        Sales that only this call brought are gone. Those that other calls
        brought too stay, under the first of these. The cube follows, and so does
        the product table where catalog requests are kept. Products, places and
        days keep their ids, as ids never change. A call that is unknown, or
        withdrawn before, changes nothing.
        """
        active = self.published().join(self.withdrawn(), BATCH, "left_anti")
        if active.where(F.col(BATCH) == load_id).isEmpty():
            return
        attempt, step = self._new_attempt("loads"), self._last_step() + 1
        taken = self.sales().where(F.col(BATCH) == load_id).select(*SALES_COLUMNS)
        # The calendar bounds this list: one entry a month.
        months = [r.month for r in taken.select(month_of(F.col("time_id")).alias("month")).distinct().collect()]
        others = active.where(F.col(BATCH) != load_id).select(BATCH, "apply_order")
        repeats = self._read("repeats", SALES_SCHEMA, months=months).join(others, BATCH)
        heirs = repeats.groupBy(*SALES_COLUMNS).agg(F.min_by(BATCH, "apply_order").alias(BATCH))
        same = [taken[c].eqNullSafe(heirs[c]) for c in SALES_COLUMNS]
        with passing_tables(self.spark):
            settled = materialize(taken.join(heirs, same, "left").select(heirs[BATCH], *[taken[c] for c in SALES_COLUMNS]))
            self._write(settled.where(F.col(BATCH).isNotNull()), "sales", attempt)
            gone = settled.where(F.col(BATCH).isNull())
            gone = gone.withColumns({BATCH: F.lit(load_id).cast("long"), "apply_order": F.lit(step).cast("long")})
            self._change_cells(gone, months, attempt, sign=-1)
        entry = self.spark.createDataFrame([(load_id, step, None, True)], CALLS_SCHEMA)
        entry.coalesce(1).write.parquet(os.path.join(self._path("loads"), f"attempt={attempt}"))
        if self._attempts("catalog"):
            self.maintain_catalog()

    def _cells(self) -> DataFrame:
        return self._read("cells", CELLS_SCHEMA)

    def cube_changes(self) -> DataFrame:
        """The cube cells that each call changed: its sales in the cell, and the cell's sum before and after.

        A call taken back changes its cells once more, with negative `added_sales`.
        """
        return self._cells().drop("added_values")

    def cube(self) -> DataFrame:
        """The cube over all stored sales, as kept up to date by the loads."""
        cells = latest_sums(self._cells()).drop("valued_sales")
        # The grand total has a row even before the first sale.
        grand = self.cube_changes().where(F.coalesce(*CUBE_DIMENSIONS).isNull()).agg(F.max_by("new_sum", "apply_order").alias("total_sales_sum"))
        grand = grand.select(*[F.lit(None).cast("string").alias(d) for d in CUBE_DIMENSIONS], "total_sales_sum")
        return cells.where(F.coalesce(*CUBE_DIMENSIONS).isNotNull()).unionByName(grand)

    def _add_versions(self, run: BatchRun, pending: DataFrame, attempt: str) -> None:
        """Append price versions by name and price; new names and versions are numbered after the stored ones."""
        stored = self._stored_versions()

        def top(key: str, prefix: str) -> int:
            return stored.agg(F.max(key_number(F.col(key), prefix))).first()[0] or 0

        found = run.product_dim.join(pending, BATCH).withColumn("_no", key_number(F.col("product_key"), VERSION_KEY_PREFIX))
        firsts = found.groupBy("product_name", "price_each").agg(
            F.min_by(F.struct(BATCH, "apply_order", "_no", "last_update_date"), "apply_order").alias("_f")
        )
        new = firsts.join(stored.select("product_name", "price_each"), ["product_name", "price_each"], "left_anti")
        new = number_rows(new.select("product_name", "price_each", "_f.*"), ["apply_order", "_no"], name="_version")
        names = stored.select("product_name", "product_id").distinct()
        names_new = new.groupBy("product_name").agg(F.min("apply_order").alias("apply_order"))
        names_new = names_new.join(names, "product_name", "left_anti")
        names_new = number_rows(names_new, ["apply_order", "product_name"], name="_n").select(
            "product_name", format_key(PRODUCT_ID_PREFIX, F.lit(top("product_id", PRODUCT_ID_PREFIX)) + F.col("_n")).alias("product_id")
        )
        version_key = format_key(VERSION_KEY_PREFIX, F.lit(top("product_key", VERSION_KEY_PREFIX)) + F.col("_version"))
        self._write(
            new.join(names.unionByName(names_new), "product_name").select(
                BATCH, version_key.alias("product_key"), "product_id", "product_name", "price_each", "last_update_date"
            ),
            "versions",
            attempt,
        )
        brought = run.product_dim.withColumn("key_no", key_number(F.col("product_key"), VERSION_KEY_PREFIX))
        self._write(brought.select(BATCH, "key_no", "product_name", "price_each", "last_update_date"), "brought", attempt)

    def _add_places(self, run: BatchRun, pending: DataFrame, attempt: str) -> None:
        """Append streets not stored yet; new cities of a state, and new streets of a city, are numbered after the stored ones."""
        places = self._read("places", PLACES_SCHEMA)
        addresses = run.street_nodes.select(BATCH, "state_key", "zip_code", "city", "street").join(pending, BATCH)
        addr_first = addresses.groupBy("state_key", "zip_code", "city", "street").agg(
            F.min_by(F.struct(BATCH, "apply_order"), "apply_order").alias("_f")
        )
        addr_new = addr_first.join(
            places.select("state_key", "zip_code", "city", "street"), ["state_key", "zip_code", "city", "street"], "left_anti"
        ).select("*", F.col(f"_f.{BATCH}").alias(BATCH), F.col("_f.apply_order").alias("apply_order")).drop("_f")
        cities_known = places.select("state_key", "city", "city_no").distinct()
        cities_new = (
            addr_new.groupBy("state_key", "city").agg(F.min("apply_order").alias("apply_order"))
            .join(cities_known.select("state_key", "city"), ["state_key", "city"], "left_anti")
        )
        city_top = cities_known.groupBy("state_key").agg(F.max("city_no").alias("_top"))
        cities_new = number_rows(cities_new, ["apply_order", "city"], ["state_key"], name="_n").join(
            city_top, "state_key", "left"
        ).select("state_key", "city", (F.coalesce("_top", F.lit(0)) + F.col("_n")).alias("city_no"))
        cities = cities_known.unionByName(cities_new)
        streets_known = places.select("state_key", "city", "street", "street_no").distinct()
        streets_new = (
            addr_new.groupBy("state_key", "city", "street").agg(F.min("apply_order").alias("apply_order"))
            .join(streets_known.select("state_key", "city", "street"), ["state_key", "city", "street"], "left_anti")
        )
        street_top = streets_known.groupBy("state_key", "city").agg(F.max("street_no").alias("_top"))
        streets_new = number_rows(streets_new, ["apply_order", "street"], ["state_key", "city"], name="_n").join(
            street_top, ["state_key", "city"], "left"
        ).select("state_key", "city", "street", (F.coalesce("_top", F.lit(0)) + F.col("_n")).alias("street_no"))
        streets = streets_known.unionByName(streets_new)
        new_places = addr_new.join(cities, ["state_key", "city"], "inner").join(streets, ["state_key", "city", "street"], "inner")
        self._write(
            new_places.select(BATCH, "state_key", "zip_code", "city", "street", "city_no", "street_no"), "places", attempt
        )

    def _add_days(self, run: BatchRun, pending: DataFrame, attempt: str) -> None:
        """Append calendar nodes not stored yet; their ids are natural ones."""
        days = build_time_dimension(run.fact).join(pending, BATCH)
        stored_days = self._read("days", DAYS_SCHEMA)
        day_first = days.groupBy("node_id", "node_label", "level", "parent_id").agg(
            F.min_by(F.col(BATCH), F.col("apply_order")).alias(BATCH)
        )
        new_days = day_first.join(stored_days.select("node_id"), "node_id", "left_anti")
        self._write(new_days.select(BATCH, "node_id", "node_label", "level", "parent_id"), "days", attempt)

    def _stored_versions(self) -> DataFrame:
        return self._read("versions", VERSIONS_SCHEMA)

    def product_versions(self) -> DataFrame:
        """Every price version; a product's last one is active, its first one is flagged 'I' and later ones 'U'."""
        order = ["last_update_date", key_number(F.col("product_key"), VERSION_KEY_PREFIX)]
        w = Window.partitionBy("product_id").orderBy(*order)
        return self._stored_versions().select(
            "product_key",
            "product_id",
            "product_name",
            "price_each",
            "last_update_date",
            F.when(F.lead("product_key").over(w).isNull(), "Y").otherwise("N").alias("active_status"),
            F.when(F.row_number().over(w) == 1, "I").otherwise("U").alias("action_flag"),
            BATCH,
        )

    def reports(self) -> DataFrame:
        """Rows per stage of every published call."""
        return self._read("reports", REPORT_SCHEMA)

    def dimensions(self) -> DataFrame:
        """Products, place nodes and calendar nodes, with the call that first stored each."""
        visible = self.published()
        first_call = F.min_by(BATCH, "apply_order").alias(BATCH)
        products = self._stored_versions().join(visible, BATCH).groupBy("product_id", "product_name").agg(first_call)
        places = self._read("places", PLACES_SCHEMA).join(visible, BATCH)
        days = self._read("days", DAYS_SCHEMA)
        s, z, c, t = (F.col(x) for x in ("state_key", "zip_code", "city", "street"))
        zip_id = F.concat(s, z)
        city_id = F.concat(zip_id, F.lit("C"), F.col("city_no").cast("string"))
        street_id = F.concat(city_id, F.lit("S"), F.col("street_no").cast("string"))
        zip_label = F.concat(s, F.lit(" "), z)
        city_label = F.concat(c, F.lit(", "), zip_label)
        node = lambda i, lab, lvl, par: F.struct(
            i.alias("node_id"), lab.alias("node_label"), F.lit(lvl).alias("level"), par.alias("parent_id")
        )
        place_nodes = places.select(
            BATCH,
            "apply_order",
            F.inline(
                F.array(
                    node(s, s, 3, F.lit(None).cast("string")),
                    node(zip_id, zip_label, 2, s),
                    node(city_id, city_label, 1, zip_id),
                    node(street_id, F.concat(t, F.lit(", "), city_label), 0, city_id),
                )
            ),
        ).groupBy("node_id", "node_label", "level", "parent_id").agg(first_call)
        cols = ["dimension", "member_id", "member_label", "level", "parent_id", BATCH]
        return (
            products.select(
                F.lit("product").alias("dimension"),
                F.col("product_id").alias("member_id"),
                F.col("product_name").alias("member_label"),
                F.lit(None).cast("int").alias("level"),
                F.lit(None).cast("string").alias("parent_id"),
                BATCH,
            )
            .unionByName(
                place_nodes.select(
                    F.lit("location").alias("dimension"),
                    F.col("node_id").alias("member_id"),
                    F.col("node_label").alias("member_label"),
                    "level",
                    "parent_id",
                    BATCH,
                )
            )
            .unionByName(
                days.select(
                    F.lit("time").alias("dimension"),
                    F.col("node_id").alias("member_id"),
                    F.col("node_label").alias("member_label"),
                    "level",
                    "parent_id",
                    BATCH,
                )
            )
            .select(*cols)
        )

    def refresh_cube(self) -> DataFrame:
        """Replace the stored cube with one over all stored sales; returns it."""
        sales = self.sales()
        cube = cube_sums(sales, sales, dims=CUBE_DIMENSIONS, keys=())
        cube.write.mode("overwrite").parquet(self._path("cube"))
        schema = ", ".join([*[f"{d} string" for d in CUBE_DIMENSIONS], "total_sales_sum decimal(31,2)"])
        return self.spark.read.schema(schema).parquet(self._path("cube"))

    def maintain_catalog(self, requests: DataFrame | None = None) -> None:
        """Store catalog requests not stored before, and the product table that all calls and requests lead to.

        Requests take effect at their own time, between the calls made before
        and after them. Later loads bring the product table up to date.
        """
        attempts, attempt = self._attempts("catalog"), self._new_attempt("catalog")
        known = self._read("requests", REQUESTS_SCHEMA, attempts)
        new = known.limit(0) if requests is None else requests.select(*known.columns).join(known, "seq", "left_anti")
        self._write(new, "requests", attempt)
        every = self._read("requests", REQUESTS_SCHEMA, [*attempts, attempt])
        calls = self.published().join(self.withdrawn(), BATCH, "left_anti")
        calls = calls.select(BATCH, F.col("first_uploaded_at").alias("uploaded_at"))
        with passing_tables(self.spark):
            products, rejected = merge_histories(calls, self._read("brought", BROUGHT_SCHEMA), every)
            self._write(products, "products", attempt)
            self._write(rejected, "rejected", attempt)
        manifest = os.path.join(self._path("catalog"), f"attempt={attempt}")
        self.spark.range(1).coalesce(1).write.parquet(manifest)

    def products(self) -> DataFrame:
        """The product table after all calls and catalog requests, as last stored."""
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PRODUCT_DIMENSION)
        return self._read("products", schema, self._attempts("catalog")[-1:]).select(*PRODUCT_COLUMNS)

    def rejected_requests(self) -> DataFrame:
        """Catalog requests that could not be applied, with the reason."""
        return self._read("rejected", "seq long, reason string", self._attempts("catalog")[-1:])

    def _tree(self, dimension: str) -> DataFrame:
        """Nodes of the stored 'time' or 'location' hierarchy, as one batch."""
        nodes = self.dimensions().where(F.col("dimension") == dimension)
        return materialize(
            nodes.select(
                F.lit(0).cast("long").alias(BATCH),
                F.col("member_id").alias("node_id"),
                F.col("member_label").alias("node_label"),
                "level",
                "parent_id",
            )
        )

    def slice(self, requests: DataFrame) -> DataFrame:
        """Cells of the cube over all stored sales that each request selects.

        Requests hold request_id, time_node, location_node and product_id, the
        ids being those of `dimensions`; unknown ids select nothing.
        """
        days, places = self._tree("time"), self._tree("location")
        streets = places.where("level = 0").select(F.col("node_id").alias("location_id"), F.col("node_label").alias("location_name"))
        products = materialize(self._stored_versions().select("product_id", "product_name").distinct())
        sums = self.sales().groupBy("product_name", "time_id", "location_name").agg(F.sum("total_sales").alias("total_sales"))
        cells = sums.join(products, "product_name").join(streets, "location_name").withColumn(BATCH, F.lit(0).cast("long"))
        cells = materialize(cells.withColumn("total_sales", F.col("total_sales").cast("decimal(21,2)")))
        wanted = requests.select(
            F.lit(0).cast("long").alias(BATCH), "request_id", "time_node", "location_node", F.col("product_id").alias("want_product")
        )
        every = self.spark.range(1).select(F.lit(0).cast("long").alias(BATCH))
        found = slice_cells(wanted, cube_sums(cells, every), cells, days, ancestors(days), places, ancestors(places))
        named = found.join(products, "product_id", "left").join(streets, "location_id", "left")
        return named.select("request_id", "product_name", "time_id", "location_name", "total_sales_sum")

    def rollup(self) -> DataFrame:
        """Sales and their sum for every product, calendar node and place node, NULL meaning all.

        Rows are summed to cells of product, day and street first; each
        hierarchy then expands only what the one before has left.
        """
        days, places = self._tree("time"), self._tree("location")
        label = places.select("node_id", F.col("node_label").alias("_label"))
        above = ancestors(places).select(F.col("node_id"), "ancestor_id").join(label, "node_id").drop("node_id")
        above = above.join(label.select(F.col("node_id").alias("ancestor_id"), F.col("_label").alias("_up")), "ancestor_id")
        steps = {
            "time_id": ancestors(days).select(F.col("node_id").alias("time_id"), F.col("ancestor_id").alias("_up")),
            "location_name": above.select(F.col("_label").alias("location_name"), "_up"),
        }
        dims = ["product_name", "time_id", "location_name"]
        totals = [F.sum("sales").alias("sales"), F.sum("total_sales_sum").cast("decimal(31,2)").alias("total_sales_sum")]
        cells = self.sales().groupBy(*dims).agg(F.count(F.lit(1)).alias("sales"), F.sum("total_sales").alias("total_sales_sum"))
        cells = materialize(cells)
        rolled = cells
        for column, step in steps.items():
            up = rolled.join(step, column).withColumn(column, F.col("_up")).drop("_up")
            everything = rolled.withColumn(column, F.lit(None).cast("string"))
            rolled = up.unionByName(everything).groupBy(*dims).agg(*totals)
        products = rolled.withColumn("product_name", F.explode(F.array("product_name", F.lit(None).cast("string"))))
        some = products.groupBy(*dims).agg(*totals).where(F.coalesce(*dims).isNotNull())
        # The grand total has a row of its own, as it exists without sales too.
        grand = cells.agg(F.coalesce(F.sum("sales"), F.lit(0)).alias("sales"), totals[1])
        return some.unionByName(grand.select(*[F.lit(None).cast("string").alias(d) for d in dims], "sales", "total_sales_sum"))
