"""Jobs over upload calls: each call (load_id) is one batch of the files it names.

All calls are processed by one plan keyed by load_id, so a thousand calls
cost one set of shuffles, not a thousand. Calls apply to the warehouse in
order of their earliest uploaded_at, ties by load_id.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import demand
from ledgerline.operators.normalize import normalize
from ledgerline.operators.numbering import number_rows, prior_max
from ledgerline.plans.batch import BatchRun
from ledgerline.plans.warehouse import Warehouse
from ledgerline.schemas import BATCH, NODE_COLUMNS, ROW, TEXT_FIELDS
from ledgerline.session import passing_tables, run_together
from ledgerline.sources import landing as landing_src
from ledgerline.sources.csv import MALFORMED, read_sales_csv, split_malformed
from ledgerline.sources.outputs import output_folder, write_by
from ledgerline.sources.tables import read_table

FACT_COLUMNS = ["order_id", "product_id", "location_id", "time_id", "quantity_ordered", "total_sales"]


def upload_run(spark: SparkSession, tables: str, uploads: DataFrame | None = None) -> BatchRun:
    """The batch run over every upload call of the folder (or of `uploads`)."""
    order_lines = read_table(spark, tables, "order_lines")
    calls = uploads if uploads is not None else read_table(spark, tables, "uploads")
    return BatchRun(landing_src.upload_batches(order_lines, calls), batches=calls)


def read_load_landing(spark: SparkSession, tables: str) -> DataFrame:
    """Each call's landing table: its files' lines numbered 1..n by file position, then line."""
    order_lines = read_table(spark, tables, "order_lines")
    landing = landing_src.upload_batches(order_lines, read_table(spark, tables, "uploads"))
    numbered = number_rows(landing, [ROW], [BATCH], name="_n")
    return numbered.select(BATCH, F.col("_n").alias("batch_row"), "file_name", "line_no", *TEXT_FIELDS)


def write_batch_tables(run: BatchRun, folder: str, malformed: DataFrame | None = None) -> None:
    """Store every stage of every batch under `folder`, partitioned by load_id; the report last.

    `malformed` lines, set aside before the batches were read, join the quarantine and the report.
    """
    quarantine = run.quarantine
    if malformed is not None:
        malformed = malformed.withColumn("reason", F.lit("malformed"))
        quarantine = quarantine.unionByName(malformed, allowMissingColumns=True)
    stages = {
        "quarantine": quarantine,
        "product_dimension": run.product_dim,
        "time_dimension": run.time_dim,
        "location_dimension": run.location_dim,
        "fact": run.fact.select(BATCH, *FACT_COLUMNS),
        "cube": run.cube,
    }
    writes = [partial(write_by, df, os.path.join(folder, name), BATCH) for name, df in stages.items()]
    lines = run.normalized.select(*run.cleaned.columns)
    writes.append(partial(write_by, lines, os.path.join(folder, "cleaned_normalized"), BATCH, normalize))
    run_together(writes)
    # The report counts the stored cells, as building the cube again would move all sales again.
    stored = run.landing.sparkSession.read.schema(run.cube.schema).parquet(os.path.join(folder, "cube"))
    counts = report(run, stored)
    if malformed is not None:
        stage = "invalid_malformed"
        found = malformed.groupBy(BATCH).agg(F.count(F.lit(1)).alias("rows")).withColumn("stage", F.lit(stage))
        counts = counts.unionByName(every_stage(run.batches, found, [stage]))
    write_by(counts, os.path.join(folder, "load_report"), BATCH)


def _load(run: BatchRun, folder: str, malformed: DataFrame | None = None) -> DataFrame:
    """Store all tables of a run; the stored fact."""
    write_batch_tables(run, folder, malformed)
    # The schema is declared, as loads that accept no line leave no files to infer it from.
    declared = run.fact.select(*FACT_COLUMNS, F.col(BATCH).cast("long")).schema
    stored = run.landing.sparkSession.read.schema(declared).parquet(os.path.join(folder, "fact"))
    return stored.select(BATCH, *FACT_COLUMNS)


def load_batches(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Run the whole load on every upload call, each call alone; the corrected fact rows tagged with load_id.

    Every stage of every call is written under `folder` (a new output folder by default).
    """
    with passing_tables(spark):
        return _load(upload_run(spark, tables), folder or output_folder(spark, "load_batches"))


def load_exports(spark: SparkSession, exports: str | Sequence[str], uploads: DataFrame, folder: str | None = None) -> DataFrame:
    """The same load from CSV exports: files or folders that hold the files which `uploads` names.

    Records without exactly six fields are quarantined with their text and change nothing else.
    """
    with passing_tables(spark):
        lines, malformed = split_malformed(read_sales_csv(spark, exports))
        run = BatchRun(landing_src.upload_batches(lines, uploads), batches=uploads)
        # What cannot be read is set aside in every call that names its file.
        aside = landing_src.upload_batches(malformed, uploads, [MALFORMED]).drop("file_name", "line_no")
        return _load(run, folder or output_folder(spark, "load_exports"), aside)


REPORT_STAGES = [
    "landing",
    "clean_route",
    "repair_route",
    "shadowed",
    "invalid_incomplete",
    "invalid_header",
    "invalid_duplicate",
    "invalid_uncastable",
    "invalid_address",
    "duplicate_dropped",
    "rekeyed",
    "cleaned",
    "fact",
    "cube",
]


def line_stages(run: BatchRun) -> DataFrame:
    """Which lines reached which stage: load_id, line position, stage, and `rows` to sum (-1 takes a line off)."""

    def at(df: DataFrame, stage: Column, rows: int = 1) -> DataFrame:
        return df.select(BATCH, ROW, stage.alias("stage"), F.lit(rows).alias("rows"))

    route = F.when(F.col("route") == "shadowed", F.col("route")).otherwise(F.concat("route", F.lit("_route")))
    parts = [
        at(run.landing, F.lit("landing")),
        at(run.routed.where(F.col("route") != "invalid"), route),
        at(run.quarantine, F.concat(F.lit("invalid_"), "reason")),
        # Of equal repair lines, all but the first two are dropped.
        at(run.cleansed.repair, F.lit("duplicate_dropped")),
        at(run.cleansed.sized, F.lit("duplicate_dropped"), -1),
        at(run.cleansed.rekeyed, F.lit("rekeyed")),
        at(run.cleaned, F.lit("cleaned")),
        at(run.fact, F.lit("fact")),
    ]
    return reduce(DataFrame.unionByName, parts)


def every_stage(keys: DataFrame, counts: DataFrame, stages: list[str]) -> DataFrame:
    """`counts` with a row for each of `keys` and each stage, 0 where nothing was counted."""
    grid = keys.withColumn("stage", F.explode(F.array(*map(F.lit, stages))))
    on = grid.columns
    return grid.join(counts, on, "left").select(*on, F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def report(run: BatchRun, cube: DataFrame | None = None) -> DataFrame:
    """Rows per load_id and stage, every stage listed even when 0; `cube` is the run's cube where it is stored."""
    lines = line_stages(run).groupBy(BATCH, "stage").agg(F.sum("rows").alias("rows"))
    cells = (run.cube if cube is None else cube).groupBy(BATCH).agg(F.count(F.lit(1)).alias("rows")).withColumn("stage", F.lit("cube"))
    return every_stage(run.batches, lines.unionByName(cells), REPORT_STAGES)


def load_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per upload call and stage: how many lines it accepted, repaired, rejected or dropped."""
    return report(upload_run(spark, tables))


def report_by_file(run: BatchRun, uploads: DataFrame) -> DataFrame:
    """Rows per load_id, file and stage; each line is judged within its whole call.

    A file named twice in a call has one row per stage, and its lines count twice.
    """
    files = uploads.select(F.col(BATCH).cast("long").alias(BATCH), "file_pos", "file_name").distinct()
    position = landing_src.file_position(F.col(ROW)).alias("file_pos")
    counts = line_stages(run).groupBy(BATCH, position, "stage").agg(F.sum("rows").alias("rows"))
    counts = counts.join(files, [BATCH, "file_pos"]).groupBy(BATCH, "file_name", "stage").agg(F.sum("rows").alias("rows"))
    return every_stage(files.select(BATCH, "file_name").distinct(), counts, [s for s in REPORT_STAGES if s != "cube"])


def load_report_by_file(spark: SparkSession, tables: str) -> DataFrame:
    """The load report per export file, to find the shops whose files carry the dirt."""
    uploads = read_table(spark, tables, "uploads")
    return report_by_file(upload_run(spark, tables, uploads), uploads)


def strict_checks(run: BatchRun) -> DataFrame:
    """Per call: what would make the all-or-nothing load reject it."""
    uncastable = run.quarantine.where(F.col("reason") == "uncastable").groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("uncastable_rows")
    )
    norm = run.normalized
    bad = norm.where((F.col("state") == "") | (F.col("zip_code") == "")).groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("bad_address_rows")
    )
    spellings = norm.groupBy(BATCH, F.upper("state").alias("_s")).agg(F.countDistinct("state").alias("_n"))
    clashes = spellings.where(F.col("_n") > 1).groupBy(BATCH).agg(F.count(F.lit(1)).alias("state_case_clashes"))
    out = run.batches.join(uncastable, BATCH, "left").join(bad, BATCH, "left").join(clashes, BATCH, "left")
    out = out.select(
        BATCH,
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("uncastable_rows", "bad_address_rows", "state_case_clashes")],
    )
    return out.withColumn(
        "fails", (F.col("uncastable_rows") > 0) | (F.col("bad_address_rows") > 0) | (F.col("state_case_clashes") > 0)
    )


def strict_load_check(spark: SparkSession, tables: str) -> DataFrame:
    """Which upload calls the all-or-nothing load would reject, and why."""
    return strict_checks(upload_run(spark, tables))


def load_batches_reference(spark: SparkSession, tables: str) -> DataFrame:
    """The historical fact of every call that the all-or-nothing rules accept; rejected calls load nothing."""
    run = upload_run(spark, tables)
    passing = strict_checks(run).where(~F.col("fails")).select(BATCH)
    return run.fact_reference_rows.join(passing, BATCH, "left_semi").select(BATCH, *FACT_COLUMNS)


def late_lines_per_load(spark: SparkSession, tables: str) -> DataFrame:
    """Per call: its cleaned lines, those dated over 30 days before what earlier calls covered, and its oldest."""
    uploads = read_table(spark, tables, "uploads")
    run = upload_run(spark, tables, uploads)
    order = landing_src.load_order(uploads)
    per_load = run.cleaned.groupBy(BATCH).agg(F.max("order_date").alias("_latest"))
    loads = order.join(per_load, BATCH, "left")
    loads = prior_max(loads, F.col("_latest"), ["apply_order"], name="watermark")
    lines = run.cleaned.join(loads.select(BATCH, "watermark"), BATCH, "inner")
    late = F.col("watermark").isNotNull() & (F.col("order_date") < F.col("watermark") - F.expr("INTERVAL 30 DAYS"))
    stats = lines.groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(late, F.lit(1))).alias("late_lines"),
        F.min("order_date").alias("oldest"),
    )
    out = loads.select(BATCH).join(stats, BATCH, "left")
    return out.select(
        BATCH,
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("late_lines", F.lit(0)).cast("long").alias("late_lines"),
        "oldest",
    )


# Warehouse -------------------------------------------------------------------

WAREHOUSE_SALES = ["order_id", "product_name", "location_name", "time_id", "quantity_ordered", "total_sales"]


def load_warehouse(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Apply every upload call in order to the warehouse in `folder`; the stored sales with their load_id."""
    order_lines = read_table(spark, tables, "order_lines")
    uploads = read_table(spark, tables, "uploads")
    wh = Warehouse(spark, folder or output_folder(spark, "warehouse"))
    wh.load(order_lines, uploads)
    return wh.sales().select(BATCH, *WAREHOUSE_SALES)


def loaded_warehouse(spark: SparkSession, tables: str) -> Warehouse:
    """A warehouse in a new output folder with every upload call of the folder applied."""
    wh = Warehouse(spark, output_folder(spark, "warehouse"))
    wh.load(read_table(spark, tables, "order_lines"), read_table(spark, tables, "uploads"))
    return wh


def sales_added_per_load(spark: SparkSession, tables: str) -> DataFrame:
    """Per call: files, landing rows, accepted rows and the sales it added to the warehouse."""
    wh = loaded_warehouse(spark, tables)
    stages = wh.reports().groupBy(BATCH).agg(
        F.max(F.when(F.col("stage") == "landing", F.col("rows"))).alias("landing_rows"),
        F.max(F.when(F.col("stage") == "fact", F.col("rows"))).alias("accepted_rows"),
    )
    stored = wh.sales().groupBy(BATCH).agg(F.count(F.lit(1)).alias("stored_rows"))
    out = landing_src.load_order(read_table(spark, tables, "uploads")).join(stages, BATCH, "left").join(stored, BATCH, "left")
    return out.select(
        BATCH,
        "first_uploaded_at",
        "files",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("landing_rows", "accepted_rows", "stored_rows")],
    )


def first_repeated_call(uploads: DataFrame) -> int | None:
    """The first call one of whose files a later call names again; the very first call if there is none."""
    order = landing_src.load_order(uploads).select(BATCH, "apply_order")
    files = uploads.select(BATCH, "file_name").distinct().join(order, BATCH)
    calls = files.groupBy("file_name").agg(F.min(F.struct("apply_order", BATCH)).alias("first"), F.max("apply_order").alias("last"))
    again = F.min(F.when(F.col("first.apply_order") < F.col("last"), F.col("first")))
    return calls.agg(F.coalesce(again, F.min("first"))[BATCH]).first()[0]


def withdraw_upload(spark: SparkSession, tables: str, load_id: int | None = None) -> DataFrame:
    """The sales the warehouse holds after one upload call is taken back, as after a wrong file.

    Without a `load_id`, that is the first call one of whose files a later call brings again.
    """
    wh = loaded_warehouse(spark, tables)
    load_id = first_repeated_call(read_table(spark, tables, "uploads")) if load_id is None else load_id
    if load_id is not None:
        wh.withdraw(load_id)
    return wh.sales().select(BATCH, *WAREHOUSE_SALES)


def customer_cohorts(spark: SparkSession, tables: str) -> DataFrame:
    """Customers by month of first purchase: how many buy again in each later month, and for how much."""
    return demand.customer_cohorts(loaded_warehouse(spark, tables).sales())


def forecast_demand(spark: SparkSession, tables: str) -> DataFrame:
    """Units of each product expected in each of the coming four weeks, from all sales the warehouse holds."""
    return demand.forecast_demand(loaded_warehouse(spark, tables).sales())


def refresh_cube(spark: SparkSession, tables: str) -> DataFrame:
    """The cube over every sale the warehouse holds, by product name, day and street name."""
    return loaded_warehouse(spark, tables).refresh_cube()


def maintain_cube(spark: SparkSession, tables: str) -> DataFrame:
    """The cube cells that each upload call changed, from what sum to what."""
    return loaded_warehouse(spark, tables).cube_changes().drop("apply_order")


def maintain_warehouse_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """The warehouse's products after every upload call and catalog request, in time order."""
    wh = loaded_warehouse(spark, tables)
    wh.maintain_catalog(read_table(spark, tables, "catalog_requests"))
    return wh.products()


def rollup_cube(spark: SparkSession, tables: str) -> DataFrame:
    """The warehouse's sales totalled for every product, calendar node and place node."""
    return loaded_warehouse(spark, tables).rollup()


def slice_warehouse(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored slice request answered from all sales the warehouse holds."""
    return loaded_warehouse(spark, tables).slice(read_table(spark, tables, "slice_requests").where("kind = 'slice'"))


def warehouse_dimensions(spark: SparkSession, tables: str) -> DataFrame:
    """The warehouse's product, location and time members after every call, ids stable across calls."""
    return loaded_warehouse(spark, tables).dimensions()


def warehouse_product_versions(spark: SparkSession, tables: str) -> DataFrame:
    """The warehouse's price versions after every call, keys stable across calls."""
    return loaded_warehouse(spark, tables).product_versions()


def clashing_order_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Stored order ids with more than one address: ids given in cleansing that later calls bring as real ones."""
    place = F.lower("location_name")
    per_id = loaded_warehouse(spark, tables).sales().groupBy("order_id").agg(
        F.count(F.lit(1)).alias("sales"),
        F.countDistinct(BATCH).alias("loads"),
        F.countDistinct(place).alias("locations"),
        F.sum("total_sales").alias("total_sales_sum"),
    )
    return per_id.where("locations > 1")


def reconcile_with_rebuild(spark: SparkSession, tables: str) -> DataFrame:
    """Sales per month and product in the warehouse next to a rebuild from all lines as one batch."""
    month = F.concat(F.lit("MO"), F.substring("time_id", 2, 10)).alias("month_id")
    kept = loaded_warehouse(spark, tables).sales().select(month, "product_name", "total_sales", F.lit(True).alias("stored"))
    rebuilt = BatchRun(landing_src.single_batch(read_table(spark, tables, "order_lines"))).fact
    both = kept.unionByName(rebuilt.select("month_id", "product_name", "total_sales", F.lit(False).alias("stored")))

    def side(name: str, own: Column) -> list[Column]:
        revenue = F.coalesce(F.sum(F.when(own, F.col("total_sales"))), F.lit(0)).cast("decimal(31,2)")
        return [F.count(F.when(own, F.lit(1))).alias(f"{name}_sales"), revenue.alias(f"{name}_revenue")]

    out = both.groupBy("month_id", "product_name").agg(*side("warehouse", F.col("stored")), *side("rebuilt", ~F.col("stored")))
    return out.select(
        "month_id",
        "product_name",
        "warehouse_sales",
        "rebuilt_sales",
        "warehouse_revenue",
        "rebuilt_revenue",
        (F.col("warehouse_revenue") - F.col("rebuilt_revenue")).cast("decimal(32,2)").alias("difference"),
    )


# The historical warehouse: batch-local ids, kept as the first load stored them.


def _apply_order(spark: SparkSession, tables: str) -> DataFrame:
    return landing_src.load_order(read_table(spark, tables, "uploads")).select(BATCH, "apply_order")


def _first_stored(rows: DataFrame, order: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Per key, the values of the row from the earliest call (an aggregate; NULL keys group together)."""
    tagged = rows.join(order, BATCH, "inner")
    best = F.min_by(F.struct(*values, BATCH), F.col("apply_order"))
    return tagged.groupBy(*keys).agg(best.alias("_first")).select(
        *keys, *[F.col(f"_first.{v}").alias(v) for v in values], F.col(f"_first.{BATCH}").alias(BATCH)
    )


def insert_missing_members(spark: SparkSession, tables: str) -> DataFrame:
    """Per-call time and location members added to the warehouse by id; a stored id never changes."""
    run = upload_run(spark, tables)
    order = _apply_order(spark, tables)
    members = run.time_dim.withColumn("dimension", F.lit("time")).unionByName(
        run.location_dim.withColumn("dimension", F.lit("location"))
    )
    stored = _first_stored(members, order, ["dimension", "node_id"], ["node_label", "level", "parent_id"])
    return stored.select("dimension", *NODE_COLUMNS, BATCH)


def load_warehouse_reference(spark: SparkSession, tables: str) -> DataFrame:
    """Every call's historical sales stored the old way: a row is added unless an equal row is stored."""
    run = upload_run(spark, tables)
    order = _apply_order(spark, tables)
    stored = _first_stored(run.distinct_sales, order, FACT_COLUMNS, [])
    return stored.select(BATCH, *FACT_COLUMNS)


def misattributed_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Per call: stored historical sales whose product or street id now names something else."""
    run = upload_run(spark, tables)
    order = _apply_order(spark, tables)
    stored = _first_stored(run.distinct_sales, order, FACT_COLUMNS, []).select(BATCH, *FACT_COLUMNS)
    products = _first_stored(run.product_dim, order, ["product_key"], ["product_id", "product_name"])
    own_names = run.product_dim.select(BATCH, "product_id", F.col("product_name").alias("_own")).distinct()
    wh_names = products.select("product_id", F.col("product_name").alias("_wh")).distinct()
    p_bad = own_names.join(wh_names, "product_id", "inner").where(F.col("_own") != F.col("_wh"))
    p_bad = p_bad.select(BATCH, "product_id").distinct().withColumn("_p_bad", F.lit(1))
    members = _first_stored(run.location_dim, order, ["node_id"], ["node_label"])
    own_labels = run.location_dim.where(F.col("level") == 0).select(BATCH, F.col("node_id").alias("location_id"), F.col("node_label").alias("_own"))
    l_bad = own_labels.join(
        members.select(F.col("node_id").alias("location_id"), F.col("node_label").alias("_wh")), "location_id", "inner"
    ).where(F.col("_own") != F.col("_wh")).select(BATCH, "location_id").withColumn("_l_bad", F.lit(1))
    flagged = stored.join(p_bad, [BATCH, "product_id"], "left").join(l_bad, [BATCH, "location_id"], "left")
    per_load = flagged.groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("sales_rows"),
        F.count("_p_bad").alias("product_mismatches"),
        F.count("_l_bad").alias("location_mismatches"),
    )
    return per_load
