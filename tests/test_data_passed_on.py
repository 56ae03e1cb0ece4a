"""How much the cube, slices, rejected lines and loads move and read, told from their plans."""

import datetime as dt
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from conftest import BATCH_A, make_lines
from ledgerline import session
from ledgerline.operators import cleansing, cube, numbering, routing, slicing
from ledgerline.plans import loads, warehouse
from ledgerline.plans.batch import BatchRun
from ledgerline.schemas import BATCH
from ledgerline.sources.landing import single_batch


@pytest.fixture(scope="module")
def run(spark):
    return BatchRun(single_batch(make_lines(spark, BATCH_A)))


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def slices(spark, run, stored_cube, *nodes):
    schema = f"{BATCH} long, request_id long, time_node string, location_node string, want_product string"
    requests = spark.createDataFrame([(0, i, *node) for i, node in enumerate(nodes)], schema)
    dims = run.time_dim, run.time_closure, run.location_dim, run.location_closure
    return slicing.slice_cells(requests, stored_cube, run.distinct_sales, *dims)


def moved_by(df):
    """The columns by which rows are dealt out, one entry each time they move."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return [re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", text)]


def test_cube_cells_with_a_street_move_by_street_alone(run):
    moved = set(moved_by(cube.cube_sums(run.fact, run.batches)))
    assert {keys for keys in moved if "location_id" in keys} == {"load_id, location_id"}


def test_a_slice_of_one_year_does_not_build_the_whole_cube(spark, run):
    broken = run.cube_reference.withColumn("total_sales_sum", F.raise_error(F.lit("cube read")).cast("decimal(31,2)"))
    cells = slices(spark, run, broken, ("Y2019", None, None))
    assert "cube read" not in plan(cells)
    assert cells.count() == slices(spark, run, run.cube_reference, ("Y2019", None, None)).count() > 0


def test_requests_without_a_node_read_the_cube_once(spark, run):
    cells = slices(spark, run, run.cube_reference.withColumn("total_sales_sum", F.expr("total_sales_sum + 0BD").cast("decimal(31,2)")),
                   (None, None, None), (None, None, "PID_0001"))
    assert len(re.findall(r"\bJoin Inner", plan(cells))) == 1
    found = cells.groupBy("request_id").count().collect()
    whole = run.cube_reference
    assert {r.request_id: r["count"] for r in found} == {0: whole.count(), 1: whole.where("product_id = 'PID_0001'").count()}


def test_cells_move_by_place_and_not_once_for_every_request(spark, run):
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cells = slices(spark, run, run.cube_reference, *[("Y2019", "MA", None)] * 3, ("Y2019", None, None), (None, "MA", "PID_0001"))
        assert not {"load_id, request_id", "load_id, request_id, location_id"} & set(moved_by(cells))
        found = {r.request_id: r["count"] for r in cells.groupBy("request_id").count().collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    # Two streets in MA, each with one product sold there on one day: two cells a street, with and without the product.
    assert [found[i] for i in (0, 1, 2)] == [4, 4, 4] and found[3] > 4


def test_rejected_addresses_are_found_without_a_join(spark):
    # Made up: an address without a state and zip code.
    lost = ("900", "Cable", "1", "11.95", "02/01/19 08:00", " 1 Elm St, Boston ")
    run = BatchRun(single_batch(make_lines(spark, [*BATCH_A, lost])))
    rejected = run.quarantine.where("reason = 'address'")
    assert "Join" not in plan(rejected)
    assert [(r.order_id, r.purchase_address) for r in rejected.collect()] == [("900", " 1 Elm St, Boston ")]


def test_lines_are_routed_and_their_copies_counted_in_one_move(spark):
    # Made up: '007' is a clean line's id and types as 7, which two other lines have as their id.
    line = ("Cable", "1", "11.95", "02/01/19 08:00", "1 Elm St, Boston, MA 02215")
    lines = make_lines(spark, [*BATCH_A, ("007", *line), ("7", *line), ("7", *line)])
    routed = routing.route_lines(single_batch(lines), cleansing.count_copies)
    assert "order_id" in "".join(moved_by(routed)) and not any("product" in keys for keys in moved_by(routed))
    found = {r.line_id: (r.route, r.clean_row, r.copies, r.copy_no, r.alone) for r in routed.collect()}
    assert found[10] == ("clean", None, None, None, None)
    assert found[11] == found[12] == ("shadowed", 10, None, None, None)
    assert [found[i] for i in (4, 5, 6)] == [("repair", None, 3, n, False) for n in (1, 2, 3)]
    assert [found[i] for i in (1, 7, 8)] == [("repair", None, 1, 1, alone) for alone in (True, False, False)]
    assert [found[i][0] for i in (2, 3)] == ["invalid", "invalid"] and len(found) == 13


def test_more_lines_are_routed_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    lines = make_lines(spark, [(str(i), *BATCH_A[0][1:]) for i in range(200)])
    routed = routing.route_lines(single_batch(lines), cleansing.count_copies)
    sizes = [r["count"] for r in routed.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 200 and max(sizes) <= 30


def test_rows_stay_in_their_slice_when_they_are_numbered(spark):
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        numbered = numbering.number_rows(spark.range(100), ["id"])
        assert moved_by(numbered) == ["_slice"]  # the counts of each slice
        assert [r.row_number for r in numbered.orderBy("id").collect()] == list(range(1, 101))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


@pytest.mark.parametrize("lines_per_group,groups", [(1000, [40]), (8, [8, 8, 8, 8, 8])])
def test_calls_are_published_in_groups_of_about_as_many_lines(spark, tmp_path, monkeypatch, lines_per_group, groups):
    lines = make_lines(spark, BATCH_A[:1], "f0.csv").withColumn("file_name", F.explode(F.expr("transform(sequence(0, 39), i -> 'f' || i || '.csv')")))
    calls = [(i, i, 1, f"f{i}.csv", dt.datetime(2019, 1, 1) + dt.timedelta(days=i)) for i in range(40)]
    uploads = spark.createDataFrame(calls, "upload_id long, load_id long, file_pos int, file_name string, uploaded_at timestamp_ntz")
    published = []
    monkeypatch.setattr(warehouse, "LINES_PER_GROUP", lines_per_group)
    monkeypatch.setattr(warehouse.Warehouse, "_publish", lambda self, lines, calls, pending: published.append(sorted(r.load_id for r in pending.collect())))
    warehouse.Warehouse(spark, str(tmp_path / "grouped")).load(lines, uploads)
    assert [len(p) for p in published] == groups and sum(published, []) == list(range(40))


SALES = f"{BATCH} long, apply_order long, {warehouse.SALES_SCHEMA.partition(', ')[2]}"
HELD = "product_name string, time_id string, location_name string, total_sales_sum decimal(31,2), valued_sales long"


def test_sales_are_told_from_stored_ones_in_one_move(spark):
    # Made up: call 2 brings a sale twice, one stored before, and one that call 3 brings too.
    one, two, known, shared = ((i, "Cable", "1 Elm St", "D20190101010101", q, 5) for i, q in ((1, 1), (1, 2), (2, 1), (3, 1)))
    brought = spark.createDataFrame([(2, 2, *one), (2, 2, *two), (2, 2, *known), (3, 3, *shared), (2, 2, *shared)], SALES.replace("decimal(21,2)", "long"))
    brought = brought.withColumn("total_sales", F.col("total_sales").cast("decimal(21,2)"))
    stored = brought.where("order_id = 2").withColumn(BATCH, F.lit(1).cast("long"))
    found = warehouse.brought_sales(brought, stored)
    assert len(moved_by(found)) == 1
    rows = {(r[BATCH], r.order_id, r.quantity_ordered, r.is_new) for r in found.collect()}
    assert rows == {(2, 1, 1, True), (2, 2, 1, False), (2, 3, 1, True), (3, 3, 1, False)}


def test_stored_days_are_read_off_the_sales_alone(spark, tmp_path):
    sales = spark.createDataFrame([(1, dt.datetime(2019, 2, 1, 8))], f"{BATCH} long, order_date timestamp_ntz")
    pending = spark.createDataFrame([(1, 1)], f"{BATCH} long, apply_order long")
    warehouse.Warehouse(spark, str(tmp_path))._add_days(SimpleNamespace(fact=sales), pending, "a")
    days = spark.read.parquet(str(tmp_path / "days")).collect()
    assert {d.node_id for d in days} == {"Y2019", "HY201901", "Q20190101", "MO2019010102", "D201901010201"}


def test_changed_cells_with_a_street_move_by_street_alone(spark):
    sales = spark.createDataFrame([], SALES)
    before = spark.createDataFrame([], HELD)
    cells = cube.changed_cells(sales, before, warehouse.CUBE_DIMENSIONS, [BATCH, "apply_order"])
    assert [keys for keys in moved_by(cells) if "location_name" in keys] == ["location_name"]


def test_changed_cells_continue_what_was_stored(spark):
    # Made up: two calls sell at one street, where 4.00 was sold before; the second sale has no total.
    day = "D20190101010101"
    sales = spark.createDataFrame([(1, 1, 1, "Cable", "1 Elm St", day, 1, None), (2, 2, 2, "Cable", "1 Elm St", day, 1, None)], SALES)
    sales = sales.withColumn("total_sales", F.when(F.col(BATCH) == 1, F.lit(5)).cast("decimal(21,2)"))
    before = spark.createDataFrame([(None, None, "1 Elm St", None, 1), (None, None, None, None, 1)], HELD)
    before = before.withColumn("total_sales_sum", F.lit(4).cast("decimal(31,2)"))
    cells = cube.changed_cells(sales, before, warehouse.CUBE_DIMENSIONS, [BATCH, "apply_order"]).collect()
    assert len(cells) == 16
    for c in cells:
        start = 4 if c.product_name is None and c.time_id is None else None
        old, new = (start, (start or 0) + 5) if c[BATCH] == 1 else ((start or 0) + 5,) * 2
        assert (c.old_sum, c.new_sum, c.added_sales, c.added_values) == (old, new, 1, int(c[BATCH] == 1))


def test_the_report_counts_cells_of_the_stored_cube(spark, tmp_path, monkeypatch):
    run = BatchRun(single_batch(make_lines(spark, BATCH_A)))
    counted = []
    monkeypatch.setattr(loads, "report", lambda run, cube=None, report=loads.report: counted.append(cube) or report(run, cube))
    loads.write_batch_tables(run, str(tmp_path / "tables"))
    assert [cube.inputFiles() != [] for cube in counted] == [True]
    report = spark.read.parquet(str(tmp_path / "tables" / "load_report"))
    assert report.where("stage = 'cube'").first()["rows"] == run.cube.count()
    lines = spark.read.parquet(str(tmp_path / "tables" / "cleaned_normalized"))
    assert sorted(lines.columns) == sorted(run.normalized.columns) and lines.count() == run.normalized.count()
