from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import BATCH_A, make_lines
from ledgerline.operators import catalog, slicing
from ledgerline.plans.batch import BatchRun
from ledgerline.schemas import BATCH
from ledgerline.sources.landing import single_batch


@pytest.fixture(scope="module")
def run(spark):
    return BatchRun(single_batch(make_lines(spark, BATCH_A)))


def test_routing_and_cleansing(run):
    routes = {r.line_id: r.route for r in run.routed.collect()}
    assert sorted(routes.values()).count("invalid") == 2
    assert [k for k, v in routes.items() if v == "clean"] == [0, 9] or sorted(k for k, v in routes.items() if v == "clean") == [0, 9]
    assert sum(v == "repair" for v in routes.values()) == 6
    cleaned = {r.line_id: (r.order_id, r.rekeyed) for r in run.cleaned.collect()}
    assert cleaned == {
        0: (100, False), 1: (101, False), 4: (102, False), 9: (104, False), 7: (105, True), 8: (106, True)
    }
    reasons = sorted((r.line_id, r.reason) for r in run.quarantine.collect())
    assert reasons == [(2, "incomplete"), (3, "header"), (5, "duplicate")]
    trimmed = {r.line_id: r.product for r in run.cleaned.collect()}
    assert trimmed[9] == "Cable"


def test_product_dimension(run):
    dim = sorted(tuple(r) for r in run.product_dim.select(
        "product_key", "product_id", "product_name", "price_each", "active_status", "action_flag"
    ).collect())
    assert dim == [
        ("PK_0001", "PID_0001", "Cable", Decimal("11.95"), "N", "I"),
        ("PK_0002", "PID_0001", "Cable", Decimal("12.50"), "Y", "U"),
        ("PK_0003", "PID_0002", "Phone", Decimal("600.00"), "Y", "I"),
    ]


def test_hierarchies(run):
    assert run.time_dim.count() == 12
    assert run.location_dim.count() == 12
    ids = {r.node_id for r in run.location_dim.collect()}
    assert {"MA02215C1S1", "MA02215C1S2", "TX73301C1S1", "TX75001C2S1", "TX75001C2"} <= ids


def test_facts_and_cubes(run):
    sales = {(r.order_id, r.product_id): (r.quantity_ordered, r.total_sales) for r in run.distinct_sales.collect()}
    assert sales[(104, "PID_0001")] == (1, Decimal("12.50"))
    assert sales[(106, "PID_0001")] == (3, Decimal("37.50"))
    assert run.fact_reference_rows.count() == 10
    assert run.fact.count() == 6

    def summary(cube):
        rows = cube.collect()
        full = [r.total_sales_sum for r in rows if r.product_id and r.time_id and r.location_id]
        return len(rows), sum(full)

    assert summary(run.cube_reference) == (34, Decimal("1371.70"))
    assert summary(run.cube) == (34, Decimal("1285.85"))


@pytest.mark.parametrize(
    "time_node,location_node,rows,total",
    [
        ("MO2019010102", None, 11, Decimal("635.85")),
        ("D201901010305", None, 6, Decimal("637.50")),
        (None, "TX", 13, Decimal("1250.00")),
        ("Q20190101", "TX", 5, Decimal("1237.50")),
        ("D201901010305", "TX", 0, None),
    ],
)
def test_slices(spark, run, time_node, location_node, rows, total):
    req = spark.createDataFrame(
        [(0, 1, time_node, location_node, None)],
        f"{BATCH} long, request_id long, time_node string, location_node string, want_product string",
    )
    cells = slicing.slice_cells(
        req, run.cube_reference, run.distinct_sales, run.time_dim, run.time_closure, run.location_dim, run.location_closure
    ).collect()
    assert len(cells) == rows
    full = [r.total_sales_sum for r in cells if r.product_id and r.time_id and r.location_id]
    assert (sum(full) if full else None) == total


def _members(spark, run, kind, grain, node):
    req = spark.createDataFrame([(0, 1, grain, node)], f"{BATCH} long, request_id long, grain int, node string")
    if kind == "time":
        return slicing.time_members(req, run.time_dim, run.time_closure).count()
    return slicing.location_members(req, run.location_dim, run.location_closure).count()


@pytest.mark.parametrize(
    "kind,grain,node,count",
    [
        ("time", 0, "Y2019", 4), ("time", 1, "HY201901", 2), ("time", None, "Q20190101", 5),
        ("time", 2, "Q20190101", 1), ("time", 3, "Q20190101", 0), ("time", 0, None, 1),
        ("time", None, None, 0), ("time", -1, "Y2019", 4),
        ("location", 0, "TX", 2), ("location", None, "MA", 4), ("location", None, None, 2), ("location", 0, "ZZ", 0),
    ],
)
def test_members(spark, run, kind, grain, node, count):
    assert _members(spark, run, kind, grain, node) == count


def _requests(spark, rows):
    return spark.createDataFrame(
        rows, "seq long, action string, product_name string, price_each decimal(10,2), requested_at timestamp_ntz"
    )


def test_catalog_requests(spark, run):
    import datetime as dt

    at = dt.datetime(2020, 1, 1)
    dim = run.product_dim
    out, rejected = catalog.apply_catalog_requests(dim, _requests(spark, [(1, "change_price", " phone ", Decimal("650.00"), at)]))
    rows = {r.product_key: r for r in out.collect()}
    assert rows["PK_0003"].active_status == "N"
    assert (rows["PK_0004"].product_id, rows["PK_0004"].product_name, rows["PK_0004"].active_status, rows["PK_0004"].action_flag) == (
        "PID_0002", "Phone", "Y", "U"
    )
    out, _ = catalog.apply_catalog_requests(dim, _requests(spark, [(1, "change_price", "Phone", Decimal("600.00"), at)]))
    assert out.count() == 3
    out, rejected = catalog.apply_catalog_requests(dim, _requests(spark, [(1, "change_price", "Tablet", Decimal("1.00"), at)]))
    assert [r.seq for r in rejected.collect()] == [1]
    out, _ = catalog.apply_catalog_requests(dim, _requests(spark, [(1, "add_product", " usb-c hub ", Decimal("20.00"), at)]))
    added = out.where(F.col("product_key") == "PK_0004").first()
    assert (added.product_id, added.product_name, added.active_status, added.action_flag) == ("PID_0003", "Usb-C Hub", "Y", "I")
    out, rejected = catalog.apply_catalog_requests(dim, _requests(spark, [(1, "add_product", "CABLE", Decimal("1.00"), at)]))
    assert out.count() == 3 and rejected.count() == 1


def test_version_edits(spark, run):
    import datetime as dt

    edits = spark.createDataFrame(
        [(1, "PK_0001", Decimal("10.00"), dt.datetime(2020, 1, 1)), (2, "PK_0009", Decimal("1.00"), dt.datetime(2020, 1, 2))],
        "seq long, product_key string, price_each decimal(10,2), edited_at timestamp_ntz",
    )
    out, rejected = catalog.edit_version_prices(run.product_dim, edits)
    rows = {r.product_key: r for r in out.collect()}
    assert len(rows) == 3 and rows["PK_0001"].price_each == Decimal("10.00") and rows["PK_0001"].active_status == "N"
    assert [r.seq for r in rejected.collect()] == [2]
