"""The warehouse after stopped loads, its kept cube, and catalog requests that outlast later loads."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import catalog_simulation as sim
from conftest import BATCH_A, make_lines
from ledgerline.plans import loads
from ledgerline.plans.warehouse import Warehouse
from ledgerline.sources.landing import load_order

CALLS = "upload_id long, load_id long, file_pos int, file_name string, uploaded_at timestamp_ntz"


@pytest.fixture(scope="module")
def lines(spark):
    # Invented files: the second one changes a quantity, repeats a sale and adds a line at a new price.
    second = [BATCH_A[0], ("101", "Phone", "2", "600", "02/02/19 09:30", "9 Oak St, Austin, TX 73301"),
              ("300", "Phone", "1", "550", "08/01/19 10:00", "7 Bay St, Boston, MA 02215")]
    return make_lines(spark, BATCH_A, "a.csv").unionByName(make_lines(spark, second, "b.csv").withColumn("line_id", F.col("line_id") + 100))


def calls(spark, *rows):
    return spark.createDataFrame([(i, load, 1, name, dt.datetime(2019, month, 1)) for i, load, name, month in rows], CALLS)


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_stopped_loads_leave_nothing_behind(spark, lines, tmp_path, monkeypatch):
    first = calls(spark, (1, 5, "a.csv", 3), (2, 6, "b.csv", 9))
    wh = Warehouse(spark, str(tmp_path / "stopped"))
    write = Warehouse._write
    for table in ("sales", "versions", "reports"):

        def stop(self, df, name, attempt, table=table):
            write(self, df, name, attempt)
            if name == table:
                raise RuntimeError("stopped")

        monkeypatch.setattr(Warehouse, "_write", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            wh.load(lines, first)
        assert wh.sales().isEmpty() and wh.product_versions().isEmpty() and wh.cube_changes().isEmpty()
    monkeypatch.setattr(Warehouse, "_write", write)
    # Meanwhile an earlier call of the same file has come in.
    every = first.unionByName(calls(spark, (3, 2, "a.csv", 1)))
    wh.load(lines, every)
    fresh = Warehouse(spark, str(tmp_path / "fresh"))
    fresh.load(lines, every)
    assert {r.load_id for r in wh.sales().collect()} == {2, 6}
    for table in ("sales", "product_versions", "dimensions", "cube_changes", "reports"):
        assert rows_of(getattr(wh, table)()) == rows_of(getattr(fresh, table)())


def test_kept_cube_equals_a_rebuild_after_every_group(spark, lines, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    assert wh.cube().collect() == [(None, None, None, None)]
    every = calls(spark, (1, 5, "a.csv", 3), (2, 6, "b.csv", 9), (3, 7, "a.csv", 10))
    for group in ("load_id = 5", "load_id > 5"):
        wh.load(lines, every.where(group))
        assert rows_of(wh.cube()) == rows_of(wh.refresh_cube())
    changes = defaultdict(list)
    for r in wh.cube_changes().orderBy("apply_order").collect():
        changes[r.product_name, r.time_id, r.location_name].append((r.load_id, r.added_sales, r.old_sum, r.new_sum))
    assert changes[None, None, None] == [(5, 6, None, Decimal("1285.85")), (6, 2, Decimal("1285.85"), Decimal("3035.85"))]
    assert all(a[3] == b[2] for own in changes.values() for a, b in zip(own, own[1:], strict=False))
    assert {load for own in changes.values() for load, *_ in own} == {5, 6}


def test_a_withdrawn_call_leaves_what_others_brought(spark, lines, tmp_path):
    # Call 7 brings the files of both other calls again; NULL totals and repeated rows are among the lines' sales.
    every = calls(spark, (1, 5, "a.csv", 3), (2, 6, "b.csv", 9), (3, 7, "a.csv", 10)).unionByName(
        calls(spark, (4, 7, "b.csv", 10)).withColumn("file_pos", F.lit(2))
    )
    wh = Warehouse(spark, str(tmp_path / "all"))
    wh.load(lines, every)
    assert loads.first_repeated_call(every) == 5
    taken = []
    for load_id in (99, 5, 5, 6, 7):
        before = rows_of(wh.cube_changes())
        wh.withdraw(load_id)
        if load_id == 99 or load_id in taken:
            assert rows_of(wh.cube_changes()) == before
            continue
        taken.append(load_id)
        wh.load(lines, every)  # a restart does not bring the call back
        without = Warehouse(spark, str(tmp_path / f"without{len(taken)}"))
        without.load(lines, every.where(~F.col("load_id").isin(taken)))
        assert rows_of(wh.sales()) == rows_of(without.sales())
        assert rows_of(wh.cube()) == rows_of(wh.refresh_cube())
    assert wh.sales().isEmpty()
    wh.load(lines, calls(spark, (5, 8, "a.csv", 11)))
    assert {r.load_id for r in wh.sales().collect()} == {8}
    assert rows_of(wh.cube()) == rows_of(wh.refresh_cube())


def test_requested_prices_outlast_later_loads(spark, lines, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.load(lines, calls(spark, (1, 5, "a.csv", 3)))
    schema = "seq long, action string, product_name string, price_each decimal(10,2), requested_at timestamp_ntz"
    asked = [
        (1, "change_price", " cable ", Decimal("9.00"), dt.datetime(2019, 12, 1)),
        (2, "add_product", "usb-c hub", Decimal("30.00"), dt.datetime(2019, 4, 1)),
        (3, "change_price", "Lamp", Decimal("1.00"), dt.datetime(2019, 4, 1)),
    ]
    wh.maintain_catalog(spark.createDataFrame(asked, schema))
    wh.load(lines, calls(spark, (2, 6, "b.csv", 9)))
    active = {r.product_name: str(r.price_each) for r in wh.products().where("active_status = 'Y'").collect()}
    assert active == {"Cable": "9.00", "Usb-C Hub": "30.00", "Phone": "550.00"}
    assert [tuple(r) for r in wh.rejected_requests().collect()] == [(3, "unknown product")]
    stored = rows_of(wh.products())
    wh.maintain_catalog(spark.createDataFrame(asked, schema))  # requests stored before change nothing
    assert rows_of(wh.products()) == stored
