"""Loads over upload calls: reload and restart properties of the warehouse, and stream restarts."""

import datetime as dt
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from conftest import BATCH_A, make_lines
from ledgerline.plans.batch import BatchRun
from ledgerline.plans.loads import  report, report_by_file
from ledgerline.plans.warehouse import Warehouse
from ledgerline.schemas import TEXT_FIELDS
from ledgerline.sources import landing

# Invented second batch: one new product at a new street.
BATCH_B = [("200", "Adapter", "1", "5.00", "08/01/19 10:00", "7 Bay St, Boston, MA 02215")]


def _tables(spark):
    lines = make_lines(spark, BATCH_A, "sales_2019_02_test.csv").unionByName(
        make_lines(spark, BATCH_B, "sales_2019_08_test.csv").withColumn("line_id", F.col("line_id") + 100)
    )
    uploads = spark.createDataFrame(
        [
            (1, 1, 1, "sales_2019_02_test.csv", dt.datetime(2019, 3, 1)),
            (2, 2, 1, "sales_2019_08_test.csv", dt.datetime(2019, 9, 1)),
            (3, 3, 1, "sales_2019_02_test.csv", dt.datetime(2019, 10, 1)),
        ],
        "upload_id long, load_id long, file_pos int, file_name string, uploaded_at timestamp_ntz",
    )
    return lines, uploads


def _sales(wh):
    return sorted(tuple(r) for r in wh.sales().collect())


def test_reload_adds_nothing_and_restart_resumes(spark):
    lines, uploads = _tables(spark)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    wh.load(lines, uploads.where(F.col("load_id") == 1))
    first = _sales(wh)
    assert len(first) == 6
    # A restart with every call: only the unpublished ones are loaded.
    wh.load(lines, uploads)
    after = _sales(wh)
    assert [r for r in after if r[0] == 3] == []
    assert len([r for r in after if r[0] == 2]) == 1
    assert [r for r in after if r[0] == 1] == first
    # Running again changes nothing.
    wh.load(lines, uploads)
    assert _sales(wh) == after
    dims = wh.dimensions()
    streets = {r.member_label: r.member_id for r in dims.where("dimension = 'location' AND level = 0").collect()}
    assert streets["7 Bay St, Boston, MA 02215"] == "MA02215C1S3"
    cube = wh.refresh_cube()
    grand = cube.where("product_name IS NULL AND time_id IS NULL AND location_name IS NULL").first()
    assert str(grand.total_sales_sum) == "1290.85"


def test_groups_of_calls_store_the_same_versions_slices_and_totals(spark):
    lines, uploads = _tables(spark)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    wh.load(lines, uploads, calls_per_group=1)
    versions = {(r.product_name, str(r.price_each)): r for r in wh.product_versions().collect()}
    assert {k: (r.product_key, r.product_id, r.active_status, r.action_flag, r.load_id) for k, r in versions.items()} == {
        ("Cable", "11.95"): ("PK_0001", "PID_0001", "N", "I", 1),
        ("Cable", "12.50"): ("PK_0002", "PID_0001", "Y", "U", 1),
        ("Phone", "600.00"): ("PK_0003", "PID_0002", "Y", "I", 1),
        ("Adapter", "5.00"): ("PK_0004", "PID_0003", "Y", "I", 2),
    }
    requests = spark.createDataFrame(
        [(1, None, None, None), (2, "MO2019020308", None, None), (3, None, "MA", "PID_0003"), (4, "Y2019", "MA", None)],
        "request_id long, time_node string, location_node string, product_id string",
    )
    cells = wh.slice(requests).collect()
    cube = [tuple(r) for r in wh.refresh_cube().collect()]
    assert sorted(map(str, cube)) == sorted(str(tuple(r)[1:]) for r in cells if r.request_id == 1)
    assert {r.product_name for r in cells if r.request_id == 2} == {"Adapter", None}
    assert {(r.product_name, r.location_name) for r in cells if r.request_id == 3} == {("Adapter", "7 Bay St, Boston, MA 02215")}
    both = [tuple(r)[1:] for r in cells if r.request_id == 4]
    assert sorted(map(str, both)) == sorted(str(r) for r in cube if r[1] and r[2] and ", MA " in r[2])
    totals = {tuple(r)[:3]: (r.sales, str(r.total_sales_sum)) for r in wh.rollup().collect()}
    assert totals[None, None, None] == (7, "1290.85")
    assert totals["Adapter", "Y2019", "MA"] == (1, "5.00")
    assert totals[None, None, "MA"][0] + totals[None, None, "TX"][0] == 7


def test_load_that_accepts_nothing_leaves_a_readable_warehouse(spark):
    lines, uploads = _tables(spark)
    blank = lines.select(*[F.lit(None).cast(t).alias(c) if c in TEXT_FIELDS else F.col(c) for c, t in lines.dtypes])
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    wh.load(blank, uploads.where("load_id = 1"))
    assert _sales(wh) == []
    wh.load(lines, uploads.where("load_id = 2"))
    assert len(_sales(wh)) == 1


def test_uploads_that_arrive_after_their_call_are_listed(spark):
    lines, uploads = _tables(spark)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    wh.load(lines, uploads)
    late = uploads.where("upload_id = 2").withColumns({"upload_id": F.lit(9).cast("long"), "load_id": F.lit(1).cast("long")})
    assert [r.upload_id for r in wh.late_uploads(uploads.unionByName(late)).collect()] == [9]


def test_report_by_file_adds_up_to_the_load_report(spark):
    # The second file repeats a line that the first one holds three times.
    first, second = "sales_2019_02_test.csv", "sales_2019_08_test.csv"
    lines = make_lines(spark, BATCH_A, first).unionByName(
        make_lines(spark, [*BATCH_B, BATCH_A[4]], second).withColumn("line_id", F.col("line_id") + 100)
    )
    uploads = spark.createDataFrame(
        [(1, 1, first), (1, 2, second), (2, 1, second), (2, 2, second), (3, 1, "sales_none_test.csv")],
        "load_id long, file_pos int, file_name string",
    )
    run = BatchRun(landing.upload_batches(lines, uploads), batches=uploads)
    rows = {(r.load_id, r.file_name, r.stage): r.rows for r in report_by_file(run, uploads).collect()}
    assert len(rows) == 4 * 13
    found = {s: (rows[1, first, s], rows[1, second, s]) for s in ("landing", "invalid_incomplete", "invalid_header", "invalid_duplicate")}
    assert found == {"landing": (10, 2), "invalid_incomplete": (1, 0), "invalid_header": (1, 0), "invalid_duplicate": (1, 0)}
    assert [(rows[1, first, s], rows[1, second, s]) for s in ("duplicate_dropped", "rekeyed", "cleaned", "fact")] == [(1, 1), (2, 0), (6, 1), (6, 1)]
    assert rows[2, second, "landing"] == 4
    assert {rows[k] for k in rows if k[0] == 3} == {0}
    whole = {(r.load_id, r.stage): r.rows for r in report(run).collect()}
    for (load, stage), n in whole.items():
        assert stage == "cube" or n == sum(v for (i, _, s), v in rows.items() if (i, s) == (load, stage))
