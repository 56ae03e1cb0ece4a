"""Jobs over folders of small invented tables, with rows worked out by hand."""

import datetime as dt
from itertools import product

import pytest
from pyspark.sql import functions as F

from conftest import BATCH_A, make_lines
from ledgerline.plans import jobs, loads

# An invented line whose id, read as a number, is that of a line still to be repaired (101).
SHADOWING = ("0101", "Cable", "1", "11.95", "02/03/19 08:00", "1 Elm St, Boston, MA 02215")
# An invented second file: a sale of the first one, and an older sale at another street.
SECOND = [BATCH_A[0], ("105", "Adapter", "1", "5.00", "01/01/19 10:00", "7 Bay St, Boston, MA 02215")]


@pytest.fixture(scope="module")
def one_batch(spark, tmp_path_factory):
    """A call of any job over the first file; all jobs share the stages of one run."""
    folder = str(tmp_path_factory.mktemp("one"))
    make_lines(spark, [*BATCH_A, SHADOWING], "a.csv").write.parquet(folder + "/order_lines.parquet")
    run = jobs.single_run(spark, folder)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(jobs, "single_run", lambda *_: run)
        yield lambda job: {tuple(r) for r in job(spark, folder).collect()}


@pytest.fixture(scope="module")
def two_calls(spark, tmp_path_factory):
    """A call of any load job over both files, each uploaded by a call of its own."""
    folder = str(tmp_path_factory.mktemp("two"))
    second = make_lines(spark, SECOND, "b.csv").withColumn("line_id", F.col("line_id") + 100)
    make_lines(spark, [*BATCH_A, SHADOWING], "a.csv").unionByName(second).write.parquet(folder + "/order_lines.parquet")
    calls = [(1, 5, 1, "a.csv", dt.datetime(2019, 8, 1)), (2, 6, 1, "b.csv", dt.datetime(2019, 9, 1))]
    schema = "upload_id long, load_id long, file_pos int, file_name string, uploaded_at timestamp_ntz"
    spark.createDataFrame(calls, schema).write.parquet(folder + "/uploads.parquet")
    run = loads.upload_run(spark, folder)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(loads, "upload_run", lambda *_: run)
        yield lambda job: {tuple(r) for r in job(spark, folder).collect()}


def test_inspecting_lines(one_batch):
    # The triple copy has the most repeated id.
    assert one_batch(jobs.find_order) == {(i, "repair", *BATCH_A[4]) for i in (4, 5, 6)}
    assert one_batch(jobs.shadowed_lines) == {(1, 10, *BATCH_A[1])}
    audited = one_batch(jobs.audit_duplicates)
    assert {(r[0], r[1], r[-1]) for r in audited} == {
        (100, "Cable", "F"), (101, "Cable", "F"), (102, "Cable", "F"), (104, "Cable", "F"), (105, "Phone", "F"), (106, "Cable", "F")
    }


def test_clock_and_house_numbers(one_batch):
    assert one_batch(jobs.add_clock_parts) == {(0, 8, 0), (4, 10, 0), (7, 12, 0), (8, 12, 0), (9, 18, 45), (10, 8, 0)}
    assert one_batch(jobs.split_house_number) == {
        (0, "1", "Elm"), (4, "5", "Elm"), (7, "2", "Ash"), (8, "2", "Ash"), (9, "9", "Oak"), (10, "1", "Elm")
    }


def test_product_keys_and_history(one_batch):
    cables = {(line, f"PK_000{version}", "PID_0001") for line in (0, 4, 8, 9, 10) for version in (1, 2)}
    assert one_batch(jobs.lookup_product) == cables | {(7, "PK_0003", "PID_0002")}
    assert one_batch(jobs.next_key) == {("PK_0004", "PID_0003")}
    first, changed = dt.datetime(2019, 2, 1, 8), dt.datetime(2019, 3, 5, 12)
    history = {(key, str(price), start, end) for key, _, _, price, start, end in one_batch(jobs.product_price_history)}
    assert history == {
        ("PK_0001", "11.95", first, changed), ("PK_0002", "12.50", changed, None), ("PK_0003", "600.00", changed, None)
    }


def test_cube_checks_and_order(one_batch):
    sales = [("C", 1, "Elm 1"), ("C", 3, "Elm 1"), ("C", 2, "Elm 5"), ("C", 704, "Oak"), ("P", 305, "Ash"), ("C", 305, "Ash")]
    cells = {tuple(v if k else None for v, k in zip(s, kept, strict=True)) for s in sales for kept in product((0, 1), repeat=3)}
    assert one_batch(jobs.load_check) == {(len(cells), True, True)}
    listed = sorted(one_batch(jobs.ordered_cube), key=lambda r: r[-1])
    assert [r[-1] for r in listed] == list(range(1, len(cells) + 1))
    keys = [tuple(v or "" for v in r[:3]) for r in listed]
    assert keys == sorted(keys)


def test_rekeyed_and_counted_orders(one_batch):
    assert one_batch(jobs.rekeyed_orders) == {("103", 2, 105, 106, 2)}
    assert one_batch(jobs.order_line_counts) == {(1, 4, 4), (2, 1, 2)}


def test_members_added_by_later_calls(two_calls):
    members = two_calls(loads.insert_missing_members)
    # The second call numbers its streets anew; an id the first call used stays what it was.
    assert {(r[0], r[1]) for r in members if r[-1] == 6} == {("time", "D201901010101"), ("time", "MO2019010101")}
    assert {r[2] for r in members if r[1] == "MA02215C1S2"} == {"5 Elm St, Boston, MA 02215"}
    assert two_calls(loads.misattributed_sales) == {(5, 6, 0, 0), (6, 2, 2, 1)}


def test_late_lines(two_calls):
    assert two_calls(loads.late_lines_per_load) == {(5, 6, 0, dt.datetime(2019, 2, 1, 8)), (6, 2, 2, dt.datetime(2019, 1, 1, 10))}
    assert two_calls(loads.strict_load_check) == {(5, 0, 0, 0, False), (6, 0, 0, 0, False)}
