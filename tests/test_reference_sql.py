"""The Spark jobs against the reference SQL of the same stages, run by DuckDB on the same tables."""

import datetime
import decimal
import os

import duckdb
import pytest

from ledgerline.plans import batch_sql, jobs

PAIRS = [
    ("route_lines", batch_sql.ROUTE_LINES_SQL),
    ("cleanse_lines", batch_sql.CLEANSED_LINES_SQL),
    ("quarantine_lines", batch_sql.QUARANTINED_LINES_SQL),
    ("rekey_orders", batch_sql.REKEYED_LINES_SQL),
    ("keep_one_duplicate", batch_sql.FIRST_DUPLICATE_COPIES_SQL),
    ("price_points", batch_sql.FIRST_PRICE_SIGHTINGS_SQL),
    ("build_product_dimension", batch_sql.PRODUCT_VERSIONS_SQL),
    ("split_address", batch_sql.ADDRESS_PARTS_SQL),
    ("add_calendar_parts", batch_sql.CALENDAR_PARTS_SQL),
    ("build_time_dimension", batch_sql.CALENDAR_TREE_SQL),
    ("build_location_dimension", batch_sql.PLACE_TREE_SQL),
    ("build_fact_corrected", batch_sql.CORRECTED_FACT_SQL),
    ("sales_cube_corrected", batch_sql.CORRECTED_CUBE_SQL),
    ("sales_cube", batch_sql.HISTORICAL_CUBE_SQL),
    ("distinct_sales", batch_sql.DISTINCT_HISTORICAL_SALES_SQL),
]


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def _rows(records):
    return sorted((tuple(_canon(v) for v in r) for r in records), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    df = getattr(jobs, job)(spark, tables)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW order_lines AS SELECT * FROM '{tables}/order_lines.parquet'")
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    expected = [dict(zip(names, r)) for r in result.fetchall()]
    got = [r.asDict() for r in df.collect()]
    cols = df.columns
    assert _rows([[r[c] for c in cols] for r in got]) == _rows([[r[c] for c in cols] for r in expected])
