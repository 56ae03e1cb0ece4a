"""Catalog maintenance applied as set operations equals applying requests one at a time."""

import datetime as dt
import os
from decimal import Decimal

import pytest

import catalog_simulation as sim
from ledgerline.operators import catalog
from ledgerline.plans import jobs
from ledgerline.schemas import PRODUCT_DIMENSION
from ledgerline.sources.tables import read_table

COLS = ["product_key", "product_id", "product_name", "price_each", "last_update_date", "active_status", "action_flag"]


def _rows(df):
    return sorted(tuple(r) for r in df.select(*COLS).collect())


def _expected(rows):
    return sorted(tuple(r[c] for c in COLS) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_catalog_matches_sequential(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    dim = jobs.single_run(spark, tables).product_dim.select(*COLS)
    base = [r.asDict() for r in dim.collect()]
    edits = read_table(spark, tables, "version_edits")
    got, rejected = catalog.edit_version_prices(dim, edits)
    exp_rows, exp_rejected = sim.apply_edits(base, [e.asDict() for e in edits.collect()])
    assert _rows(got) == _expected(exp_rows)
    assert sorted(r.seq for r in rejected.collect()) == sorted(exp_rejected)
    requests = read_table(spark, tables, "catalog_requests")
    plain = [q.asDict() for q in requests.collect()]
    for actions in [("change_price", "add_product"), ("change_price",), ("add_product",)]:
        got, rejected = catalog.apply_catalog_requests(dim, requests, actions)
        exp_rows, exp_rejected = sim.apply_requests(base, plain, actions)
        assert _rows(got) == _expected(exp_rows)
        assert sorted(r.seq for r in rejected.collect()) == sorted(exp_rejected)


def test_long_chains_of_edits_take_few_passes(spark, monkeypatch):
    # Invented edits: each names the version that the one before opened; some change nothing or name no version.
    base = [dict(zip(COLS, ("PK_0001", "PID_0001", "Cable", Decimal("1.00"), dt.datetime(2019, 1, 1), "Y", "I"), strict=True))]
    edits, key = [], 1
    for seq in range(1000):
        price = None if seq % 100 == 50 else Decimal(seq + 2)
        named = 1 if price is None else key + 5000 * (seq % 90 == 7)
        edits.append((seq, f"PK_{named:04d}", price, dt.datetime(2020, 1, 1) + dt.timedelta(hours=seq)))
        key += price is not None and seq % 90 != 7
    edits = spark.createDataFrame(edits, "seq long, product_key string, price_each decimal(10,2), edited_at timestamp_ntz")
    passes = []
    fold = catalog._fold_edits
    monkeypatch.setattr(catalog, "_fold_edits", lambda *a: passes.append(1) or fold(*a))
    dim = spark.createDataFrame([tuple(r.values()) for r in base], PRODUCT_DIMENSION)
    got, rejected = catalog.edit_version_prices(dim, edits)
    expected, refused = sim.apply_edits(base, [e.asDict() for e in edits.collect()])
    assert _rows(got) == _expected(expected)
    assert len(expected) > 900
    assert sorted(r.seq for r in rejected.collect()) == sorted(refused)
    assert len(passes) < 20, len(passes)
