"""Cohorts, price periods, demand, repaired addresses and double entries against plain row-by-row versions."""

import datetime as dt
import os
import re
from decimal import Decimal

import pytest

from ledgerline.operators import addresses
from ledgerline.plans.jobs import single_run

SALES = "load_id long, order_id int, product_name string, location_name string, time_id string, quantity_ordered int, total_sales decimal(21,2)"


def sale(day, product="Cable", place="1 Elm St", quantity=1, total="5.00"):
    time_id = f"D{day:%Y}{(day.month + 5) // 6:02}{(day.month + 2) // 3:02}{day:%m%d}"
    return (1, 1, product, place, time_id, quantity, None if total is None else Decimal(total))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def cleaned(spark, data_root, request):
    return single_run(spark, os.path.join(data_root, request.param)).cleaned


def words(text):
    found = [w for w in re.split("[, ]", text.lower()) if w]
    return tuple(found[:-1] if found[-1:] == ["usa"] else found)


def repaired(counts):
    standard = {}
    for text in counts:
        parts = text.split(", ")
        neat = len(parts) == 3 and text.count(",") == 2 and all(p and p == p.strip(" ") for p in parts[:2])
        if neat and re.fullmatch("[A-Z]{2} [0-9]{5}", parts[2]):
            standard[text] = words(text)
    out = {}
    for text in counts:
        same = [s for s, w in standard.items() if w == words(text)]
        longer = [s for s, w in standard.items() if w[:-1] == words(text)]
        if not same and len({standard[s][-1] for s in longer}) == 1:
            same = longer
        out[text] = min(same, key=lambda s: (-counts[s], s.encode()), default=None)
    return out


def test_repaired_addresses_of_odd_texts(spark):
    # Invented addresses, many deliberately malformed.
    texts = {
        "1 Elm St, Boston, MA 02215": 3, "1 elm st,Boston MA 02215 USA": 1, "1 Elm St, Boston, MA": 2, "1 ELM ST, Boston, MA 02215": 3,
        "2 Oak St, Austin, TX 73301": 1, "2 Oak St, Austin, TX 73302": 1, "2 Oak St, Austin, TX": 1, "2 Oak St, Austin, TX 73301\n": 1,
        "": 1, "usa": 2, ", ,": 1, "3 Ash St,  Dallas, TX 75001": 1, "3 Ash St, Dallas, tx 75001": 1,
    }
    lines = spark.createDataFrame([(t,) for t, n in texts.items() for _ in range(n)], "purchase_address string")
    got = {r.purchase_address: (r.standard_address, r.lines) for r in addresses.repair_addresses(lines).collect()}
    assert got == {t: (s, texts[t]) for t, s in repaired(texts).items()}
    assert got["1 Elm St, Boston, MA"][0] == got["1 elm st,Boston MA 02215 USA"][0] == "1 ELM ST, Boston, MA 02215"
    assert got["2 Oak St, Austin, TX"][0] is None
