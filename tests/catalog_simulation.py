"""Sequential, one-request-at-a-time application of catalog requests, as a brute-force check."""

import re


def _num(key, prefix):
    m = re.fullmatch(re.escape(prefix) + r"([0-9]+)", key or "")
    return int(m.group(1)) if m else None


def _fmt(prefix, n):
    return f"{prefix}{n:04d}"


def capitalize(text):
    out, start = [], True
    for ch in text:
        if ch.isalpha() or ch.isdecimal():
            out.append(ch.upper() if start else ch.lower())
            start = False
        else:
            out.append(ch)
            start = True
    return "".join(out)


def _version(rows, row, price, stamp):
    top = max(_num(r["product_key"], "PK_") or 0 for r in rows) if rows else 0
    row["active_status"] = "N"
    rows.append(
        dict(product_key=_fmt("PK_", top + 1), product_id=row["product_id"], product_name=row["product_name"],
             price_each=price, last_update_date=stamp, active_status="Y", action_flag="U")
    )


def _edit(rows, row, price, stamp):
    old = row["price_each"]
    if row["active_status"] == "Y" and old is not None and price is not None and old != price:
        _version(rows, row, price, stamp)
    else:
        row["price_each"] = price


def apply_edits(dim, edits):
    rows = [dict(r) for r in dim]
    rejected = []
    for e in sorted(edits, key=lambda e: (e["edited_at"], e["seq"])):
        match = [r for r in rows if r["product_key"] == e["product_key"]]
        if not match:
            rejected.append(e["seq"])
            continue
        _edit(rows, match[0], e["price_each"], e["edited_at"])
    return rows, rejected


def apply_requests(dim, requests, actions):
    rows = [dict(r) for r in dim]
    rejected = []
    for q in sorted(requests, key=lambda q: (q["requested_at"], q["seq"])):
        if q["action"] not in actions:
            continue
        name = q["product_name"].strip(" ").lower() if q["product_name"] is not None else None
        active = sorted(
            [r for r in rows if r["active_status"] == "Y" and r["product_name"].lower() == name],
            key=lambda r: r["product_key"],
        ) if name is not None else []
        if q["action"] == "change_price":
            if not active:
                rejected.append(q["seq"])
                continue
            for r in active:
                _edit(rows, r, q["price_each"], q["requested_at"])
        else:
            if name is None or active:
                rejected.append(q["seq"])
                continue
            top = max(_num(r["product_key"], "PK_") or 0 for r in rows) if rows else 0
            pid = max(_num(r["product_id"], "PID_") or 0 for r in rows) if rows else 0
            rows.append(
                dict(product_key=_fmt("PK_", top + 1), product_id=_fmt("PID_", pid + 1),
                     product_name=capitalize(q["product_name"].strip(" ")), price_each=q["price_each"],
                     last_update_date=q["requested_at"], active_status="Y", action_flag="I")
            )
    return rows, rejected


def _set_flags(rows):
    for product in {r["product_id"] for r in rows}:
        own = sorted((r for r in rows if r["product_id"] == product), key=lambda r: (r["last_update_date"], _num(r["product_key"], "PK_")))
        for r in own:
            r["active_status"] = "Y" if r is own[-1] else "N"
            r["action_flag"] = "I" if r is own[0] else "U"


def apply_calls_and_requests(calls, requests):
    """Calls are (time, load_id, price versions of the batch in key order); a call comes before requests of its time."""
    events = [(at, 0, load, versions) for at, load, versions in calls] + [(q["requested_at"], 1, q["seq"], q) for q in requests]
    rows, rejected = [], []
    for _, is_request, _, event in sorted(events, key=lambda e: e[:3]):
        if is_request:
            rows, refused = apply_requests(rows, [event], ("change_price", "add_product"))
            rejected += refused
            continue
        new = [v for v in event if not any((r["product_name"], r["price_each"]) == (v["product_name"], v["price_each"]) for r in rows)]
        ids = {r["product_name"]: r["product_id"] for r in rows}
        top = max((_num(i, "PID_") for i in ids.values()), default=0)
        for n, name in enumerate(sorted({v["product_name"] for v in new} - set(ids)), top + 1):
            ids[name] = _fmt("PID_", n)
        top = max((_num(r["product_key"], "PK_") for r in rows), default=0)
        rows += [{**v, "product_key": _fmt("PK_", n), "product_id": ids[v["product_name"]]} for n, v in enumerate(new, top + 1)]
        _set_flags(rows)
    return rows, rejected
