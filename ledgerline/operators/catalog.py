"""Catalog maintenance: price edits of versions by key, price changes and new products by name.

Requests apply one by one in time order, but each request only depends on
the history of the product it names, so the whole request table is applied
at once:

* per product (a version key, or a lower-cased name) a window over its
  requests gives the price each request finds, and so whether it closes the
  active version and opens a new one;
* a running total over all requests in time order gives each new version its
  key, and each new product its id.

An edit may name a key that an earlier edit created, and which edit that is
depends on how many versions were opened before. So the edits that open a
version are guessed first, and edits are re-applied to the versions that follow
from the guess until it proves right. Whether an edit opens a version depends on
earlier edits only, so there is one right answer, and every pass settles at
least one more edit; edits that name ever newer keys are all guessed right.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.keys import PRODUCT_ID_PREFIX, VERSION_KEY_PREFIX, format_key, key_number
from ledgerline.functions.text import capitalize_words, trim_spaces
from ledgerline.operators.numbering import number_rows, running_total
from ledgerline.schemas import PRODUCT_COLUMNS
from ledgerline.session import materialize


def _max_number(dim: DataFrame, column: str, prefix: str) -> int:
    value = dim.agg(F.max(key_number(F.col(column), prefix))).first()[0]
    return int(value or 0)


def _differs(before, after):
    return before.isNotNull() & after.isNotNull() & (before != after)


# Edits by version key ---------------------------------------------------------


def edit_version_prices(dim: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply price edits (seq, product_key, price_each, edited_at) in (edited_at, seq) order.

    An edit of an active row with a different non-NULL price closes the row
    ('N') and adds a version with the next key, same product id and name, the
    new price, stamped edited_at, 'Y', 'U'. Any other edit overwrites the
    row's price in place, also by NULL. Returns (dimension, rejected edits).
    """
    dim = dim.select(*PRODUCT_COLUMNS)
    base_max = _max_number(dim, "product_key", VERSION_KEY_PREFIX)
    ordered = number_rows(
        edits.select("seq", "product_key", F.col("price_each").alias("new_price"), "edited_at"),
        ["edited_at", "seq"],
        name="e_no",
    )
    ordered = materialize(ordered)
    row = ["product_key", "price_each", "active_status", "created_no"]
    existing = dim.withColumn("created_no", F.lit(0).cast("long")).select(*row)

    def opening(applied: DataFrame) -> DataFrame:
        return applied.where(F.col("e_no") == F.col("e_star")).select(*ordered.columns)

    # The guess: of the edits that name a key not used yet, the first one of each key opens a version.
    first = Window.partitionBy("product_key").orderBy("e_no")
    newer = ordered.where(key_number(F.col("product_key"), VERSION_KEY_PREFIX) > base_max)
    newer = newer.withColumn("_nth", F.row_number().over(first)).where("_nth = 1 and new_price is not null")
    openers = materialize(opening(_fold_edits(existing, ordered)).unionByName(newer.drop("_nth")))
    while True:
        created = number_rows(openers, ["e_no"], name="_j").select(
            format_key(VERSION_KEY_PREFIX, F.lit(base_max) + F.col("_j")).alias("product_key"),
            F.col("product_key").alias("edited_key"),
            F.col("new_price").cast("decimal(10,2)").alias("price_each"),
            F.col("edited_at").alias("last_update_date"),
            F.lit("Y").alias("active_status"),
            F.lit("U").alias("action_flag"),
            F.col("e_no").alias("created_no"),
        )
        created = materialize(created)
        applied = materialize(_fold_edits(existing.unionByName(created.select(*row)), ordered))
        found = opening(applied)
        changed = found.join(openers, "e_no", "left_anti").select("e_no").union(openers.join(found, "e_no", "left_anti").select("e_no"))
        if changed.isEmpty():
            break
        openers = materialize(found)
    # New versions take id and name from the row at the start of their chain of edits.
    starts = _chain_starts(created.select("product_key", F.col("edited_key").alias("start")))
    named = dim.select(F.col("product_key").alias("start"), "product_id", "product_name")
    new_rows = created.drop("edited_key", "created_no").join(starts, "product_key").join(named, "start")
    targets = dim.unionByName(new_rows.select(*PRODUCT_COLUMNS))
    per_key = applied.groupBy("product_key").agg(
        F.max("e_star").alias("e_star"),
        F.max_by("new_price", "e_no").alias("last_price"),
        F.max("e_no").alias("last_no"),
        F.max(F.when(F.col("e_no") == F.col("e_star"), F.col("prev_price"))).alias("closing_price"),
    )
    out = targets.join(per_key, "product_key", "left")
    edited = F.col("last_no").isNotNull()
    closed = F.col("e_star").isNotNull()
    price = (
        F.when(~edited, F.col("price_each"))
        .when(closed & (F.col("last_no") == F.col("e_star")), F.col("closing_price"))
        .otherwise(F.col("last_price"))
    )
    final = out.select(
        "product_key",
        "product_id",
        "product_name",
        price.cast("decimal(10,2)").alias("price_each"),
        "last_update_date",
        F.when(closed, F.lit("N")).otherwise(F.col("active_status")).alias("active_status"),
        "action_flag",
    )
    valid = applied.select("seq")
    rejected = ordered.join(valid, "seq", "left_anti").select("seq", F.lit("unknown product_key").alias("reason"))
    return final, rejected


def _chain_starts(links: DataFrame) -> DataFrame:
    """Follow links (product_key, start) to their ends; every round doubles the steps that each has gone."""
    while True:
        links = materialize(links)
        onward = links.select(F.col("product_key").alias("start"), F.col("start").alias("further"))
        if links.join(onward, "start", "left_semi").isEmpty():
            return links
        links = links.join(onward, "start", "left").select("product_key", F.coalesce("further", "start").alias("start"))


def _fold_edits(targets: DataFrame, ordered: DataFrame) -> DataFrame:
    """Edits joined to the row they find (existing at their time), with the price each finds.

    e_star is the first edit of a key that versions it: the row is active and
    the found and new prices differ, both non-NULL. Later edits of that key
    overwrite the closed row in place.
    """
    t = targets.select("product_key", F.col("price_each").alias("row_price"), "active_status", "created_no")
    applied = ordered.join(t, "product_key", "inner").where(F.col("e_no") > F.col("created_no"))
    w = Window.partitionBy("product_key").orderBy("e_no")
    prev = F.when(F.row_number().over(w) == 1, F.col("row_price")).otherwise(F.lag("new_price").over(w))
    applied = applied.withColumn("prev_price", prev)
    versions = (F.col("active_status") == "Y") & _differs(F.col("prev_price"), F.col("new_price"))
    return applied.withColumn(
        "e_star", F.min(F.when(versions, F.col("e_no"))).over(Window.partitionBy("product_key"))
    )


# Requests by name ------------------------------------------------------------


def request_name(c):
    """A request's product name as compared: outer U+0020 spaces removed, lower-cased."""
    return F.lower(trim_spaces(c))


def apply_catalog_requests(
    dim: DataFrame,
    requests: DataFrame,
    actions: tuple[str, ...] = ("change_price", "add_product"),
) -> tuple[DataFrame, DataFrame]:
    """Apply by-name requests (seq, action, product_name, price_each, requested_at) in time order.

    change_price: every active version whose lower-cased name equals the
    request's gets the price as a version edit would, in key order, stamped
    requested_at; a NULL or unknown name rejects the request.
    add_product: rejected for a NULL name or the name of an active version;
    otherwise a version with the next key and the next product id, the name
    trimmed and capitalized, 'Y', 'I'.
    Only requests whose action is in `actions` are applied; others are ignored.
    Returns (dimension, rejected requests with reason).
    """
    dim = dim.select(*PRODUCT_COLUMNS)
    key_max = _max_number(dim, "product_key", VERSION_KEY_PREFIX)
    pid_max = _max_number(dim, "product_id", PRODUCT_ID_PREFIX)

    reqs = requests.where(F.col("action").isin(*actions)).select(
        "seq", "action", "product_name", F.col("price_each").alias("new_price"), "requested_at",
        request_name(F.col("product_name")).alias("name_key"),
    )
    reqs = materialize(number_rows(reqs, ["requested_at", "seq"], name="r_no"))

    active = dim.where(F.col("active_status") == "Y").select(
        F.lower("product_name").alias("name_key"),
        F.col("product_key").alias("lineage"),
        key_number(F.col("product_key"), VERSION_KEY_PREFIX).alias("lineage_key_no"),
        F.col("price_each").alias("initial_price"),
        F.lit(0).cast("long").alias("born_no"),
    )
    existing = active.groupBy("name_key").agg(F.count(F.lit(1)).alias("m"))
    named = reqs.join(existing, "name_key", "left").withColumn("m", F.coalesce("m", F.lit(0)))
    first_add = named.where((F.col("action") == "add_product") & (F.col("m") == 0) & F.col("name_key").isNotNull())
    first_add = first_add.groupBy("name_key").agg(F.min("r_no").alias("first_add_no"))
    named = named.join(first_add, "name_key", "left")

    is_change = F.col("action") == "change_price"
    known = (F.col("m") > 0) | F.coalesce(F.col("first_add_no") < F.col("r_no"), F.lit(False))
    reason = (
        F.when(F.col("name_key").isNull(), F.lit("no product name"))
        .when(is_change & ~known, F.lit("unknown product"))
        .when(
            ~is_change & ((F.col("m") > 0) | F.coalesce(F.col("first_add_no") != F.col("r_no"), F.lit(True))),
            F.lit("product exists"),
        )
    )
    classified = materialize(named.withColumn("reason", reason))
    rejected = classified.where(F.col("reason").isNotNull()).select("seq", "reason")
    accepted = classified.where(F.col("reason").isNull())
    changes = accepted.where(is_change)
    adds = accepted.where(~is_change)

    # Lineages: active versions at the start, and products added by requests.
    added = adds.select(
        "name_key",
        F.concat(F.lit("add:"), F.col("seq").cast("string")).alias("lineage"),
        F.lit(None).cast("long").alias("lineage_key_no"),
        F.col("new_price").alias("initial_price"),
        F.col("r_no").alias("born_no"),
    )
    lineages = active.unionByName(added)

    # The price each accepted change finds: the lineage's initial price for the
    # first change of the name, the previous change's price afterwards.
    w_name = Window.partitionBy("name_key").orderBy("r_no")
    changes = changes.withColumn("ch_idx", F.row_number().over(w_name)).withColumn(
        "prev_change_price", F.lag("new_price").over(w_name)
    )
    pairs = changes.join(lineages, "name_key", "inner").where(F.col("r_no") > F.col("born_no"))
    pairs = pairs.withColumn(
        "_first_of_lineage", F.row_number().over(Window.partitionBy("lineage").orderBy("r_no")) == 1
    )
    pairs = pairs.withColumn(
        "found_price", F.when(F.col("_first_of_lineage"), F.col("initial_price")).otherwise(F.col("prev_change_price"))
    ).withColumn("versioned", _differs(F.col("found_price"), F.col("new_price")))
    # Lineages versioned by their first change move after the others in key order.
    pairs = pairs.withColumn(
        "moved_first",
        F.coalesce(
            F.max(F.when(F.col("_first_of_lineage"), F.col("versioned"))).over(Window.partitionBy("lineage")),
            F.lit(False),
        ),
    )
    pairs = materialize(pairs)

    # New keys per request: versions opened by a change, or the added product.
    opened = pairs.where(F.col("versioned")).groupBy("r_no").agg(F.count(F.lit(1)).alias("c"))
    opened = opened.unionByName(adds.select("r_no", F.lit(1).cast("long").alias("c")))
    offsets = running_total(opened, F.col("c"), ["r_no"], name="_through")
    offsets = offsets.withColumn("key_base", F.lit(key_max) + F.col("_through") - F.col("c")).select("r_no", "key_base")

    w_req = Window.partitionBy("r_no").orderBy(F.col("moved_first").cast("int"), F.col("lineage_key_no"))
    new_versions = (
        pairs.where(F.col("versioned"))
        .join(offsets, "r_no", "inner")
        .withColumn("_k", F.row_number().over(w_req))
        .withColumn("key_no", F.col("key_base") + F.col("_k"))
    )
    add_ids = number_rows(adds.select("r_no"), ["r_no"], name="_pid_no")
    add_rows = (
        adds.join(offsets, "r_no", "inner")
        .join(add_ids, "r_no", "inner")
        .select(
            F.concat(F.lit("add:"), F.col("seq").cast("string")).alias("lineage"),
            format_key(VERSION_KEY_PREFIX, F.col("key_base") + 1).alias("product_key"),
            format_key(PRODUCT_ID_PREFIX, F.lit(pid_max) + F.col("_pid_no")).alias("product_id"),
            capitalize_words(trim_spaces(F.col("product_name"))).alias("product_name"),
            F.col("new_price").alias("price_each"),
            F.col("requested_at").alias("last_update_date"),
            F.lit("Y").alias("active_status"),
            F.lit("I").alias("action_flag"),
            F.col("r_no").alias("opened_no"),
        )
    )
    # Every lineage's first version: the active row it started from, or the added row.
    starts = dim.where(F.col("active_status") == "Y").select(
        F.col("product_key").alias("lineage"), *PRODUCT_COLUMNS, F.lit(0).cast("long").alias("opened_no")
    ).unionByName(add_rows)
    lineage_info = starts.select("lineage", "product_id", "product_name")
    opened_rows = new_versions.select("lineage", "key_no", "new_price", "requested_at", "r_no").join(
        lineage_info, "lineage", "inner"
    ).select(
        "lineage",
        format_key(VERSION_KEY_PREFIX, F.col("key_no")).alias("product_key"),
        "product_id",
        "product_name",
        F.col("new_price").alias("price_each"),
        F.col("requested_at").alias("last_update_date"),
        F.lit("Y").alias("active_status"),
        F.lit("U").alias("action_flag"),
        F.col("r_no").alias("opened_no"),
    )
    versions = starts.unionByName(opened_rows)

    # Final price and status of each version of a lineage: a version closed by
    # a later change keeps the price that change found; the last version takes
    # the last change's price when a change came after it.
    closings = pairs.where(F.col("versioned")).select("lineage", F.col("r_no").alias("close_no"), "found_price")
    last_change = pairs.groupBy("lineage").agg(
        F.max("r_no").alias("last_no"), F.max_by("new_price", "r_no").alias("last_price")
    )
    w_lin = Window.partitionBy("lineage").orderBy("opened_no")
    versions = versions.withColumn("close_no", F.lead("opened_no").over(w_lin))
    versions = versions.join(closings, ["lineage", "close_no"], "left").join(last_change, "lineage", "left")
    is_open = F.col("close_no").isNull()
    price = (
        F.when(~is_open, F.col("found_price"))
        .when(F.col("last_no") > F.col("opened_no"), F.col("last_price"))
        .otherwise(F.col("price_each"))
    )
    final_versions = versions.select(
        "product_key",
        "product_id",
        "product_name",
        price.cast("decimal(10,2)").alias("price_each"),
        "last_update_date",
        F.when(is_open, F.col("active_status")).otherwise(F.lit("N")).alias("active_status"),
        "action_flag",
    )
    untouched = dim.where(F.col("active_status") != "Y")
    return untouched.unionByName(final_versions), rejected
