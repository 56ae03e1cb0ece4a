import random

from pyspark.sql import functions as F

from ledgerline.operators.numbering import number_rows, prior_max, running_total


def test_number_rows_matches_sort(spark):
    rng = random.Random(7)
    # One hot group holds most rows, as a skewed key would.
    rows = [(i, "hot" if rng.random() < 0.6 else f"g{rng.randint(0, 20)}", rng.randint(0, 1000)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, grp string, v int").repartition(7)
    for parts in (1, 3, 11):
        got = {r.id: r.n for r in number_rows(df, ["v", "id"], ["grp"], name="n", partitions=parts).collect()}
        expected = {}
        by_group = {}
        for r in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
            by_group[r[1]] = by_group.get(r[1], 0) + 1
            expected[r[0]] = by_group[r[1]]
        assert got == expected


def test_number_rows_descending_and_nulls(spark):
    df = spark.createDataFrame([(1, None), (2, "b"), (3, "a"), (4, "c")], "id long, k string")
    got = {r.id: r.n for r in number_rows(df, [F.col("k").desc_nulls_last()], name="n").collect()}
    assert got == {4: 1, 2: 2, 3: 3, 1: 4}


def test_running_total_and_prior_max(spark):
    rows = [(i, (i * 37) % 11 - 3) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v long")
    totals = {r.id: r.t for r in running_total(df, F.col("v"), ["id"], name="t", partitions=5).collect()}
    acc = 0
    for i, v in rows:
        acc += v
        assert totals[i] == acc
    maxes = {r.id: r.m for r in prior_max(df, F.col("v"), ["id"], name="m", partitions=5).collect()}
    best = None
    for i, v in rows:
        assert maxes[i] == best
        best = v if best is None else max(best, v)
