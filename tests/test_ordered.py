"""Ordered picks and the bucketed previous-value window against brute force, on rows
made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from dockflow.operators.ordered import keep_first, keep_last, with_previous


def test_previous_value_matches_brute_force_with_a_hot_key(spark):
    rnd = random.Random(3)
    rows = []
    base = dt.datetime(2026, 10, 1)
    for i in range(3000):
        key = 1 if rnd.random() < 0.4 else rnd.randint(2, 30)  # key 1 is a hot key
        ts = base + dt.timedelta(seconds=rnd.randint(0, 3 * 86400))
        value = None if rnd.random() < 0.05 else rnd.randint(0, 40)
        rows.append((key, ts, i, value))
    df = spark.createDataFrame(rows, "k bigint, ts timestamp, seq int, v bigint").withColumn(
        "bucket", F.date_trunc("hour", "ts")
    )
    got = {r["seq"]: r["prev"] for r in with_previous(df, "k", ["ts", "seq"], "v", "bucket", "prev").collect()}
    expected = {}
    by_key = {}
    for key, ts, seq, value in rows:
        by_key.setdefault(key, []).append((ts, seq, value))
    for items in by_key.values():
        items.sort()
        prev = None
        for idx, (_, seq, value) in enumerate(items):
            expected[seq] = prev if idx else None
            prev = value
    assert got == expected


def test_keep_first_and_last_return_whole_rows(spark):
    df = spark.createDataFrame(
        [(1, 3, "c"), (1, 1, "a"), (1, 2, "b"), (2, 5, None)], "k int, o int, v string"
    )
    assert sorted(tuple(r) for r in keep_first(df, ["k"], ["o"]).collect()) == [(1, 1, "a"), (2, 5, None)]
    assert sorted(tuple(r) for r in keep_last(df, ["k"], ["o"]).collect()) == [(1, 3, "c"), (2, 5, None)]


def test_keep_first_of_repeats_equals_keep_first(spark):
    from dockflow.operators.ordered import keep_first_of_repeats

    rows = [(k % 7 if k % 11 else None, k % 3, k, f"v{k}") for k in range(60)] + [(1, 1, -5, "copy")] * 4
    df = spark.createDataFrame(rows, "a int, b int, o int, v string")
    want = sorted(map(repr, keep_first(df, ["a", "b"], ["o"]).collect()))
    got = sorted(map(repr, keep_first_of_repeats(df, ["a", "b"], ["o"]).collect()))
    assert got == want


def test_previous_value_with_null_keys(spark):
    rows = [(None, dt.datetime(2026, 1, 1, h), h, h * 10) for h in range(3)] + [
        (5, dt.datetime(2026, 1, 1, h), 10 + h, h) for h in range(3)
    ]
    df = spark.createDataFrame(rows, "k bigint, ts timestamp, seq int, v bigint").withColumn(
        "bucket", F.date_trunc("hour", "ts")
    )
    got = {r["seq"]: r["prev"] for r in with_previous(df, "k", ["ts", "seq"], "v", "bucket", "prev").collect()}
    assert got == {0: None, 1: 0, 2: 10, 10: None, 11: 0, 12: 1}
