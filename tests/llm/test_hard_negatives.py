"""Hard negatives against brute force, over made-up vectors with odd rows and ties."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockflow.llm import hard_negatives as module
from dockflow.llm.hard_negatives import hard_negatives, inner_products

SCHEMA = "vec_id long, embedding array<double>, label int, id string, rank int, vector int"


def brute_force(rows, every, positives=5, negatives=5):
    """All scores of each anchor, in Python's integers."""
    able = {}
    for i, v, label in rows:
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v):
            able[i] = ([math.floor(256 * x) for x in v], label)
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for a, (vector, label) in able.items():
        if a % every:
            continue
        ranked = sorted((-score(vector, v), i, own) for i, (v, own) in able.items() if i != a)
        for p, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            near = [(i, -n) for n, i, own in ranked if own != label and 80 * -p <= 100 * -n <= 100 * -p][:negatives]
            out += [(a, positive, k + 1, i, -p, n) for k, (i, n) in enumerate(near)]
    return sorted(out)


def made_up_vectors(n=400, width=6):
    rng = random.Random(11)
    rows = [(i, [rng.gauss(0, 0.4) for _ in range(width)], rng.choice([0, 0, 0, 1, 2, 3])) for i in range(n)]
    same = [(n + k, rows[10][1], 1) for k in range(30)]  # ties
    odd = [(1001, None, 1), (1002, [0.5] * width, None), (1000, [None] * width, 1), (1010, [float("nan")] * width, 1), (1020, [float("inf")] * width, 0)]
    return rows + same + odd + [(1030, [0.3, 0.2], 1), (1040, [], 2), (None, [0.1] * width, 1), (1050, [3e9] + [1.0] * (width - 1), 2)]


@pytest.mark.parametrize("block", [4096, 37])
def test_negatives_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(module, "LEAST_ROWS", block)
    monkeypatch.setattr(module, "MOST_ROWS", block)
    rows = made_up_vectors()
    df = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA).repartition(3)
    got = sorted(tuple(r) for r in hard_negatives(df, F.col("vec_id") % 10 == 0).collect())
    assert got == brute_force(rows, 10) and len(got) > 400


def test_packed_products_are_exact():
    rng = np.random.default_rng(2)
    for low, high in [(-256, 256), (0, 1), (-5000, 4), (-(1 << 30), 1 << 30), (7, 8)]:
        a, b = (rng.integers(low, high, (n, 64)).astype(float) for n in (101, 7))
        want = [[int(sum(int(x) * int(y) for x, y in zip(r, s))) for s in b] for r in a]
        assert inner_products(a, b).tolist() == np.clip(np.array(want, object), -(1 << 63), (1 << 63) - 1).tolist()


def test_repeated_rows_and_empty_tables(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).collect() == []
    rows = [(0, [1.0], 0), (1, [1.0], 0), (2, [0.9], 1)]
    df = spark.createDataFrame([(*r, "", 0, 0) for r in rows * 3], SCHEMA)
    got = [tuple(r) for r in hard_negatives(df, F.col("vec_id") == 0).collect()]
    assert got == [(0, 1, 1, 2, 256 * 256, 256 * 230)]
