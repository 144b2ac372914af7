"""Importance resampling against a plain version, over made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dockflow.llm.resampling import draw_like, hashed_runs

SCHEMA = "doc_id long, text string, score string, rank int, features string"


def words_of(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)


def runs_of(text, longest):
    words = words_of(text)
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain_draw(docs, target, longest, buckets, percent, min_words, seed):
    """The contract of the draw, one document after another."""
    bucket = lambda run: zlib.crc32(run.encode()) % buckets
    corpus = Counter(bucket(r) for _, t in docs for r in runs_of(t, longest))
    wanted = Counter(bucket(r) for t in target for r in runs_of(t, longest))
    S, T = corpus.total(), wanted.total()
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (S + buckets) / ((corpus[b] + 1) * (T + buckets))))
    rows = []
    for doc, text in docs:
        runs = runs_of(text, longest)
        weight = sum(gain(bucket(r)) for r in runs)
        h = int(hashlib.sha256(f"{seed}:{doc}".encode()).hexdigest()[:8], 16)
        rows.append([doc, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(words_of(text))])
    able = sorted((r for r in rows if r[4] >= min_words), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(able[: percent * len(able) // 100])}
    return sorted((d, n, w, s, rank.get(d)) for d, n, w, s, _ in rows)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeéÀÑ漢Z7", k=rng.randint(1, 6))) for _ in range(200)]
    made = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(120)]
    return [None, "", "\n\x00 \n", "The END", "x" * 5000, "a\x00b\nA-b c", *made, made[0], made[0]]


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_matches_a_plain_version(spark, texts, longest):
    docs = list(enumerate(texts))
    df = spark.createDataFrame([(i, t, "x", 1, "y") for i, t in docs], SCHEMA).repartition(5)
    target = spark.createDataFrame([(t,) for t in texts[5:25]], "text string")
    got = draw_like(df, target, longest=longest, buckets=97, percent=30, min_words=10)
    rows = sorted(tuple(r) for r in got.select("doc_id", "n_features", "weight", "score", "rank").collect())
    assert rows == plain_draw(docs, texts[5:25], longest, 97, 30, 10, 2024)
    assert sum(r[4] is not None for r in rows) > 20


def test_runs_of_words_stay_inside_their_text():
    n_words, text, bucket = hashed_runs([b"a b", None, b"c", b"d e f"], range(2, 3), 1 << 20)
    assert n_words.tolist() == [2, 0, 1, 3] and text.tolist() == [0, 3, 3]
    assert bucket.tolist() == [zlib.crc32(x) % (1 << 20) for x in (b"a b", b"d e", b"e f")]


def test_repeated_rows_and_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert draw_like(empty, empty).collect() == []
    twice = spark.createDataFrame([(1, "a b c", "", 1, "")] * 2 + [(None, "a", "", 1, ""), (2, None, "", 1, "")], SCHEMA)
    rows = draw_like(twice, empty, percent=100, min_words=1).orderBy(F.asc_nulls_last("rank")).collect()
    assert [r.rank for r in rows] == [1, 2, 3, None] and rows[-1].doc_id == 2
    assert sorted(r.doc_id or 0 for r in rows) == [0, 1, 1, 2]
