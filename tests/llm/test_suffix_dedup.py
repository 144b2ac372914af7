"""Suffix order, common prefixes and strings shared across shards against plain Python."""

from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest

from dockflow.llm import suffix_dedup


@pytest.mark.parametrize("texts", [[b""], [b"a"], [b"banana", b"ananas", b"", b"banana"], [b"ab" * 40, b"\0\0\0\0\0", b"ab" * 33 + b"\0"]])
def test_suffixes_and_their_common_prefixes(texts, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "LANES", 5)
    data = np.frombuffer(b"".join(texts), np.uint8)
    at = np.cumsum([0, *map(len, texts)])
    ends = np.repeat(at[1:], np.diff(at))
    suffixes = [bytes(data[k:end]) for k, end in enumerate(ends)]
    order = suffix_dedup.suffix_order(data, ends)
    assert order.tolist() == sorted(range(len(data)), key=lambda k: (suffixes[k], k))
    shared = [len(commonprefix([suffixes[a], suffixes[b]])) for a, b in zip(order, order[1:])]
    assert suffix_dedup.common_prefixes(data, ends, order).tolist() == [0, *shared][: len(data)]


def test_a_passage_in_very_many_texts_is_split_over_shards(spark):
    # Made-up texts: one passage with something else around it each time.
    rng = np.random.default_rng(5)
    letters = lambda n: bytes(rng.integers(97, 123, n, np.uint8)).decode()
    passage = letters(130)
    texts = [letters(int(rng.integers(0, 90))) + passage[int(rng.integers(0, 20)) :] + letters(60) for _ in range(60)] + [None, "", letters(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    data = [(t or "").encode() for t in texts]
    count = Counter(d[k : k + 100] for d in data for k in range(len(d) - 99))
    got = {r.doc_id: r.n_removed for r in suffix_dedup.remove_repeated_strings(docs, size=100, shard_spans=4).collect()}
    want = {i: len({k + j for k in range(len(d) - 99) if count[d[k : k + 100]] > 1 for j in range(100)}) for i, d in enumerate(data)}
    assert got == want and sum(want.values()) > 60 * 100
