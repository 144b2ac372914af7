"""Line deduplication: recall of near copies, links against brute force, short lines."""

import random

import numpy as np
import pytest

from dockflow.llm import line_dedup
from dockflow.llm.line_dedup import alike, alike_links, remove_repeated_lines


def removed(spark, texts):
    rows = remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return {r.doc_id: r for r in rows}


def test_near_copies_are_found_whatever_their_length(spark):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(5000)]
    texts, pairs = [], {}
    for size in (10, 20, 50):
        for changes in (1, 2):
            for _ in range(60):
                words = rng.choices(vocabulary, k=size)
                near = list(words)
                for k in rng.sample(range(size), changes):
                    near[k] = rng.choice(vocabulary)
                if alike(" ".join(words), " ".join(near)):
                    pairs.setdefault((size, changes), []).append(len(texts) + 1)
                texts += [" ".join(words), " ".join(near)]
    got = removed(spark, texts)
    assert all(got[k].n_removed == 0 for k in range(0, len(texts), 2))
    for (size, changes), copies in pairs.items():
        share = sum(got[k].n_removed for k in copies) / len(copies)
        assert share >= (1 if changes == 1 or size > 10 else 0.3), (size, changes, share)


def test_links_connect_what_brute_force_connects():
    rng = random.Random(1)
    for _ in range(60):
        texts = ["".join(rng.choices("ab", k=rng.randint(4, 9))) for _ in range(12)]
        def groups(links):
            label = list(range(len(texts)))
            for a, b in links:
                label = [label[a] if x == label[b] else x for x in label]
            return {frozenset(i for i, x in enumerate(label) if x == y) for y in label}
        every = [(a, b) for a in range(12) for b in range(a) if alike(texts[a], texts[b])]
        assert groups(alike_links(texts)) == groups(every) and len(alike_links(texts)) < 12


def test_short_lines_and_lines_without_spaces_go_as_exact_copies(spark):
    texts = ["All rights reserved.\n其实这是一个没有空格的长句子\n---\n\nown", "---\nALL rights reserved\n其实这是一个没有空格的长句子\n\nother", "all rights\nrights reserved"]
    got = removed(spark, texts)
    assert [got[k].kept_text for k in range(3)] == [texts[0], "---\n\nother", texts[2]]


@pytest.mark.parametrize("common", [1000, 5])
def test_many_spellings_of_one_line_leave_one(spark, monkeypatch, common):
    monkeypatch.setattr(line_dedup, "COMMON_PART", common)
    line = "your order {} was sent to the address that you gave us in the morning"
    texts = [line.format(k * 7919) for k in range(300)] + ["your order was sent to someone else"]
    got = removed(spark, texts)
    assert [k for k in got if not got[k].n_removed] == [0, 300]


def test_many_lines_with_only_a_phrase_in_common_are_compared_in_blocks(monkeypatch):
    rng = random.Random(5)
    texts = ["".join(rng.choices("abcdefgh é", k=rng.randint(40, 150))) + " for further details see below" for _ in range(250)]
    texts += [text[:30] + "x" + text[31:] for text in texts[::10]]
    compared = []
    monkeypatch.setattr(line_dedup, "alike", lambda a, b: compared.append(1) or alike(a, b))
    assert {frozenset(pair) for pair in alike_links(texts)} == {frozenset((10 * k, 250 + k)) for k in range(25)}
    assert len(compared) < 10 * len(texts)


def test_least_edits_is_the_edit_distance_of_small_alphabets():
    rng = random.Random(6)
    texts = ["".join(rng.choices("abcd", k=rng.randint(1, 200))) for _ in range(20)]
    data, at = np.frombuffer("".join(texts).encode(), np.uint8).astype(np.int64) - 97, np.cumsum([0, *map(len, texts)])
    own, other = np.divmod(np.arange(400), 20)
    assert line_dedup.least_edits(data, at, own, other).tolist() == [line_dedup.edit_distance(texts[a], texts[b]) for a, b in zip(own, other)]
