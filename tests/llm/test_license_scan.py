"""License scans against a plain version; the texts are made up for the test."""

import random
import re

import pytest

from dockflow.llm.license_scan import PHRASES, TEMPLATES, find_licenses

SCHEMA = "doc_id long, text string, words array<string>, row int, at int, label string"


def words_of(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)


def plain_scan(doc, text):
    """Every phrase at every word, and every template against every block."""
    words = words_of(text)
    places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
    half = max(len(words_of(t)) for t in [*TEMPLATES, *PHRASES])
    labels, score = {label for _, label in places}, 1.0 if places else 0.0
    for template, label in TEMPLATES.items():
        own = set(words_of(template))
        for at in range(0, len(words), half):
            share = len(own & set(words[at : at + 2 * half])) / len(own)
            if share >= 0.8:
                labels.add(label)
                score = max(score, share)
    starts = [k for k, _ in places]
    base = ",".join(sorted({label for _, label in places}))
    return (doc, len(words), len(places), min(starts, default=None), max(starts, default=None), base, ",".join(sorted(labels)), score)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    common = "the of is under mit license general public apache version to any free copy by 4 0 naïve Ünder".split()
    filler = lambda n: " ".join(rng.choices(common, k=n))
    notices = []
    for template in TEMPLATES:
        words = template.split()
        for drop in range(0, len(words), 3):  # a notice with ever more words changed
            notices.append(filler(rng.randint(0, 90)) + " " + " ".join("other" if k % len(words) < drop else w for k, w in enumerate(words)) + "\n" + filler(20))
    return [None, "", " .\x00\n", "MIT", "The MIT\nLicense", "MIT-LICENSE. mit license", "Kit license", filler(5000), *notices, *(filler(rng.randint(1, 60)) for _ in range(40))]


def test_scan_matches_a_plain_version(spark, texts):
    df = spark.createDataFrame([(k, t, ["a"], 1, 2, "x") for k, t in enumerate(texts)], SCHEMA).repartition(3)
    rows = sorted(tuple(r) for r in find_licenses(df).collect())
    assert rows == [plain_scan(k, t) for k, t in enumerate(texts)]
    assert len({r[6] for r in rows}) > 6


def test_templates_are_found_without_phrases(spark):
    text = "made up. " + next(t for t, label in TEMPLATES.items() if label == "bsd").upper().replace(" ", "\n * ")
    row = find_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.labels, row.base_labels, row.n_base, row.score) == ("bsd", "", 0, 1.0)


def test_repeated_rows_and_empty_tables(spark):
    assert find_licenses(spark.createDataFrame([], SCHEMA)).collect() == []
    twice = spark.createDataFrame([(1, "Apache License", None, None, None, None)] * 2 + [(None, None, None, None, None, None)], SCHEMA)
    assert sorted((r.doc_id or 0, r.n_base, r.labels) for r in find_licenses(twice).collect()) == [(0, 0, ""), (1, 1, "apache"), (1, 1, "apache")]


def test_no_python_runs_in_the_plan(spark, texts):
    from tests.compare import formatted_plan

    plan = formatted_plan(find_licenses(spark.createDataFrame([(1, "x")], "doc_id long, text string")))
    assert "Python" not in plan and "Arrow" not in plan
