"""Type-2 history: one pass versus folding, point-in-time lookups and history checks.
The station lists here are made up for the tests."""

import datetime as dt
import random

from dockflow.operators import history as h
from dockflow.plans import marts

T = dt.datetime
LIST_SCHEMA = (
    "station_id bigint, captured_at timestamp, station_code string, name string, lat double, lon double, "
    "capacity bigint, rental_methods array<string>"
)


def lists(spark, rows):
    return spark.createDataFrame(
        [(s, ts, "c", name, lat, 2.0, cap, ["KEY"]) for s, ts, name, cap, lat in rows], LIST_SCHEMA
    )


def versions(df):
    return sorted((r["station_id"], r["valid_from"], r["valid_to"], r["capacity"], r["lat"]) for r in df.collect())


def test_capacity_change_and_revert_open_three_versions(spark):
    t1, t2, t3 = T(2026, 10, 1), T(2026, 10, 2), T(2026, 10, 3)
    df = lists(spark, [(1, t1, "A", 20, 48.0), (1, t2, "A", 25, 48.0), (1, t3, "A", 20, 48.0)])
    assert versions(marts.station_history(df)) == [
        (1, t1, t2, 20, 48.0), (1, t2, t3, 25, 48.0), (1, t3, None, 20, 48.0)]


def test_untracked_change_keeps_the_old_version(spark):
    t1, t2 = T(2026, 10, 1), T(2026, 10, 2)
    df = lists(spark, [(1, t1, "A", 20, 48.0), (1, t2, "A", 20, 48.5)])
    assert versions(marts.station_history(df)) == [(1, t1, None, 20, 48.0)]


def test_null_capacity_differs_from_a_value_and_equals_null(spark):
    t = [T(2026, 10, d) for d in range(1, 5)]
    df = lists(spark, [(1, t[0], "A", 20, 1.0), (1, t[1], "A", None, 1.0), (1, t[2], "A", None, 1.0),
                       (1, t[3], "A", 20, 1.0)])
    assert [v[1] for v in versions(marts.station_history(df))] == [t[0], t[1], t[3]]


def _random_lists(spark, seed):
    rnd = random.Random(seed)
    rows = []
    captures = [T(2026, 10, 1) + dt.timedelta(hours=6 * i) for i in range(12)]
    for cap in captures:
        for station in range(1, 8):
            if rnd.random() < 0.2:
                continue  # missing from this capture
            name = rnd.choice(["Gare", "Gare ", "GARE", None])
            capacity = rnd.choice([20, 25, None])
            rows.append((station, cap, name, capacity, rnd.random()))
            if rnd.random() < 0.1:
                rows.append((station, cap, name, capacity, rows[-1][4]))  # identical repeat
    rnd.shuffle(rows)
    return lists(spark, rows), captures


def test_one_pass_history_equals_folding_captures_one_by_one(spark):
    df, captures = _random_lists(spark, 7)
    whole = marts.station_history(df)
    present = sorted({r[0] for r in df.select("captured_at").distinct().collect()})
    folded = marts.station_history(df.where(df.captured_at == present[0]))
    for cap in present[1:]:
        incoming = df.where(df.captured_at == cap).drop("captured_at")
        folded = h.scd2_apply(folded, incoming, "station_id", marts.TRACKED, cap)
        folded = spark.createDataFrame(folded.collect(), folded.schema)
    assert versions(folded) == versions(whole)
    ids = {r["version_id"] for r in whole.collect()}
    assert len(ids) == whole.count()


def test_extend_equals_one_pass(spark):
    df, _ = _random_lists(spark, 11)
    cut = T(2026, 10, 2, 12)
    early = marts.station_history(df.where(df.captured_at <= cut))
    extended = h.scd2_extend(early, df.where(df.captured_at > cut), "station_id", marts.TRACKED, "captured_at")
    assert versions(extended) == versions(marts.station_history(df))


def test_detect_changes_labels(spark):
    t1, t2 = T(2026, 10, 1), T(2026, 10, 2)
    hist = marts.station_history(lists(spark, [(1, t1, "A", 20, 1.0), (2, t1, "B", 20, 1.0)]))
    incoming = lists(spark, [(1, t2, "A", 20, 9.0), (2, t2, "B ", 20, 1.0), (3, t2, "C", 5, 1.0)])
    got = {r["station_id"]: r["change"] for r in
           h.detect_changes(h.current_versions(hist), incoming, "station_id", marts.TRACKED).collect()}
    assert got == {1: "unchanged", 2: "changed", 3: "new"}


def test_point_in_time_join_backdates_first_version(spark):
    t1, t2 = T(2026, 10, 1), T(2026, 10, 5)
    dim = marts.station_dimension(marts.station_history(lists(spark, [(1, t1, "A", 20, 1.0), (1, t2, "A", 30, 1.0)])))
    facts = spark.createDataFrame(
        [(1, T(2026, 9, 1)), (1, t2), (1, T(2026, 10, 3)), (2, t2)], "station_id bigint, ingested_at timestamp"
    )
    got = sorted((r["station_id"], r["ingested_at"], r["capacity"]) for r in marts.readings_with_versions(facts, dim).collect())
    assert got == [(1, T(2026, 9, 1), 20), (1, T(2026, 10, 3), 20), (1, t2, 30), (2, t2, None)]


def test_overlapping_versions_found(spark):
    rows = [(1, T(2026, 1, 1), T(2026, 2, 1), "a"), (1, T(2026, 2, 1), None, "b"),
            (2, T(2026, 1, 1), T(2026, 3, 1), "c"), (2, T(2026, 2, 1), None, "d")]
    hist = spark.createDataFrame(rows, "station_id bigint, valid_from timestamp, valid_to timestamp, version_id string")
    got = [tuple(r) for r in h.overlapping_versions(hist, "station_id").collect()]
    assert got == [(2, T(2026, 1, 1), T(2026, 2, 1))]


def test_change_log_names_changed_columns(spark):
    t1, t2, t3 = T(2026, 10, 1), T(2026, 10, 2), T(2026, 10, 3)
    df = lists(spark, [(1, t1, "A", 20, 1.0), (1, t2, "A", 20, 2.0), (1, t3, "B", 20, 2.0)])
    log = h.change_log(df, "station_id", "captured_at", ["station_code", "name", "lat", "lon", "capacity", "rental_methods"],
                       marts.TRACKED)
    got = sorted((r["captured_at"], list(r["changed"]), r["tracked"]) for r in log.collect())
    assert got == [(t2, ["lat"], False), (t3, ["name"], True)]


def test_overlapping_versions_match_all_pairs_brute_force(spark):
    rnd = random.Random(5)
    rows = []
    for station in range(1, 6):
        for i in range(12):
            start = T(2026, 1, 1) + dt.timedelta(hours=rnd.randint(0, 60))
            end = None if rnd.random() < 0.15 else start + dt.timedelta(hours=rnd.randint(0, 10))
            rows.append((station, start, end, f"v{station}-{i}"))
    hist = spark.createDataFrame(rows, "station_id bigint, valid_from timestamp, valid_to timestamp, version_id string")
    far = T(9999, 12, 31)
    want = []
    for a in rows:
        for b in rows:
            if a[0] != b[0] or a[3] == b[3]:
                continue
            if not (a[1] < b[1] or (a[1] == b[1] and a[3] < b[3])):
                continue
            if max(a[1], b[1]) < min(a[2] or far, b[2] or far):
                want.append((a[0], a[1], b[1]))
    got = [tuple(r) for r in h.overlapping_versions(hist, "station_id").collect()]
    assert sorted(got) == sorted(want)


def test_an_older_list_is_refused(spark):
    import pytest

    t1, t2 = T(2026, 10, 1), T(2026, 10, 5)
    hist = marts.station_history(lists(spark, [(1, t1, "A", 20, 1.0), (1, t2, "A", 30, 1.0)]))
    with pytest.raises(ValueError):
        h.ensure_newer(hist, T(2026, 10, 3))
    h.ensure_newer(hist, T(2026, 10, 6))
    with pytest.raises(ValueError):  # the list of the 7th changed nothing, but was applied
        h.ensure_newer(hist, T(2026, 10, 6), applied=T(2026, 10, 7))
