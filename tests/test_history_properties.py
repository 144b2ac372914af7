"""Laws of the type-2 history on generated station lists: folding captures one by one
equals the one-pass history; versions of a station never overlap and chain end to start.
The lists are generated, made up for the tests."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dockflow.operators import history as h
from dockflow.plans import marts

LIST_SCHEMA = (
    "station_id bigint, captured_at timestamp, station_code string, name string, lat double, lon double, "
    "capacity bigint, rental_methods array<string>"
)
BASE = dt.datetime(2026, 10, 1)

row = st.tuples(
    st.integers(1, 3),                                   # station
    st.integers(0, 5),                                   # capture index
    st.sampled_from(["Gare", "Gare ", "GARE", None]),    # name, spelling variants included
    st.sampled_from([20, 25, None]),                     # capacity
    st.sampled_from([48.0, 48.5]),                       # lat (not tracked)
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25))
def test_fold_equals_one_pass_and_versions_chain(spark, rows):
    data = [(s, BASE + dt.timedelta(hours=6 * c), "c", n, lat, 2.0, cap, ["KEY"]) for s, c, n, cap, lat in rows]
    # One row per station and capture: differing rows within one capture are left open.
    data = list({(r[0], r[1]): r for r in data}.values())
    lists = spark.createDataFrame(data, LIST_SCHEMA)
    whole = marts.station_history(lists)
    captures = sorted({r[1] for r in data})
    folded = marts.station_history(lists.where(lists.captured_at == captures[0]))
    for cap in captures[1:]:
        incoming = lists.where(lists.captured_at == cap).drop("captured_at")
        folded = h.scd2_apply(folded, incoming, "station_id", marts.TRACKED, cap)
        folded = spark.createDataFrame(folded.collect(), folded.schema)

    def key(df):
        return sorted((r["station_id"], r["valid_from"], r["valid_to"], r["name"], r["capacity"], r["version_id"])
                      for r in df.collect())

    got = key(whole)
    assert key(folded) == got
    by_station = {}
    for station, start, end, *_ in got:
        by_station.setdefault(station, []).append((start, end))
    for spans in by_station.values():
        for (s1, e1), (s2, _) in zip(spans, spans[1:]):
            assert e1 == s2 and s1 < s2
        assert spans[-1][1] is None
    assert h.overlapping_versions(whole, "station_id").count() == 0
