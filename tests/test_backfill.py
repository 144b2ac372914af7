"""Backfills against brute force over the archived documents, and run a second time."""

import pytest

from dockflow.plans import backfill
from tests.compare import rows_of, spark_rows
from tests.test_bruteforce import documents, stamp, table

FOLDERS = ["sf0.001", "odd"]


def listed(root, feed):
    """``(station_id, capture time) -> elements`` of all valid archived documents of a feed."""
    out = {}
    for path, document, _ in documents(root, feed, "landed_archive"):
        for s in ((document or {}).get("data") or {}).get("stations") or []:
            if s.get("station_id") is not None:
                out.setdefault((s["station_id"], stamp(path)), []).append(s)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_only_missing_readings_are_loaded(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    held = {(r["station_id"], r["ingested_at"]) for r in table(root, "station_status")}
    want = {k: v for k, v in listed(root, "station_status").items() if k not in held}
    got = backfill.backfill_missing_status(spark, root).collect()
    assert rows_of((r.station_id, r.ingested_at) for r in got) == rows_of(want) and want
    for r in got:
        assert r.num_bikes_available in [s.get("num_bikes_available") for s in want[r.station_id, r.ingested_at]]


@pytest.mark.parametrize("folder", FOLDERS)
def test_history_from_archived_lists(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    want, opened = [], {}
    lists = listed(root, "station_information")
    for (station, at), elements in sorted(lists.items(), key=lambda x: x[0]):
        tracked = min((s.get("name") or "", s.get("capacity") or -1) for s in elements)
        if opened.get(station, (None,))[0] != tracked:
            if station in opened:
                want.append((station, opened[station][1], at))
            opened[station] = tracked, at
    want += [(station, at, None) for station, (_, at) in opened.items()]
    got = backfill.backfill_station_history(spark, root)
    assert spark_rows(got.select("station_id", "valid_from", "valid_to")) == rows_of(want)
