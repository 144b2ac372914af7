"""Documents landed as files: batch reads and an exactly-once stream. The documents are
made up for the tests."""

import json
import os
from dockflow.streaming.ingest import status_loader
from dockflow.streaming.sources import landed_file_stream


def land(folder, feed, stamp, doc):
    day = f"{stamp[:4]}-{stamp[4:6]}-{stamp[6:8]}"
    path = os.path.join(folder, "net01", feed, f"dt={day}")
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, f"{stamp}Z.json"), "w") as f:
        f.write(doc if isinstance(doc, str) else json.dumps(doc))


def status_doc(*bikes):
    return {"data": {"stations": [{"station_id": i, "num_bikes_available": b} for i, b in enumerate(bikes)]}}


def test_landed_file_stream_loads_each_document_once(spark, tmp_path):
    landing = str(tmp_path / "landing")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    land(landing, "station_status", "20270101T000000.000000", status_doc(1, 2))
    status_loader(spark, out).run(landed_file_stream(spark, landing), ck)
    land(landing, "station_status", "20270101T002000.000000", status_doc(3))
    loader = status_loader(spark, out)
    loader.run(landed_file_stream(spark, landing), ck)
    loader.run(landed_file_stream(spark, landing), ck)
    got = sorted((r["station_id"], r["num_bikes_available"]) for r in loader.rows().collect())
    assert got == [(0, 1), (0, 3), (1, 2)]
