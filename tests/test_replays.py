"""Late, repeated and interrupted loads leave the tables that one clean run would."""

import json

from pyspark.sql import functions as F

from dockflow.plans import jobs
from dockflow.sources.store import DAY, read_days, write_by_day
from dockflow.streaming.sources import table_stream


def station_lists(spark, names):
    """Made-up station lists, one document per (day, name) of station 1, and a reading."""
    rows = [
        (f"landing/net/station_information/dt=2026-12-{day:02}/202612{day:02}T100000.000000Z.json", "station_information",
         json.dumps({"data": {"stations": [{"station_id": 1, "stationCode": "1", "name": name, "lat": 0.5, "lon": 0.5, "capacity": 9}]}}))
        for day, name in names
    ]
    reading = {"data": {"stations": [{"station_id": 1, "num_bikes_available": 3}]}}
    rows.append(("landing/net/station_status/dt=2026-12-01/20261201T100000.000000Z.json", "station_status", json.dumps(reading)))
    return spark.createDataFrame(rows, "path string, feed string, body string").withColumn("landed_at", F.current_timestamp())


def versions(wh, payloads):
    jobs.ingest_station_feeds(wh, payloads, only_new=True)
    history = jobs.snapshot_station_dimension(wh, wh.raw("station_lists"))
    return [r["name"] for r in history.orderBy("valid_from").collect()]


def test_every_list_of_a_batch_reaches_the_history(spark, out_dir):
    wh = jobs.Warehouse(spark, out_dir)
    payloads = station_lists(spark, [(1, "A"), (2, "B"), (3, "A")])
    assert versions(wh, payloads) == ["A", "B", "A"]
    assert versions(wh, payloads) == ["A", "B", "A"]
    assert wh.raw("station_lists").count() == 3


def test_a_late_list_is_applied_in_capture_order(spark, out_dir):
    wh = jobs.Warehouse(spark, out_dir)
    lists = station_lists(spark, [(1, "A"), (3, "A"), (2, "B")])
    parsed = jobs.p.parse_station_information(lists)
    day = F.dayofmonth("captured_at")
    jobs.snapshot_station_dimension(wh, parsed.where(day != 2))
    history = jobs.snapshot_station_dimension(wh, parsed)
    assert [r["name"] for r in history.orderBy("valid_from").collect()] == ["A", "B", "A"]


def test_a_batch_appended_but_not_logged_is_not_loaded_again(spark, out_dir):
    wh = jobs.Warehouse(spark, out_dir)
    versions(wh, station_lists(spark, [(1, "A")]))
    more = station_lists(spark, [(1, "A"), (2, "B")])
    second = jobs.p.parse_station_information(more).where("name = 'B'").select(*jobs.LIST_COLUMNS)
    jobs.append(second, wh.raw_path("station_lists"))  # and then the run stopped
    assert versions(wh, more) == ["A", "B"]
    assert wh.raw("station_lists").count() == 2


def test_findings_about_documents_are_recorded_once(spark, out_dir):
    wh = jobs.Warehouse(spark, out_dir)
    bad = station_lists(spark, [(1, "A"), (2, "B")]).withColumn("body", F.when(F.col("path").contains("dt=2026-12-02"), "{").otherwise(F.col("body")))
    for _ in range(2):
        jobs.ingest_station_feeds(wh, bad, only_new=True)
    assert spark.read.parquet(wh.ops_path("quarantine")).count() == 1


def test_the_next_run_takes_over_from_one_that_died(spark, out_dir):
    wh = jobs.Warehouse(spark, out_dir)
    jobs.RunLock(wh).__enter__()
    with jobs.RunLock(wh, stale_after_hours=0):
        pass


def test_overwriting_a_table_by_day_drops_days_no_longer_there(spark, out_dir):
    rows = spark.sql("SELECT 1L AS station_id, timestamp'2026-12-01 10:00:00' + make_interval(0, 0, 0, CAST(id AS INT)) AS ingested_at FROM range(3)")
    path = f"{out_dir}/by_day"
    write_by_day(rows, path)
    write_by_day(rows.where("ingested_at < '2026-12-02'"), path)
    assert spark.read.parquet(path).select(DAY).distinct().count() == 1
    assert read_days(spark, path, "2026-12-01", "2026-12-03", ["station_id"]).count() == 1


def test_a_table_of_several_files_can_be_streamed(spark, out_dir):
    spark.range(30).repartition(3).write.parquet(f"{out_dir}/in/numbers.parquet")
    stream = table_stream(spark, f"{out_dir}/in", "numbers")
    stream.writeStream.format("parquet").option("checkpointLocation", f"{out_dir}/state").trigger(availableNow=True).start(f"{out_dir}/out").awaitTermination()
    assert spark.read.parquet(f"{out_dir}/out").count() == 30
