"""Jobs: snapshot restarts, idempotent loads, the model build, data tests and the hourly
refresh."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from dockflow.plans import jobs, marts
from dockflow.sources.store import VersionedTable, load_order, merge_keyed, read_days
from dockflow.tables import Tables
from tests.compare import formatted_plan, spark_rows


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def test_snapshot_applies_new_captures_once(spark, small, out_dir):
    lists = Tables(spark, small).lists()
    cut = lists.agg(F.percentile_approx(F.unix_micros("captured_at"), 0.5)).first()[0]
    early = lists.where(F.unix_micros("captured_at") <= cut)
    wh = jobs.Warehouse(spark, out_dir)
    jobs.snapshot_station_dimension(wh, early)
    jobs.snapshot_station_dimension(wh, lists)
    again = jobs.snapshot_station_dimension(wh, lists)  # a restart with nothing new
    want = marts.station_history(lists)
    assert spark_rows(again) == spark_rows(want)
    assert wh.history().current_version() == 2


def test_keyed_merge_is_idempotent_and_later_load_wins(spark):
    rows = [(1, dt.datetime(2026, 1, 1), "10.5", 3), (1, dt.datetime(2026, 1, 1), "9.5", 4),
            (2, dt.datetime(2026, 1, 1), "1.0", 5)]
    df = spark.createDataFrame(rows, "station_id bigint, ingested_at timestamp, load_id string, bikes int")
    df = df.withColumn("_load", load_order("load_id"))
    once = merge_keyed(None, df, ["station_id", "ingested_at"], "_load")
    twice = merge_keyed(once, df, ["station_id", "ingested_at"], "_load")
    assert spark_rows(once) == spark_rows(twice)
    assert sorted((r["station_id"], r["bikes"]) for r in twice.collect()) == [(1, 3), (2, 5)]


def test_versioned_table_reads_latest(spark, out_dir):
    table = VersionedTable(spark, f"{out_dir}/t")
    assert table.current_version() == 0
    table.write(spark.range(3))
    table.write(spark.range(5))
    assert table.current_version() == 2 and table.read().count() == 5


def test_build_publishes_day_partitioned_marts(spark, small, out_dir):
    t = Tables(spark, small)
    wh = jobs.Warehouse(spark, out_dir)
    fact = jobs.build_warehouse_models(wh, t.status(), marts.station_history(t.lists()), t.weather())
    want = marts.snapshot_fact(t.status(), marts.station_dimension(marts.station_history(t.lists())))
    cols = [c for c in want.columns if c != "variation"]
    assert spark_rows(fact, cols) == spark_rows(want, cols)
    week = read_days(spark, wh.model_path("usage_with_weather"), "2026-12-01", "2026-12-07",
                     ["station_id", "ingested_at", "num_bikes_available"])
    plan = formatted_plan(week)
    assert "PartitionFilters: [isnotnull(day" in plan
    assert "ReadSchema: struct<station_id:bigint,ingested_at:timestamp,num_bikes_available:bigint>" in plan
    expected = t.status().where(F.to_date("ingested_at").between("2026-12-01", "2026-12-07")).count()
    assert week.count() == expected
    before = spark_rows(fact)
    rebuilt = jobs.build_warehouse_models(wh, t.status(), marts.station_history(t.lists()), t.weather())
    assert spark_rows(rebuilt) == before


def test_hourly_refresh_twice_changes_nothing(spark, small, out_dir):
    wh = jobs.Warehouse(spark, out_dir)
    wh.seed_raw(small)
    payloads = Tables(spark, small).payloads()
    first = {r["check"]: r["failures"] for r in jobs.hourly_refresh(wh, payloads).collect()}
    counts = {n: wh.raw(n).count() for n in jobs.RAW_TABLES}
    second = {r["check"]: r["failures"] for r in jobs.hourly_refresh(wh, payloads).collect()}
    assert first == second
    assert counts == {n: wh.raw(n).count() for n in jobs.RAW_TABLES}
    assert len(first) == 18


def test_run_lock_refuses_a_second_run(spark, out_dir):
    wh = jobs.Warehouse(spark, out_dir)
    with jobs.RunLock(wh):
        with pytest.raises(RuntimeError):
            with jobs.RunLock(wh):
                pass
    with jobs.RunLock(wh):
        pass
