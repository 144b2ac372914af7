"""Edge cases of the marts on small inputs built here; readings and forecasts are made
up for the tests."""

import datetime as dt

from dockflow.functions.time import snapshot_key
from dockflow.plans import marts

T = dt.datetime

STATUS_SCHEMA = (
    "station_id bigint, station_code string, num_bikes_available bigint, num_docks_available bigint, "
    "num_bikes_available_types array<map<string,bigint>>, is_installed int, is_renting int, is_returning int, "
    "last_reported bigint, ingested_at timestamp, load_id string"
)
WEATHER_SCHEMA = "time timestamp, temperature_2m double, windspeed_10m double, precipitation double, ingested_at timestamp"


def status(spark, rows):
    full = [(s, None, b, d, None, inst, rent, 1, None, ts, load) for s, b, d, inst, rent, ts, load in rows]
    return spark.createDataFrame(full, STATUS_SCHEMA)


def weather(spark, rows):
    return spark.createDataFrame(rows, WEATHER_SCHEMA)


def test_variation_ignores_gaps_and_nulls(spark):
    s = status(spark, [
        (1, 5, 0, 1, 1, T(2026, 10, 1, 10, 5), "1.0"),
        (1, 8, 0, 1, 1, T(2026, 10, 1, 10, 35), "1.0"),
        (1, None, 0, 1, 1, T(2026, 10, 1, 11, 5), "1.0"),
        (1, 4, 0, 1, 1, T(2026, 10, 1, 12, 5), "1.0"),
    ])
    got = [(r["previous_bikes"], r["variation"]) for r in marts.station_variation(s).orderBy("ingested_at").collect()]
    assert got == [(None, None), (5, 3), (8, None), (None, None)]


def test_first_forecast_keeps_earliest_capture_even_if_null(spark):
    w = weather(spark, [
        (T(2026, 10, 1, 10), 20.0, 1.0, 0.0, T(2026, 9, 30)),
        (T(2026, 10, 1, 10), 22.0, 1.0, 0.0, T(2026, 10, 1)),
        (T(2026, 10, 1, 11), None, 1.0, 0.0, T(2026, 9, 30)),
        (T(2026, 10, 1, 11), 18.0, 1.0, 0.0, T(2026, 10, 1)),
    ])
    got = {r["time"].hour: r["temperature_2m"] for r in marts.first_forecast_per_hour(w).collect()}
    assert got == {10: 20.0, 11: None}


def test_usage_keeps_readings_without_forecast_and_builds_keys(spark):
    s = status(spark, [
        (7, 3, 1, 1, 1, T(2026, 10, 1, 10, 5, 0, 120000), "1.0"),
        (None, 3, 1, 1, 1, T(2026, 10, 1, 10, 6), "1.0"),
        (7, 4, 1, 1, 1, T(2026, 10, 1, 13, 0), "1.0"),
    ])
    w = weather(spark, [(T(2026, 10, 1, 10), 20.0, 1.0, 0.5, T(2026, 9, 30))])
    rows = sorted(marts.usage_with_weather(s, w).collect(), key=lambda r: r["ingested_at"])
    assert [(r["temperature_2m"], r["precipitation"]) for r in rows] == [(20.0, 0.5), (20.0, 0.5), (None, None)]
    assert [r["station_snapshot_id"] for r in rows] == ["7_2026-10-01 10:05:00.120000", None, "7_2026-10-01 13:00:00.000000"]


def test_hourly_availability_splits_an_hour_on_flag_change(spark):
    s = status(spark, [
        (1, 4, 10, 1, 1, T(2026, 10, 1, 10, 5), "1"),
        (1, 6, 10, 1, 1, T(2026, 10, 1, 10, 25), "1"),
        (1, 0, 0, 1, 0, T(2026, 10, 1, 10, 45), "1"),
        (1, None, None, None, None, T(2026, 10, 1, 10, 50), "1"),
    ])
    got = sorted(
        ((r["is_renting"], r["avg_bikes_available"], r["max_bikes_available"])
         for r in marts.hourly_availability(s).collect()),
        key=repr,
    )
    assert got == sorted([(1, 5.0, 6), (0, 0.0, 0), (None, None, None)], key=repr)


def test_run_summary_local_calendar_across_daylight_saving(spark):
    s = status(spark, [
        (1, 4, 1, 1, 1, T(2026, 7, 3, 22, 30), "1"),
        (1, 4, 1, 1, 1, T(2026, 10, 25, 0, 30), "1"),
        (1, 4, 1, 1, 1, T(2026, 10, 25, 1, 30), "1"),
        (2, None, 1, 1, 1, T(2026, 10, 25, 1, 30), "1"),
    ])
    w = weather(spark, [(T(2026, 10, 25, 1), 3.0, 1.0, 0.0, T(2026, 10, 20))])
    got = {r["ingested_at"]: r for r in marts.run_summary(s, w).collect()}
    july = got[T(2026, 7, 3, 22, 30)]
    assert (july["date"], july["hour"], july["day_of_week"], july["is_weekend"]) == (dt.date(2026, 7, 4), 0, 7, True)
    assert got[T(2026, 10, 25, 0, 30)]["hour"] == 2
    late = got[T(2026, 10, 25, 1, 30)]
    assert (late["hour"], late["station_count"], late["avg_bikes_available"], late["temperature"]) == (2, 2, 4.0, 3.0)


def test_calendar_dimension_bounds_and_weekdays(spark):
    cal = marts.calendar_dimension(spark)
    assert cal.count() == 4416
    first = cal.orderBy("datetime").first()
    assert (first["datetime"], first["day_of_week"], first["is_weekend"], first["month"]) == (T(2026, 7, 1), 4, False, 7)


def test_snapshot_key_format(spark):
    df = spark.createDataFrame([(12, T(2026, 1, 2, 3, 4, 5))], "id bigint, ts timestamp")
    assert df.select(snapshot_key("id", "ts")).first()[0] == "12_2026-01-02 03:04:05.000000"


def test_child_tables_carry_parent_keys_and_positions(spark):
    from dockflow.operators.children import split_child_tables

    df = spark.createDataFrame(
        [(1, ["KEY", None], [{"mechanical": 2}, {"ebike": 1}]), (2, [], None), (1, ["KEY", None], [])],
        "station_id bigint, methods array<string>, types array<map<string,bigint>>",
    )
    tables = split_child_tables(df, ["station_id"])
    methods = sorted((r[0], r[1], r[2]) for r in tables["methods"].collect())
    assert methods == [(1, 0, "KEY"), (1, 0, "KEY"), (1, 1, None), (1, 1, None)]
    types = sorted(tuple(r) for r in tables["types"].collect())
    assert types == [(1, 0, "mechanical", 2), (1, 1, "ebike", 1)]
    assert tables[""].columns == ["station_id"]


def test_time_spine_is_inclusive(spark):
    spine = marts.time_spine(spark, "2026-10-25 00:00:00", "2026-10-25 03:00:00", 3600)
    assert [r[0] for r in spine.collect()] == [T(2026, 10, 25, h) for h in range(4)]
