"""Refreshing models by day against full builds, with new, late and removed input."""

import pytest
from pyspark.sql import functions as F

from dockflow.operators.history import scd2_splice
from dockflow.plans import marts
from dockflow.tables import Tables
from tests.compare import spark_rows


def full_build(status, lists, weather):
    dimension = marts.station_dimension(marts.station_history(lists))
    return {
        "station_dimension": dimension,
        "station_variation": marts.station_variation(status),
        "hourly_availability": marts.hourly_availability(status),
        "usage_with_weather": marts.usage_with_weather(status, weather),
        "snapshot_fact": marts.snapshot_fact(status, dimension),
        "run_summary": marts.run_summary(status, weather),
    }


def assert_equals_full_build(store):
    for name, want in full_build(*(store.read(n) for n in ("station_status", "station_lists", "weather"))).items():
        assert spark_rows(store.read(name)) == spark_rows(want), name


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    """A few stations, the hub among them, over the last weeks."""
    t = Tables(spark, f"{data_dir}/sf0.001")
    some = [r[0] for r in t.information().select("station_id").orderBy("station_id").limit(6).collect()] + [1000000007]
    return t.status().where(F.col("station_id").isin(some) & (F.col("ingested_at") >= "2026-12-08")).cache(), t.lists().where(F.col("station_id").isin(some)).cache(), t.weather().cache()


def test_late_lists_rebuild_only_the_stations_they_change(spark):
    schema = "id long, name string, note string, at timestamp"
    rows = [(s, n, f"{s}{k}", f"2026-01-0{k}") for s, names in {1: "AABBA", 2: "XXXXX", 3: "PQPQP", None: "NNMMM"}.items() for k, n in enumerate(names, 1)]
    obs = spark.createDataFrame([(s, n, o) for s, n, o, _ in rows], "id long, name string, note string").withColumn("at", F.to_timestamp(F.concat(F.lit("2026-01-0"), F.substring("note", -1, 1))))
    assert obs.schema.simpleString().count(":") == schema.count(",") + 1
    from dockflow.operators.history import scd2_from_observations

    whole = scd2_from_observations(obs, "id", ["name"], "at")
    for days in ([2], [1], [5], [3, 4], [1, 2, 3]):
        added = F.day("at").isin(days)
        before = scd2_from_observations(obs.where(~added), "id", ["name"], "at").withColumn("note", F.when(F.col("id") == 2, "carried").otherwise(F.col("note")))
        spliced = scd2_splice(before, obs, obs.where(added), "id", ["name"], "at")
        other = F.coalesce(F.col("id"), F.lit(0)) != 2
        assert spark_rows(spliced.where(other)) == spark_rows(whole.where(other)), days
        carried = [r.note for r in spliced.where(~other).collect()]
        assert carried == (["21"] if 1 in days else ["carried"])
