"""Size-checked joins: the broadcast path and the salted shuffle path agree (inputs made
up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from dockflow.operators.joins import has_match, point_in_time_join, sized_join
from tests.compare import spark_rows

T = dt.datetime


def test_salted_path_equals_broadcast_path(spark):
    large = spark.range(2000).select(
        (F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 50)).alias("k"),  # key 1 is hot
        F.col("id").alias("v"),
    )
    small = spark.range(40).select(F.col("id").alias("k"), (F.col("id") * 10).alias("w"))
    for how in ("left", "inner"):
        fast = sized_join(large, small, ["k"], how)
        salted = sized_join(large, small, ["k"], how, max_rows=0, salts=7)
        assert spark_rows(fast) == spark_rows(salted)
        assert salted.count() == (2000 if how == "left" else large.where("k < 40").count())


def test_point_in_time_join_salted_matches(spark):
    facts = spark.createDataFrame(
        [(1, T(2026, 1, 1) + dt.timedelta(hours=i)) for i in range(100)] + [(2, T(2026, 1, 3))],
        "station_id bigint, ingested_at timestamp",
    )
    versions = spark.createDataFrame(
        [(1, "a", T(1900, 1, 1), T(2026, 1, 2)), (1, "b", T(2026, 1, 2), None)],
        "station_id bigint, version_id string, valid_from_effective timestamp, valid_to timestamp",
    )
    fast = point_in_time_join(facts, versions, "station_id", "ingested_at")
    salted = point_in_time_join(facts, versions, "station_id", "ingested_at", max_rows=0)
    assert spark_rows(fast) == spark_rows(salted)
    counts = {r["version_id"]: r["count"] for r in fast.groupBy("version_id").count().collect()}
    assert counts == {"a": 24, "b": 76, None: 1}


def test_has_match_counts_each_left_row_once(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "h int")
    right = spark.createDataFrame([(1,), (1,), (3,)], "t int")
    got = sorted((r["h"] is None, r["matched"]) for r in has_match(left, right, "h", "t").collect())
    assert got == [(False, False), (False, True), (True, False)]


def test_semi_and_anti_joins_agree_across_paths(spark):
    large = spark.range(500).select((F.col("id") % 20).alias("k"), F.col("id").alias("v"))
    small = spark.range(0, 20, 3).select(F.col("id").alias("k"))
    for how in ("left_semi", "left_anti"):
        fast = sized_join(large, small, ["k"], how)
        salted = sized_join(large, small, ["k"], how, max_rows=0, salts=5)
        assert fast.columns == salted.columns == ["k", "v"]
        assert spark_rows(fast) == spark_rows(salted)


def test_salted_path_with_nested_columns(spark, data_dir):
    from dockflow.tables import Tables

    status = Tables(spark, f"{data_dir}/sf0.001").status()
    keys = status.select("station_id").distinct().limit(5)
    fast = sized_join(status, keys, ["station_id"], "left_semi")
    salted = sized_join(status, keys, ["station_id"], "left_semi", max_rows=0)
    assert fast.count() == salted.count() > 0
