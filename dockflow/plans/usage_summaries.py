"""Usage over any range of days from one small summary for each day.

A summary holds the number of readings, a sketch of the stations that reported and a sketch
of the bikes available. Sketches merge, so a period costs as many small rows as it has days,
however many readings those had."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.time import utc_day
from dockflow.session import new_run_dir
from dockflow.sources.day_table import DayTable
from dockflow.tables import Tables

PERIODS = (7, 30)
# 2**14 registers: a relative standard error of 0.8 % for the number of stations.
STATION_REGISTERS = 14
# Ranks of quantiles are right within about 0.2 % of the values.
QUANTILE_SIZE = 2000


def daily_summaries(status: DataFrame) -> DataFrame:
    """One row for each UTC day with readings."""
    return status.groupBy(utc_day("ingested_at").alias("summary_day")).agg(
        F.count("*").alias("readings"),
        F.hll_sketch_agg("station_id", F.lit(STATION_REGISTERS)).alias("stations"),
        F.kll_sketch_agg_bigint("num_bikes_available", F.lit(QUANTILE_SIZE)).alias("bikes"),
    )


def usage_over(summaries: DataFrame, periods: Sequence[int] = PERIODS) -> DataFrame:
    """For each day with readings and each length of ``periods``, the readings, the estimated
    number of stations and the median and 90th percentile of bikes over the days up to it."""
    ends = summaries.select(F.col("summary_day").alias("last_day"))
    lengths = F.array(*map(F.lit, periods))
    reach = F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1)))
    parts = summaries.withColumn("back", reach).withColumn("last_day", F.date_add("summary_day", F.col("back"))).join(ends, "last_day")
    parts = parts.withColumn("days", F.explode(lengths)).where("back < days")
    merged = parts.groupBy("last_day", "days").agg(
        F.sum("readings").alias("readings"), F.hll_union_agg("stations").alias("stations"), F.kll_merge_agg_bigint("bikes").alias("bikes")
    )
    some = F.kll_sketch_get_n_bigint("bikes") > 0
    quantile = lambda q: F.when(some, F.kll_sketch_get_quantile_bigint("bikes", F.lit(q)))
    return merged.select("last_day", "days", "readings", F.hll_sketch_estimate("stations").cast("double").alias("stations_estimate"), quantile(0.5).alias("p50"), quantile(0.9).alias("p90"))


def usage_over_any_period(spark: SparkSession, root: str) -> DataFrame:
    """Store the daily summaries, then answer the last 7 and 30 days of every day from them."""
    table = DayTable(spark, f"{new_run_dir(spark, 'daily_usage')}/summaries", "summary_day", [])
    table.append(daily_summaries(Tables(spark, root).status()))
    return usage_over(table.read())
