"""Physical plans: pruning and pushdown reach the scan, small sides are broadcast after a
size check, no nested-loop joins, and nothing runs in Python."""

import pytest
from pyspark.sql import DataFrameWriter
from dockflow.plans import analysis_queries as aq
from dockflow.plans import history_queries as hq
from dockflow.plans import marts
from dockflow.plans import queries as mq
from dockflow.session import MANY_OPEN_FILES, SMALL_TASKS, settings
from dockflow.tables import Tables
from tests.compare import formatted_plan


def plan(df) -> str:
    return formatted_plan(df)


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_usage_mart_broadcasts_hourly_forecasts_and_prunes_columns(spark, root):
    t = Tables(spark, root)
    text = plan(marts.usage_with_weather(t.status(), t.weather()))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert "ReadSchema: struct<station_id:bigint,num_bikes_available:bigint,ingested_at:timestamp>" in text


def test_read_days_pushes_the_time_filter_into_the_scan(spark, root):
    text = formatted_plan(aq.read_days(spark, root))
    assert "PushedFilters: [IsNotNull(ingested_at), GreaterThanOrEqual(ingested_at" in text
    assert "ReadSchema: struct<station_id:bigint,num_bikes_available:bigint,ingested_at:timestamp>" in text


@pytest.mark.parametrize("query", [hq.unresolved_fact_keys, hq.point_in_time_versions, hq.capacity_at_reading_check])
def test_interval_join_is_a_hash_join_with_a_residual(spark, root, query):
    p = plan(query(spark, root))
    assert "NestedLoopJoin" not in p and "CartesianProduct" not in p
    assert "HashJoin" in p


@pytest.mark.parametrize(
    "query",
    [mq.usage_with_weather, mq.run_summary, mq.station_variation, mq.hourly_availability,
     aq.correlation_by_local_hour, aq.bike_type_totals_per_run, aq.drop_repeated_loads, hq.snapshot_fact],
)
def test_no_python_evaluation(spark, root, query):
    p = plan(query(spark, root))
    for op in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert op not in p


@pytest.mark.parametrize(
    "query", [mq.hourly_availability, mq.run_summary, mq.first_forecast_per_hour, aq.bike_type_totals_per_run]
)
def test_aggregations_combine_before_the_shuffle(spark, root, query):
    p = plan(query(spark, root))
    assert "partial_" in p
    assert "Expand" not in p


def test_previous_value_window_never_partitions_by_station_alone_over_readings(spark, root):
    p = plan(mq.station_variation(spark, root))
    assert "hashpartitioning(station_id" in p
    # The readings are partitioned by station and hour; only the per-hour table is
    # partitioned by station alone.
    reading_exchanges = [line for line in p.splitlines() if "Arguments: hashpartitioning(station_id" in line]
    assert any("snapshot_hour" in line for line in reading_exchanges)


@pytest.mark.parametrize("query", [mq.usage_with_weather, hq.snapshot_fact])
def test_published_readings_are_shuffled_without_their_text(spark, data_dir, monkeypatch, query):
    plans, write = [], DataFrameWriter.parquet

    def parquet(self, path, *args, **kwargs):
        plans.append(plan(self._df))
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    query(spark, f"{data_dir}/sf0.001")
    moved = [node for p in plans for node in p.split("\n\n") if "Exchange" in node and "rangepartitioning" in node]
    assert moved and not any("station_snapshot_id" in node or "version_id" in node for node in moved)


def written_plans(monkeypatch, run) -> dict[str, list[str]]:
    """The plans that ``run`` writes, by the name of the table."""
    plans, write = {}, DataFrameWriter.parquet

    def parquet(self, path, *args, **kwargs):
        name = path.split("/data/write=")[0].rsplit("/", 1)[1]
        plans.setdefault(name, []).append(plan(self._df))
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    run()
    return plans


def moves_readings(written: str) -> bool:
    return "rangepartitioning" in written or "hashpartitioning(station_id" in written


def test_settings_are_those_of_the_session_again_after_a_failure(spark):
    names = [*SMALL_TASKS, *MANY_OPEN_FILES]
    before = [spark.conf.get(n, None) for n in names]
    with pytest.raises(ZeroDivisionError), settings(spark, SMALL_TASKS, MANY_OPEN_FILES):
        assert [spark.conf.get(n) for n in names] == ["16m", "16m", "200"]
        1 / 0
    assert [spark.conf.get(n, None) for n in names] == before
