"""The type-2 station history fed by a stream of captured station lists.

Every micro-batch appends its rows to an observation log (its own ``stream=S/batch_id=N``
folder, overwritten on replay), then writes the next history version. When all captures of
the batch are newer than every capture in the history, they are folded onto it
(:func:`scd2_extend`); otherwise - a capture arriving late, or a batch replayed after its
history was written - the history is rebuilt from the whole log, placing every capture by
its capture time. Either way the result depends only on the log, so replays are safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators.history import scd2_extend, scd2_from_observations
from dockflow.plans.marts import STATION_COLUMNS, TRACKED
from dockflow.sources.store import VersionedTable, path_exists
from dockflow.streaming.ingest import BATCH, STREAM, stream_tag

APPLIED = "applied_through"


class DimensionTracker:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.history = VersionedTable(spark, f"{self.root}/station_history")
        self.tag = "default"

    @property
    def log(self) -> str:
        return f"{self.root}/observations"

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        slot = f"{self.log}/{STREAM}={self.tag}/{BATCH}={batch_id}"
        batch.select(*STATION_COLUMNS, "captured_at").write.mode("overwrite").parquet(slot)
        bounds = self.spark.read.parquet(slot).agg(
            F.min("captured_at").alias("lo"), F.max("captured_at").alias("hi")
        ).first()
        if bounds["hi"] is None:
            return
        stored = self.history.read() if self.history.current_version() else None
        applied = stored.agg(F.max(APPLIED).alias("a")).first()["a"] if stored is not None else None
        if stored is not None and bounds["lo"] > applied:
            new = self.spark.read.parquet(slot)
            history = scd2_extend(stored.drop(APPLIED), new, "station_id", TRACKED, "captured_at")
            through = bounds["hi"]
        else:
            logged = self.spark.read.parquet(self.log).drop(STREAM, BATCH)
            history = scd2_from_observations(logged, "station_id", TRACKED, "captured_at", STATION_COLUMNS)
            through = logged.agg(F.max("captured_at").alias("m")).first()["m"]
        self.history.write(history.withColumn(APPLIED, F.lit(through).cast("timestamp")))

    def current(self) -> DataFrame:
        return self.history.read().drop(APPLIED)

    def run(self, stream: DataFrame, checkpoint: str) -> DataFrame:
        self.tag = stream_tag(checkpoint)
        query = (
            stream.writeStream.foreachBatch(self.apply_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        if not path_exists(self.spark, self.history.path):
            raise ValueError("no station list has arrived yet")
        return self.current()
