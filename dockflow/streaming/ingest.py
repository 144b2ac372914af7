"""Exactly-once loading of landed documents as a stream.

Each micro-batch writes its rows into its own ``stream=S/batch_id=N`` folder (overwritten
if the batch is replayed after a failure; ``S`` names the checkpoint) and records the paths
it loaded the same way. A path already recorded by any other batch is skipped, so a
document landed twice, or read again after a restart, is loaded once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.sources import payloads as p
from dockflow.sources.store import path_exists

BATCH = "batch_id"
STREAM = "stream"


def stream_tag(checkpoint: str) -> str:
    """A short stable name for the stream that keeps its progress in ``checkpoint``."""
    return hashlib.sha1(checkpoint.encode()).hexdigest()[:12]


class DocumentLoader:
    """Loads one feed's documents from a stream of landed rows into ``target``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        feed: str,
        parse: Callable[[DataFrame], DataFrame],
        rejected: Callable[[DataFrame], DataFrame],
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.feed = feed
        self.parse = parse
        self.rejected = rejected
        self.tag = "default"

    @property
    def target(self) -> str:
        return f"{self.root}/rows"

    @property
    def loaded(self) -> str:
        return f"{self.root}/loaded_paths"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def _others(self, path: str, batch_id: int) -> DataFrame | None:
        """What every other batch recorded (this batch's own earlier attempt excluded)."""
        if not path_exists(self.spark, path):
            return None
        this = (F.col(STREAM) == self.tag) & (F.col(BATCH) == batch_id)
        return self.spark.read.parquet(path).where(~this).drop(STREAM, BATCH)

    def _slot(self, path: str, batch_id: int) -> str:
        return f"{path}/{STREAM}={self.tag}/{BATCH}={batch_id}"

    def load_batch(self, batch: DataFrame, batch_id: int) -> None:
        docs = p.distinct_documents(batch, self.feed)
        seen = self._others(self.loaded, batch_id)
        if seen is not None:
            docs = docs.join(seen.select("path").distinct(), "path", "left_anti")
        docs = docs.persist()
        self.parse(docs).write.mode("overwrite").parquet(self._slot(self.target, batch_id))
        self.rejected(docs).write.mode("overwrite").parquet(self._slot(self.quarantine, batch_id))
        docs.select("path").write.mode("overwrite").parquet(self._slot(self.loaded, batch_id))
        docs.unpersist()

    def rows(self) -> DataFrame:
        return self.spark.read.parquet(self.target).drop(STREAM, BATCH)

    def run(self, stream: DataFrame, checkpoint: str) -> DataFrame:
        """Process what is available, then stop; returns all rows loaded so far."""
        self.tag = stream_tag(checkpoint)
        query = (
            stream.writeStream.foreachBatch(self.load_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return self.rows()


def status_loader(spark: SparkSession, root: str) -> DocumentLoader:
    return DocumentLoader(spark, root, "station_status", p.parse_station_status, p.quarantine)


def weather_loader(spark: SparkSession, root: str) -> DocumentLoader:
    return DocumentLoader(spark, root, "weather", p.parse_weather, p.quarantine)
