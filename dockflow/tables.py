"""Named raw tables in a folder of Parquet files (``<root>/<name>.parquet``).

The raw layer has four loaded tables and the landed documents:

* ``station_status`` - one row per station per capture run, appended, never deduplicated;
* ``station_lists`` - station lists as captured, the input of the type-2 history;
* ``station_information`` - the current station list, replaced on every load;
* ``weather`` - hourly forecasts, appended per fetch, so one hour is forecast many times;
* ``landed_payloads`` - the JSON documents as landed, one row per file;
* ``landed_archive`` - older documents, moved out of the landing area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockflow.session import ensure_utc

STATUS_COLUMNS = [
    "station_id",
    "station_code",
    "num_bikes_available",
    "num_docks_available",
    "num_bikes_available_types",
    "is_installed",
    "is_renting",
    "is_returning",
    "last_reported",
    "ingested_at",
    "load_id",
]
LIST_COLUMNS = [
    "station_id",
    "captured_at",
    "station_code",
    "name",
    "lat",
    "lon",
    "capacity",
    "rental_methods",
]
INFORMATION_COLUMNS = ["station_id", "station_code", "name", "lat", "lon", "capacity", "rental_methods"]
WEATHER_COLUMNS = ["time", "temperature_2m", "windspeed_10m", "precipitation", "ingested_at"]
PAYLOAD_COLUMNS = ["path", "feed", "landed_at", "body"]


class Tables:
    """Reads the raw tables of one folder (``<root>/<name>.<fmt>``, Parquet by default),
    each with its fixed column list."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = ensure_utc(spark)
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.{self.fmt}"

    def read(self, name: str, columns: list[str] | None = None) -> DataFrame:
        df = self.spark.read.format(self.fmt).load(self.path(name))
        return df.select(*columns) if columns else df

    def status(self) -> DataFrame:
        return self.read("station_status", STATUS_COLUMNS)

    def lists(self) -> DataFrame:
        return self.read("station_lists", LIST_COLUMNS)

    def information(self) -> DataFrame:
        return self.read("station_information", INFORMATION_COLUMNS)

    def weather(self) -> DataFrame:
        return self.read("weather", WEATHER_COLUMNS)

    def payloads(self) -> DataFrame:
        return self.read("landed_payloads", PAYLOAD_COLUMNS)

    def archive(self) -> DataFrame:
        return self.read("landed_archive", PAYLOAD_COLUMNS)
