"""dockflow: Spark jobs for periodically captured bike-share station feeds and weather forecasts.

Landed JSON feeds become snapshot history, type-2 station versions, per-station changes,
readings enriched with hourly forecasts, a star schema with dashboard rollups and a
data-quality report. Every operator is a DataFrame function; every job reads its inputs
from a folder of Parquet tables and lets Spark plan the work.
"""

__version__ = "0.1.0"
