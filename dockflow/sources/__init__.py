"""Sources and sinks: landed JSON documents and the Parquet tables the jobs publish."""
