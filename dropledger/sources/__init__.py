"""Sources and sinks: Parquet tables, landed API pages, HTTP page reader."""
