"""Sources and sinks: declared-schema tables, column-major JSON, Parquet and CSV."""
