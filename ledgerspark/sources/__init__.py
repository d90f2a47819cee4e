"""Sources and sinks: Parquet tables, delivered export files and encrypted archives."""
