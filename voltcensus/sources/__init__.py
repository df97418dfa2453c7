"""Sources and sinks: delivered CSV files, the typed Parquet table and report outputs."""
