"""Sources and sinks: delivered CSV text, stored Parquet tables, CSV export."""
