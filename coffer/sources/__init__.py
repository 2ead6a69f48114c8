"""Sources and sinks: Parquet tables, delimited files, Avro and CSV."""
