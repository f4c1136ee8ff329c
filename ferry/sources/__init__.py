"""Sources and sinks: Parquet and JDBC reads, the interchange format, target databases and blob files."""
