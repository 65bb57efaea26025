"""Sources: declared schemas, Parquet table readers, JDBC and producer sources."""
