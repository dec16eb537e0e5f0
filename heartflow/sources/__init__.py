"""Sources: Parquet tables, file streams and Kafka topics."""
