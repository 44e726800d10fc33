"""Input sources: stored tables and message topics backed by Kafka or Parquet directories."""
