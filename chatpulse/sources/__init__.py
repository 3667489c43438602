"""Data sources and sinks: Parquet tables, topics, JSON logs and versioned tables."""
