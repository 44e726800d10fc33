"""Output sinks. All rows are written by executors, and every write is idempotent."""
