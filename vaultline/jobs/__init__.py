"""Batch jobs that write tables: the report per date pair and partitioned series."""
