"""Readers and writers: Parquet tables, catalog tables, CSV, JSON and workbooks."""
