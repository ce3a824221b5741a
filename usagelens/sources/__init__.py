"""Readers and writers: Parquet tables by path, CRM CSV, API pages, NDJSON landing files, JDBC."""
