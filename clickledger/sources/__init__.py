"""Readers and writers: click CSV files, Parquet tables and the published warehouse."""
