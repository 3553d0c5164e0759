"""Readers and writers: Parquet tables, the message topic, CSV files and JDBC."""
