"""Readers: Parquet or JDBC tables, landed text files, and per-vendor extracts."""
