"""Readers and writers: Parquet folders, semicolon CSV, JDBC, and the committed-table layouts."""
