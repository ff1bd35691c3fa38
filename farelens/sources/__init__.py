"""Readers and writers: Parquet tables, catalog tables, JDBC, workbooks, report files."""
