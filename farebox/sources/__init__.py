"""Readers: lake tables, landed CSV files, external tables, seeds and JDBC databases."""
