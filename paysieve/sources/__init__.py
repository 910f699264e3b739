"""Readers and writers for input tables, CSV, stored Parquet tables and relational databases."""
