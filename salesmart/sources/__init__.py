"""Readers and writers at the edges of the jobs: Parquet tables, JDBC, CSV, landed API pages, replicas."""
