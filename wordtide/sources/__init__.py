"""Readers and writers: Parquet tables, CSV snapshots, JSON submission
files, the archive folder and the message topic."""
