"""Readers for log files, archives, buckets and Parquet datasets."""
