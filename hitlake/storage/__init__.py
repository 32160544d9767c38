"""Parquet tables and working folders on the cluster's shared file system."""
