"""Exactly-once ingestion of log file lines into the request table."""
