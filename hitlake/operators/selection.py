"""Filter parsed requests for storage or querying."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hitlake.functions.times import timestamp


def collect_filter(log: DataFrame, predicate: str) -> DataFrame:
    """Apply a partition's ``row_filter`` to select the requests to store. An invalid predicate raises immediately."""
    return log.filter(predicate)


def collect_time_range(
    log: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Return the requests in ``[start, end)``, pruning date partitions when reading a stored table."""
    timestamp_col = col("tp_timestamp")
    date_col = col("tp_date")
    has_date_col = "tp_date" in log.columns
    if start is not None:
        log = log.filter(timestamp_col >= timestamp(start))
        log = (
            log.filter(date_col >= timestamp(start).cast("date"))
            if has_date_col
            else log
        )
    if end is not None:
        log = log.filter(timestamp_col < timestamp(end))
        log = (
            log.filter(date_col <= timestamp(end).cast("date")) if has_date_col else log
        )
    return log
