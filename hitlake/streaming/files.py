"""Streaming source that reads requests directly from log files, as input for the request-counting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitlake.formats import COMBINED, LogFormat
from hitlake.operators.enrich import accepted_rows, assess
from hitlake.operators.parse import parse_format
from hitlake.sources.reading import clean_lines


def read_request_stream(
    spark: SparkSession, folder: str, log_format: LogFormat = COMBINED, **options: str
) -> DataFrame:
    """Stream typed requests from each new plain or gzip file under ``folder``, as input for alerting tables.

    Files must be complete when they appear. ``options`` are passed to Spark's file source, e.g. ``pathGlobFilter`` and
    ``maxBytesPerTrigger``. Rejected lines are dropped and rows get no ID; to persist a log, run a collection instead.
    """
    raw_df = spark.readStream.options(**options).text(
        folder, lineSep="\n", recursiveFileLookup=True
    )
    return accepted_rows(
        assess(parse_format(clean_lines(raw_df.toDF("line")), log_format))
    )
