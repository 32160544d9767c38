"""Spark sessions and settings for log jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# The JVM does not JIT-compile methods over 8000 bytes. Wide formats parse 5x slower when codegen fuses them into one method.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# These settings do not affect results; they only improve performance, robustness or readability.
RECOMMENDED_SETTINGS = {
    **CODEGEN_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "hitlake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily apply SQL settings, skipping any that are already set."""
    applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, str(settings[key]))
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def wrapping_arithmetic(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable ANSI mode, even if explicitly enabled, so integer overflow wraps instead of raising."""
    key = "spark.sql.ansi.enabled"
    with using_settings(spark, {key: "false"}):
        previous_value = spark.conf.get(key)
        spark.conf.set(key, "false")
        try:
            yield
        finally:
            spark.conf.set(key, previous_value)


@contextmanager
def adaptive_execution(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable AQE. Writes need it to size output files, but Spark disables it in stateful streams."""
    key = "spark.sql.adaptive.enabled"
    previous_value = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing to one task per core instead of one per path."""
    num_cores = spark.sparkContext.defaultParallelism
    return using_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores}
    )


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Convert a small list, such as configuration rows, to a local relation with exact size statistics."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
