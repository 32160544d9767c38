"""Search raw log files with user-defined regular expressions, including lines that never reach the table."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from hitlake.config import DEFAULT_LOCATIONS, Locations, Source
from hitlake.formats import LogFormat
from hitlake.operators.enrich import accepted_rows, assess
from hitlake.operators.parse import matching_formats, parse_mixed
from hitlake.operators.shaping import prevent_inlining
from hitlake.session import using_settings
from hitlake.sources.files import scan_source
from hitlake.sources.reading import balanced_splits
from hitlake.sources.tasks import SMALL_BATCH_CONF
from hitlake.storage.scratch import materialized

logger = logging.getLogger(__name__)


class SearchResult(NamedTuple):
    """``hits(file_path, line, rule, evidence, readable)``, plus the ``file_path`` of corrupt archives in ``damaged``."""

    hits: DataFrame
    damaged: DataFrame


def search_raw_logs(
    spark: SparkSession,
    source: Source,
    rules: Mapping[str, str],
    formats: Sequence[LogFormat],
    locations: Locations = DEFAULT_LOCATIONS,
) -> SearchResult:
    """Return one hit per source line and matching rule. The named ``rules`` are anchored at the start of the line.

    Rules use the same syntax as regex formats and match in linear time regardless of nesting. An invalid rule raises
    ``FormatError`` before any file is opened. ``evidence`` is the value of the rule's capture group of that name, if
    any. A line is ``readable`` if any of ``formats`` accepts it; other lines are invisible to queries on the table.

    The single full scan only tests which rules match. Captures and formats are evaluated for the hits only.
    """
    rule_formats = [
        LogFormat(name, expression, kind="regex") for name, expression in rules.items()
    ]
    for rule in rule_formats:
        rule.check()
    scanned_df = scan_source(spark, source, locations).withColumn(
        "rules", prevent_inlining(matching_formats(rule_formats))
    )
    with balanced_splits(spark), using_settings(spark, SMALL_BATCH_CONF):
        candidates_df = materialized(
            scanned_df.filter("size(rules) > 0 OR line IS NULL")
        )
    corrupt_df = candidates_df.filter("line IS NULL").select("file_path")
    corrupt_count, example_path = corrupt_df.agg(count("*"), F.min("file_path")).first()
    if corrupt_count:
        logger.warning(
            "%d damaged archives were not searched, such as %s",
            corrupt_count,
            example_path,
        )

    matched_df = parse_mixed(
        candidates_df.withColumn("format_name", explode("rules")), rule_formats
    )
    hits_df = matched_df.selectExpr(
        "file_path", "line", "format_name AS rule", "other_fields.evidence"
    )
    flagged_df = hits_df.join(
        _find_parseable_lines(candidates_df, formats), "line", "left"
    ).fillna(False, "readable")
    return SearchResult(flagged_df.select(*hits_df.columns, "readable"), corrupt_df)


def _find_parseable_lines(
    lines_df: DataFrame, formats: Sequence[LogFormat]
) -> DataFrame:
    """Return the distinct lines that any format accepts. Deduplicate before parsing, as scanners repeat requests."""
    candidates_df = (
        lines_df.select("line")
        .distinct()
        .withColumn("format_name", explode(matching_formats(formats)))
    )
    accepted_df = accepted_rows(
        assess(parse_mixed(candidates_df.withColumn("text", col("line")), formats))
    )
    return materialized(
        accepted_df.selectExpr("text AS line", "true AS readable").distinct()
    )
