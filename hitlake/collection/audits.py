"""Dry-run audits that preview what a collection would ingest and expose misconfigured sources or formats."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    isnull,
    lit,
    struct,
    when,
)

from hitlake.collection.portions import fails_filter
from hitlake.config import Config, Partition
from hitlake.formats import LogFormat
from hitlake.functions.measures import most_frequent
from hitlake.operators.enrich import accepted_rows, assess
from hitlake.operators.parse import (
    format_name,
    matches_format,
    matching_formats,
    drop_blank_lines,
    parse_mixed,
)
from hitlake.operators.shaping import prevent_inlining
from hitlake.schema import LOG_COLUMNS
from hitlake.session import create_local_df
from hitlake.sources.bundles import explode_bundle_lines
from hitlake.sources.files import matching_partitions

logger = logging.getLogger(__name__)


def source_file_inventory(
    files_df: DataFrame, partitions: Sequence[Partition]
) -> DataFrame:
    """Return the size and line count of each bundled file, with one row per matching partition.

    A file that matches no partition gets one row with a null partition. ``line_count`` is null for a corrupt archive.
    """
    sized_df = files_df.selectExpr(
        "file_path", "CAST(octet_length(content) AS BIGINT) AS size_bytes", "content"
    )
    compression = "CASE WHEN endswith(file_path, '.gz') THEN 'gzip' WHEN endswith(file_path, '.zip') THEN 'zip' END"
    return (
        explode_bundle_lines(sized_df, rebalance=False)
        .selectExpr("file_path", "size_bytes", "line IS NULL AS is_damage")
        .unionByName(sized_df.drop("content"), allowMissingColumns=True)
        .groupBy("file_path", "size_bytes")
        .agg(F.expr("IF(any(is_damage), NULL, count(is_damage)) AS line_count"))
        .select(
            "file_path",
            explode_outer(matching_partitions(partitions)).alias("partition_name"),
            F.expr(f"coalesce({compression}, 'none') AS compression"),
            "size_bytes",
            "line_count",
        )
    )


def collection_quality_report(files_df: DataFrame, config: Config) -> DataFrame:
    """Count lines by outcome for each usable partition and bundled file, without storing any rows."""
    partitions = config.usable_partitions()
    selected_df = files_df.withColumn(
        "partitions", matching_partitions(partitions)
    ).filter("size(partitions) > 0")
    format_lookup_df = create_local_df(
        files_df.sparkSession,
        [(p.name, p.format_name) for p in partitions],
        "tp_partition string, format_name string",
    )
    lines_df = (
        explode_bundle_lines(selected_df.select("file_path", "partitions", "content"))
        .selectExpr("file_path", "explode(partitions) AS tp_partition", "line")
        .join(broadcast(format_lookup_df), "tp_partition")
    )
    outcome = coalesce(
        F.expr("IF(line IS NULL, 'damaged', reason)"),
        when(fails_filter(partitions), "filtered").otherwise("good"),
    )
    outcomes_df = assess(
        parse_mixed(lines_df, dict.fromkeys(map(config.format_of, partitions)))
    ).select("file_path", "tp_partition", prevent_inlining(outcome).alias("fate"))
    placeholders_df = selected_df.selectExpr(
        "file_path", "explode(partitions) AS tp_partition", "'listed' AS fate"
    )
    categories = ("no_match", "invalid", "missing", "filtered", "good")
    return (
        outcomes_df.unionByName(placeholders_df)
        .groupBy(col("tp_partition").alias("partition_name"), "file_path")
        .agg(
            F.expr("any(fate = 'damaged') AS damaged"),
            *(
                F.expr(
                    f"IF(any(fate = 'damaged'), 0, count_if(fate = '{name}')) AS {name}_lines"
                )
                for name in categories
            ),
        )
    )


def validate_formats(lines_df: DataFrame, formats: Sequence[LogFormat]) -> DataFrame:
    """Return each format with its validation error, if any, and how many of the lines configured with it match."""
    validation_df = create_local_df(
        lines_df.sparkSession,
        [
            (log_format.name, log_format.problem, log_format.unknown_variables)
            for log_format in formats
        ],
        "format_name string, problem string, unknown_variables array<string>",
    )
    counts_df = (
        drop_blank_lines(lines_df)
        .select(
            format_name().alias("format_name"), matches_format(formats).alias("matched")
        )
        .groupBy("format_name")
        .agg(count("*").alias("line_count"), count_if("matched").alias("matched_lines"))
    )
    return validation_df.join(counts_df, "format_name", "left").fillna(
        0, ["line_count", "matched_lines"]
    )


def detect_source_format(
    lines_df: DataFrame, formats: Sequence[LogFormat]
) -> DataFrame:
    """For each file in a feed, return the format that accepts the most lines and the configured format's line count.

    A line is cast to typed columns only for the formats it matches. Redelivered lines are deduplicated after parsing,
    so the shuffle carries match results rather than raw text.
    """
    non_blank_df = drop_blank_lines(lines_df).select(
        "line_id", "file_path", "line", format_name().alias("configured")
    )
    candidates_df = non_blank_df.withColumn(
        "format_name", explode(matching_formats(formats))
    )
    accepted_df = accepted_rows(assess(parse_mixed(candidates_df, formats)))
    scores_df = (
        accepted_df.selectExpr(
            "line_id",
            "file_path",
            "format_name",
            "format_name = configured AS is_configured",
        )
        .distinct()
        .groupBy("file_path", "format_name")
        .agg(
            count("*").alias("accepted"),
            count_if("is_configured").alias("configured_accepted"),
        )
        .groupBy("file_path")
        .agg(
            most_frequent("format_name", "accepted").alias("best_format"),
            F.max("accepted").alias("best_accepted"),
            F.sum("configured_accepted").alias("configured_accepted"),
        )
    )
    line_counts_df = non_blank_df.groupBy("file_path").agg(
        count_distinct("line_id").alias("line_count")
    )
    return line_counts_df.join(scores_df, "file_path", "left").fillna(
        0, ["best_accepted", "configured_accepted"]
    )


def preview_format_change(
    files_df: DataFrame, current_format: LogFormat, candidates: Sequence[LogFormat]
) -> DataFrame:
    """For each bundled file and candidate format, count the lines that switching would gain, lose or change.

    A line is changed if both formats accept it and any typed log column differs. An invalid format is logged before
    any line is read, and accepts no lines. Empty and corrupt files have zero counts.
    """
    for log_format in (fmt for fmt in (current_format, *candidates) if fmt.problem):
        logger.warning(
            "format %r is refused (%s) and accepts no line",
            log_format.name,
            log_format.problem,
        )
    candidate_names = lit([candidate.name for candidate in candidates]).cast(
        "array<string>"
    )
    parsed_request = when(
        F.expr("line IS NOT NULL AND reason IS NULL"), struct(*LOG_COLUMNS.names)
    )
    lines_df = explode_bundle_lines(files_df.select("file_path", "content"))
    baseline_df = assess(
        parse_mixed(
            lines_df.withColumn("format_name", lit(current_format.name)),
            [current_format],
        )
    )
    candidates_df = baseline_df.select(
        "file_path", "line", parsed_request.alias("before")
    ).withColumn("format_name", explode(candidate_names))
    comparison_df = assess(parse_mixed(candidates_df, candidates)).select(
        "file_path",
        col("format_name").alias("candidate"),
        isnull("line").alias("is_damage"),
        "before",
        prevent_inlining(parsed_request).alias("after"),
    )
    placeholders_df = files_df.select(
        "file_path", explode(candidate_names).alias("candidate")
    )
    count_exprs = {
        "line_count": "count(is_damage)",
        "gained_lines": "count_if(before IS NULL AND after IS NOT NULL)",
        "lost_lines": "count_if(before IS NOT NULL AND after IS NULL)",
        "changed_lines": "count_if(before != after)",
    }
    return (
        comparison_df.unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("file_path", "candidate")
        .agg(
            *(
                F.expr(f"IF(any(is_damage), 0, {expr}) AS {name}")
                for name, expr in count_exprs.items()
            ),
            F.expr(
                "IF(any(is_damage), NULL, max(length(after.http_user_agent))) AS longest_agent"
            ),
        )
    )
