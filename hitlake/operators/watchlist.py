"""Match the log against watchlist indicators (IP addresses, hosts and users) within their validity periods.

A listed server can match much of the log, and one indicator (``needle``) may be listed thousands of times, so joining
requests to entries directly would explode the row count. Instead, each indicator's timeline is split into slices at
midnight and at its period boundaries. Requests are counted per slice, and each entry's result is derived from the
running totals at the start and end of its period.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lag

from hitlake.functions.measures import request_count, sums, time_bounds
from hitlake.functions.text import ascii_lower
from hitlake.functions.times import day_of, timestamp
from hitlake.operators.enrich import ADDRESS_FIELDS, DOMAIN_FIELDS, USER_FIELDS
from hitlake.operators.joins import join_lookup
from hitlake.operators.timelines import running_totals
from hitlake.storage.scratch import materialized

# Log fields to search for each kind of indicator.
WATCHED_FIELDS = {
    "ip": ADDRESS_FIELDS,
    "domain": DOMAIN_FIELDS,
    "username": USER_FIELDS,
}

SLICES_PER_TASK = 100_000

_INDICATOR_KEYS = ["kind", "needle"]


def watchlist_hits(log: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Count the matching requests and distinct clients within each entry's validity period, ignoring ASCII case."""
    ends = _period_boundaries(watchlist)
    slice_stats_df = materialized(
        _aggregate_by_slice(_extract_observed_values(log), ends)
    )
    timeline_df = materialized(_build_timeline(slice_stats_df, ends))

    start_filter = "FILTER (WHERE sign < 0)"
    end_filter = "FILTER (WHERE sign > 0)"
    hits_df = (
        timeline_df.filter("entry_id IS NOT NULL")
        .groupBy("entry_id", *_INDICATOR_KEYS)
        .agg(
            expr("sum(sign * requests_before) AS hit_count"),
            expr(f"min(next_hit) {start_filter} AS first_hit"),
            expr(f"max(previous_hit) {end_filter} AS last_hit"),
            expr(f"min(slice_no) {start_filter} AS first_slice"),
            expr(f"min(slice_no) {end_filter} AS end_slice"),
        )
        .filter("hit_count > 0")
    )
    return (
        watchlist.select("entry_id")
        .join(hits_df, "entry_id", "left")
        .join(
            _count_distinct_clients(slice_stats_df, timeline_df, hits_df),
            "entry_id",
            "left",
        )
        .fillna(0, ["hit_count", "client_count"])
        .select("entry_id", "hit_count", "client_count", "first_hit", "last_hit")
    )


def _period_boundaries(watchlist: DataFrame) -> DataFrame:
    """Return two rows per entry with a non-empty period: its start with ``sign`` -1 and its end with +1."""
    return (
        watchlist.withColumn("needle", ascii_lower(col("needle")))
        .withColumn("valid_to", coalesce("valid_to", timestamp(datetime.max)))
        .filter("valid_from < valid_to")
        .selectExpr(
            *_INDICATOR_KEYS,
            "entry_id",
            "stack(2, valid_from, -1, valid_to, 1) AS (moment, sign)",
        )
    )


def _extract_observed_values(log: DataFrame) -> DataFrame:
    """Unpivot the watched fields into one row per request, kind and distinct lowercased value."""
    lowercase_cols = {
        f"lower_{name}": ascii_lower(col(name))
        for names in WATCHED_FIELDS.values()
        for name in names
    }
    stack_args = []
    for kind, names in WATCHED_FIELDS.items():
        for index, name in enumerate(names):
            is_duplicate = " OR ".join(
                [
                    "false",
                    *(
                        f"lower_{name} = lower_{prev_name}"
                        for prev_name in names[:index]
                    ),
                ]
            )
            stack_args.append(f"'{kind}', IF({is_duplicate}, NULL, lower_{name})")
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (kind, needle)"
    return (
        log.withColumns({**lowercase_cols, "day": day_of()})
        .selectExpr("tp_id", "tp_timestamp", "day", "remote_addr", stack_expr)
        .filter("needle IS NOT NULL")
    )


def _aggregate_by_slice(observed_df: DataFrame, ends: DataFrame) -> DataFrame:
    """Count requests and clients by slice and by the client's previous slice, both identified by their start time."""
    observed_df = join_lookup(
        observed_df,
        ends.select(*_INDICATOR_KEYS).distinct(),
        _INDICATOR_KEYS,
        spread_by=["tp_id"],
        how="left_semi",
    )
    boundaries_df = ends.groupBy(*_INDICATOR_KEYS, day_of("moment").alias("day")).agg(
        expr("sort_array(collect_set(moment)) AS cuts")
    )
    # Binary search for the day's latest boundary at or before the request timestamp.
    latest_boundary = """get(cuts, aggregate(
        sequence(int(log2(size(cuts))) + 1, 0), -1,
        (found, bit) -> IF(get(cuts, found + shiftleft(1, bit)) <= tp_timestamp, found + shiftleft(1, bit), found)))"""
    return (
        join_lookup(
            observed_df,
            boundaries_df,
            [*_INDICATOR_KEYS, "day"],
            spread_by=["tp_id"],
            how="left",
        )
        .withColumn(
            "moment", expr(f"coalesce({latest_boundary}, CAST(day AS TIMESTAMP_NTZ))")
        )
        .groupBy(*_INDICATOR_KEYS, "remote_addr", "moment")
        .agg(request_count(), *time_bounds("first_hit", "last_hit"))
        .withColumn(
            "last_seen",
            lag("moment").over(
                Window.partitionBy(*_INDICATOR_KEYS, "remote_addr").orderBy("moment")
            ),
        )
        .groupBy(*_INDICATOR_KEYS, "moment", "last_seen")
        .agg(*_hit_aggregates(), count("remote_addr").alias("clients"))
    )


def _hit_aggregates() -> list[Column]:
    return [
        *sums("request_count"),
        F.min("first_hit").alias("first_hit"),
        F.max("last_hit").alias("last_hit"),
    ]


def _build_timeline(slice_stats_df: DataFrame, ends: DataFrame) -> DataFrame:
    """Merge each indicator's slices and period boundaries into a timeline with running totals.

    Slices are numbered from 1, and each boundary gets the number of the first slice starting at or after it.
    """
    slices_df = slice_stats_df.groupBy(*_INDICATOR_KEYS, "moment").agg(
        *_hit_aggregates()
    )
    # On equal timestamps, a period boundary sorts before the slice that starts there.
    events_df = slices_df.unionByName(ends, allowMissingColumns=True).withColumn(
        "slices", expr("int(entry_id IS NULL)")
    )
    before = {
        "slices_before": (F.sum, "slices"),
        "requests_before": (F.sum, "request_count"),
        "previous_hit": (F.max, "last_hit"),
    }
    totals_df = running_totals(
        events_df,
        _INDICATOR_KEYS,
        day_of("moment"),
        ["moment", "slices"],
        before,
        {"next_hit": (F.min, "first_hit")},
    )
    return totals_df.selectExpr(
        *ends.columns,
        "slices_before + 1 AS slice_no",
        "requests_before",
        "previous_hit",
        "next_hit",
    )


def _count_distinct_clients(
    slice_stats_df: DataFrame, timeline_df: DataFrame, hits_df: DataFrame
) -> DataFrame:
    """Count each entry's distinct clients: those in its slices that were last seen before its first slice, or never.

    ``a < b`` holds if, at some bit, ``a`` has a 0, ``b`` has a 1 and all higher bits are equal. This turns "last seen
    before the first slice" into an equality on (bit, higher bits), with one running total per such key.
    """
    slice_numbers_df = timeline_df.filter("entry_id IS NULL").select(
        *_INDICATOR_KEYS, "moment", "slice_no"
    )
    prev_slices_df = slice_numbers_df.selectExpr(
        *_INDICATOR_KEYS, "moment AS last_seen", "slice_no AS seen_no"
    )
    numbered_df = slice_stats_df.join(
        slice_numbers_df, [*_INDICATOR_KEYS, "moment"]
    ).join(prev_slices_df, [*_INDICATOR_KEYS, "last_seen"], "left")

    def explode_bits(
        df: DataFrame, column: str, bit_value: int, bound_col: str
    ) -> DataFrame:
        bits_df = df.selectExpr(
            "*", f"explode(sequence(0, length(bin({bound_col})) - 1)) AS bit"
        )
        matching_df = bits_df.filter(f"bit_get({column}, bit) = {bit_value}")
        return matching_df.selectExpr("*", f"shiftright({column}, bit + 1) AS above")

    keys = [*_INDICATOR_KEYS, "bit", "above"]
    client_counts_df = (
        explode_bits(
            numbered_df.fillna(0, ["seen_no"]), "seen_no", 0, bound_col="slice_no"
        )
        .groupBy(*keys, "slice_no")
        .agg(*sums("clients"))
    )
    range_queries_df = explode_bits(
        hits_df, "first_slice", 1, bound_col="first_slice"
    ).selectExpr(
        *keys, "entry_id", "stack(2, first_slice, -1, end_slice, 1) AS (slice_no, sign)"
    )
    events_df = client_counts_df.unionByName(
        range_queries_df, allowMissingColumns=True
    ).withColumn("is_slice", isnull("entry_id"))
    bucket = expr(f"slice_no DIV {SLICES_PER_TASK}")
    return (
        running_totals(
            events_df,
            keys,
            bucket,
            ["slice_no", "is_slice"],
            before={"arrived": (F.sum, "clients")},
        )
        .filter("entry_id IS NOT NULL")
        .groupBy("entry_id")
        .agg(expr("sum(sign * arrived) AS client_count"))
    )
