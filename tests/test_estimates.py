"""Check that sketch estimates stay within their documented error bounds of the exact results."""

import math
import random
from collections import Counter
from datetime import timedelta

from hitlake.operators import sketches
from hitlake.plans import summaries
from tests.support.brute_force import group_rows
from tests.support.frames import (
    NOON,
    assert_rows_equal,
    make_log_df,
    make_request,
    read_rows,
)


def test_approx_distinct_counts(spark, data_dir):
    log_rows = read_rows(data_dir, "access_log")
    first_day = min(row["tp_timestamp"] for row in log_rows).date()
    rows_by_period: dict = {}
    for row in log_rows:
        day = row["tp_timestamp"].date()
        for period in (
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("all", first_day),
        ):
            rows_by_period.setdefault(period, []).append(row)

    estimates = summaries.approx_distinct_traffic(spark, data_dir).collect()
    assert sorted(row[:3] for row in estimates) == sorted(
        (*period, len(rows)) for period, rows in rows_by_period.items()
    )
    for estimate in estimates:
        for column, approx_count in (
            ("remote_addr", estimate.client_estimate),
            ("request_uri", estimate.uri_estimate),
        ):
            exact_count = len(
                {row[column] for row in rows_by_period[estimate[:2]]} - {None}
            )
            assert abs(approx_count - exact_count) <= max(2, 0.05 * exact_count)


def test_distinct_count_includes_empty_string_and_excludes_null(spark):
    estimates_df = sketches.approx_distinct_traffic(
        sketches.daily_sketches(make_log_df(spark, [make_request(request_uri="")]))
    )
    assert_rows_equal(
        estimates_df,
        [(period, NOON.date(), 1, 0, 1) for period in ("day", "week", "all")],
    )


def check_percentiles(estimates, log_rows):
    upstream_rows = [
        {**row, "day": row["tp_timestamp"].date()}
        for row in log_rows
        if None not in (row["upstream_addr"], row["upstream_response_time"])
    ]
    groups = group_rows(upstream_rows, "upstream_addr", "day")
    assert sorted(row[:3] for row in estimates) == sorted(
        (*key, len(rows)) for key, rows in groups.items()
    )
    for estimate in estimates:
        response_times = sorted(
            row["upstream_response_time"] for row in groups[estimate[:2]]
        )
        for quantile, value in zip((0.5, 0.95, 0.99), estimate[3:], strict=True):
            min_rank = max(1, math.floor((quantile - 0.005) * len(response_times)))
            max_rank = min(
                len(response_times),
                math.ceil((quantile + 0.005) * len(response_times) + 1),
            )
            assert response_times[min_rank - 1] <= value <= response_times[max_rank - 1]


def test_approx_percentiles(spark, data_dir):
    check_percentiles(
        summaries.approx_upstream_percentiles(spark, data_dir).collect(),
        read_rows(data_dir, "access_log"),
    )


def test_approx_percentiles_beyond_sketch_capacity(spark):
    rng = random.Random(2)
    log_rows = [
        make_request(upstream_addr="a", upstream_response_time=rng.paretovariate(1))
        for _ in range(60_000)
    ]
    check_percentiles(
        sketches.approx_upstream_percentiles(
            make_log_df(spark, log_rows).repartition(13)
        ).collect(),
        log_rows,
    )


def check_heavy_hitters(heavy_hitters, dimension, values):
    counts = Counter(value for value in values if value is not None)
    total = counts.total()
    estimates = {row.value: row for row in heavy_hitters if row.dimension == dimension}
    assert {value for value, count in counts.items() if count >= 0.005 * total} <= set(
        estimates
    )
    for value, row in estimates.items():
        assert counts[value] >= 0.004 * total
        assert abs(row.request_estimate - counts[value]) <= 0.001 * total
        assert row.dimension_rows == total


def test_approx_heavy_hitters(spark, data_dir):
    heavy_hitters = summaries.approx_heavy_hitters(spark, data_dir).collect()
    log_rows = read_rows(data_dir, "access_log")
    for dimension in ("remote_addr", "request_uri", "http_user_agent"):
        check_heavy_hitters(
            heavy_hitters, dimension, (row[dimension] for row in log_rows)
        )


def test_approx_heavy_hitters_beyond_sketch_capacity(spark):
    uri_expr = "CASE WHEN id % 1000 < 5 THEN 'just in' WHEN id < 1190 THEN 'just out' ELSE CAST(id AS STRING) END AS uri"
    log_df = spark.range(300_000, numPartitions=5).selectExpr(uri_expr)
    heavy_hitters = sketches.approx_heavy_hitters(log_df, ["uri"]).collect()
    check_heavy_hitters(heavy_hitters, "uri", log_df.toArrow()["uri"].to_pylist())
