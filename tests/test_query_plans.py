"""Tests for the physical plan properties that keep jobs fast on large inputs."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from hitlake.operators import joins, sketches, watchlist
from hitlake.operators.enrich import accepted_rows, assess
from hitlake.operators.parse import parse_combined
from hitlake.plans import health, security, traffic
from hitlake.reports import REPORTS
from hitlake.session import using_settings
from hitlake.sources.dataset import read_log, read_table
from hitlake.sources.reading import clean_lines, read_whole
from hitlake.storage.scratch import materialized
from tests.support.frames import (
    assert_rows_equal,
    make_log_df,
    get_executed_plan,
    make_request,
)

ITERATIVE_JOBS = {
    "attack_campaigns",
    "page_importance",
    "cluster_client_behaviour",
    "learn_url_templates",
}


@pytest.mark.parametrize("name", sorted(set(REPORTS) - ITERATIVE_JOBS))
def test_report_prunes_columns_and_avoids_python_udfs_cross_joins_and_global_windows(
    spark, sample_dir, name
):
    plan = get_executed_plan(REPORTS[name](read_log(spark, sample_dir)))
    assert not re.search("Python|InArrow|InPandas|CartesianProduct|NestedLoop", plan)
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)
    assert all(
        len(columns.split(",")) <= 12
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    )


@pytest.mark.parametrize("name", sorted(set(REPORTS) - {"page_importance"}))
def test_report_is_empty_for_empty_log(spark, name):
    assert_rows_equal(REPORTS[name](make_log_df(spark, [])), [])


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (health.failed_requests, "GreaterThanOrEqual(status,400)"),
        (health.large_responses, "GreaterThan(body_bytes_sent,1000000)"),
        (security.failed_auth, "EqualTo(status,401)"),
    ],
)
def test_predicates_are_pushed_down_to_scan(spark, sample_dir, job, pushed):
    assert pushed in get_executed_plan(job(spark, sample_dir))


@pytest.mark.parametrize(
    "job", [traffic.top_urls, traffic.top_ips_by_requests, security.security_threats]
)
def test_top_n_reports_avoid_global_sort(spark, sample_dir, job):
    plan = get_executed_plan(job(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (traffic.request_summary, "request_count"),
        (traffic.busiest_days, "request_count"),
        (traffic.status_distribution, "count"),
        (health.failed_requests, "tp_timestamp"),
        (health.abnormal_sizes, "body_bytes_sent"),
        (security.directory_traversal, "tp_timestamp"),
        (security.failed_auth, "failed_attempts"),
    ],
)
def test_reports_are_sorted_descending(spark, sample_dir, job, column):
    values = [row[column] for row in job(spark, sample_dir).collect()]
    assert values == sorted(values, reverse=True)


@pytest.mark.parametrize(
    "name",
    ["request_summary", "ip_range_activity", "failed_requests", "abnormal_sizes"],
)
def test_tied_sort_keys_do_not_skew_partitions(spark, name):
    log = make_log_df(
        spark,
        [
            make_request(status=500, body_bytes_sent=10**8, remote_addr=f"10.{n}")
            for n in range(4000)
        ],
    )
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result = REPORTS[name](materialized(log.repartition(8)))
        rows_per_partition = Counter(
            partition_id
            for (partition_id,) in result.select(spark_partition_id()).collect()
        )
    assert rows_per_partition.total() == 4000
    assert max(rows_per_partition.values()) <= 2000


def test_text_files_are_parsed_in_jvm_with_single_regex_pass_and_no_shuffle(
    spark, tmp_path
):
    (tmp_path / "a.log").write_text("a made-up line\n")
    lines_df = clean_lines(read_whole(spark, [f"file:{tmp_path}/a.log"], {}))
    requests_df = accepted_rows(assess(parse_combined(lines_df)))
    plan = get_executed_plan(
        requests_df.where("status >= 400 AND request_method = 'GET'")
    )
    assert plan.count("regexp_replace(") == 1
    assert "FileScan text" in plan
    assert not re.search("InArrow|Python|- Exchange", plan)


def test_only_small_lookup_fits_broadcast(spark):
    assert joins.fits_broadcast(spark.range(10))
    assert not joins.fits_broadcast(spark.range(10**9))


def test_skewed_join_key_is_salted_across_shards(spark, large_scale_plans):
    skewed_df = spark.range(30_000).selectExpr("id", "IF(id < 10000, 0, id) AS key")
    shard_counts_df = (
        joins.HotKeys(skewed_df, ["key"])
        .scatter(skewed_df, ["id"])
        .groupBy("key", "_shard")
        .count()
    )
    assert shard_counts_df.agg(F.max("count")).first()[0] < 30_000 / 20

    lookup_df = spark.range(0, 30_000, 2).selectExpr("id AS key", "id + 1 AS value")
    joined_df = joins.join_lookup(skewed_df, lookup_df, ["key"], ["id"], "left").select(
        "key", "id", "value"
    )
    assert_rows_equal(joined_df, skewed_df.join(lookup_df, "key", "left").collect())


def test_watchlist_filters_log_when_too_large_to_broadcast(spark, sample_dir):
    boundaries_df = watchlist._period_boundaries(
        read_table(spark, sample_dir, "watchlist")
    )
    observed_df = watchlist._extract_observed_values(read_log(spark, sample_dir))
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_join_count = watchlist._aggregate_by_slice(
            observed_df, boundaries_df
        ).count()
    assert (
        shuffle_join_count
        == watchlist._aggregate_by_slice(observed_df, boundaries_df).count()
    )


@pytest.mark.parametrize("name", ["upstream_latency", "peak_request_rates"])
def test_multi_branch_report_scans_log_once(spark, sample_dir, name):
    report = REPORTS[name](read_log(spark, sample_dir))
    report.collect()
    assert (
        get_executed_plan(report).partition("== Initial Plan ==")[0].count("FileScan")
        == 1
    )


def test_sketches_are_merged_in_two_stages(spark, sample_dir):
    plan = get_executed_plan(sketches.approx_heavy_hitters(read_log(spark, sample_dir)))
    assert [
        "lane" in keys for keys in re.findall(r"Exchange hashpartitioning\((.*)", plan)
    ] == [False, True]
