"""Check that each job with a reference SQL query returns the same result as that query."""

import pytest

from hitlake.plans import (
    efficiency,
    health,
    security,
    streams,
    summaries,
    tables,
    traffic,
    usage,
)
from tests.support.frames import assert_rows_equal, run_sql

BATCH_JOBS = [
    (traffic.request_summary, traffic.REQUEST_SUMMARY_SQL),
    (traffic.daily_requests, traffic.DAILY_REQUESTS_SQL),
    (traffic.busiest_days, traffic.BUSIEST_DAYS_SQL),
    (traffic.busiest_hours, traffic.BUSIEST_HOURS_SQL),
    (traffic.top_ips_by_bytes, traffic.TOP_IPS_BY_BYTES_SQL),
    (traffic.top_ips_by_requests, traffic.TOP_IPS_BY_REQUESTS_SQL),
    (traffic.top_urls, traffic.TOP_URLS_SQL),
    (traffic.status_distribution, traffic.STATUS_DISTRIBUTION_SQL),
    (traffic.method_distribution, traffic.METHOD_DISTRIBUTION_SQL),
    (traffic.ssl_usage, traffic.SSL_USAGE_SQL),
    (traffic.browser_distribution, traffic.BROWSER_DISTRIBUTION_SQL),
    (traffic.bot_traffic, traffic.BOT_TRAFFIC_SQL),
    (health.failed_requests, health.FAILED_REQUESTS_SQL),
    (health.error_distribution, health.ERROR_DISTRIBUTION_SQL),
    (health.error_spikes, health.ERROR_SPIKES_SQL),
    (health.explain_error_spikes, health.SPIKE_SUSPECTS_SQL),
    (health.large_responses, health.LARGE_RESPONSES_SQL),
    (health.top_large_responses, health.TOP_LARGE_RESPONSES_SQL),
    (health.abnormal_sizes, health.ABNORMAL_SIZES_SQL),
    (health.upstream_latency, health.UPSTREAM_LATENCY_SQL),
    (health.upstream_outages, health.UPSTREAM_OUTAGES_SQL),
    (health.source_silences, health.SOURCE_SILENCES_SQL),
    (health.traffic_anomalies, health.TRAFFIC_ANOMALIES_SQL),
    (efficiency.latency_breakdown, efficiency.LATENCY_BREAKDOWN_SQL),
    (efficiency.connection_reuse, efficiency.CONNECTION_REUSE_SQL),
    (efficiency.compression_savings, efficiency.COMPRESSION_SAVINGS_SQL),
    (efficiency.error_budget_burn, efficiency.ERROR_BUDGET_BURN_SQL),
    (security.security_threats, security.SECURITY_THREATS_SQL),
    (security.sql_injection, security.SQL_INJECTION_SQL),
    (security.directory_traversal, security.DIRECTORY_TRAVERSAL_SQL),
    (security.decoded_attack_scan, security.DECODED_ATTACK_SCAN_SQL),
    (security.weak_ssl, security.WEAK_SSL_SQL),
    (security.suspicious_methods, security.SUSPICIOUS_METHODS_SQL),
    (security.suspicious_agents, security.SUSPICIOUS_AGENTS_SQL),
    (security.rate_limit_offenders, security.RATE_LIMIT_OFFENDERS_SQL),
    (security.failed_auth, security.FAILED_AUTH_SQL),
    (security.ip_range_activity, security.IP_RANGE_ACTIVITY_SQL),
    (security.client_uris, security.CLIENT_URIS_SQL),
    (security.downloads_after_probes, security.DOWNLOADS_AFTER_PROBES_SQL),
    (security.suspicious_agent_values, security.SUSPICIOUS_AGENT_VALUES_SQL),
    (security.client_threat_profile, security.CLIENT_THREAT_PROFILE_SQL),
    (security.auth_breakthroughs, security.AUTH_BREAKTHROUGHS_SQL),
    (security.targeted_accounts, security.TARGETED_ACCOUNTS_SQL),
    (security.watchlist_hits, security.WATCHLIST_HITS_SQL),
    (security.territory_activity, security.TERRITORY_ACTIVITY_SQL),
    (usage.client_sessions, usage.CLIENT_SESSIONS_SQL),
    (usage.peak_request_rates, usage.PEAK_REQUEST_RATES_SQL),
    (usage.request_details, usage.REQUEST_DETAILS_SQL),
    (usage.path_tree_traffic, usage.PATH_TREE_TRAFFIC_SQL),
    (usage.query_parameter_usage, usage.QUERY_PARAMETER_USAGE_SQL),
    (usage.broken_links, usage.BROKEN_LINKS_SQL),
    (summaries.daily_site_report, summaries.DAILY_SITE_REPORT_SQL),
    (summaries.hourly_rollup_upsert, summaries.HOURLY_ROLLUP_SQL),
    (tables.query_stored_table, tables.DAILY_SERVER_TRAFFIC_SQL),
    (tables.apply_retention, tables.RETAINED_REQUESTS_SQL),
]

STREAM_JOBS = [
    (streams.stream_error_spikes, health.ERROR_SPIKES_SQL),
    (streams.stream_rate_limit, streams.SLIDING_HOUR_OFFENDERS_SQL),
    (streams.stream_failed_auth, streams.FAILED_AUTH_ALERTS_SQL),
    (streams.stream_probe_then_download, streams.PROBE_THEN_DOWNLOAD_SQL),
]

JOBS_WITH_LOOKUPS = [
    (health.explain_error_spikes, health.SPIKE_SUSPECTS_SQL),
    (security.client_uris, security.CLIENT_URIS_SQL),
    (security.downloads_after_probes, security.DOWNLOADS_AFTER_PROBES_SQL),
    (security.auth_breakthroughs, security.AUTH_BREAKTHROUGHS_SQL),
    (security.watchlist_hits, security.WATCHLIST_HITS_SQL),
    (security.territory_activity, security.TERRITORY_ACTIVITY_SQL),
    (usage.broken_links, usage.BROKEN_LINKS_SQL),
]


def parametrize_jobs(cases):
    return pytest.mark.parametrize(
        ("job", "sql"), cases, ids=[job.__name__ for job, _ in cases]
    )


def check(spark, data_dir, job, sql):
    result = job(spark, data_dir)
    expected = run_sql(data_dir, sql)
    assert expected, "the data does not exercise this job"
    assert result.columns == list(expected[0])
    assert_rows_equal(result, expected)


@parametrize_jobs(BATCH_JOBS)
def test_batch_job_matches_sql(spark, data_dir, job, sql):
    check(spark, data_dir, job, sql)


@parametrize_jobs(STREAM_JOBS)
def test_streaming_job_final_result_matches_sql(spark, awkward_dir, job, sql):
    check(spark, awkward_dir, job, sql)


@parametrize_jobs(JOBS_WITH_LOOKUPS)
def test_job_with_salted_join_matches_sql(
    spark, awkward_dir, large_scale_plans, job, sql
):
    check(spark, awkward_dir, job, sql)
