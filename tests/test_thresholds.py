"""Boundary tests for thresholds and matching rules, using small hand-built logs. The attack URIs are synthetic."""

import random
import time
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from hitlake.functions.measures import percentage
from hitlake.operators import (
    backends,
    clients,
    content,
    detections,
    investigations,
    monitoring,
    responses,
    traffic,
)
from hitlake.operators.quantiles import exact_quantile
from hitlake.session import create_local_df
from tests.support.frames import NOON, assert_rows_equal, make_log_df, make_request


def after_noon(seconds: float):
    return NOON + timedelta(seconds=seconds)


def get_flagged_uris(spark, detector, uris):
    return {
        row.request_uri
        for row in detector(
            make_log_df(spark, [make_request(request_uri=uri) for uri in uris])
        ).collect()
    }


def test_failed_auth_requires_more_than_ten_failures(spark):
    records = [make_request(remote_addr="ten", status=401)] * 10 + [
        make_request(status=401, request_uri="/b")
    ] * 9
    records += [
        make_request(-1, status=401),
        make_request(1, status=401, request_uri="/B"),
    ]
    assert_rows_equal(
        detections.failed_auth(make_log_df(spark, records)),
        [(None, 11, after_noon(-1), after_noon(1), ["/B", "/b", None])],
    )


def test_rate_limit_window_starts_at_minute_boundary_and_has_no_upper_bound(spark):
    records = [
        make_request(0, remote_addr=client)
        for client in ("in", "out")
        for _ in range(999)
    ]
    records += [
        make_request(-3600, remote_addr="in"),
        make_request(-3600.5, remote_addr="out"),
    ]
    records += [
        make_request(9999, remote_addr="in"),
        make_request(9999, remote_addr="out"),
    ]
    offenders_df = detections.rate_limit_offenders(
        make_log_df(spark, records), as_of=after_noon(59)
    )
    assert_rows_equal(
        offenders_df, [("in", 1001, 0, after_noon(-3600), after_noon(9999))]
    )


def test_error_spike_requires_over_100_requests_and_over_20_percent_errors(spark):
    counts_per_minute = [(100, 100), (105, 21), (105, 22)]
    records = [
        make_request(60 * minute, status=400 if i < errors else None)
        for minute, (total, errors) in enumerate(counts_per_minute)
        for i in range(total)
    ]
    assert_rows_equal(
        responses.error_spikes(make_log_df(spark, records)),
        [(after_noon(120), 105, 22, 20.95)],
    )


def test_percentage_rounds_half_up(spark):
    cases = [(1, 800, 0.13), (23, 160, 14.38), (10**17, 3 * 10**17, 33.33), (0, 5, 0.0)]
    df = create_local_df(spark, [case[:2] for case in cases], "part long, whole long")
    assert_rows_equal(
        df.withColumn("percent", percentage(col("part"), col("whole"), decimals=2)),
        cases,
    )


def test_top_k_breaks_ties_by_code_point_with_nulls_last(spark):
    log_df = make_log_df(
        spark,
        [make_request(remote_addr=client) for client in (None, "🌱", "￮", "a", "B")],
    )
    assert [
        row.remote_addr for row in traffic.top_ips_by_requests(log_df, k=5).collect()
    ] == ["B", "a", "￮", "🌱", None]


def test_browser_distribution_uses_first_matching_rule(spark):
    user_agents = ["Edge/18 Chrome/70", "Safari Googlebot", "Edge/18", "chrome", None]
    browsers_df = traffic.browser_distribution(
        make_log_df(
            spark, [make_request(http_user_agent=agent) for agent in user_agents]
        )
    )
    assert_rows_equal(
        browsers_df, [("Chrome", 1), ("Safari", 1), ("Edge", 1), ("Other", 2)]
    )


def test_directory_traversal_matches_substrings_in_order_without_overlap(spark):
    matching_uris = {
        "/a/../b",
        "/a/./b",
        "/...",
        r"\\..\\",
        "/..%2f",
        "/x..\n%2F",
        "/img/2e-2e-2f.png",
        "/%2E%2E%2F",
    }
    matching_uris |= {
        "/%2e%2e/",
        "/%2E%2E/",
        "%5c..%5c",
        "%5C..%5C",
        "%25%32%65%25%32%65%25%32%66",
    }
    non_matching_uris = {"/2f/..", "/2e/", "/%2e%2E%2f", "\\..\\", "/5c.5c", "/a..b"}
    assert (
        get_flagged_uris(
            spark,
            detections.directory_traversal,
            [*matching_uris, *non_matching_uris, None],
        )
        == matching_uris
    )


def test_directory_traversal_avoids_catastrophic_backtracking(spark):
    start_time = time.monotonic()
    assert (
        get_flagged_uris(
            spark, detections.directory_traversal, ["66" + "253265" * 20_000]
        )
        == set()
    )
    assert time.monotonic() - start_time < 30


def test_security_threats_ignore_ascii_case_for_probe_paths_but_not_payloads(spark):
    matching_uris = {
        "/WP-Admin",
        "/aDmin",
        "/a.SQL",
        "/.Git",
        "/a/../",
        "<script>",
        "union select",
    }
    non_matching_uris = {"/a.ſql", "/aXsql", "<SCRIPT>", "UNION SELECT"}
    assert (
        get_flagged_uris(
            spark, detections.security_threats, matching_uris | non_matching_uris
        )
        == matching_uris
    )


def test_sql_injection_matches_case_sensitive_substrings(spark):
    matching_uris = {
        "/SELECTED",
        "/UNION",
        "/INSERT",
        "/UPDATE-notes",
        "/DELETE",
        "/RAINDROP",
        "?1=1",
        "'a'='a'",
    }
    assert (
        get_flagged_uris(
            spark, detections.sql_injection, matching_uris | {"/select", "1%3D1", "a=b"}
        )
        == matching_uris
    )


def test_suspicious_agent_method_and_protocol_checks_are_case_sensitive(spark):
    suspicious_agents = ["curl/8", "wget", "python-x", "sqlmap", "nikto", "-", None]
    bot_agents = ["RoBot", "CRAWLER", "Spider"]
    weak_protocols = ["TLSv1.1", "TLSv1", "SSLv3", "SSLv2"]
    agents_df = make_log_df(
        spark,
        [
            make_request(http_user_agent=agent)
            for agent in [*suspicious_agents, *bot_agents, "Nikto", ""]
        ],
    )
    methods_df = make_log_df(
        spark,
        [
            make_request(request_method=method)
            for method in ("GET", "POST", "HEAD", "OPTIONS", "get", None)
        ],
    )
    protocols_df = make_log_df(
        spark,
        [
            make_request(ssl_protocol=protocol)
            for protocol in [*weak_protocols, "TLSv1.2", "sslv3"]
        ],
    )
    assert_rows_equal(
        detections.suspicious_agents(agents_df).select("http_user_agent"),
        zip(suspicious_agents),
    )
    assert_rows_equal(
        traffic.bot_traffic(agents_df).select("http_user_agent"), zip(bot_agents)
    )
    assert_rows_equal(detections.suspicious_methods(methods_df), [("get", 1)])
    assert_rows_equal(
        detections.weak_ssl(protocols_df).select("ssl_protocol"), zip(weak_protocols)
    )


def test_attack_scan_url_decodes_exactly_twice(spark):
    uris = {
        "plain": "/../",
        "twice": "/%252E%252e%255c",
        "thrice": "/%25252e%25252e/",
        "case": "É+UnIoN%2Bselect%0a",
    }
    scan_df = detections.decoded_attack_scan(
        make_log_df(
            spark,
            [
                make_request(tp_id=request_id, request_uri=uri)
                for request_id, uri in uris.items()
            ],
        )
    )
    assert_rows_equal(
        scan_df.select("tp_id", "decoded_uri", "hidden"),
        [
            ("plain", "/../", False),
            ("twice", "/..\\", True),
            ("case", "É union select%0a", True),
        ],
    )


def test_request_details_parses_request_into_struct(spark):
    uri = "/d/f.tar.gz?q=a&q=b=c&flag?x=1"
    log_df = make_log_df(
        spark,
        [make_request(request_method="GET", request_uri=uri, server_protocol="HTTP/2")],
    )
    assert content.request_details(log_df).first().request_details.asDict() == {
        "method": "GET",
        "uri": uri,
        "http_version": "2",
        "query_params": {"q": "b=c"},
        "path_segments": ["d", "f.tar.gz"],
        "extension": "gz",
    }


def test_session_continues_after_gap_of_exactly_30_minutes(spark):
    log_df = make_log_df(
        spark,
        [
            make_request(second, remote_addr="a")
            for second in (1, 1801, 3601, 5401.000001)
        ],
    )
    sessions_df = clients.client_sessions(log_df).select(
        "session_start", "request_count"
    )
    assert_rows_equal(sessions_df, [(after_noon(1), 3), (after_noon(5401.000001), 1)])


def test_sliding_windows_exclude_start_and_span_time_buckets(spark):
    log_df = make_log_df(
        spark,
        [make_request(second, remote_addr="a") for second in (-3570, -30, -30, 29, 30)],
    )
    assert_rows_equal(
        clients.peak_request_rates(log_df, hourly_limit=3),
        [("a", 5, 3, 4, after_noon(29), True)],
    )


def test_auth_failure_streak_spans_days_and_ends_on_success(spark, large_scale_plans):
    def make_auth_attempt(second, status, user=None):
        return make_request(second, remote_addr="a", status=status, remote_user=user)

    records = [make_auth_attempt(-day * 86400, 401, "root") for day in range(10)] + [
        make_auth_attempt(0, 200),
        make_auth_attempt(1, 401, "kim"),
    ]
    records += [
        make_auth_attempt(1, 200, "kim"),
        *[make_auth_attempt(1, 401)] * 10,
        make_auth_attempt(500, 200, "kim"),
        *[make_auth_attempt(600, 401)] * 20,
    ]
    breakthroughs_df = investigations.auth_breakthroughs(make_log_df(spark, records))
    assert_rows_equal(
        breakthroughs_df,
        [("r000012", "a", "kim", after_noon(1), 11, after_noon(-9 * 86400), 2)],
    )


def test_outage_ends_at_first_minute_below_outage_thresholds(spark):
    counts_per_minute = {0: (5, 3), 1: (5, 5), 3: (6, 4), 4: (6, 3), 5: (4, 4)}
    records = [
        make_request(
            60 * minute + 59,
            upstream_addr="b",
            upstream_status=500 if i < failures else 499,
        )
        for minute, (total, failures) in counts_per_minute.items()
        for i in range(total)
    ]
    outages_df = backends.upstream_outages(make_log_df(spark, records))
    assert_rows_equal(
        outages_df,
        [
            ("b", after_noon(0), after_noon(120), 10, 8),
            ("b", after_noon(180), after_noon(240), 6, 4),
        ],
    )


def test_source_silence_requires_gap_longer_than_one_hour(spark):
    log_df = make_log_df(spark, [make_request(second) for second in (0, 3600, 7200.5)])
    assert_rows_equal(
        monitoring.source_silences(log_df),
        [("web", "a", after_noon(3600), after_noon(7200.5), 3600)],
    )


def test_hour_without_traffic_is_flagged_as_anomaly(spark):
    records = [
        make_request(day * 86400, host=host)
        for day in range(7)
        for host, count in (("a", 21), ("b", 20))
        for _ in range(count)
    ]
    anomalies_df = monitoring.traffic_anomalies(
        make_log_df(spark, [*records, make_request(7 * 86400)])
    )
    assert_rows_equal(anomalies_df, [("a", after_noon(7 * 86400), 0, 21, 0, "drop")])


@pytest.mark.parametrize("quantile", [0.0, 0.37, 1.0])
def test_exact_quantile_matches_numpy(spark, quantile):
    rng = random.Random(8)
    groups = {
        None: [4.0],
        "ties": [rng.choice([-0.0, 0.0, 2.5]) for _ in range(50)],
        "narrow": [1 + rng.random() / 1e9 for _ in range(500)],
        "wide": [
            rng.uniform(-1, 1) * 10.0 ** rng.randrange(-300, 308) for _ in range(500)
        ],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = create_local_df(spark, rows, "key string, v double")
    expected = [
        (key, float(np.quantile(values, quantile))) for key, values in groups.items()
    ]
    assert_rows_equal(exact_quantile(df, ["key"], "v", quantile, "q"), expected)
