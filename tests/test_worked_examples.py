"""Test reports on small synthetic logs against hand-calculated results."""

import random
from datetime import timedelta

from hitlake.operators import (
    backends,
    clients,
    content,
    detections,
    efficiency,
    investigations,
    responses,
    summaries,
    territories,
    watchlist,
)
from hitlake.session import create_local_df
from hitlake.sources.dataset import SCHEMAS
from tests.support.frames import NOON, assert_rows_equal, make_log_df, make_request

DAY, TODAY = 86400, NOON.date()


def after_noon(seconds: float):
    return NOON + timedelta(seconds=seconds)


def test_watchlist_interval_includes_start_and_excludes_end(spark, monkeypatch):
    monkeypatch.setattr(watchlist, "SLICES_PER_TASK", 2)
    events = [
        (-1, "a"),
        (0, "b"),
        (DAY, None),
        (2 * DAY, "b"),
        (3 * DAY - 1, "a"),
        (3 * DAY, "c"),
    ]
    log_df = make_log_df(
        spark,
        [
            make_request(second, remote_addr=client, host="Shop", http_host="shop")
            for second, client in events
        ],
    )
    entries = [
        (1, "domain", "SHOP", after_noon(0), after_noon(3 * DAY)),
        (2, "domain", "shop", after_noon(1), None),
        (3, "domain", "shop", after_noon(0), after_noon(0)),
        (4, "username", "shop", after_noon(-9), None),
        (5, "ip", "A", after_noon(-1), after_noon(0)),
    ]
    hits_df = watchlist.watchlist_hits(
        log_df, create_local_df(spark, entries, SCHEMAS["watchlist"])
    )
    expected = [
        (1, 4, 2, after_noon(0), after_noon(3 * DAY - 1)),
        (2, 4, 3, after_noon(DAY), after_noon(3 * DAY)),
        (5, 1, 1, after_noon(-1), after_noon(-1)),
    ]
    assert_rows_equal(
        hits_df, [*expected, (3, 0, 0, None, None), (4, 0, 0, None, None)]
    )


def test_ip_lookup_prefers_narrowest_range_then_lowest_id(spark):
    ranges_df = create_local_df(
        spark,
        [(1, 256, 511, "wide"), (3, 260, 262, "later"), (2, 258, 260, "narrow")],
        SCHEMAS["ip_ranges"],
    )
    addresses = [
        "0.0.0.255",
        "0.0.1.0",
        "0.0.1.2",
        "0.0.1.4",
        "0.0.1.4",
        "0.0.1.5",
        "0.0.1.255",
        "0.0.2.0",
        "0.0.01.0",
        None,
    ]
    log_df = make_log_df(
        spark,
        [
            make_request(remote_addr=address, status=399 + i % 2, body_bytes_sent=i)
            for i, address in enumerate(addresses)
        ],
    )
    expected = [
        ("wide", 2, 2, 1, 7),
        ("narrow", 3, 2, 1, 9),
        ("later", 1, 1, 1, 5),
        (None, 4, 3, 2, 24),
    ]
    assert_rows_equal(
        territories.territory_activity(log_df, ranges_df),
        [(TODAY, *row) for row in expected],
    )


def test_broken_links_require_referer_and_report_last_success_time(spark):
    records = [
        make_request(i, request_uri="/a", status=404, http_referer=referer)
        for i, referer in enumerate(["r", "r", "", None])
    ]
    records += [
        make_request(second, request_uri="/a", status=status)
        for second, status in [(-5, 200), (8, 200), (9, 204)]
    ]
    records += [
        make_request(
            host="h", request_uri="/a", status=404, http_referer="r", remote_addr="c"
        ),
        make_request(status=404, http_referer="r"),
    ]
    expected = [
        (None, "/a", "r", 2, 0, after_noon(0), after_noon(1), after_noon(8)),
        ("h", "/a", "r", 1, 1, after_noon(0), after_noon(0), None),
    ]
    assert_rows_equal(content.broken_links(make_log_df(spark, records)), expected)


def test_daily_total_aggregates_requests_instead_of_summing_host_rows(spark):
    records = [
        make_request(
            host="h",
            remote_addr="a",
            request_uri="/b",
            request_time=1.0,
            status=400,
            ssl_protocol="TLSv1",
        ),
        make_request(
            host="h",
            remote_addr="b",
            request_uri="/a",
            request_time=3.0,
            status=399,
            http_user_agent="BOT",
        ),
        make_request(
            remote_addr="a",
            request_uri="/b",
            request_time=2.0,
            body_bytes_sent=5,
            ssl_protocol="TLSv1.2",
        ),
    ]
    expected = [
        (TODAY, False, "h", 2, 2, None, 1, 1, 1, 2.9, "/a"),
        (TODAY, False, None, 1, 1, 5, 0, 0, 0, 2.0, "/b"),
        (TODAY, True, None, 3, 2, 5, 1, 1, 1, 2.9, "/b"),
    ]
    assert_rows_equal(
        summaries.daily_site_report(make_log_df(spark, records)), expected
    )


def test_path_tree_rolls_up_requests_to_every_path_prefix(spark):
    records = [
        make_request(request_uri="//a/../?x=/y", status=404, remote_addr="c"),
        make_request(request_uri="a", body_bytes_sent=3),
        make_request(),
    ]
    expected = [
        (None, "/", 0, 2, 1, 1, 3),
        (None, "/a", 1, 2, 1, 1, 3),
        (None, "/a/..", 2, 1, 1, 1, None),
    ]
    assert_rows_equal(content.path_tree_traffic(make_log_df(spark, records)), expected)


def test_query_parameter_usage_keeps_last_value_before_second_question_mark(spark):
    records = [
        make_request(request_uri="/p?q=first&q=🌱=&flag&=?q=late", status=400),
        make_request(request_uri="/p?q=a", status=399),
    ]
    assert_rows_equal(
        content.query_parameter_usage(make_log_df(spark, records)),
        [("/p", "q", 2, 1, 2, 2, "a"), ("/p", "", 1, 1, 1, 0, "")],
    )


def test_request_matching_multiple_rules_is_flagged_once(spark):
    benign_fields = {"http_user_agent": "x", "request_method": "GET"}
    log = [
        make_request(1, remote_addr="a", request_uri="/../?1=1", **benign_fields),
        make_request(2, remote_addr="a", status=401),
    ]
    log = make_log_df(
        spark,
        [
            *log,
            make_request(3, remote_addr="a", **benign_fields),
            make_request(remote_addr="b", **benign_fields),
        ],
    )
    profile_df = investigations.client_threat_profile(log, investigations.findings(log))
    assert_rows_equal(
        profile_df, [("a", 3, 2, 1, 1, 1, 0, 1, 1, 5, after_noon(1), after_noon(2))]
    )


def test_targeted_account_requires_at_least_three_distinct_clients(spark):
    failures = [
        ("kim", "a"),
        ("kim", "b"),
        ("kim", "c"),
        ("kim", "c"),
        ("lee", "a"),
        ("lee", "b"),
        ("lee", None),
    ]
    records = [
        make_request(i, remote_user=user, remote_addr=client, status=401)
        for i, (user, client) in enumerate(failures)
    ]
    records += [
        make_request(0, remote_user="kim", remote_addr=client, status=200)
        for client in "abd"
    ]
    assert_rows_equal(
        investigations.targeted_accounts(make_log_df(spark, records)),
        [("kim", 3, 4, after_noon(0), after_noon(3), 1)],
    )


def test_download_counts_probes_in_preceding_ten_minutes_excluding_itself(
    spark, large_scale_plans
):
    def make_download(download_id, second, client="a", size=10**6 + 1, **fields):
        return make_request(
            second,
            tp_id=download_id,
            remote_addr=client,
            status=200,
            body_bytes_sent=size,
            **fields,
        )

    records = [
        make_request(second, remote_addr=client, request_uri="/.git")
        for second in (-600.5, -600, -1, 0.5)
        for client in ("a", None)
    ]
    records += [
        make_download("probe", 0, request_uri="/.git"),
        make_download("plain", 0),
        make_download("late", 601, request_uri="/.git"),
    ]
    records += [
        make_download("nobody's", 0, client=None),
        make_download("small", 0, size=10**6),
    ]
    downloads_df = investigations.downloads_after_probes(
        make_log_df(spark, records)
    ).select("download_id", "probe_count", "first_probe_time", "last_probe_time")
    assert_rows_equal(
        downloads_df,
        [
            ("probe", 2, after_noon(-600), after_noon(-1)),
            ("plain", 3, after_noon(-600), after_noon(0)),
            ("late", 0, None, None),
            ("nobody's", 0, None, None),
        ],
    )


def test_auth_failure_threshold_applies_to_client_total_across_uris(spark):
    records = [
        make_request(i, request_uri=f"/{i % 2}", status=401) for i in range(11)
    ] + [make_request(20, request_uri="/0")]
    records += [make_request(remote_addr="10.a", status=401)] * 10
    expected = [
        (
            None,
            "/0",
            7,
            after_noon(0),
            after_noon(20),
            6,
            after_noon(0),
            after_noon(10),
            True,
            False,
        ),
        (
            None,
            "/1",
            5,
            after_noon(1),
            after_noon(9),
            5,
            after_noon(1),
            after_noon(9),
            True,
            False,
        ),
        (
            "10.a",
            None,
            10,
            after_noon(0),
            after_noon(0),
            10,
            after_noon(0),
            after_noon(0),
            False,
            True,
        ),
    ]
    assert_rows_equal(detections.client_uris(make_log_df(spark, records)), expected)


def test_ip_range_activity_matches_by_string_prefix(spark):
    records = [
        make_request(remote_addr=client)
        for client in ("172.17.0.1", "172.160.0.1", " 10.0.0.1", "100.0.0.1", None)
    ]
    records += [
        make_request(i, remote_addr="172.16.x", request_uri=uri)
        for i, uri in enumerate(["/b", None, "/a", "/b"])
    ]
    assert_rows_equal(
        detections.ip_range_activity(make_log_df(spark, records)),
        [("172.16.x", 4, ["/a", "/b", None], after_noon(0), after_noon(3))],
    )


def test_response_size_thresholds_are_exclusive(spark):
    cases = [
        (200, 99),
        (200, 100),
        (404, 99),
        (200, None),
        (200, 10**6),
        (200, 10**6 + 1),
        (200, 10**7),
        (None, 10**7 + 1),
    ]
    log_df = make_log_df(
        spark,
        [make_request(status=status, body_bytes_sent=size) for status, size in cases],
    )
    assert [
        row.body_bytes_sent for row in responses.large_responses(log_df).collect()
    ] == [10**7 + 1, 10**7, 10**6 + 1]
    assert_rows_equal(
        responses.abnormal_sizes(log_df).select("status", "body_bytes_sent"),
        [(200, 99), (None, 10**7 + 1)],
    )


def test_upstream_latency_includes_null_timings_in_count_but_not_average(spark):
    timings = [
        ("a", 1.0),
        ("a", 2.0),
        ("a", 6.0),
        ("a", None),
        ("b", None),
        (None, 9.0),
    ]
    log_df = make_log_df(
        spark,
        [
            make_request(upstream_addr=backend, upstream_response_time=latency)
            for backend, latency in timings
        ],
    )
    assert_rows_equal(
        backends.upstream_latency(log_df),
        [("a", 4, 3.0, 6.0, 5.6), ("b", 1, None, None, None)],
    )


def test_latency_breakdown_requires_all_four_timings(spark):
    timing_columns = (
        "upstream_connect_time",
        "upstream_header_time",
        "upstream_response_time",
        "request_time",
    )
    timings = [(1.0, 2.0, 8.0, 9.0), (0.0, 3.0, 3.0, 3.0), (50.0, 60.0, 70.0, None)]
    log_df = make_log_df(
        spark,
        [
            make_request(
                upstream_addr="b", **dict(zip(timing_columns, values, strict=True))
            )
            for values in timings
        ],
    )
    assert_rows_equal(
        efficiency.latency_breakdown(log_df),
        [("b", TODAY, 2, 0.5, 2.0, 3.0, 0.5, "transfer")],
    )


def test_connection_reuse_counts_handshake_only_on_first_request(spark):
    cases = [
        (1, "TLSv1.3", "."),
        (1, None, "."),
        (7, "TLSv1.3", "p"),
        (0, None, "p"),
        (None, None, "p"),
    ]
    log_df = make_log_df(
        spark,
        [
            make_request(connection_requests=count, ssl_protocol=protocol, pipe=pipe)
            for count, protocol, pipe in cases
        ],
    )
    assert_rows_equal(
        efficiency.connection_reuse(log_df), [("web", "a", TODAY, 3, 2, 1, 1, 7, 33.33)]
    )


def test_compression_estimate_falls_back_to_most_specific_available_ratio(spark):
    cases = [
        ("on", "/a.JS", 100, 4.0),
        ("on", "/b.js", 40, None),
        ("on", "/a.html", 300, 2.0),
        ("on", "/a.png", 999, 1.0),
    ]
    cases += [
        ("off", "/a.js", 1000, None),
        ("off", "/a.css", 1000, None),
        ("off", "/a.png", 1000, None),
    ]
    records = [
        make_request(
            host=host,
            request_uri=uri,
            body_bytes_sent=size,
            gzip_ratio=ratio,
            status=200,
        )
        for host, uri, size, ratio in cases
    ]
    savings_df = efficiency.compression_savings(make_log_df(spark, records)).filter(
        "uncompressed_bytes > 0"
    )
    # Gzip reduced JavaScript responses from 400 to 100 bytes, and text responses overall from 1000 to 400.
    expected = [
        ("on", "js", 300.0, 30.0, "host"),
        ("off", "js", 0.0, 750.0, "extension"),
        ("off", "css", 0.0, 600.0, "all_text"),
        ("off", "png", 0.0, 0.0, "incompressible"),
    ]
    assert_rows_equal(
        savings_df.select("host", "extension", "saved_bytes", "savable_bytes", "basis"),
        expected,
    )


def test_error_budget_burn_requires_high_rate_in_one_hour_and_trailing_six_hour_windows(
    spark,
):
    counts_per_host_hour = {
        ("a", 0): (990, 0),
        ("a", 5): (10, 6),
        ("a", 6): (10, 1),
        ("a", 7): (20, 0),
        ("few", 0): (19, 19),
    }
    records = [
        make_request(3600 * hour, host=host, status=500 if i < errors else 499)
        for (host, hour), (total, errors) in counts_per_host_hour.items()
        for i in range(total)
    ]
    assert_rows_equal(
        efficiency.error_budget_burn(make_log_df(spark, records)),
        [("a", after_noon(6 * 3600), 10, 1, 100.0, 350.0)],
    )


def test_peak_rates_are_exact_for_subsecond_timestamps(spark):
    rng, records, expected = random.Random(1), [], []
    base_offsets = [-3601, -3600, -60, -59, -1, 0, 1, 59, 60, 3540, 3599, 3600]
    for client in map(str, range(200)):
        offsets = [
            rng.choice(base_offsets) + rng.choice([0, 0.25, 0.5, 0.75])
            for _ in range(rng.randrange(1, 25))
        ]
        minute_counts, hour_counts = (
            {
                end: sum(end - window_seconds < offset <= end for offset in offsets)
                for end in offsets
            }
            for window_seconds in (60, 3600)
        )
        peak_end = min(offsets, key=lambda offset: (-hour_counts[offset], offset))
        records += [make_request(offset, remote_addr=client) for offset in offsets]
        expected.append(
            (
                client,
                len(offsets),
                max(minute_counts.values()),
                hour_counts[peak_end],
                after_noon(peak_end),
                hour_counts[peak_end] > 10,
            )
        )
    assert_rows_equal(
        clients.peak_request_rates(make_log_df(spark, records), hourly_limit=10),
        expected,
    )
