"""Tests for rendering requests with a layout and parsing them back. The adversarial values are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, concat

from hitlake.formats import COMBINED, FormatError, LogFormat
from hitlake.operators.render import check_layout_round_trip, render_line
from hitlake.sources.dataset import read_log
from tests.support import brute_force
from tests.support.frames import assert_rows_equal, make_log_df, make_request, read_rows


def test_render_line_matches_server_log_format(spark):
    # This timestamp falls in the DST gap of the session time zone.
    base_fields = {
        "tp_timestamp": datetime(2025, 3, 9, 2, 30, 5, 999_999),
        "request_method": "GET",
        "request_uri": "/a\nb",
    }
    numeric_fields = {
        "msec": 1741487405.125,
        "request_time": 0.0,
        "gzip_ratio": 0.00001,
        "bytes_sent": 3_000_000_000,
    }
    layout = '[$time_local] $time_iso8601 "$request" $msec $request_time $gzip_ratio $bytes_sent $ssl_session_reused'
    line = '[09/Mar/2025:02:30:05 +0000] 2025-03-09T02:30:05Z "GET /a b" 1741487405.125 0.000 0.00001 3000000000 -'
    assert_rows_equal(
        make_log_df(spark, [base_fields | numeric_fields]).select(
            render_line(LogFormat("own", layout))
        ),
        [(line,)],
    )


def test_round_trip_outcomes_match_row_by_row_reference(spark, data_dir):
    variables = [
        "$remote_addr",
        "$remote_user",
        "$request",
        "$http_user_agent",
        "$time_iso8601",
        "$status",
    ]
    layouts = [
        COMBINED,
        *(LogFormat(sep, sep.join(variables) + ";") for sep in "|\t"),
        LogFormat("timeless", "$host"),
    ]
    expected = [
        brute_force.round_trip(row, layout)
        for row in read_rows(data_dir, "access_log")
        for layout in layouts
    ]
    assert {row["outcome"] for row in expected} >= {"same", "no_match", "missing"}
    assert_rows_equal(
        check_layout_round_trip(read_log(spark, data_dir), layouts), expected
    )


def test_delimiter_injection_can_shift_fields_or_invalidate_line(spark):
    def inject_payload(_, variable, text):
        return concat(col("http_cookie"), text) if variable == "request_uri" else text

    cases = {
        "": "same",
        "a|b": "misread",
        "|" * 100_000: "misread",
        " |x|y;": "invalid",
    }
    log = make_log_df(
        spark,
        [
            make_request(
                tp_id=payload[:9], host="h", request_uri="/", http_cookie=payload
            )
            for payload in cases
        ],
    )
    layout = LogFormat("pipe", "$host|$request_uri|$time_iso8601|$status;")
    outcomes_df = check_layout_round_trip(log, [layout], inject_payload).select(
        "tp_id", "outcome"
    )
    assert_rows_equal(
        outcomes_df, [(payload[:9], outcome) for payload, outcome in cases.items()]
    )


@pytest.mark.parametrize("refused", [("$host$status",), ("$unknown",), ("a", "regex")])
def test_invalid_layout_raises_before_rendering(spark, refused):
    with pytest.raises(FormatError):
        check_layout_round_trip(
            make_log_df(spark, []), [COMBINED, LogFormat("refused", *refused)]
        )
