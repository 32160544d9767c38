"""Check the log line feed jobs against the brute-force reference implementation."""

from datetime import timedelta

import pytest

from hitlake.plans import feeds, streams, tables
from tests.support.brute_force import (
    COLUMN_TYPES,
    ReferenceDataset,
    group_rows,
    problem,
    matching_uri_rules,
)
from tests.support.frames import assert_rows_equal


def deduplicated_feed(data_dir):
    return list(
        {row["line_id"]: row for row in ReferenceDataset(data_dir).feed}.values()
    )


def test_parse_raw_fields(spark, data_dir):
    assert_rows_equal(
        feeds.parse_raw_fields(spark, data_dir), ReferenceDataset(data_dir).feed
    )


@pytest.mark.parametrize(
    ("job", "format_name"),
    [
        (feeds.parse_combined, "combined"),
        (feeds.parse_request_line, "combined"),
        (feeds.parse_layout, "proxy"),
        (feeds.parse_regex, "balancer"),
    ],
)
def test_parse_single_format_into_raw_columns(spark, data_dir, job, format_name):
    expected = [
        {
            **row,
            **dict.fromkeys(COLUMN_TYPES),
            **dict(field.split("=", 1) for field in row["fields"] or []),
        }
        for row in ReferenceDataset(data_dir).feed
        if (row["format_name"] or "combined") == format_name
    ]
    assert_rows_equal(job(spark, data_dir), expected)


def test_typed_columns(spark, data_dir):
    def get_raw_time_local(row):
        raw_value = dict(field.split("=", 1) for field in row["fields"]).get(
            "time_local", "-"
        )
        return None if raw_value == "-" else raw_value

    expected = [
        {**row, "time_local": get_raw_time_local(row)}
        for row in ReferenceDataset(data_dir).feed
        if row["matched"]
    ]
    assert_rows_equal(feeds.typed_columns(spark, data_dir), expected)


def test_resolve_event_time(spark, data_dir):
    def compute_lag_millis(row):
        return row["tp_timestamp"] and (
            row["read_at"] - row["tp_timestamp"]
        ) // timedelta(milliseconds=1)

    expected = [
        {**row, "lag_millis": compute_lag_millis(row)}
        for row in ReferenceDataset(data_dir).feed
        if row["matched"]
    ]
    assert_rows_equal(feeds.resolve_event_time(spark, data_dir), expected)


def test_rejected_lines(spark, data_dir):
    assert_rows_equal(
        feeds.rejected_lines(spark, data_dir),
        [row for row in ReferenceDataset(data_dir).feed if row["reason"]],
    )


def test_enrich_identifiers(spark, data_dir):
    assert_rows_equal(
        feeds.enrich_identifiers(spark, data_dir),
        [row for row in ReferenceDataset(data_dir).feed if not row["reason"]],
    )


def test_format_validation(spark, data_dir):
    dataset, expected = ReferenceDataset(data_dir), []
    for name, definition in dataset.formats.items():
        lines = [
            row for row in dataset.feed if (row["format_name"] or "combined") == name
        ]
        expected.append(
            (
                name,
                *problem(*definition),
                len(lines),
                sum(row["matched"] for row in lines),
            )
        )
    assert_rows_equal(feeds.validate_formats(spark, data_dir), expected)


def test_format_detection(spark, data_dir):
    dataset, expected = ReferenceDataset(data_dir), []
    for (path,), lines in group_rows(deduplicated_feed(data_dir), "file_path").items():
        valid_counts = {
            name: sum(not dataset.assess(name, row["line"])["reason"] for row in lines)
            for name in dataset.formats
        }
        best_format = max(sorted(valid_counts), key=valid_counts.get)
        configured_valid_count = sum(not row["reason"] for row in lines)
        expected.append(
            (
                path,
                len(lines),
                best_format if valid_counts[best_format] else None,
                valid_counts[best_format],
                configured_valid_count,
            )
        )
    assert_rows_equal(feeds.detect_source_format(spark, data_dir), expected)


def test_stream_collect_lines(spark, awkward_dir):
    expected = [
        {**row, "tp_source_location": row["file_path"]}
        for row in deduplicated_feed(awkward_dir)
    ]
    assert_rows_equal(
        streams.stream_collect_lines(spark, awkward_dir),
        [row for row in expected if not row["reason"]],
    )


def test_stream_threat_alerts(spark, sample_dir):
    requests = [row for row in deduplicated_feed(sample_dir) if not row["reason"]]
    expected = [
        {**row, "rule": rule}
        for row in requests
        for rule in matching_uri_rules(row["request_uri"])
    ]
    assert len({row["rule"] for row in expected}) == 3
    assert_rows_equal(streams.stream_threat_alerts(spark, sample_dir), expected)


def test_replay_assigns_exactly_one_outcome_per_line(spark, data_dir):
    dataset, expected = ReferenceDataset(data_dir), {}
    for row in dataset.feed:
        format_names = (
            "combined" if row["format_name"] is None else row["format_name"],
            "combined",
            "api",
        )
        parse_attempts = (
            (name, dataset.assess(name, row["line"])) for name in format_names
        )
        matched_format, parsed_row = next(
            ((name, parsed) for name, parsed in parse_attempts if not parsed["reason"]),
            (None, {}),
        )
        outcome = (
            "quarantined"
            if matched_format is None
            else "recovered" if row["reason"] else "stored"
        )
        values = map(
            parsed_row.get, ("tp_timestamp", "remote_addr", "request_uri", "status")
        )
        expected[row["line_id"]] = (
            row["line_id"],
            outcome,
            matched_format,
            row["reason"],
            *values,
        )
    assert_rows_equal(tables.replay_rejected_lines(spark, data_dir), expected.values())
