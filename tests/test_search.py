"""Tests for searching raw log files. The attack payloads and the corrupt archive are synthetic."""

import gzip
import re

import pytest

from hitlake import FormatError, LogFormat, Source
from hitlake.collection.search import search_raw_logs
from hitlake.plans import collection
from tests.support.brute_force import (
    ReferenceDataset,
    read_file_lines,
    load_live_snapshots,
)
from tests.support.frames import assert_rows_equal

# The hunting rules rewritten without nested quantifiers, so a backtracking regex engine can run them on typical lines.
REFERENCE_RULES = {
    "injection": ("union", r"(?s).*?(union(?:\+|%20| |all)+select)"),
    "scanner": ("sqlmap|nikto", r'(?s:.*) "(?:\\.|[^"])*?((?:sqlmap|nikto)/[0-9.]+)'),
    "traversal": (
        r"(?:\.|%2e){2}(?:/|%2f)",
        r"(?:[^ ] ?)*((?:\.|%2e){2}(?:/|%2f)[^ ]*)",
    ),
}


def test_search_returns_hits_with_evidence_and_reports_corrupt_files(
    spark, tmp_path, caplog
):
    valid_line = "2025-03-01T00:00:00Z /a/../b/%2E./c d"
    adversarial_line = "x" * 100_000 + " uNion+all%20ſelect ../"
    (tmp_path / "a.log").write_text(
        f"{valid_line}\n{valid_line}\nharmless\n" + "a " * 50_000 + "  ../"
    )
    (tmp_path / "b.gz").write_bytes(gzip.compress(adversarial_line.encode()))
    (tmp_path / "cut.gz").write_bytes(gzip.compress(f"{valid_line}\n".encode())[:-3])
    rules = {**collection.HUNTING_RULES, "plain": "harm"}
    formats = [LogFormat("timed", "$time_iso8601 ")]
    hits_df, corrupt_files_df = search_raw_logs(
        spark, Source.folders([tmp_path]), rules, formats
    )
    expected = [
        *[("a.log", valid_line, "traversal", "%2E./c", True)] * 2,
        ("a.log", "harmless", "plain", None, False),
        ("b.gz", adversarial_line, "injection", "uNion+all%20ſelect", False),
        ("b.gz", adversarial_line, "traversal", "../", False),
    ]
    assert_rows_equal(
        hits_df, [(f"{tmp_path}/{name}", *rest) for name, *rest in expected]
    )
    assert_rows_equal(corrupt_files_df, [(f"{tmp_path}/cut.gz",)])
    assert "cut.gz" in caplog.text


def test_invalid_rule_raises_before_listing_files(spark):
    with pytest.raises(FormatError, match="'broken' is refused"):
        search_raw_logs(spark, None, {"broken": "(a"}, [])


def test_search_job_matches_backtracking_reference(spark, sample_dir):
    dataset = ReferenceDataset(sample_dir)
    expected = []
    files = {
        file["file_path"]: file["content"] for file in dataset.files
    } | load_live_snapshots(sample_dir).popitem()[1]
    for path, line in (
        (path, line)
        for path, content in files.items()
        for line in read_file_lines(path, content) or []
    ):
        for rule, (prefilter, pattern) in REFERENCE_RULES.items():
            if match := re.search(prefilter, line, re.IGNORECASE) and re.match(
                pattern, line, re.IGNORECASE
            ):
                is_parseable = any(
                    not dataset.assess(name, line)["reason"] for name in dataset.usable
                )
                expected.append((path, line, rule, match[1], is_parseable))
    assert {row[2] for row in expected} == set(REFERENCE_RULES)
    assert_rows_equal(collection.search_raw_logs(spark, sample_dir), expected)
