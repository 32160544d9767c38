"""Test secret spans against Python's `re`, and incremental scanning with the ledger. All credentials are fake."""

import hashlib
import random
import re
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq

from hitlake.llm import jobs
from hitlake.llm.secret_scan import BASE_RULES, DEFAULT_RULES, SecretLedger
from tests.llm.support import make_df
from tests.support.frames import assert_rows_equal, read_rows

# Each rule is (kind, pattern, capture group to length-check, minimum length of that group).
REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
]
HEX_DIGITS = "0123456789abcdef"


def expected_row(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = (sum(span[1] == rule_index for span in spans) for rule_index in range(3))
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


def make_versions_df(spark, rows):
    return make_df(spark, rows, "path string, commit int, text string")


def test_job_spans_match_python_regex_reference(spark, sample_dir, tmp_path):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_Key",
        "ſecret",
        "passwd",
        "=",
        ": ",
        "'",
        '"',
        "AKIA",
        "ABCDEF1",
        "0a1b2c3d",
        "🌱",
        "é",
        "\n",
        "x",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(3000)]
    texts += [
        None,
        "",
        HEX_DIGITS,
        HEX_DIGITS[1:],
        "token=secret: hidden-by-the-first",
        f"🌱 {HEX_DIGITS}" * 30_000,
        "a" * 500_000,
    ]
    texts += [row["text"] for row in read_rows(sample_dir, "documents")]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    expected = [expected_row(*row) for row in enumerate(texts)]
    assert all(sum(row[column] > 0 for row in expected) > 10 for column in (1, 2, 3))
    assert_rows_equal(jobs.scan_secrets(spark, str(tmp_path)).drop("spans"), expected)


def test_default_rules_detect_additional_secret_kinds(spark, tmp_path):
    secrets = {
        "private_key": "-----BEGIN TEST PRIVATE KEY-----",
        "web_token": "eyJmade-up-head.eyJmade-up-body.made-up",
        "bearer": "Bearer made-up-for-this-test-only",
        "url_password": "nobody:made-up",
    }
    text = "{private_key} {web_token} {bearer} https://{url_password}@host.example/ https://host.example:80/".format(
        **secrets
    )
    (row,) = (
        SecretLedger(spark, str(tmp_path))
        .scan(make_versions_df(spark, [("a", 1, text)]), ["path"])
        .collect()
    )
    assert {
        finding.kind: text[finding.start : finding.end] for finding in row.findings
    } == secrets
    assert row.blob_id == hashlib.sha256(text.encode()).hexdigest()


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    ledger = SecretLedger(spark, f"{tmp_path}/a ledger [1]")
    history = [
        ("a", 1, f"x {HEX_DIGITS}"),
        ("a", 1, f"x {HEX_DIGITS}"),
        ("b", 1, f"x {HEX_DIGITS}"),
        ("a", 2, ""),
        (None, None, None),
    ]

    def scan(rules):
        findings_df = ledger.scan(
            make_versions_df(spark, history), ["path", "commit"], rules
        )
        return findings_df.selectExpr("path", "commit", "findings.end")

    def count_rules_per_entry():
        return sorted(len(entry.rule_versions) for entry in ledger.entries().collect())

    initial_results = [
        ("a", 1, [18]),
        ("a", 1, [18]),
        ("b", 1, [18]),
        ("a", 2, []),
        (None, None, []),
    ]
    assert_rows_equal(scan(BASE_RULES), initial_results)
    history += [("moved", 3, f"x {HEX_DIGITS}"), ("a", 3, HEX_DIGITS[:10])]
    assert_rows_equal(
        scan(BASE_RULES), [*initial_results, ("moved", 3, [18]), ("a", 3, [])]
    )
    assert count_rules_per_entry() == [3, 3, 3]

    stricter_rules = [*BASE_RULES[:2], replace(BASE_RULES[2], pattern="[0-9a-f]{10,}")]
    assert_rows_equal(
        scan(stricter_rules), [*initial_results, ("moved", 3, [18]), ("a", 3, [10])]
    )
    assert_rows_equal(
        scan(BASE_RULES), [*initial_results, ("moved", 3, [18]), ("a", 3, [])]
    )
    assert count_rules_per_entry() == [1, 1, 1, 3, 3, 3]
    assert not any(
        HEX_DIGITS.encode() in file.read_bytes() for file in tmp_path.rglob("*.parquet")
    )


def test_empty_input(spark, tmp_path):
    assert_rows_equal(
        SecretLedger(spark, str(tmp_path)).scan(
            make_versions_df(spark, []), ["path"], DEFAULT_RULES
        ),
        [],
    )
