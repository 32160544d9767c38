"""Tests for late data, duplicate delivery and restarts. Log lines and attack URIs are synthetic test data."""

import json
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hitlake import LogFormat
from hitlake.sources.dataset import SCHEMAS
from hitlake.storage.table import StoredTable
from hitlake.streaming import lines, requests
from hitlake.streaming.files import read_request_stream
from hitlake.streaming.replay import replay
from tests.support.frames import (
    NOON,
    assert_rows_equal,
    make_log_df,
    make_log_table,
    make_request,
)

FORMATS = [LogFormat("short", '$time_iso8601 "$request_uri"')]
SECONDS_PER_DAY = 86400


class StreamHarness:
    """Feeds batches of rows to a streaming job, restarting it from its checkpoint for each batch."""

    def __init__(self, spark, folder, monkeypatch):
        self.spark = spark
        self.inbox = folder / "inbox"
        self.root = str(folder / "job")
        self.monkeypatch = monkeypatch
        self.inbox.mkdir()

    def deliver(
        self, batch: pa.Table, job, *job_args, fail_after_write=False, **job_kwargs
    ):
        pq.write_table(batch, self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet")
        schema = SCHEMAS["log_lines" if "line" in batch.column_names else "access_log"]
        stream_df = self.spark.readStream.schema(schema).parquet(str(self.inbox))
        if fail_after_write:
            original_publish = StoredTable.publish
            with self.monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="ZeroDivision"
            ):
                patch.setattr(
                    StoredTable,
                    "publish",
                    lambda *args, **kwargs: (original_publish(*args, **kwargs), 1 / 0),
                )
                job(stream_df, self.root, *job_args, **job_kwargs).awaitTermination()
        job(stream_df, self.root, *job_args, **job_kwargs).awaitTermination()


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield StreamHarness(spark, tmp_path, monkeypatch)
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def make_feed_table(*id_uri_pairs) -> pa.Table:
    common_columns = {"file_path": "/live.log", "format_name": "short", "read_at": NOON}
    log_lines = (
        (line_id, f'2001-01-01T00:00:00Z "{uri}"' if uri else "junk")
        for line_id, uri in id_uri_pairs
    )
    return pa.Table.from_pylist(
        [
            {"line_id": line_id, "line": text, **common_columns}
            for line_id, text in log_lines
        ]
    )


def after_noon(seconds: float):
    return NOON + timedelta(seconds=seconds)


def test_lines_are_collected_exactly_once_despite_redelivery_and_crash(spark, feed):
    feed.deliver(
        make_feed_table((1, "/a"), (1, "/a"), (2, None)),
        lines.collect_lines,
        FORMATS,
        fail_after_write=True,
    )
    feed.deliver(
        make_feed_table((1, "/a"), (2, None), (3, "/a")),
        lines.collect_lines,
        FORMATS,
        compact_every=2,
    )
    table = lines.open_collected_table(spark, feed.root)
    stored_df = table.requests().select("line_id", "request_uri", "tp_source_type")
    assert_rows_equal(stored_df, [(1, "/a", "feed"), (3, "/a", "feed")])
    assert_rows_equal(
        table.rejected_lines().select("line_id", "reason"), [(2, "no_match")]
    )
    assert len(table.folders("requests")) == 1
    assert (
        table.stored.notes["stream"]
        == json.loads(Path(feed.root, "checkpoint/metadata").read_text())["id"]
    )


def test_table_rejects_stream_with_different_checkpoint(spark, feed):
    lines.open_collected_table(spark, feed.root).stored.publish(
        [], stream="an earlier query", batch=7
    )
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        feed.deliver(make_feed_table((1, "/a")), lines.collect_lines, FORMATS)


@pytest.mark.parametrize("lateness", [None, "3 days"])
def test_redelivered_line_raises_no_duplicate_alert(spark, feed, lateness):
    feed.deliver(
        make_feed_table((1, "/../x"), (2, "/fine")),
        lines.raise_threat_alerts,
        FORMATS,
        lateness,
    )
    feed.deliver(
        make_feed_table((1, "/../x"), (3, "/?1=1")),
        lines.raise_threat_alerts,
        FORMATS,
        lateness,
    )
    alerts_df = lines.read_threat_alerts(spark, feed.root).select("line_id", "rule")
    assert_rows_equal(
        alerts_df,
        [(1, "security_threats"), (1, "directory_traversal"), (3, "sql_injection")],
    )


def test_late_successful_requests_retract_error_spike(spark, feed):
    error_requests = [
        make_request(second, status=500)
        for second in (0, 1, SECONDS_PER_DAY, SECONDS_PER_DAY + 1)
    ]
    feed.deliver(
        make_log_table(error_requests), requests.track_error_spikes, min_requests=1
    )
    assert requests.read_error_spikes(spark, feed.root).count() == 2
    feed.deliver(
        make_log_table([make_request(59)] * 8),
        requests.track_error_spikes,
        min_requests=1,
        fail_after_write=True,
    )
    assert_rows_equal(
        requests.read_error_spikes(spark, feed.root),
        [(after_noon(SECONDS_PER_DAY), 2, 2, 100.0)],
    )


@pytest.mark.parametrize("lateness", [None, "3 days"])
def test_late_request_counts_toward_rate_limit(spark, feed, lateness):
    feed.deliver(
        make_log_table([make_request(0), make_request(2 * SECONDS_PER_DAY)]),
        requests.track_rate_limit,
        limit=1,
        lateness=lateness,
    )
    feed.deliver(
        make_log_table([make_request(3599)]),
        requests.track_rate_limit,
        limit=1,
        lateness=lateness,
    )
    assert_rows_equal(
        requests.read_rate_limit_offenders(spark, feed.root),
        [(None, after_noon(0), after_noon(3600), 2, after_noon(0), after_noon(3599))],
    )


def test_late_auth_failure_moves_limit_exceeded_time_earlier(spark, feed):
    def make_auth_failures(*seconds):
        return make_log_table([make_request(second, status=401) for second in seconds])

    feed.deliver(make_auth_failures(10, 20), requests.track_failed_auth, limit=2)
    assert_rows_equal(requests.failed_auth_alerts(spark, feed.root), [])
    feed.deliver(
        make_auth_failures(30, 40),
        requests.track_failed_auth,
        limit=2,
        fail_after_write=True,
    )
    assert_rows_equal(
        requests.failed_auth_alerts(spark, feed.root),
        [(None, 4, after_noon(10), after_noon(40), after_noon(30))],
    )
    feed.deliver(make_auth_failures(5, 5), requests.track_failed_auth, limit=2)
    assert_rows_equal(
        requests.failed_auth_alerts(spark, feed.root),
        [(None, 6, after_noon(5), after_noon(40), after_noon(10))],
    )
    with pytest.raises(ValueError, match="is kept with"):
        feed.deliver(make_auth_failures(1), requests.track_failed_auth, limit=3)


def test_stores_one_alert_per_client_and_writes_only_changed_alerts_per_batch(
    spark, feed
):
    flood_requests = [
        make_request(second, remote_addr="flood", status=401)
        for second in range(30_000, 0, -1)
    ]
    for clients, extra_requests in ((range(100), flood_requests), ([7], []), ([7], [])):
        failures = [make_request(remote_addr=str(n), status=401) for n in clients]
        feed.deliver(
            make_log_table(failures + extra_requests),
            requests.track_failed_auth,
            limit=1,
        )
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in Path(feed.root, "table").rglob("*.parquet")
        )
        == 3
    )
    expected = [
        ("7", 3, after_noon(0), after_noon(0), after_noon(0)),
        ("flood", 30_000, after_noon(1), after_noon(30_000), after_noon(2)),
    ]
    assert_rows_equal(requests.failed_auth_alerts(spark, feed.root), expected)


@pytest.mark.parametrize("lateness", [None, "3 days"])
def test_probe_and_download_join_regardless_of_arrival_order(spark, feed, lateness):
    def make_download(second, **columns):
        return make_request(
            second,
            tp_id=f"d{second}",
            remote_addr="a",
            status=200,
            body_bytes_sent=10**7,
            **columns,
        )

    probe = make_request(599, tp_id="p", remote_addr="a", request_uri="/.git")
    for batch in (
        [
            make_download(598),
            make_download(599),
            make_download(1199.5, request_uri="/.git"),
        ],
        [probe],
        [make_download(1199)],
    ):
        feed.deliver(
            make_log_table(batch), requests.raise_theft_alerts, lateness=lateness
        )
    alerts_df = requests.theft_alerts(spark, feed.root).select(
        "probe_id", "download_id"
    )
    assert_rows_equal(alerts_df, [("p", "d599"), ("p", "d1199")])


def test_detects_error_spikes_from_raw_log_file_stream(spark, feed):
    for name in ("a.log", "b.log", "ignored.txt"):
        (feed.inbox / name).write_text(
            'a - - [10/Mar/2025:13:00:30 +0100] "GET /" 500 0 "-" "-"\r\njunk\n'
        )
        stream_df = read_request_stream(spark, str(feed.inbox), pathGlobFilter="*.log")
        requests.track_error_spikes(
            stream_df, feed.root, min_requests=1
        ).awaitTermination()
    assert_rows_equal(
        requests.read_error_spikes(spark, feed.root), [(NOON, 2, 2, 100.0)]
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (requests.raise_theft_alerts, requests.theft_alerts),
        (requests.track_failed_auth, requests.failed_auth_alerts),
    ],
)
def test_replaying_empty_input_yields_empty_table(spark, feed, job, table):
    replay(
        make_log_df(spark, []),
        "tp_ingest_timestamp",
        lambda stream_df: job(stream_df, feed.root),
    )
    assert_rows_equal(table(spark, feed.root), [])
