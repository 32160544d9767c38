import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hitlake.operators.summaries import HourlyRollup, overwrite_by_day
from hitlake.plans import tables
from hitlake.schema import LOG_COLUMNS, REQUESTS_SCHEMA
from hitlake.session import create_local_df
from hitlake.sources.dataset import read_log
from hitlake.storage import scratch, upkeep
from hitlake.storage.folder import HadoopFolder
from hitlake.storage.requests import RequestTable, write_log_table
from hitlake.storage.table import StoredTable
from tests.support.brute_force import group_rows, total_bytes
from tests.support.frames import (
    NOON,
    assert_rows_equal,
    make_log_df,
    make_request,
    read_rows,
)

SECONDS_PER_DAY = 86400


def test_write_preserves_values_and_types(spark, awkward_dir, tmp_path):
    log_df = read_log(spark, awkward_dir)
    stored_df = write_log_table(log_df, str(tmp_path)).requests()
    assert stored_df.schema == REQUESTS_SCHEMA
    assert_rows_equal(
        stored_df.select(*log_df.columns), read_rows(awkward_dir, "access_log")
    )
    assert set(LOG_COLUMNS.names) <= set(
        pq.read_schema(next(tmp_path.rglob("*.parquet"))).names
    )


def test_filtered_query_prunes_other_partitions(spark, tmp_path):
    table = write_log_table(
        make_log_df(
            spark,
            [
                make_request(0),
                make_request(0, tp_partition="b"),
                make_request(SECONDS_PER_DAY),
            ],
        ),
        str(tmp_path),
    )
    for file in [
        *tmp_path.rglob("tp_date=2025-03-11/*.parquet"),
        *tmp_path.rglob("tp_partition=b/*/*/*.parquet"),
    ]:
        file.write_text("deliberately corrupted for the test")
    query = "SELECT tp_timestamp FROM hits WHERE tp_date < '2025-03-11' AND tp_partition = 'web'"
    assert_rows_equal(table.sql(query, name="hits"), [(NOON,)])
    assert_rows_equal(
        table.requests(["web"], [NOON.date()]).select("tp_timestamp"), [(NOON,)]
    )


def test_empty_table_can_be_queried_described_and_compacted(spark, tmp_path):
    table = RequestTable(spark, str(tmp_path / "new"))
    table.compact()
    assert_rows_equal(table.sql("SELECT count(status) FROM access_log"), [(0,)])
    assert all(row.comment for row in table.sql("DESCRIBE access_log").collect())
    assert_rows_equal(table.inspect(), [])
    assert_rows_equal(table.file_counts(), [])


def test_second_writer_fails_on_commit_conflict(spark, tmp_path):
    first_writer, second_writer = (
        StoredTable(spark, str(tmp_path), "id bigint, part int", ["part"])
        for _ in range(2)
    )
    first_writer.append(spark.range(2).selectExpr("id", "1 AS part"))
    with pytest.raises(FileExistsError):
        second_writer.append(spark.range(5).selectExpr("id", "1 AS part"))
    assert (
        StoredTable(spark, str(tmp_path), first_writer.schema, ["part"]).read().count()
        == 2
    )


def test_exactly_one_concurrent_commit_succeeds(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(HadoopFolder, "exists", lambda *_: False)
    with ThreadPoolExecutor(8) as pool:
        futures = [
            pool.submit(
                HadoopFolder(spark, str(tmp_path)).create_text, "version", str(n)
            )
            for n in range(8)
        ]
    (winner,) = [
        n
        for n, future in enumerate(futures)
        if not isinstance(future.exception(), FileExistsError)
    ]
    assert {file.name: file.read_text() for file in tmp_path.iterdir()} == {
        "version": str(winner)
    }


def test_commit_markers_are_incremental_and_obsolete_markers_can_be_deleted(
    spark, tmp_path
):
    def load_state():
        reopened_table = StoredTable(spark, str(tmp_path), "part int", ["part"])
        return reopened_table.folders(), reopened_table.notes

    table = StoredTable(spark, str(tmp_path), "part int", ["part"])
    table.publish([], first="kept")
    for load_id in range(100):
        replaced_folders = table.folders(part=[1, 2] if load_id == 94 else [2])
        table.publish(
            [f"load={load_id}/part=1", f"load={load_id}/part=2"],
            replaced_folders,
            last=load_id,
        )
    assert (
        len(json.loads((tmp_path / "_commits/0000000101.json").read_text())["added"])
        == 2
    )
    assert load_state() == (table.folders(), {"first": "kept", "last": 99})
    assert (len(table.folders()), len(obsolete_markers := table.spent_markers())) == (
        7,
        95,
    )
    for location in obsolete_markers:
        Path(location.removeprefix("file:")).unlink()
    assert load_state() == (table.folders(), {"first": "kept", "last": 99})


def test_rejects_legacy_table_format(spark, tmp_path):
    (tmp_path / "_versions").mkdir()
    with pytest.raises(ValueError, match="before version 0.3"):
        RequestTable(spark, str(tmp_path))


def test_time_range_lists_only_matching_date_partitions(spark, tmp_path):
    table = write_log_table(
        make_log_df(spark, [make_request(day * SECONDS_PER_DAY) for day in range(3)]),
        str(tmp_path),
    )
    one_day_df = table.between(NOON + timedelta(0.5), NOON + timedelta(1.5))
    assert [Path(file).parent.name for file in one_day_df.inputFiles()] == [
        "tp_date=2025-03-11"
    ]


def test_retention_purges_current_run_files_and_reports_earlier_run_folders(
    spark, tmp_path, caplog
):
    def make_client_log(client):
        client_columns = {
            "remote_addr": client,
            "remote_user": client,
            "request_uri": f"/?{client}?",
            "http_referer": "?",
        }
        df = make_log_df(
            spark,
            [make_request(day * SECONDS_PER_DAY, **client_columns) for day in range(3)],
        )
        return df.selectExpr(
            "*",
            "array(remote_addr, 'server') AS tp_ips",
            "array(remote_user) AS tp_usernames",
        )

    def find_days_containing(client):
        return {
            file.parent.name[-2:]
            for file in tmp_path.rglob("*.parquet")
            if client in str(pq.ParquetFile(file).read().to_pylist())
        }

    write_log_table(make_client_log("earlier-client"), str(tmp_path))
    table = write_log_table(make_client_log("own-client"), str(tmp_path))
    recent_folders = table.dated_folders(first=date(2025, 3, 12))
    unpurged_folders = upkeep.apply_retention(
        table, date(2025, 3, 11), date(2025, 3, 12)
    )
    assert (
        find_days_containing("own-client"),
        find_days_containing("earlier-client"),
    ) == ({"12"}, {"10", "11", "12"})
    assert [location[-2:] for location in unpurged_folders] == ["10", "11"]
    assert "2 folders of earlier runs" in caplog.text
    anonymized_df = (
        table.requests()
        .filter("tp_date < '2025-03-12'")
        .select("remote_addr", "request_uri", "http_referer", "tp_ips")
    )
    assert_rows_equal(anonymized_df, [(None, "/", "", ["server"])] * 2)

    folders = table.stored.folders()
    upkeep.apply_retention(table, date(2025, 3, 11), date(2025, 3, 12))
    assert table.stored.folders() == folders
    assert set(recent_folders) < set(folders)


def test_compaction_failure_before_commit_leaves_table_unchanged(
    spark, tmp_path, monkeypatch
):
    table = RequestTable(spark, str(tmp_path))
    for request_id in "ab":
        table.append(
            make_log_df(spark, [make_request(0, tp_id=request_id, tp_partition="")])
        )
    table.append(make_log_df(spark, [make_request(SECONDS_PER_DAY, tp_id="c")]))

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StoredTable, "publish", lambda *_: 1 / 0)
        table.compact()
    table = RequestTable(spark, str(tmp_path))
    assert_rows_equal(table.requests().select("tp_id"), ["a", "b", "c"])

    web_folders_before = table.folders("requests", ["web"])
    table.compact(small_file_bytes=10)
    assert len(table.folders("requests")) == 3
    table.compact()
    assert_rows_equal(
        table.file_counts(), [("", date(2025, 3, 10), 1), ("web", date(2025, 3, 11), 1)]
    )
    assert_rows_equal(table.requests().select("tp_id"), ["a", "b", "c"])
    assert table.folders("requests", ["web"]) == web_folders_before


def test_interrupted_compaction_keeps_committed_steps(spark, tmp_path, monkeypatch):
    table = RequestTable(spark, str(tmp_path))
    for _ in range(2):
        table.append(
            make_log_df(spark, [make_request(0), make_request(SECONDS_PER_DAY)]),
            rebalance=False,
        )
    original_publish = StoredTable.publish
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            StoredTable, "publish", lambda *args: (original_publish(*args), 1 / 0)
        )
        table.compact(partitions_per_step=1)

    table = RequestTable(spark, str(tmp_path))
    assert_rows_equal(table.file_counts().select("files"), [(1,), (2,)])
    table.compact()
    assert_rows_equal(table.file_counts().select("files"), [(1,), (1,)])
    assert table.requests().count() == 4


def test_compaction_job(spark, awkward_dir):
    log_rows = [
        {
            **row,
            "tp_date": row["tp_timestamp"].date(),
            "week": row["tp_ingest_timestamp"].isocalendar().week,
        }
        for row in read_rows(awkward_dir, "access_log")
    ]
    expected = []
    for key, rows in group_rows(log_rows, "tp_partition", "tp_date").items():
        file_counts = len(group_rows(rows, "tp_index", "week")), len(
            group_rows(rows, "tp_index")
        )
        expected.append(
            (
                *key,
                len(rows),
                rows[0]["tp_id"],
                rows[-1]["tp_id"],
                total_bytes(rows),
                *file_counts,
            )
        )
    assert_rows_equal(tables.compact_stored_table(spark, awkward_dir), expected)


def test_inspection_job(spark, awkward_dir):
    expected = []
    for (partition,), rows in group_rows(
        read_rows(awkward_dir, "access_log"), "tp_partition"
    ).items():
        for field in LOG_COLUMNS:
            data_type = (
                "timestamp"
                if field.name == "time_iso8601"
                else field.dataType.simpleString()
            )
            null_count = sum(row[field.name] is None for row in rows)
            expected.append(
                (
                    partition,
                    field.name,
                    data_type,
                    field.metadata["comment"],
                    len(rows) - null_count,
                    null_count,
                )
            )
    assert_rows_equal(tables.inspect_stored_table(spark, awkward_dir), expected)


def test_daily_summary_overwrites_only_days_in_input(spark, tmp_path):
    day1, day2, day3 = (date(2025, 3, day) for day in (1, 2, 3))
    overwrite_by_day(
        create_local_df(spark, [(day1, 1), (day2, 1)], "day date, n int"), str(tmp_path)
    )
    summary_df = overwrite_by_day(
        create_local_df(spark, [(day2, 2), (day3, 2)], "day date, n int"), str(tmp_path)
    )
    assert_rows_equal(summary_df, [(day1, 1), (day2, 2), (day3, 2)])


def test_rollup_merges_late_rows_idempotently_without_rewriting_other_weeks(
    spark, tmp_path
):
    early_df = make_log_df(
        spark, [make_request(0, request_time=1.0), make_request(14 * SECONDS_PER_DAY)]
    )
    late_df = make_log_df(
        spark,
        [
            make_request(5, request_time=2.0, status=500),
            make_request(6, request_time=6.0, body_bytes_sent=9),
        ],
    )
    HourlyRollup(spark, str(tmp_path)).merge(early_df, "early")
    rollup = HourlyRollup(spark, str(tmp_path))
    other_week_folders = rollup.table.folders(week=[date(2025, 3, 24)])
    for batch_name, batch_df in [
        ("late", late_df),
        ("early", early_df),
        ("late", late_df),
    ]:
        rollup.merge(batch_df, batch_name)
    assert_rows_equal(
        rollup.read(),
        [
            (NOON, None, 3, 1, 9, 3.0, 2),
            (NOON + timedelta(14), None, 1, 0, None, None, 1),
        ],
    )
    assert len(other_week_folders) == 1
    assert rollup.table.folders(week=[date(2025, 3, 24)]) == other_week_folders


def test_scratch_data_is_written_to_checkpoint_dir_and_cleaned_up(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    with scratch.temporary_folder(spark, "trial") as folder:
        df = scratch.materialized(spark.range(3), folder)
        assert df.count() == 3
        assert all(checkpoint_dir in file for file in df.inputFiles())
    assert not list(Path(checkpoint_dir).glob("trial-*"))
