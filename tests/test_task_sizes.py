"""Tests that task size and task count stay low as line and file counts grow. All log lines are synthetic."""

import random
from dataclasses import replace
from datetime import date

import pytest

from hitlake import RequestTable
from hitlake.session import create_local_df, using_settings
from hitlake.sources.bundles import restore_files
from tests.support.frames import make_log_df, make_request
from tests.support.tasks import finished_tasks, peak_write_memory, find_stages_by_metric
from tests.test_collector import Site, make_hourly_lines, line, march_date


@pytest.fixture
def site(spark, tmp_path):
    return Site(spark, tmp_path)


def test_widening_time_range_writes_rows_without_buffering(spark, site):
    site.append("a.log", make_hourly_lines(range(1, 5), 10))
    site.collector().collect(start=march_date(2), end=march_date(3))
    with finished_tasks(spark) as tasks:
        site.collector().collect()
    assert peak_write_memory(tasks, 720) == 0
    assert site.table.requests().count() == 960


def test_filtered_out_lines_are_distributed_across_tasks(spark, site, monkeypatch):
    monkeypatch.setattr("hitlake.collection.portions._LANE_BYTES", 1000, raising=False)
    site.config = replace(
        site.config,
        partitions=(replace(site.config.partitions[0], row_filter="status >= 400"),),
    )
    for i in range(60):
        site.append(f"{i}.log", line(1, "fine") * 49 + line(1, "failed", 500))
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        with finished_tasks(spark) as tasks:
            site.collector().collect()
    assert (
        max(
            task.rows_written
            for task in find_stages_by_metric(tasks, "rows_written", 3000)[0]
        )
        < 1500
    )
    assert site.stored() == ["failed@1"] * 60


def test_append_and_recollect_write_rows_without_buffering(spark, site):
    site.append("a.log", make_hourly_lines(range(10, 12), 10))
    with finished_tasks(spark) as tasks:
        site.table.append(
            make_log_df(spark, [make_request(600 * i) for i in range(1440)])
        )
        site.collector().recollect("web", date(2025, 3, 10), date(2025, 3, 11))
    assert peak_write_memory(tasks, 1440) == peak_write_memory(tasks, 480) == 0
    assert site.table.requests().count() == 1440 - 216 + 480


def test_no_rows_are_lost_when_output_partitions_exceed_open_file_limit(
    spark, tmp_path
):
    table = RequestTable(spark, str(tmp_path))
    table.append(
        make_log_df(
            spark, [make_request(86400 * (i % 40)) for i in range(120)]
        ).coalesce(1),
        rebalance=False,
    )
    assert [
        row["count"] for row in table.requests().groupBy("tp_date").count().collect()
    ] == [3] * 40


def test_small_files_are_packed_into_few_tasks(spark, site):
    cores = spark.sparkContext.defaultParallelism
    for i in range(128 * cores):
        site.append(f"{i}.log", line(1, "a"))
    with finished_tasks(spark) as tasks:
        site.collector().collect()
    assert len(find_stages_by_metric(tasks, "rows_read", 128 * cores)[0]) <= cores + 1
    assert site.table.requests().count() == 128 * cores


def test_large_file_is_restored_in_small_arrow_batches(spark, tmp_path, monkeypatch):
    def checked_map_in_arrow(df, func, schema):
        def check_batch_size(batch):
            assert batch.nbytes < 3 << 20
            return batch

        return original_map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    sizes = {"empty": 0, "large": (12 << 20) + 1, "even": 2 << 20, "small": 5}
    contents = {
        f"/{name}": random.Random(size).randbytes(size) for name, size in sizes.items()
    }
    files_df = create_local_df(
        spark, list(contents.items()), "file_path string, content binary"
    ).coalesce(1)
    original_map_in_arrow = type(files_df).mapInArrow
    monkeypatch.setattr(type(files_df), "mapInArrow", checked_map_in_arrow)
    restore_files(files_df, f"file:{tmp_path}")
    assert {
        f"/{file.name}": file.read_bytes() for file in (tmp_path / "files").iterdir()
    } == contents


def test_out_of_range_lines_are_tracked_without_buffering(spark, site):
    site.append("a.log", make_hourly_lines(range(1, 5), 10))
    with finished_tasks(spark) as tasks:
        site.collector().collect(start=march_date(2), end=march_date(3))
    assert peak_write_memory(tasks, 960) == 0
    assert site.table.requests().count() == 240


def test_recollect_peak_task_memory_does_not_grow_with_file_count(
    spark, tmp_path_factory, large_scale_plans
):
    def measure_peak_task_memory(num_files: int) -> int:
        site = Site(spark, tmp_path_factory.mktemp("site"))
        for i in range(num_files):
            site.append(f"{i}.log", line(1, "early") + line(2, "wanted"))
        with finished_tasks(spark) as tasks:
            for _ in range(2):
                site.collector().recollect("web", date(2025, 3, 2), date(2025, 3, 2))
        assert site.stored() == ["wanted@2"] * num_files
        assert (site.table.progress().count(), site.table.blocks().count()) == (
            2 * num_files,
            num_files,
        )
        return max(task.peak_memory for task in tasks)

    assert measure_peak_task_memory(40) < 1.5 * measure_peak_task_memory(1)


def test_range_progress_for_many_files_is_written_to_one_file_without_buffering(
    spark, site, large_scale_plans
):
    for i in range(40):
        site.append(f"{i}.log", line(1, "early") + line(2, "wanted") + line(3, "late"))
    with finished_tasks(spark) as tasks:
        site.collector().collect(start=march_date(2), end=march_date(3))
    progress_df = site.table.progress()
    blocks_df = site.table.blocks()
    assert peak_write_memory(tasks, progress_df.count() + blocks_df.count()) == 0
    assert (
        progress_df.select("range_start", "range_end").collect()
        == [(march_date(2), march_date(3))] * 40
    )
    assert len(progress_df.inputFiles()) == 1
    assert site.stored() == ["wanted@1"] * 40


def test_range_tracking_for_large_file_scales_task_count_not_task_size(
    spark, site, monkeypatch
):
    monkeypatch.setattr("hitlake.collection.traces._STRETCH_LINES", 10, raising=False)
    monkeypatch.setattr("hitlake.collection.traces._TASK_LINES", 400, raising=False)
    site.append("a.log", make_hourly_lines(range(1, 5), 100))
    with finished_tasks(spark) as tasks:
        site.collector().collect(start=march_date(2), end=march_date(3))
    sort_tasks = [
        task
        for stage in find_stages_by_metric(tasks, "rows_fetched", 9600)
        for task in stage
        if task.peak_memory
    ]
    assert max(task.rows_fetched for task in sort_tasks) < 800
    assert site.table.requests().count() == 2400


@pytest.mark.parametrize("mark, last_line", [("", ""), ("\ufeff", "unfinished")])
def test_offsets_and_digests_are_independent_of_partitioning(
    spark, tmp_path_factory, monkeypatch, large_scale_plans, mark, last_line
):
    def collect_progress_and_blocks() -> tuple:
        site = Site(spark, tmp_path_factory.mktemp("site"))
        (site.logs / "a.log").write_bytes((mark + text).encode())
        site.collector(block_bytes=1000).collect(start=march_date(2), end=march_date(3))
        blocks_df = site.table.blocks().select(
            "start", "stop", "complete", "first_time", "last_time"
        )
        return site.table.progress().first().taken, sorted(blocks_df.collect())

    text = (
        make_hourly_lines(range(1, 3), 2)
        + "\njunk\r\n"
        + make_hourly_lines(range(3, 5), 2)
        + last_line
    )
    consumed_range, blocks = collect_progress_and_blocks()
    assert (consumed_range.stop, consumed_range.complete) == (
        len(text),
        len(text) - len(last_line),
    )
    monkeypatch.setattr("hitlake.collection.traces._STRETCH_LINES", 7, raising=False)
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": 5000}):
        assert collect_progress_and_blocks() == (consumed_range, blocks)


def test_range_tracking_peak_task_memory_does_not_grow_above_broadcast_threshold(
    spark, tmp_path_factory
):
    def measure_peak_task_memory(threshold: str) -> int:
        site = Site(spark, tmp_path_factory.mktemp("site"))
        for i in range(40):
            site.append(f"{i}.log", line(1, "early") + line(2, "wanted"))
        with using_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
        ), finished_tasks(spark) as tasks:
            site.collector().collect(start=march_date(2), end=march_date(3))
        assert site.stored() == ["wanted@1"] * 40
        return max(task.peak_memory for task in tasks)

    assert measure_peak_task_memory("1b") < 1.25 * measure_peak_task_memory("10m")
