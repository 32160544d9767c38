"""Test exactly-once ingestion across reruns, appends, log rotation and failures. All log lines are synthetic."""

import gzip
import os
import random
import re
import shutil
import zipfile
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.errors import AnalysisException

from hitlake import (
    Collector,
    Config,
    FormatError,
    Locations,
    LogFormat,
    Partition,
    RequestTable,
    Source,
)
from hitlake.collection import following, portions
from hitlake.collection.collector import (
    collect_incremental,
    collect_partitions,
    recollect,
)
from hitlake.config import ConfigError
from hitlake.session import create_local_df, using_settings
from hitlake.sources.reading import read_whole
from hitlake.storage import upkeep
from hitlake.storage.scratch import temporary_folder
from hitlake.storage.table import load_of
from tests.support.frames import assert_rows_equal, get_executed_plan

SHORT_FORMAT = LogFormat("short", "$time_iso8601 $status $host")


def line(day: int, name: str, status: int | str = 200) -> str:
    return f"2025-03-{day:02d}T12:00:00Z {status} {name}\n"


def march_date(day: int) -> datetime:
    return datetime(2025, 3, day)


class Site:
    """Test harness with a source log directory and the target table it is ingested into."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.logs = folder / "logs"
        self.root = str(folder / "a table [1]")
        self.logs.mkdir()
        self.source = Source.folders([self.logs])
        self.config = Config((Partition("web", self.source, "short"),), (SHORT_FORMAT,))

    def append(self, name: str, text: str) -> None:
        with (self.logs / name).open("a") as file:
            file.write(text)

    def collector(self, **options) -> Collector:
        return Collector(self.spark, self.config, self.root, **options)

    @property
    def table(self) -> RequestTable:
        return RequestTable(self.spark, self.root)

    def stored(self) -> list[str]:
        return sorted(
            f"{row.host}@{row.tp_run}"
            for row in self.table.requests().select("host", "tp_run").collect()
        )

    def rejected(self) -> list[str]:
        return sorted(row.line for row in self.table.rejected_lines().collect())


@pytest.fixture
def site(spark, tmp_path):
    return Site(spark, tmp_path)


def test_incremental_run_reads_only_new_files(spark, site):
    site.append("a.log", line(5, "a") * 2 + "junk\n")
    site.collector().collect()
    site.append("late.log", line(1, "b"))
    added_df = collect_incremental(spark, site.config, site.root, "web")
    provenance_df = added_df.select(
        "host",
        "tp_date",
        "tp_index",
        "tp_source_type",
        "tp_source_name",
        "tp_source_location",
    )
    assert_rows_equal(
        provenance_df,
        [
            (
                "b",
                date(2025, 3, 1),
                "default",
                "file",
                f"{site.logs}/",
                f"{site.logs}/late.log",
            )
        ],
    )
    assert site.stored() == ["a@1", "a@1", "b@2"]
    assert site.rejected() == ["junk"]
    assert_rows_equal(
        site.table.progress().select("tp_run", "file_path"),
        [(1, f"{site.logs}/a.log"), (2, f"{site.logs}/late.log")],
    )


def test_replaced_file_is_fully_ingested_despite_overlap_with_old_content(site):
    padding = "\n" * 300_000
    versions = {
        "size.log": (line(1, "a"), line(1, "b")),
        "header.log": (padding + line(1, "c"), padding + line(1, "d") + line(1, "e")),
        "middle.log": (
            padding + line(1, "f") + padding,
            padding + line(1, "g") + padding,
        ),
        "touched.log": (line(1, "h"), line(1, "h")),
    }
    for run in (0, 1):
        for name, contents in versions.items():
            (site.logs / name).write_text(contents[run])
        site.collector().collect()
    assert site.stored() == ["a@1", "b@2", "c@1", "d@2", "e@2", "f@1", "g@2", "h@1"]


def test_rotation_ingests_lines_exactly_once_and_keeps_identical_files(site):
    for name in ("renamed", "copied", "packed", "twin"):
        site.append(f"{name}.log", line(1, name))
    (site.logs / "member.gz").write_bytes(gzip.compress(line(1, "member").encode()))
    site.collector().collect()

    site.append("renamed.log", line(1, "late"))
    os.rename(site.logs / "renamed.log", site.logs / "renamed.log.1")
    site.append("renamed.log", line(1, "fresh"))
    shutil.copy(site.logs / "copied.log", site.logs / "copied.log.1")
    (site.logs / "copied.log").write_text(line(1, "truncated"))
    (site.logs / "packed.gz").write_bytes(
        gzip.compress((site.logs / "packed.log").read_bytes())
    )
    (site.logs / "packed.log").write_text("")
    shutil.copy(site.logs / "twin.log", site.logs / "other twin.log")
    with (site.logs / "member.gz").open("ab") as archive:
        archive.write(gzip.compress(line(1, "added").encode()))
    for _ in range(2):
        site.collector().collect()
    first_run_hosts = "copied member packed renamed twin"
    second_run_hosts = "added fresh late truncated twin"
    assert site.stored() == sorted(
        f"{host}@{run}"
        for run, hosts in enumerate([first_run_hosts, second_run_hosts], 1)
        for host in hosts.split()
    )


def test_ingested_partial_line_is_replaced_once_complete(site):
    cut_offsets = {"rejected": 10, "accepted": -3, "unended": -1}
    for name, offset in cut_offsets.items():
        site.append(
            f"{name}.log", line(1, name)[:offset] + "\n" + line(1, name)[:offset]
        )
    site.collector().collect()
    for name, offset in cut_offsets.items():
        site.append(f"{name}.log", line(1, name)[offset:])
    os.rename(site.logs / "accepted.log", site.logs / "accepted.log.1")
    site.collector().collect()
    assert site.stored() == [
        "accept@1",
        "accepted@2",
        "rejected@2",
        "unended@1",
        "unended@2",
    ]
    assert site.rejected() == ["2025-03-01"]


def test_report_does_not_read_output_of_previous_runs(spark, site, tmp_path):
    site.append("a.log", line(1, "a") + "junk\n")
    site.collector().collect()
    for file in tmp_path.rglob("kind=re*/**/*.parquet"):
        file.write_text("deliberately corrupted for the test")
    site.append("b.log", line(2, "b"))
    assert_rows_equal(
        collect_partitions(spark, site.config, site.root).select(
            "file_count", "rejected_lines", "stored_rows"
        ),
        [(1, 0, 1)],
    )


def test_source_uses_its_own_profile_without_fallback(spark, site):
    for account in ("default", "own"):
        (site.logs / account / "bucket").mkdir(parents=True)
        site.append(f"{account}/bucket/a.log", line(1, account))
    profile_locations = {
        name: Locations({"s3://": f"{site.logs}/{name}/"})
        for name in ("default", "own", "blind")
    }
    profile_names = ("own", "blind", "keyless", "absent")
    partitions = tuple(
        Partition(name, Source.bucket("bucket"), "short", profile=name)
        for name in profile_names
    )
    config = Config(
        partitions,
        (SHORT_FORMAT,),
        profile_locations.pop("default"),
        {**profile_locations, "keyless": Locations()},
    )
    report_df = collect_partitions(spark, config, site.root).select(
        "partition_name", "outcome"
    )
    assert_rows_equal(
        report_df,
        zip(
            profile_names,
            ("collected", "unreachable", "refused", "refused"),
            strict=True,
        ),
    )
    assert site.stored() == ["own@1"]
    with pytest.raises(ConfigError, match="does not reach"):
        collect_partitions(spark, config, site.root, "blind")


def test_replay_of_rejected_lines_is_atomic_and_idempotent(site, monkeypatch):
    site.append("a.log", line(1, "a") + "b 2025-03-02T00:00:00Z\n" * 2 + "junk\n")
    site.collector().collect()
    reversed_format = LogFormat("reversed", "$host $time_iso8601")
    original_folders = site.table.folders("requests")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(RequestTable, "next_run", lambda _: 2)
        patch.setattr("hitlake.storage.table.StoredTable.publish", lambda *_: 1 / 0)
        upkeep.replay_rejected(site.table, reversed_format)
    assert (site.stored(), len(site.rejected())) == (["a@1"], 3)
    for _ in range(2):
        upkeep.replay_rejected(site.table, reversed_format)
    stored_df = site.table.requests().select(
        "host", "tp_date", "format_name", "first_reason"
    )
    assert_rows_equal(
        stored_df,
        [
            ("a", date(2025, 3, 1), "short", None),
            *[("b", date(2025, 3, 2), "reversed", "no_match")] * 2,
        ],
    )
    assert site.rejected() == ["junk"]
    assert set(original_folders) < set(site.table.folders("requests"))


def test_live_file_is_tailed_across_appends_and_rotation(site, monkeypatch):
    monkeypatch.setattr("hitlake.sources.reading._split_bytes", lambda *_: 20)
    site.append("a.log", line(1, "a") + line(1, "halved")[:-4])
    site.collector().collect(live=True)
    site.append("a.log", "ved\n" + line(2, "c"))
    site.collector().collect(live=True)
    (site.logs / "a.log").write_text(line(3, "rotated") * 4 + line(3, "last").strip())
    site.collector().collect(live=True)
    site.collector().collect()
    assert site.stored() == ["a@1", "c@2", "halved@2", "last@4"] + ["rotated@3"] * 4
    assert site.rejected() == []


def test_time_ranges_apply_to_appended_files(site):
    site.append("a.log", line(1, "a1") + line(2, "a2") + line(3, "a3") + "junk\n")
    site.collector().collect(
        start=march_date(2),
        end=datetime(2025, 3, 3, 14, tzinfo=timezone(timedelta(hours=2))),
    )
    site.append("a.log", line(1, "b1") + line(2, "b2") + line(3, "b3"))
    site.collector().collect(start=march_date(2))
    site.collector().collect()
    assert site.stored() == ["a1@3", "a2@1", "a3@2", "b1@3", "b2@2", "b3@2"]
    assert site.rejected() == ["junk"]


def test_new_time_range_rereads_only_files_with_pending_lines_in_range(site):
    site.append("old.log", line(1, "a1") + line(2, "a2"))
    site.append(
        "new.log", line(3, "b3") + line(4, "b4") + "9999-12-31T23:00:00-05:00 200 far\n"
    )
    site.collector().collect(start=march_date(20), end=march_date(21))
    site.collector().collect(start=march_date(4), end=march_date(5))
    assert site.stored() == ["b4@2"]
    read_counts_df = site.table.progress().groupBy("file_path").count()
    assert_rows_equal(
        read_counts_df, [(f"{site.logs}/old.log", 1), (f"{site.logs}/new.log", 2)]
    )


def test_random_run_sequence_ingests_each_in_range_line_exactly_once(site):
    rng, line_days, first_run_by_line = random.Random(1), [], {}
    for run in range(1, 6):
        for name in (
            f"{file_no}.{suffix}" for file_no in range(60) for suffix in ("log", "gz")
        ):
            for day in rng.choices(range(1, 8), k=rng.randrange(3)):
                with (gzip.open if name.endswith("gz") else open)(
                    site.logs / name, "at"
                ) as file:
                    file.write(line(day, str(len(line_days))))
                line_days.append(day)
        start_day, end_day = sorted(rng.sample(range(1, 9), 2))
        site.collector(block_bytes=50).collect(
            start=march_date(start_day), end=march_date(end_day), live=run % 2 == 0
        )
        first_run_by_line = {
            line_id: run
            for line_id, day in enumerate(line_days)
            if start_day <= day < end_day
        } | first_run_by_line
    assert len(set(first_run_by_line.values())) == 5
    assert site.stored() == sorted(
        f"{line_id}@{run}" for line_id, run in first_run_by_line.items()
    )


def make_hourly_lines(days: range, per_hour: int) -> str:
    hourly_lines = (
        f"2025-03-{day:02d}T{hour:02d}:30:00Z 200 {'x' * 74}\n"
        for day in days
        for hour in range(24)
    )
    return "".join(text * per_hour for text in hourly_lines)


def test_first_run_reads_each_byte_once_and_later_run_hashes_one_split_per_task(
    spark, site, reads
):
    def get_hadoop_bytes_read() -> int:
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    text = "\ufeff" + line(1, "x" * 9974) * 1600 + line(2, "open").strip()
    split_bytes = 1 << 20
    site.append("a.log", text)
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        bytes_before = get_hadoop_bytes_read()
        site.collector().collect()
        assert len(text) < get_hadoop_bytes_read() - bytes_before < 1.3 * len(text)
        assert not reads.by_task("a.log")

        site.append("a.log", "ed\n" + line(3, "further"))
        os.rename(site.logs / "a.log", site.logs / "b.log")
        site.append("a.log", "junk" * 250_000 + "\n" + line(4, "x" * 9974) * 400)
        site.collector().collect()
    assert reads.by_task("b.log").total() < 1.1 * len(text)
    assert max(reads.by_task("b.log").values()) < 1.1 * split_bytes
    assert reads.by_task("a.log").total() < 1.1 * split_bytes
    host_counts_df = (
        site.table.requests()
        .selectExpr("left(host, 7) AS host", "tp_run")
        .groupBy("host", "tp_run")
        .count()
    )
    assert_rows_equal(
        host_counts_df,
        [
            ("xxxxxxx", 1, 1600),
            ("opened", 2, 1),
            ("further", 2, 1),
            ("xxxxxxx", 2, 400),
        ],
    )


@pytest.fixture
def parsed_lines(monkeypatch) -> list[int]:
    """Record the number of lines parsed in each batch."""
    counts, original_parse = [], portions.parse_mixed
    monkeypatch.setattr(
        portions,
        "parse_mixed",
        lambda lines_df, formats: counts.append(lines_df.count())
        or original_parse(lines_df, formats),
    )
    return counts


def test_extending_time_range_parses_only_overlapping_blocks(
    site, reads, parsed_lines, tmp_path
):
    text = make_hourly_lines(range(1, 3), per_hour=200)
    site.append("a.log", text)
    (site.logs / "b.gz").write_bytes(gzip.compress(text.encode()))
    for hour in (5, 6, 6):
        site.collector(block_bytes=5000).collect(
            start=march_date(2), end=march_date(2) + timedelta(hours=hour)
        )
    assert parsed_lines == [2 * 48 * 200, 2 * 200]
    assert reads.by_task("a.log").total() < len(text) / 4
    assert site.table.requests().count() == 2 * 6 * 200
    assert not list(tmp_path.rglob("kind=skipped/**/*.parquet"))


def test_recollect_reads_only_overlapping_or_changed_files(site, reads, parsed_lines):
    for day in (1, 2, 3):
        site.append(f"{day}.log", make_hourly_lines(range(day, day + 1), per_hour=1))
    site.collector().collect()
    time_bounds_df = site.table.progress().selectExpr(
        "day(first_time)", "hour(first_time)", "hour(last_time)"
    )
    assert_rows_equal(time_bounds_df, [(day, 0, 23) for day in (1, 2, 3)])
    site.append("3.log", line(2, "late"))
    site.collector().recollect("web", date(2025, 3, 2), date(2025, 3, 2))
    assert not reads.by_task("1.log")
    assert parsed_lines == [72, 25]
    daily_counts_df = (
        site.table.requests()
        .selectExpr("day(tp_date) AS day", "tp_run")
        .groupBy("day", "tp_run")
        .count()
    )
    assert_rows_equal(daily_counts_df, [(1, 1, 24), (2, 2, 25), (3, 1, 24)])


def incompressible_lines(day: int, seed: int = 0) -> str:
    rng = random.Random(100 * seed + day)
    return "".join(line(day, rng.randbytes(500).hex()) for _ in range(100))


def test_recollect_decompresses_only_matching_archive_members_and_stops_early(
    site, reads
):
    days = range(1, 21)
    with zipfile.ZipFile(site.logs / "month.zip", "w", zipfile.ZIP_DEFLATED) as archive:
        for server in (1, 2):
            for day in days:
                archive.writestr(
                    f"{server}/{day}.log",
                    "\ufeff" + incompressible_lines(day, server).strip(),
                )
    (site.logs / "month.gz").write_bytes(
        gzip.compress("".join(map(incompressible_lines, days)).encode())
    )
    site.collector(block_bytes=20_000).collect()
    rows_before = (
        site.table.requests().select("tp_source_location", "tp_date", "host").collect()
    )

    reads.clear()
    site.collector().recollect("web", date(2025, 3, 2), date(2025, 3, 2))
    for name in ("month.zip", "month.gz"):
        assert 0 < reads.by_task(name).total() < (site.logs / name).stat().st_size / 3
    assert_rows_equal(
        site.table.requests().select("tp_source_location", "tp_date", "host"),
        rows_before,
    )
    assert site.table.requests().filter("tp_run = 2").count() == 300


def test_recollect_skips_archive_with_no_blocks_in_range(site, reads):
    (site.logs / "a.gz").write_bytes(
        gzip.compress((line(1, "a") + line(3, "c")).encode())
    )
    site.collector(block_bytes=10).collect()
    reads.clear()
    site.collector().recollect("web", date(2025, 3, 2), date(2025, 3, 2))
    assert not reads.by_task("a.gz")
    assert site.stored() == ["a@1", "c@1"]


def test_archive_changed_for_only_one_partition_produces_no_duplicates(site):
    site.config = Config(
        (*site.config.partitions, Partition("other", site.source, "short")),
        (SHORT_FORMAT,),
    )
    for partition_name, hosts in ((None, "ab"), ("web", "cd")):
        with gzip.open(site.logs / "a.gz", "at") as archive:
            archive.write(line(1, hosts[0]) + line(2, hosts[1]))
        site.collector().collect(partition_name, start=march_date(2))
    site.collector().collect()
    expected = [(partition, host) for partition in ("web", "other") for host in "abcd"]
    assert_rows_equal(site.table.requests().select("tp_partition", "host"), expected)


def test_file_id_assignment_with_shared_prefixes_equals_sequential_greedy_matching(
    spark,
):
    def generate_contents() -> list[str]:
        return [
            f"family {i // 8}:" + "".join(rng.choices("ab", k=rng.randrange(3)))
            for i in range(320)
        ]

    rng = random.Random(2)
    current_files = {f"{i:03d}": text for i, text in enumerate(generate_contents())}
    known_files = [
        (f"{i + rng.randrange(9):03d}", f"k{i:03d}", text)
        for i, text in enumerate(generate_contents())
    ]
    candidates = [
        (path != old_path, -len(prefix), path, old_path, file_id)
        for old_path, file_id, prefix in known_files
        for path, text in current_files.items()
        if text.startswith(prefix)
    ]
    expected = {}
    for _, _, path, _, file_id in sorted(candidates):
        if file_id not in expected.values():
            expected.setdefault(path, file_id)

    schema = (
        "tp_partition string, file_path string, taken struct<stop: long, text: string>"
    )
    prefix_rows = {
        ("web", path, (len(prefix), prefix))
        for *_, prefix in known_files
        for path, text in current_files.items()
        if text.startswith(prefix)
    }
    missing_df = create_local_df(
        spark,
        [
            ("web", old_path, (len(prefix), prefix), file_id)
            for old_path, file_id, prefix in known_files
        ],
        f"{schema}, file_id string",
    )
    with temporary_folder(spark, "test") as folder:
        assignments_df = following._assign_file_ids(
            create_local_df(spark, sorted(prefix_rows), schema), missing_df, folder
        )
        assert_rows_equal(
            assignments_df.select("file_path", "file_id"), expected.items()
        )


def test_file_without_newline_is_tracked_across_compression_and_appends(site):
    site.append("packed.log", line(1, "packed").strip())
    site.append("growing.log", line(1, "gr").strip())
    site.collector().collect()
    (site.logs / "packed.gz").write_bytes(
        gzip.compress((site.logs / "packed.log").read_bytes())
    )
    (site.logs / "packed.log").write_text("")
    site.append("growing.log", "own")
    site.collector().collect(live=True)
    assert site.stored() == ["gr@1", "packed@1"]
    site.collector().collect()
    assert site.stored() == ["grown@3", "packed@1"]


def test_crash_between_write_and_commit_hides_uncommitted_rows_and_loses_no_data(site):
    for name in "abc":
        site.append(f"{name}.log", line(1, name) * 2 + f"junk{name}\n")
    interrupted_collector = site.collector(portion_files=1)
    batches = interrupted_collector.write_portions(interrupted_collector.begin())
    interrupted_collector.record([next(batches)])
    uncommitted_batch = next(batches)
    batches.close()
    assert (len(site.stored()), len(site.rejected())) == (2, 1)

    site.collector().collect()
    assert [entry[0] for entry in site.stored()] == list("aabbcc")
    assert site.rejected() == ["junka", "junkb", "junkc"]
    assert site.table.stored.unused_folders() == sorted(
        {f"file:{site.root}/{load_of(folder)}" for folder in uncommitted_batch.folders}
    )


def test_partially_uploaded_archive_is_ingested_once_complete(site):
    content = gzip.compress(line(1, "a").encode())
    (site.logs / "a.gz").write_bytes(content[:-5])
    site.collector().collect()
    assert_rows_equal(
        site.table.damaged_files().select("tp_source_location"),
        [(f"{site.logs}/a.gz",)],
    )
    (site.logs / "a.gz").write_bytes(content)
    site.collector().collect()
    assert site.stored() == ["a@2"]


def test_recollect_overwrites_only_selected_days_and_later_runs_add_no_duplicates(
    spark, site
):
    site.config = Config(
        (*site.config.partitions, Partition("other", site.source, "short")),
        (SHORT_FORMAT,),
    )
    site.append("a.log", line(1, "a1") + line(2, "a2") + line(3, "a3"))
    site.collector().collect()
    folders_before = set(site.table.stored.folders())
    (site.logs / "a.log").write_text(line(2, "b2") + line(4, "b4"))

    recollect(spark, site.config, site.root, "web", date(2025, 3, 2), date(2025, 3, 3))
    assert site.stored() == ["a1@1", "a1@1", "a2@1", "a3@1", "b2@2"]
    assert len(folders_before - set(site.table.stored.folders())) == 2
    site.collector().collect("web")
    assert site.stored() == ["a1@1", "a1@1", "a2@1", "a3@1", "b2@2", "b4@3"]


def test_shuffle_free_write_of_large_files_gives_same_result(spark, site, monkeypatch):
    monkeypatch.setattr("hitlake.collection.portions.SMALL_FILE_BYTES", 0)
    filters = {"errors": "status >= 400", "none": "false"}
    site.config = Config(
        tuple(
            Partition(name, site.source, "short", predicate)
            for name, predicate in filters.items()
        ),
        (SHORT_FORMAT,),
    )
    site.append(
        "a.log",
        line(1, "a") + line(1, "b", 404) + line(1, "c", "-") + line(1, "d", "bad"),
    )
    report_df = collect_partitions(spark, site.config, site.root)
    counts_df = report_df.select(
        "partition_name",
        "file_count",
        "rejected_lines",
        "filtered_lines",
        "stored_rows",
    )
    assert_rows_equal(counts_df, [("errors", 1, 1, 2, 1), ("none", 1, 1, 3, 0)])


def test_codegen_for_large_uncompressed_files_stays_within_jit_method_size_limit(
    spark, site, monkeypatch, capsys
):
    def explain_and_abort(_, df, rebalance):
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        df.explain("codegen")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        raise InterruptedError(get_executed_plan(df))

    monkeypatch.setattr("hitlake.collection.portions.SMALL_FILE_BYTES", 0)
    monkeypatch.setattr("hitlake.storage.table.StoredTable.stage", explain_and_abort)
    site.append("a.log", "junk\n")
    with pytest.raises(InterruptedError, match="FileScan text") as exc_info:
        Collector(spark, Config((Partition("web", site.source),)), site.root).collect(
            start=march_date(1), end=march_date(2)
        )
    assert not re.search("Python|InArrow|- Exchange", str(exc_info.value))
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )


def test_row_filter_handles_file_with_only_blank_lines(spark, site):
    site.config = Config(
        (Partition("errors", site.source, "short", "status >= 400"),), (SHORT_FORMAT,)
    )
    site.append("a.log", "\n\n")
    report_df = collect_partitions(spark, site.config, site.root)
    assert_rows_equal(
        report_df, [("errors", "collected", 1, 0, 0, 0, None, None, None)]
    )


def test_compaction_preserves_rows_rejected_lines_and_progress(site):
    for name in "ab":
        site.append(f"{name}.log", line(1, name) + "junk\n")
        site.collector().collect()
    site.table.compact()
    site.collector().collect()
    assert [
        len(site.table.folders(kind))
        for kind in ("requests", "rejected", "progress", "blocks")
    ] == [1] * 4
    assert (site.stored(), site.rejected()) == (["a@1", "b@2"], ["junk", "junk"])


def test_non_live_run_fails_if_file_grows_during_read(site, monkeypatch):
    def append_and_read(*args):
        site.append("a.log", line(1, "b"))
        return read_whole(*args)

    site.append("a.log", line(1, "a"))
    monkeypatch.setattr("hitlake.sources.reading.read_whole", append_and_read)
    with pytest.raises(Exception, match="changed while it was collected"):
        site.collector().collect()
    assert site.stored() == []


@pytest.mark.parametrize(
    ("partition", "error"),
    [
        ({"format_name": "unknown"}, FormatError),
        ({"format_name": "unlisted"}, FormatError),
        (
            {"format_name": "short", "row_filter": "no_such_column > 1"},
            AnalysisException,
        ),
    ],
)
def test_invalid_config_fails_before_any_write(site, partition, error):
    site.config = Config(
        (Partition("web", site.source, **partition),),
        (SHORT_FORMAT, LogFormat("unknown", "$nope")),
    )
    with pytest.raises(error):
        site.collector().collect("web")
    assert site.table.stored.notes == {}
