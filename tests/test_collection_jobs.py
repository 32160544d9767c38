"""Check the built-in collection jobs against the brute-force reference implementation on the same files."""

from collections import Counter
from datetime import date, datetime

import pytest

from hitlake.plans import collection
from tests.support import brute_force
from tests.support.brute_force import (
    ReferenceDataset,
    read_file_lines,
    group_rows,
    partition_matches_path,
    time_span,
    total_bytes,
)
from tests.support.frames import assert_rows_equal, read_rows


@pytest.mark.parametrize(
    ("job", "partition"),
    [
        (collection.collect_access_log, "web"),
        (collection.collect_custom_layout, "proxy"),
        (collection.collect_minimal_layout, "minimal"),
        (collection.collect_regex_format, "balancer"),
        (collection.collect_http_errors, "http_errors"),
        (collection.collect_multi_server, "multi_server"),
        (collection.collect_gzip_archives, "gzip_archive"),
        (collection.collect_zip_archives, "zip_archive"),
        (collection.collect_object_store, "object_store"),
    ],
)
def test_collect_single_partition(spark, sample_dir, job, partition):
    expected = ReferenceDataset(sample_dir).stored(partition)
    assert expected
    assert_rows_equal(job(spark, sample_dir), expected)


def expected_report(dataset):
    for name, settings in dataset.partitions.items():
        if not dataset.is_usable(settings["format_name"]):
            yield name, "refused", 0, 0, 0, 0, None, None, None
            continue
        lines, stored_rows = dataset.lines(name), dataset.stored(name)
        rejected_count = sum(bool(row["reason"]) for row in lines)
        counts = (
            len(dataset.selected(name)),
            rejected_count,
            len(lines) - rejected_count - len(stored_rows),
            len(stored_rows),
        )
        yield name, "collected", *counts, *time_span(stored_rows), total_bytes(
            stored_rows
        )


def test_collect_all_partitions_report(spark, sample_dir):
    assert_rows_equal(
        collection.collect_all_partitions(spark, sample_dir),
        expected_report(ReferenceDataset(sample_dir)),
    )


def test_every_line_of_edge_case_files_is_stored_filtered_or_rejected(
    spark, awkward_dir
):
    dataset = ReferenceDataset(awkward_dir)
    valid_partitions = [
        name
        for name, settings in dataset.partitions.items()
        if dataset.is_usable(settings["format_name"])
    ]
    lines = [row for name in valid_partitions for row in dataset.lines(name)]
    collector = collection.collect_dataset(spark, awkward_dir)

    requests_df = collector.table.requests()
    rejected_df = collector.table.rejected_lines()
    reference_columns = set(lines[0])
    assert_rows_equal(
        requests_df.select(*reference_columns & set(requests_df.columns)),
        [row for row in lines if row["fate"] == "good"],
    )
    assert_rows_equal(
        rejected_df.select(*reference_columns & set(rejected_df.columns)),
        [row for row in lines if row["reason"]],
    )
    assert (
        requests_df.select("tp_id").dropna().distinct().count() == requests_df.count()
    )
    corrupt_files = [
        (f"/logs/archive/{name}",) for name in ("cut.gz", "cut.zip", "empty.zip")
    ]
    assert_rows_equal(
        collector.table.damaged_files().select("tp_source_location"), corrupt_files
    )
    assert_rows_equal(collector.report(), expected_report(dataset))


def test_collect_and_summarize(spark, sample_dir):
    groups = group_rows(
        ReferenceDataset(sample_dir).stored("web"),
        "remote_addr",
        "request_method",
        "request_uri",
        "status",
    )
    expected = [(*key, len(rows)) for key, rows in groups.items()]
    assert_rows_equal(collection.collect_and_summarize(spark, sample_dir), expected)


def in_long_weekend(row):
    return (
        datetime(2025, 3, 28, 12) <= row["tp_timestamp"] < datetime(2025, 4, 1, 6, 30)
    )


def test_collect_time_range(spark, sample_dir):
    expected = filter(in_long_weekend, ReferenceDataset(sample_dir).stored("web"))
    assert_rows_equal(collection.collect_time_range(spark, sample_dir), expected)


def test_each_line_is_ingested_by_first_run_covering_its_timestamp(spark, sample_dir):
    def get_first_run(row):
        return (
            1
            if row["tp_date"] in (date(2025, 3, 29), date(2025, 3, 30))
            else 2 if in_long_weekend(row) else 4
        )

    rows = [
        {**row, "run": get_first_run(row)}
        for row in ReferenceDataset(sample_dir).stored("web")
    ]
    expected = [
        (*key, len(added_rows), total_bytes(added_rows))
        for key, added_rows in group_rows(rows, "run", "tp_date").items()
    ]
    assert_rows_equal(collection.collect_extend_range(spark, sample_dir), expected)


def test_each_file_is_ingested_by_first_run_after_it_arrives(spark, sample_dir):
    rows_by_file = group_rows(
        ReferenceDataset(sample_dir).stored("web"), "tp_source_location", "modified_at"
    )
    run_times = (datetime(2025, 3, 29), datetime(2025, 4, 1))
    expected = [
        (
            path,
            1 + sum(modified_at >= run_time for run_time in run_times),
            len(rows),
            *time_span(rows),
        )
        for (path, modified_at), rows in rows_by_file.items()
    ]
    assert_rows_equal(collection.collect_incremental(spark, sample_dir), expected)


def test_new_lines_in_rotated_files_are_ingested_by_first_run_to_see_them(
    spark, data_dir
):
    rows = [
        {
            "run_no": run_no,
            "tp_source_location": path,
            **ReferenceDataset(data_dir).assess(None, line),
        }
        for run_no, path, line in brute_force.expected_new_lines(
            brute_force.load_live_snapshots(data_dir)
        )
    ]
    assert_rows_equal(
        collection.collect_rotated_files(spark, data_dir),
        [row for row in rows if not row["reason"]],
    )


def test_collect_named_profiles(spark, sample_dir):
    def compute_metrics(prefix):
        files = [
            file
            for file in ReferenceDataset(sample_dir).files
            if file["file_path"].startswith(prefix)
        ]
        lines = [
            line
            for file in files
            for line in read_file_lines(file["file_path"], file["content"]) or []
        ]
        stored_rows = [
            row
            for row in (
                ReferenceDataset(sample_dir).assess(None, line) for line in lines
            )
            if not row["reason"]
        ]
        return (
            len(files),
            len(lines) - len(stored_rows),
            len(stored_rows),
            total_bytes(stored_rows),
        )

    expected = [
        (
            "site",
            "logging",
            "collected",
            *compute_metrics("s3://weblogs.example/logs/"),
        ),
        (
            "backup",
            "archive",
            "collected",
            *compute_metrics("s3://backups.example/logs/"),
        ),
        ("crossed", "logging", "unreachable", 0, 0, 0, None),
        ("old", "retired", "refused", 0, 0, 0, None),
    ]
    assert_rows_equal(collection.collect_named_profiles(spark, sample_dir), expected)


def test_preview_format_change(spark, data_dir):
    def parse_typed_row(definition, line):
        row = brute_force.assess(brute_force.match_line(*definition, line))
        return (
            None
            if row["reason"]
            else {name: row[name] for name in brute_force.COLUMN_TYPES}
        )

    formats = {
        **ReferenceDataset(data_dir).formats,
        "escaped": ("regex", collection.ESCAPED_FORMAT.layout),
    }
    expected = []
    for path, content in brute_force.load_live_snapshots(data_dir).popitem()[1].items():
        for name in ("proxy", "escaped"):
            parsed_pairs = [
                (
                    parse_typed_row(formats["combined"], line),
                    parse_typed_row(formats[name], line),
                )
                for line in read_file_lines(path, content) or []
            ]
            change_counts = Counter(
                (bool(before), bool(after))
                for before, after in parsed_pairs
                if before != after
            )
            agent_lengths = [
                len(after["http_user_agent"])
                for _, after in parsed_pairs
                if after and after["http_user_agent"] is not None
            ]
            expected.append(
                (
                    path,
                    name,
                    len(parsed_pairs),
                    change_counts[False, True],
                    change_counts[True, False],
                    change_counts[True, True],
                    max(agent_lengths, default=None),
                )
            )
    assert_rows_equal(collection.preview_format_change(spark, data_dir), expected)


def test_resumed_collection_matches_uninterrupted_collection(spark, sample_dir):
    rows_by_file_and_date = group_rows(
        ReferenceDataset(sample_dir).stored("multi_server"),
        "tp_source_location",
        "tp_date",
    )
    expected = [
        (*key, len(rows), len(rows), total_bytes(rows))
        for key, rows in rows_by_file_and_date.items()
    ]
    assert_rows_equal(collection.collect_resume_after_stop(spark, sample_dir), expected)


def test_recollect_overwrites_only_selected_days(spark, sample_dir):
    def is_recollected(row):
        return row["tp_partition"] == "web" and date(2025, 3, 26) <= row[
            "tp_date"
        ] <= date(2025, 3, 29)

    existing_rows = [
        {**row, "tp_date": row["tp_timestamp"].date()}
        for row in read_rows(sample_dir, "access_log")
    ]
    final_rows = [row for row in existing_rows if not is_recollected(row)] + list(
        filter(is_recollected, ReferenceDataset(sample_dir).stored("web"))
    )
    expected = [
        (*key, len(rows), sum("tp_id" in row for row in rows), total_bytes(rows))
        for key, rows in group_rows(final_rows, "tp_partition", "tp_date").items()
    ]
    assert_rows_equal(collection.recollect_days(spark, sample_dir), expected)


def test_source_file_inventory(spark, data_dir):
    dataset, expected = ReferenceDataset(data_dir), []
    for file in dataset.files:
        path, lines = file["file_path"], read_file_lines(
            file["file_path"], file["content"]
        )
        compression = {"gz": "gzip", "zip": "zip"}.get(path.rpartition(".")[2], "none")
        for name in [
            name
            for name, settings in dataset.partitions.items()
            if partition_matches_path(settings, path)
        ] or [None]:
            expected.append(
                (
                    path,
                    name,
                    compression,
                    len(file["content"]),
                    None if lines is None else len(lines),
                )
            )
    assert_rows_equal(collection.source_file_inventory(spark, data_dir), expected)


def test_collection_quality_report(spark, data_dir):
    dataset, expected = ReferenceDataset(data_dir), []
    for name, settings in dataset.partitions.items():
        if dataset.is_usable(settings["format_name"]):
            outcome_counts = Counter(
                (row["tp_source_location"], row["fate"]) for row in dataset.lines(name)
            )
            for file in dataset.selected(name):
                path = file["file_path"]
                counts = [
                    outcome_counts[path, outcome]
                    for outcome in (
                        "no_match",
                        "invalid",
                        "missing",
                        "filtered",
                        "good",
                    )
                ]
                expected.append(
                    (
                        name,
                        path,
                        read_file_lines(path, file["content"]) is None,
                        *counts,
                    )
                )
    assert_rows_equal(collection.collection_quality_report(spark, data_dir), expected)
