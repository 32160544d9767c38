"""Tests for file discovery and line reading. Corrupted contents and credentials are synthetic test data."""

import codecs
import gzip
import io
import random
import re
import zipfile
from itertools import pairwise, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_distinct,
    explode,
    lit,
    spark_partition_id,
    substring_index,
)

from hitlake.config import ConfigError, Locations, Source
from hitlake.plans import scans
from hitlake.session import create_local_df, using_settings
from hitlake.sources import bundles, files, reading, tasks
from hitlake.sources.stores import CredentialError
from tests.support.awkward import make_zip
from tests.support.brute_force import (
    ReferenceDataset,
    read_file_lines,
    partition_matches_path,
)
from tests.support.frames import assert_rows_equal, get_executed_plan

RAW_CONTENT = (
    codecs.BOM_UTF8
    + b"one\r\n\nsame\nsame\n\r\nlone\rcr\xe2\x80\xa8\r\r\nbad \xed\xa0\x80\xf0\x9f\r\n last\r"
)
EXPECTED_LINES = [
    "one",
    "same",
    "same",
    "lone\rcr\u2028\r",
    "bad " + "\ufffd" * 4,
    " last",
]


def write_files(folder, contents: dict[str, bytes]) -> None:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)


def test_plain_gzip_and_zip_files_yield_same_lines(spark, tmp_path):
    contents = {
        "a.log": RAW_CONTENT,
        "_odd [name].log": RAW_CONTENT,
        "with space/.hidden/a.log": RAW_CONTENT,
        "with space/day=1/a b+c.log": RAW_CONTENT,
        "at 10:30 é%20.log": RAW_CONTENT,
        "not packed.BZ2": RAW_CONTENT,
        "deep/er/a.gz": gzip.compress(RAW_CONTENT[:12])
        + gzip.compress(RAW_CONTENT[12:]),
        "a.zip": make_zip(
            {
                "first": RAW_CONTENT[:6],
                "folder/": b"",
                "folder/second.txt": RAW_CONTENT[9:],
            }
        ),
    }
    write_files(tmp_path, contents)
    expected = [
        (f"{tmp_path}/{name}", line) for name in contents for line in EXPECTED_LINES
    ]
    assert_rows_equal(files.scan_lines(spark, str(tmp_path)), expected)


def test_large_plain_file_is_split_across_tasks(spark, tmp_path):
    lines = [f"line {i}" + "é" * (i % 90) for i in range(500)]
    write_files(tmp_path, {"a.log": "\r\n".join(lines).encode()})
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": 1001}):
        rows = (
            files.scan_lines(spark, str(tmp_path))
            .select("line", spark_partition_id().alias("task"))
            .collect()
        )
    assert sorted(row.line for row in rows) == sorted(lines)
    assert len({row.task for row in rows}) > 40


def test_scan_plan_size_is_independent_of_file_count(spark, tmp_path):
    write_files(
        tmp_path,
        {
            f"{count}/logs/2025/{n % 12}/{n % 31}/{n}.log": b"a"
            for count in (1, 3000)
            for n in range(count)
        },
    )
    single_file_df, many_files_df = (
        files.scan_lines(spark, f"{tmp_path}/{count}") for count in (1, 3000)
    )
    assert get_executed_plan(single_file_df).count("\n") == get_executed_plan(
        many_files_df
    ).count("\n")
    assert "FileScan text" in get_executed_plan(many_files_df)
    assert not re.search(
        "Broadcast|LocalTableScan|Python|InArrow|Exchange",
        get_executed_plan(many_files_df),
    )
    assert many_files_df.distinct().count() == many_files_df.count() == 3000


def test_corrupt_archive_yields_single_null_row_and_no_partial_data(spark, tmp_path):
    large_content = b"x" * 99 + b"\n"
    large_content *= 5 * tasks.BATCH_BYTES // len(large_content)
    write_files(
        tmp_path,
        {
            "good.gz": gzip.compress(large_content, 1),
            "cut.gz": gzip.compress(large_content, 1)[:-4],
            "text.gz": RAW_CONTENT,
        },
    )
    counts_df = (
        files.scan_gzip(spark, [str(tmp_path)])
        .groupBy(substring_index("file_path", "/", -1), "line")
        .count()
    )
    assert_rows_equal(
        counts_df,
        [
            ("good.gz", "x" * 99, len(large_content) // 100),
            ("cut.gz", None, 1),
            ("text.gz", None, 1),
        ],
    )


@pytest.mark.parametrize(
    "method", ["gzip", zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA]
)
def test_bit_flip_causes_no_decompression_crash_or_silent_corruption(method):
    text = b"first line\nsecond line\n" * 20
    name, content = (
        ("a.gz", gzip.compress(text))
        if method == "gzip"
        else ("a.zip", make_zip({"a": text}, method))
    )
    for position, bit in product(range(len(content)), (0x01, 0x80)):
        corrupted = (
            content[:position]
            + bytes([content[position] ^ bit])
            + content[position + 1 :]
        )
        chunks = list(
            tasks.iter_file_chunks(
                tasks.open_bounded_stream(pa.BufferReader(corrupted), len(corrupted)),
                name,
            )
        )
        assert chunks == [(0, text)] or chunks[-1] == (None, None)


@pytest.mark.parametrize("name", ["a.gz", "a.zip"])
def test_storage_error_is_not_treated_as_corrupt_archive(name):
    class FailingStream(io.BytesIO):
        def read_at(self, length, position):
            raise OSError("connection reset")

    with pytest.raises(tasks.StorageReadError, match="connection reset"):
        list(
            tasks.iter_file_chunks(
                tasks.open_bounded_stream(FailingStream(), 100), name
            )
        )


def test_filters_files_by_folder_and_name_pattern(spark, tmp_path):
    names = [
        "web/a.log",
        "web/sub/b.log",
        "web/a.LOG",
        "web/a_log",
        "web/a.log.1",
        "web_old/a.log",
    ]
    write_files(tmp_path, {name: name.encode() for name in names})
    folders = [f"{tmp_path}/web/", f"{tmp_path}/web/sub", f"{tmp_path}/missing"]
    lines_df = files.scan_file_layout(spark, folders, "%{DATA}.log")
    assert_rows_equal(lines_df.select("line"), [("web/a.log",), ("web/sub/b.log",)])


def test_empty_source_yields_no_lines(spark):
    assert_rows_equal(files.scan_source(spark, Source.folders(None)), [])


def test_mounted_bucket_keeps_original_uri_in_file_path(spark, tmp_path):
    write_files(tmp_path, {"logs/2025-01/a.log": b"new", "logs/2024-12/a.log": b"old"})
    locations = Locations({"s3://b/": f"{tmp_path}/"})
    assert_rows_equal(
        files.scan_object_store(spark, "b", "logs/2025-", locations),
        [("s3://b/logs/2025-01/a.log", "new")],
    )
    assert (
        files.list_files(spark, [Source.bucket("b", "logs/2025-")], locations).count()
        == 1
    )


def test_bucket_settings_propagate_to_tasks(spark):
    options = {
        "fs.s3a.access.key": "made-up",
        "fs.s3a.secret.key": "made-up",
        "fs.s3a.endpoint.region": "eu-west-3",
    }
    locations = Locations(options=options)
    with using_settings(spark, {"fs.s3a.bucket.other.endpoint.region": "us-west-1"}):
        file_systems = files.get_file_systems(spark, locations)
    client, path = file_systems.locate(locations.resolve("s3://b/logs/a.gz"))
    assert (client.type_name, client.region, path) == ("s3", "eu-west-3", "b/logs/a.gz")
    assert file_systems.locate("s3a://other/a.gz")[0].region == "us-west-1"
    assert "made-up" not in repr(locations)


def test_profile_uses_own_credentials_and_addressing_and_ignores_session_config(spark):
    profile_options = {
        "fs.s3a.assumed.role.arn": "made-up-role",
        "fs.s3a.path.style.access": "true",
    }
    with using_settings(
        spark,
        {
            "fs.s3a.bucket.b.access.key": "made-up",
            "fs.s3a.bucket.b.secret.key": "made-up",
        },
    ):
        file_systems = files.get_file_systems(
            spark, Locations(options=profile_options, is_profile=True)
        )
    assert file_systems.s3_arguments("b") == {
        "role_arn": "made-up-role",
        "force_virtual_addressing": False,
        "scheme": "https",
    }


@pytest.mark.parametrize(
    ("uri", "key"),
    [
        ("s3a://b/a", "fs.s3a.aws.credentials.provider"),
        ("s3a://b/a", "fs.s3a.secret.key"),
        ("gs://b/a", "fs.gs.auth.type"),
    ],
)
def test_rejects_credentials_unsupported_by_tasks(spark, uri, key):
    with using_settings(spark, {key: "made.up"}), pytest.raises(CredentialError):
        files.get_file_systems(spark).locate(uri)
    with pytest.raises(ConfigError, match="cannot be honoured: fs.s3a.encryption.key$"):
        Locations(options={"fs.s3a.encryption.key": "made-up"})


@settings(database=None)
@given(
    st.lists(st.sampled_from([b"a", b"bcd", b"\n", b"\r\n"])).map(b"".join),
    st.sets(st.integers(1, 40)),
)
def test_splits_cover_each_line_exactly_once(content, split_offsets):
    bounds = [
        0,
        *sorted(offset for offset in split_offsets if offset < len(content)),
        len(content),
    ]
    file_bytes = codecs.BOM_UTF8 * (len(split_offsets) % 2) + content
    chunks = [
        chunk
        for span in pairwise(bounds)
        for chunk in tasks.iter_plain_chunks(io.BytesIO(file_bytes), *span)
    ]
    assert b"".join(text for _, text in chunks) == content
    assert all(
        content.startswith(text, offset) and content[:offset][-1:] in b"\n"
        for offset, text in chunks
    )


def test_line_longer_than_chunk_is_not_split():
    content = b"a\n" + b"b" * (3 * tasks.CHUNK_BYTES) + b"\nc"
    assert list(tasks.iter_plain_chunks(io.BytesIO(content))) == [
        (0, content[:-1]),
        (len(content) - 1, b"c"),
    ]


def test_archives_are_read_once_and_zip_is_parallelized_and_rejected_on_corrupt_member(
    spark, tmp_path, reads
):
    rng = random.Random(1)
    members = {
        f"{n}.log": "\n".join(rng.randbytes(50).hex() for _ in range(2000)).encode()
        for n in range(32)
    }
    valid_zip = make_zip(members)
    contents = {
        "a.zip": valid_zip,
        "a.gz": gzip.compress(b"\n".join(members.values()), 1),
    }
    write_files(
        tmp_path / "logs",
        {
            **contents,
            "bad.zip": valid_zip[:1_000_000] + b"flipped" + valid_zip[1_000_007:],
        },
    )
    with using_settings(
        spark, {"spark.sql.files.maxPartitionBytes": len(valid_zip) // 10}
    ):
        lines_by_file = files.scan_lines(spark, f"{tmp_path}/logs").groupBy(
            substring_index("file_path", "/", -1)
        )
    expected_counts = [
        ("a.zip", 64_000, 64_000),
        ("a.gz", 64_000, 64_000),
        ("bad.zip", 1, 0),
    ]
    assert_rows_equal(
        lines_by_file.agg(F.count("*"), count_distinct("line")), expected_counts
    )
    assert len(reads.by_task("a.zip")) >= 10
    assert all(
        reads.by_task(name).total() < 1.5 * len(content)
        for name, content in contents.items()
    )


def test_byte_ranges_yield_same_lines_for_archive_and_plain_file(spark, tmp_path):
    text = (
        b"".join(b"%d \xff%s\n" % (n, b"x" * (n % 200)) for n in range(30_000))
        + b"open"
    )
    write_files(tmp_path, {"a.log": text, "a.gz": gzip.compress(text, 1)})
    starts = [
        0,
        *(
            text.index(b"\n", offset) + 1
            for offset in (500, tasks.CHUNK_BYTES - 900, len(text) - 300)
        ),
    ]
    bounds = lit(
        [[start, start + length] for start in starts for length in (1, 1000)]
    ).cast("array<array<long>>")
    files_df = files.list_files(spark, [Source.folders([tmp_path])], Locations())
    file_systems = files.get_file_systems(spark)
    spans_df = files_df.select("uri", "size", explode(bounds)).selectExpr(
        "uri", "size", "col[0] start", "col[1] stop"
    )
    actual_df = reading.read_spans(
        spans_df,
        file_systems,
        reading.extract_archives(files_df.filter(reading.is_archive()), file_systems),
    )
    expected = [
        (
            start,
            start + length,
            line_match[0].removesuffix(b"\n"),
            line_match[0] == b"open",
        )
        for start, length in product(starts, (1, 1000))
        for line_match in re.finditer(rb".+\n?", text[start : start + 2000])
        if line_match.start() < length
    ]
    assert_rows_equal(
        actual_df.selectExpr("start", "stop", "binary(line)", "is_open"), expected * 2
    )


def test_bundle_and_restore_preserve_paths_and_contents(spark, tmp_path):
    contents = {"a b+c%41.log": RAW_CONTENT, "day=1/a.gz": gzip.compress(RAW_CONTENT)}
    write_files(tmp_path / "logs", contents)
    bundle_df = bundles.bundle_files(spark, f"{tmp_path}/logs")
    expected = [
        (f"{tmp_path}/logs/{name}", line)
        for name in contents
        for line in EXPECTED_LINES
    ]
    assert_rows_equal(
        bundles.explode_bundle_lines(bundle_df).drop("modified_at"), expected
    )

    landing_uri = f"file:{tmp_path}/landing"
    bundles.restore_files(bundle_df, landing_uri)
    assert_rows_equal(
        files.scan_lines(spark, "/", bundles.restored_locations(landing_uri)), expected
    )


def test_arbitrary_object_keys_round_trip_without_escaping_landing_folder(
    spark, tmp_path
):
    keys = [
        "../../../../out.log",
        "a",
        "a/",
        "a/.",
        "a/b",
        "a//b",
        "a,d/b",
        "a%2C,f",
        "é\0\n" * 200,
        "x" * 59 + ".gz",
    ]
    contents = [
        (f"s3://b/{key}", gzip.compress(b"text") if key.endswith(".gz") else b"text")
        for key in keys
    ]
    landing_uri = f"file:{tmp_path}/deep/landing"
    bundles.restore_files(
        create_local_df(spark, contents, "file_path string, content binary"),
        landing_uri,
    )
    assert all(
        "landing" in file.parts for file in tmp_path.rglob("*") if file.is_file()
    )
    lines_df = files.scan_object_store(
        spark, "b", locations=bundles.restored_locations(landing_uri)
    )
    assert_rows_equal(lines_df, [(file_path, "text") for file_path, _ in contents])


@pytest.mark.parametrize(
    ("job", "partition", "file_layout"),
    [
        (scans.scan_lines, "web", None),
        (scans.scan_file_layout, "web", "%{DATA}.log"),
        (scans.scan_multi_path, "multi_server", None),
        (scans.scan_gzip, "gzip_archive", "%{DATA}.gz"),
        (scans.scan_zip, "zip_archive", "%{DATA}.zip"),
        (scans.scan_object_store, "object_store", None),
    ],
)
def test_scan_job(spark, sample_dir, job, partition, file_layout):
    dataset = ReferenceDataset(sample_dir)
    expected = []
    for file in dataset.files:
        if partition_matches_path(
            {**dataset.partitions[partition], "file_layout": file_layout},
            file["file_path"],
        ):
            lines = read_file_lines(file["file_path"], file["content"])
            expected += [
                (file["file_path"], line)
                for line in ([None] if lines is None else lines)
            ]
    assert expected
    assert_rows_equal(job(spark, sample_dir), expected)


@given(
    sizes=st.lists(st.integers(0, 9), max_size=8),
    spans=st.lists(st.tuples(st.integers(0, 60), st.integers(1, 15)), max_size=4),
    run_bytes=st.integers(1, 30),
)
@settings(deadline=None)
def test_zip_splits_cover_only_members_in_requested_ranges_exactly_once(
    sizes, spans, run_bytes
):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for index, size in enumerate(sizes):
            archive.writestr(str(index), "x" * size)
    member_by_offset = [
        index for index, size in enumerate(sizes) for _ in range(size + 1)
    ]
    expected = {
        index
        for start, length in spans
        for index in member_by_offset[start : start + length]
    }
    splits = tasks.split_zip_members(
        buffer,
        run_bytes,
        tasks.ByteRanges((start, start + length) for start, length in spans),
    )
    assert splits
    assert [index for split in splits for index in range(*split)] == sorted(expected)
