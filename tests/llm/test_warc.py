"""Tests for WARC round trips, format compliance, and repeated or failed writes. All pages are synthetic."""

import gzip
import hashlib
import random
import re

import pytest

from hitlake.llm import jobs
from hitlake.llm.warc import WarcSettings, read_warc, write_warc
from hitlake.storage.folder import HadoopFolder
from tests.llm.support import make_df, words
from tests.support.frames import assert_rows_equal, read_rows

SMALL_FILE_SETTINGS = WarcSettings(file_bytes=6000, shard_bytes=40_000)


def make_pages_df(spark, rows):
    return make_df(spark, rows, "page_id long, url string, html string")


def generate_pages():
    rng = random.Random(1)
    bodies = [" ".join(words(rng, rng.randrange(150))) for _ in range(120)]
    return [
        (
            n,
            f"https://{rng.randrange(40)}.example/",
            bodies[0] if n % 3 == 1 else rng.choice(bodies),
        )
        for n in range(200)
    ]


def expected_records(pages):
    first_id_by_payload = {}
    for page_id, _, html in sorted(pages):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), hashlib.sha256(
            payload
        ).hexdigest(), *type_and_reference


def read_archives(folder) -> dict[str, bytes]:
    return {file.name: file.read_bytes() for file in sorted(folder.glob("*.warc.gz"))}


def test_output_is_deterministic_sorted_and_within_size_limit(
    spark, tmp_path, large_scale_plans
):
    pages = generate_pages()
    manifest = sorted(
        write_warc(
            make_pages_df(spark, pages), f"{tmp_path}/a [1]", SMALL_FILE_SETTINGS
        ).collect()
    )
    write_warc(
        make_pages_df(spark, pages[::-1]).repartition(7),
        f"{tmp_path}/b",
        SMALL_FILE_SETTINGS,
    )
    files = read_archives(tmp_path / "a [1]")
    assert files == read_archives(tmp_path / "b")
    assert [row[:3] for row in manifest] == [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    assert max(map(len, files.values())) <= SMALL_FILE_SETTINGS.file_bytes
    assert 2 < len({name.split("-")[1] for name in files}) < len(files)
    urls = re.findall(
        rb"\nWARC-Target-URI: (.*)\r", gzip.decompress(b"".join(files.values()))
    )
    assert urls == sorted(url.encode() for _, url, _ in pages)

    records_df = read_warc(spark, f"{tmp_path}/a [1]")
    assert_rows_equal(
        records_df.select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        ),
        expected_records(pages),
    )
    assert all(
        row.payload.decode() == pages[row.page_id][2]
        for row in records_df.filter("refers_to IS NULL").collect()
    )


def test_revisit_record_references_response_per_warc_spec(spark, tmp_path):
    write_warc(
        make_pages_df(
            spark,
            [(1, "http://b.example/", "x" * 100), (2, "http://a.example/", "x" * 100)],
        ),
        str(tmp_path),
    )
    records = (
        gzip.decompress(*read_archives(tmp_path).values())
        .decode()
        .split("WARC/1.1\r\n")[1:]
    )
    info, revisit, response = (
        dict(line.split(": ") for line in text.split("\r\n\r\n")[0].split("\r\n"))
        for text in records
    )
    block = records[2].partition("\r\n\r\n")[2].removesuffix("\r\n\r\n")
    assert [record["WARC-Type"] for record in (info, revisit, response)] == [
        "warcinfo",
        "revisit",
        "response",
    ]
    assert (revisit["WARC-Refers-To"], revisit["WARC-Refers-To-Target-URI"]) == (
        response["WARC-Record-ID"],
        "http://b.example/",
    )
    assert (
        revisit["WARC-Payload-Digest"]
        == response["WARC-Payload-Digest"]
        == f"sha256:{hashlib.sha256(b'x' * 100).hexdigest()}"
    )
    assert (
        response["WARC-Block-Digest"]
        == f"sha256:{hashlib.sha256(block.encode()).hexdigest()}"
    )
    assert response["Content-Length"] == str(len(block))


def test_edge_case_rows_round_trip_with_unique_record_ids(spark, tmp_path):
    multibyte_html = "é" * 50
    delimiter_html = "\r\n\r\nWARC/1.1\r\n" * 100_000
    pages = [
        (1, None, None),
        (2, "", ""),
        (3, "a b\r\nWARC-Type: x", "y" * 99),
        (4, "u", "y" * 99),
        (5, "u", delimiter_html),
    ]
    pages += [
        (None, "u", multibyte_html),
        (0, "u", multibyte_html),
        (0, "u", multibyte_html),
        (7, "u", multibyte_html),
        (7, "u", multibyte_html),
    ]
    write_warc(make_pages_df(spark, pages), str(tmp_path), SMALL_FILE_SETTINGS)
    expected = [
        (1, "about:blank", 0, None),
        (2, "about:blank", 0, None),
        (3, "a%20b%0D%0AWARC-Type:%20x", 99, None),
    ]
    expected += [
        (4, "u", 99, None),
        (5, "u", len(delimiter_html), None),
        (None, "u", 100, 0),
        *[(0, "u", 100, None), (7, "u", 100, 0)] * 2,
    ]
    assert_rows_equal(
        read_warc(spark, str(tmp_path)).select(
            "page_id", "url", "payload_bytes", "refers_to"
        ),
        expected,
    )
    record_ids = re.findall(
        rb"\nWARC-Record-ID: (.*)\r",
        gzip.decompress(b"".join(read_archives(tmp_path).values())),
    )
    assert len(set(record_ids)) == len(record_ids)


def test_empty_input_writes_empty_manifest_that_cannot_be_overwritten(spark, tmp_path):
    assert_rows_equal(write_warc(make_pages_df(spark, []), str(tmp_path)), [])
    assert_rows_equal(read_warc(spark, str(tmp_path)), [])
    with pytest.raises(FileExistsError):
        write_warc(make_pages_df(spark, []), str(tmp_path))


def test_failed_write_is_not_visible_and_can_be_retried(spark, tmp_path, monkeypatch):
    pages_df = make_pages_df(spark, generate_pages())
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(HadoopFolder, "move", lambda *_: 1 / 0)
        write_warc(pages_df, str(tmp_path), SMALL_FILE_SETTINGS)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_warc(spark, str(tmp_path))
    with pytest.raises(Exception, match="holds other pages"):
        write_warc(
            make_pages_df(spark, [(1, "u", "other")]),
            str(tmp_path),
            SMALL_FILE_SETTINGS,
        )
    write_warc(pages_df, str(tmp_path), SMALL_FILE_SETTINGS)
    assert read_warc(spark, str(tmp_path)).count() == 200
    assert not list(tmp_path.glob("_*.warc.gz.*"))


@pytest.mark.parametrize(
    "damage",
    [
        lambda data: data.replace(b"body", b"BODY"),
        lambda data: data[: data.rindex(b"WARC/1.1")],
    ],
)
def test_read_rejects_corrupt_archives(spark, tmp_path, damage):
    write_warc(make_pages_df(spark, [(1, "u", "body")]), str(tmp_path))
    (file,) = tmp_path.glob("*.warc.gz")
    file.write_bytes(gzip.compress(damage(gzip.decompress(file.read_bytes()))))
    with pytest.raises(Exception, match="DamagedArchive"):
        read_warc(spark, str(tmp_path)).collect()


def test_archive_pages_job_matches_expected_records(spark, sample_dir):
    pages = [tuple(row.values()) for row in read_rows(sample_dir, "pages")]
    assert_rows_equal(
        jobs.archive_pages(spark, sample_dir).drop("file"), expected_records(pages)
    )
