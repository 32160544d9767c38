"""Deterministic writer and reader for WARC archives of web pages.

Pages are sorted by URL and id and range-partitioned into shards of roughly equal size. Each task writes its shard as
files of bounded compressed size, regenerating all headers and digests. A file is renamed to its final name only once it
is complete, and the manifest is committed last; readers only read the files it lists. The same pages produce the same
bytes regardless of input partitioning, so retries are idempotent: a rerun task or job keeps its existing files.

Payloads are shuffled once. Tasks access the output folder through PyArrow file systems.
"""

from __future__ import annotations

import hashlib
import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    isnull,
    length,
    lit,
    pmod,
    sha2,
    unhex,
    xxhash64,
)

from hitlake.llm.frames import aggregate_for_skew_join
from hitlake.llm.warc_format import (
    INFO,
    PAGE_SCHEMA,
    Capture,
    DamagedArchive,
    build_info_record,
    build_page_record,
    to_page_row,
    read_records,
)
from hitlake.sources.files import get_file_systems
from hitlake.sources.stores import FileSystems
from hitlake.sources.tasks import flat_map_rows
from hitlake.storage.folder import HadoopFolder, escape_glob
from hitlake.storage.scratch import materialized, temporary_folder

MANIFEST = "manifest"
# The requested shard size is adjusted to keep the shard count within these bounds without creating tiny shards.
MIN_SHARDS = 48
MAX_SHARDS = 20_000
MIN_SHARD_BYTES = 256 << 10
# Number of sort keys sampled per shard to compute the range boundaries.
SAMPLES_PER_SHARD = 32
HEADER_BYTES = 500

_MANIFEST_SCHEMA = "file string, bytes long, sha256 string, records long, first_url string, last_url string"
_SORT_KEYS = ("url", "sort_id", "digest")


@dataclass(frozen=True)
class WarcSettings:
    """Archive layout settings.

    ``file_bytes`` is the maximum compressed file size, exceeded only if a single record is larger. ``shard_bytes`` is
    the target uncompressed size per task. Payloads smaller than ``min_revisit_bytes`` are never deduplicated.
    ``captured_at`` is the date written to every record.
    """

    file_bytes: int = 1_000_000_000
    shard_bytes: int = 8_000_000_000
    min_revisit_bytes: int = 100
    captured_at: datetime = datetime(1970, 1, 1, tzinfo=UTC)
    prefix: str = "pages"


def write_warc(
    pages: DataFrame, location: str, settings: WarcSettings = WarcSettings()
) -> DataFrame:
    """Write one record per row of ``pages(page_id, url, html)`` to the folder ``location`` and return the manifest.

    Identical payloads are deduplicated: the page with the lowest id becomes a response record and the others become
    revisit records. A null ``html`` is treated as empty, a null or empty URL becomes ``about:blank``, and a page with a
    null id is never the target of a revisit. Duplicate rows each get a record, and all rows with the lowest id are
    responses. There is no page size limit, empty input gives an empty manifest, and extra columns are ignored. Raises
    ``FileExistsError`` if the folder already has a manifest.
    """
    spark = pages.sparkSession
    folder = HadoopFolder(spark, location)
    if folder.exists(MANIFEST):
        raise FileExistsError(f"{folder.uri} already holds archives")
    folder.make("")
    captures = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "coalesce(bigint(page_id), 0) AS sort_id",
        "make_valid_utf8(coalesce(string(url), '')) AS url",
        "binary(coalesce(html, '')) AS payload",
    ).withColumn("digest", unhex(sha2("payload", 256)))
    with temporary_folder(spark, "warc") as scratch:
        index = materialized(
            captures.withColumn("bytes", length("payload")).drop("payload"), scratch
        )
        boundaries = _compute_shard_boundaries(index, settings)
        # Union the revisit markers and sort each before its page, since a join would shuffle the payloads twice.
        entries = captures.unionByName(
            _find_revisits(index, settings), allowMissingColumns=True
        )
        shards = entries.withColumn("shard", _shard(boundaries)).repartitionById(
            len(boundaries) + 1, "shard"
        )
        sorted_shards = shards.sortWithinPartitions(
            "shard", *_SORT_KEYS, "page_id", isnull("original")
        )
        temp_manifest = f"_{MANIFEST}.{uuid.uuid4().hex}"
        _write_shards(sorted_shards, folder.uri, settings).write.parquet(
            f"{folder.uri}/{temp_manifest}"
        )
    folder.move(temp_manifest, MANIFEST)
    return read_manifest(spark, location)


def read_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Return each ``file`` with its ``bytes``, ``sha256``, page ``records`` count, ``first_url`` and ``last_url``."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(
        f"{escape_glob(HadoopFolder(spark, location).uri)}/{MANIFEST}"
    )


def read_warc(spark: SparkSession, location: str) -> DataFrame:
    """Read the pages from the files listed in the manifest. A modified or truncated archive fails the job.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to`` (the original page of a revisit), ``payload`` (null
    for a revisit), ``payload_bytes`` and ``payload_digest`` of the full payload, and ``file``.
    """
    uri = HadoopFolder(spark, location).uri
    file_systems = get_file_systems(spark)

    def read_file(file: str, remaining_records: int) -> Iterator[tuple]:
        with file_systems.open(f"{uri}/{file}") as stream:
            for fields, block in read_records(stream):
                if fields["warc-type"] != INFO:
                    remaining_records -= 1
                    yield *to_page_row(fields, block), file
        if remaining_records:
            raise DamagedArchive(
                f"{file} does not have the records that the manifest lists"
            )

    files = read_manifest(spark, location).select("file", "records")
    return flat_map_rows(
        files.repartition(max(1, files.count())),
        read_file,
        f"{PAGE_SCHEMA}, file string",
    )


def _compute_shard_boundaries(index: DataFrame, settings: WarcSettings) -> list[tuple]:
    """Return the lower-bound sort key of every shard except the first.

    Spark's built-in range partitioning samples randomly. Here pages are sampled by hash, with probability proportional
    to their size, so the boundaries are deterministic.
    """
    weight = col("bytes").cast("long") + HEADER_BYTES
    total_bytes = index.agg(F.sum(weight)).first()[0] or 0
    shard_bytes = max(
        min(settings.shard_bytes, max(total_bytes // MIN_SHARDS, MIN_SHARD_BYTES)),
        total_bytes // MAX_SHARDS,
    )
    sample_interval = max(1, shard_bytes // SAMPLES_PER_SHARD)
    samples = (
        index.filter(pmod(xxhash64(*_SORT_KEYS), lit(sample_interval)) < weight)
        .select(*_SORT_KEYS, weight)
        .distinct()
    )
    boundaries, current_bytes = [], 0
    for url, sort_id, digest, size in sorted(samples.collect()):
        if current_bytes >= shard_bytes:
            boundaries.append((url, sort_id, bytes(digest)))
            current_bytes = 0
        current_bytes += max(size, sample_interval)
    return boundaries


def _shard(boundaries: list[tuple]) -> Column:
    @arrow_udf("int")
    def assign_shard(urls: pa.Array, ids: pa.Array, digests: pa.Array) -> pa.Array:
        keys = zip(urls.to_pylist(), ids.to_pylist(), digests.to_pylist(), strict=True)
        return pa.array([bisect_right(boundaries, key) for key in keys], pa.int32())

    return assign_shard(*_SORT_KEYS)


def _find_revisits(index: DataFrame, settings: WarcSettings) -> DataFrame:
    """Return the pages with a duplicate payload, each with the ``original`` page that stores it."""
    candidates = index.filter(col("bytes") >= settings.min_revisit_bytes)
    first_page = expr(
        "min(IF(page_id IS NULL, NULL, struct(page_id, url))) AS original"
    )
    originals = aggregate_for_skew_join(
        candidates, ["digest"], first_page, count("*").alias("copies")
    ).filter("copies > 1")
    duplicates = candidates.join(originals, "digest").filter(
        "original IS NOT NULL AND NOT page_id <=> original.page_id"
    )
    return duplicates.select("page_id", *_SORT_KEYS, "original")


def _write_shards(
    sorted_shards: DataFrame, uri: str, settings: WarcSettings
) -> DataFrame:
    """Write each partition's shard and return the manifest rows."""
    file_systems = get_file_systems(sorted_shards.sparkSession)
    date = f"{settings.captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for shard, entries in groupby(rows, itemgetter("shard")):
            file, file_index = None, 0
            for url, record in _records(entries, date):
                if file and file.size + len(record) > settings.file_bytes:
                    yield file.publish()
                    file, file_index = None, file_index + 1
                file = file or _TempWarcFile(
                    file_systems,
                    uri,
                    f"{settings.prefix}-{shard:05d}-{file_index:05d}.warc.gz",
                    date,
                )
                file.add(url, record)
            yield file.publish()

    return sorted_shards.mapInArrow(write_partition, _MANIFEST_SCHEMA)


def _records(entries: Iterable[dict], date: str) -> Iterator[tuple[str, bytes]]:
    """Yield the URL and compressed record of each page in a sorted stream of pages and revisit markers."""
    for page, page_entries in groupby(
        entries, lambda row: Capture(row["page_id"], row["url"], row["digest"].hex())
    ):
        original = None
        for entry in page_entries:
            if entry["original"]:
                original = Capture(**entry["original"], digest=page.digest)
            else:
                yield page.url, build_page_record(
                    page, entry["payload"], date, original
                )
                page = page._replace(repeat=page.repeat + 1)


class _TempWarcFile:
    """An in-progress WARC file, written under a temporary name unique to this task attempt."""

    def __init__(self, file_systems: FileSystems, folder: str, name: str, date: str):
        self._name = name
        self._store, self._path = file_systems.locate(f"{folder}/{name}")
        self._draft = file_systems.locate(f"{folder}/_{name}.{uuid.uuid4().hex}")[1]
        self._stream = self._store.open_output_stream(
            self._draft, compression=None, buffer_size=1 << 20
        )
        self._digest = hashlib.sha256()
        self._records = 0
        self._urls = {}
        self.size = 0
        self._append(build_info_record(name, date))

    def _append(self, record: bytes) -> None:
        self._stream.write(record)
        self._digest.update(record)
        self.size += len(record)

    def add(self, url: str, record: bytes) -> None:
        self._append(record)
        self._records += 1
        self._urls = {"first_url": self._urls.get("first_url", url), "last_url": url}

    def publish(self) -> pa.RecordBatch:
        """Rename the file to its final name, unless an identical file already exists, and return its manifest row."""
        self._stream.close()
        if self._store.get_file_info(self._path).is_file:
            self._store.delete_file(self._draft)
            with self._store.open_input_file(self._path) as existing_file:
                if (
                    hashlib.file_digest(existing_file, "sha256").digest()
                    != self._digest.digest()
                ):
                    raise FileExistsError(f"{self._path} exists and holds other pages")
        else:
            self._store.move(self._draft, self._path)
        row = {
            "file": self._name,
            "bytes": self.size,
            "sha256": self._digest.hexdigest(),
            "records": self._records,
        }
        return pa.RecordBatch.from_pylist([row | self._urls])
