"""Task-side helpers for the file handling that Spark's readers do not support.

They only handle raw bytes; decoding, splitting and parsing stay in the JVM. The module is pickled by value for the
executors, so it must not import anything else from this package.
"""

from __future__ import annotations

import codecs
import gzip
import io
import lzma
import struct
import sys
import zipfile
import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, chain, groupby, pairwise
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ARCHIVE_SUFFIXES = (".gz", ".zip")
CHUNK_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
# Keep input batches small: a Python worker holds several copies of each one and does not release that memory.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": CHUNK_BYTES}
# Sentinel offset past the end of any file.
MAX_OFFSET = 1 << 62

# A sequence of complete lines: (start offset in the file's uncompressed text, bytes).
Chunk = tuple[int, bytes]

# Exceptions that the decompressors raise on corrupt data.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with the values of each row and stream its output in Arrow batches of bounded size."""
    struct_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct_type)

    def to_record_batch(records: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(zip(*records, strict=True)), schema=arrow_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                for record in func(*row.values()):
                    records.append(record)
                    buffered_bytes += sum(
                        len(value) if isinstance(value, (str, bytes)) else 8
                        for value in record
                    )
                    if buffered_bytes >= BATCH_BYTES:
                        yield to_record_batch(records)
                        records, buffered_bytes = [], 0
        if records:
            yield to_record_batch(records)

    return df.mapInArrow(process_batches, struct_type)


def to_safe_path(path: str) -> str:
    """Encode any object key as a valid relative file system path that is safe from path traversal.

    Keys may have empty, dot-only or very long segments, and one key may be the directory prefix of another. Folders
    therefore get the suffix ``,d``, empty or dot-only file names get ``,f``, and long segments are split with ``,c/``.
    """

    def encode_segment(segment: str) -> str:
        chunks = (
            segment[max(0, end - 60) : end]
            for end in reversed(range(len(segment), 0, -60))
        )
        return ",c/".join(
            chunk.replace("%", "%25").replace(",", "%2C").replace("\0", "%00")
            for chunk in chunks
        )

    *folders, name = path.split("/")
    return (
        "".join(f"{encode_segment(folder)},d/" for folder in folders)
        + encode_segment(name)
        + ("" if name.strip(".") else ",f")
    )


def _iter_chunks(
    stream: BinaryIO, offset: int = 0, stop: int = MAX_OFFSET
) -> Iterator[Chunk]:
    """Yield chunks of the lines that start before ``stop``. The stream must already be positioned at ``offset``."""
    while offset < stop and (data := stream.read(min(CHUNK_BYTES, stop - offset))):
        if not data.endswith(b"\n"):
            data += stream.readline()
        yield offset, data
        offset += len(data)


def _skip_bom(stream: BinaryIO) -> BinaryIO:
    if stream.read(len(codecs.BOM_UTF8)) != codecs.BOM_UTF8:
        stream.seek(0)
    return stream


def iter_plain_chunks(
    stream: BinaryIO, start: int = 0, stop: int = MAX_OFFSET
) -> Iterator[Chunk]:
    """Iterate over chunks of an uncompressed file's lines that start in ``[start, stop)``. Offsets exclude the BOM."""
    bom_length = _skip_bom(stream).tell()
    if start:
        stream.seek(bom_length + start - 1)
        start += len(stream.readline(stop - start + 1)) - 1
    return _iter_chunks(stream, start, stop)


class ByteRanges:
    """Half-open ``[start, stop)`` byte ranges of a file's text. Ranges may overlap."""

    def __init__(self, spans: Iterable[Sequence[int]]):
        sorted_spans = sorted(spans)
        self._starts = [start for start, _ in sorted_spans]
        self._furthest = list(
            accumulate((stop for _, stop in sorted_spans), max, initial=0)
        )
        self.stop = self._furthest[-1]

    def overlap(self, start: int, stop: int) -> bool:
        return self._furthest[bisect_left(self._starts, stop)] > start


def _member_offsets(members: Sequence[zipfile.ZipInfo]) -> list[int]:
    """Return each member's uncompressed start offset, then the end offset. Each reserves a byte for a trailing LF."""
    return list(accumulate((member.file_size + 1 for member in members), initial=0))


def split_zip_members(
    stream: BinaryIO, split_bytes: int, byte_ranges: ByteRanges
) -> list[tuple[int, int]]:
    """Group the ZIP members that overlap ``byte_ranges`` into index ranges of about ``split_bytes`` compressed bytes.

    Only the central directory is read. At least one range is returned, possibly empty, so that the task that extracts
    it can report a corrupt directory.
    """
    try:
        members = zipfile.ZipFile(stream).infolist()
    except _CORRUPT_ARCHIVE_ERRORS:
        members = []
    compressed_offsets = list(
        accumulate((member.compress_size for member in members), initial=0)
    )
    is_selected = [
        byte_ranges.overlap(*bounds) for bounds in pairwise(_member_offsets(members))
    ]
    splits = [
        list(group)
        for _, group in groupby(
            range(len(members)),
            lambda i: (is_selected[i], compressed_offsets[i] // split_bytes),
        )
    ]
    return [(split[0], split[-1] + 1) for split in splits if is_selected[split[0]]] or [
        (0, 0)
    ]


def iter_file_chunks(
    stream: BinaryIO,
    file_name: str,
    members: slice = slice(None),
    stop: int = MAX_OFFSET,
) -> Iterator[Chunk | tuple[None, None]]:
    """Yield chunks of the lines that start before ``stop``, decompressing in one pass. ``members`` selects ZIP members.

    Corruption may only be detected at the end of the file. It yields a final ``(None, None)``, which invalidates all
    other chunks of the archive.
    """
    try:
        if file_name.endswith(".zip"):
            yield from _iter_member_chunks(zipfile.ZipFile(stream), members, stop)
        else:
            yield from iter_plain_chunks(
                gzip.open(stream) if file_name.endswith(".gz") else stream, stop=stop
            )
    except _CORRUPT_ARCHIVE_ERRORS:
        yield None, None


def _iter_member_chunks(
    archive: zipfile.ZipFile, members: slice, stop: int
) -> Iterator[Chunk]:
    """Yield chunks of ZIP members, with offsets based on the central directory's sizes. Each member ends with an LF."""
    offsets = _member_offsets(archive.infolist())
    if offsets[-1] > MAX_OFFSET:
        raise zipfile.BadZipFile("the members cannot be that large")
    for member, start in zip(
        archive.infolist()[members], offsets[members], strict=False
    ):
        if start < stop:
            with archive.open(member) as member_stream:
                chunks = _iter_chunks(_skip_bom(member_stream), start, stop)
                for offset, data in chain([next(chunks, (start, b""))], chunks):
                    yield offset, data if data.endswith(b"\n") else data + b"\n"


class StorageReadError(Exception):
    """A storage failure that requires a task retry. An OSError would be mistaken for a corrupt archive."""


class BoundedReader(io.RawIOBase):
    """Reader for the first ``size`` bytes of a file, giving a stable view while the file is appended to."""

    def __init__(self, file: pa.NativeFile, size: int):
        self._file = file
        self._size = size
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = max(0, offset + (0, self._position, self._size)[whence])
        return self._position

    def readinto(self, buffer) -> int:
        num_bytes = max(0, min(len(buffer), self._size - self._position))
        try:
            data = self._file.read_at(num_bytes, self._position) if num_bytes else b""
        except OSError as error:
            raise StorageReadError(str(error)) from error
        if len(data) < num_bytes:
            raise StorageReadError("the file has shrunk since it was listed")
        buffer[:num_bytes] = data
        self._position += num_bytes
        return num_bytes

    def close(self) -> None:
        self._file.close()
        super().close()


def open_bounded_stream(
    file: pa.NativeFile, size: int, buffer_size: int = io.DEFAULT_BUFFER_SIZE
) -> BinaryIO:
    """Wrap an open file in a buffered stream limited to ``size``, the file's size when it was listed."""
    return io.BufferedReader(BoundedReader(file, size), min(size + 1, buffer_size))
