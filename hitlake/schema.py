"""Schemas for the requests table and related tables. All timestamps are timezone-naive and in UTC."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampNTZType()
BOOLEAN = BooleanType()
STRING_ARRAY = ArrayType(STRING)

# Web servers log this placeholder for missing values.
PLACEHOLDER = "-"


def _struct_with_comments(*columns: tuple[str, DataType, str]) -> StructType:
    return StructType(
        [
            StructField(name, data_type, metadata={"comment": comment})
            for name, data_type, comment in columns
        ]
    )


# Each column maps to the log variable of the same name.
LOG_COLUMNS = _struct_with_comments(
    (
        "remote_addr",
        STRING,
        "Address that the request came from, as logged and not validated",
    ),
    ("host", STRING, "Site that the server resolved the request to"),
    ("remote_user", STRING, "Name given in basic authentication"),
    (
        "time_local",
        STRING,
        "Time of the request on the server's clock, kept as written",
    ),
    ("request_method", STRING, "Verb of the request line"),
    ("request_uri", STRING, "Path and query of the request line, not decoded"),
    ("server_protocol", STRING, "Protocol and version of the request line"),
    ("status", INT, "Code that the client was answered with"),
    ("body_bytes_sent", LONG, "Size of the answer in bytes, headers left out"),
    ("http_referer", STRING, "Page that the client says it came from"),
    ("http_user_agent", STRING, "Software that the client says it is"),
    ("scheme", STRING, "Whether the request came over http or https"),
    ("http_host", STRING, "Host header exactly as the client sent it"),
    ("http_cookie", STRING, "Cookies that came with the request"),
    (
        "content_length",
        LONG,
        "Size that the client declared for the request body, in bytes",
    ),
    (
        "content_type",
        STRING,
        "Media type that the client declared for the request body",
    ),
    ("request_length", LONG, "Bytes received for the whole request"),
    ("server_name", STRING, "Virtual server that took the request"),
    ("server_addr", STRING, "Address that the request arrived at"),
    ("server_port", INT, "Port that the request arrived at"),
    ("connection", STRING, "Serial that the server gave the client's connection"),
    (
        "connection_requests",
        INT,
        "How many requests the connection had carried by then",
    ),
    ("msec", DOUBLE, "Epoch seconds, with milliseconds, when the line was written"),
    ("time_iso8601", TIMESTAMP, "Time of the request from the ISO 8601 field"),
    ("bytes_sent", LONG, "Size of the answer in bytes, headers included"),
    ("request_time", DOUBLE, "Seconds from the first byte read to the last byte sent"),
    (
        "pipe",
        STRING,
        "p if the client sent the request without awaiting the one before, else a dot",
    ),
    (
        "upstream_addr",
        STRING,
        "Backend that the request was passed to, usually with its port",
    ),
    ("upstream_status", INT, "Code that the backend answered with"),
    (
        "upstream_connect_time",
        DOUBLE,
        "Seconds until the backend accepted the connection",
    ),
    ("upstream_header_time", DOUBLE, "Seconds until the backend's headers arrived"),
    (
        "upstream_response_time",
        DOUBLE,
        "Seconds until the backend's answer was complete",
    ),
    ("ssl_protocol", STRING, "Version of TLS or SSL that was negotiated"),
    ("ssl_cipher", STRING, "Cipher suite that was negotiated"),
    ("ssl_session_id", STRING, "Id of the encrypted session"),
    ("ssl_client_cert", STRING, "Certificate that the client presented"),
    (
        "gzip_ratio",
        DOUBLE,
        "Size of the answer before compression divided by its size after",
    ),
)

# Columns added to every request during ingestion.
COMMON_COLUMNS = _struct_with_comments(
    ("tp_id", STRING, "Opaque id, unique in the table"),
    ("tp_timestamp", TIMESTAMP, "Time of the request"),
    ("tp_date", DateType(), "Date of the request"),
    ("tp_ingest_timestamp", TIMESTAMP, "When the row was collected"),
    (
        "tp_run",
        LONG,
        "Number of the collection run or stream batch that stored the row",
    ),
    ("tp_partition", STRING, "Named collection unit that the row belongs to"),
    ("tp_index", STRING, "Subdivision of the partition, such as a server"),
    ("tp_source_type", STRING, "Kind of source: file, bucket, feed or replay"),
    ("tp_source_name", STRING, "Bucket or folders of the source"),
    ("tp_source_location", STRING, "File that held the line"),
    (
        "tp_source_ip",
        STRING,
        "Client address, under the name that other kinds of logs share",
    ),
    (
        "tp_destination_ip",
        STRING,
        "Shared with other kinds of logs; access logs leave it null",
    ),
    ("tp_ips", STRING_ARRAY, "Client, server and backend addresses on the line"),
    ("tp_domains", STRING_ARRAY, "Host names on the line"),
    ("tp_akas", STRING_ARRAY, "Names that the site is known by"),
    ("tp_usernames", STRING_ARRAY, "User names on the line"),
    (
        "tp_tags",
        STRING_ARRAY,
        "Shared with other kinds of logs; access logs leave it null",
    ),
    (
        "tp_emails",
        STRING_ARRAY,
        "Shared with other kinds of logs; access logs leave it null",
    ),
    ("line_id", LONG, "Id under which a live feed delivered the line"),
    ("format_name", STRING, "Format that accepted the line"),
    (
        "first_reason",
        STRING,
        "Why the line was rejected at first, if a replay has recovered it",
    ),
    (
        "other_fields",
        MapType(STRING, STRING),
        "Captured fields that have no column of their own",
    ),
)

REQUESTS_SCHEMA = StructType(COMMON_COLUMNS.fields + LOG_COLUMNS.fields)

_ORIGIN_COLUMNS = (
    "tp_partition",
    "tp_index",
    "tp_source_location",
    "tp_ingest_timestamp",
    "tp_run",
)

DAMAGED_FILES_SCHEMA = StructType([COMMON_COLUMNS[name] for name in _ORIGIN_COLUMNS])

REJECTED_LINES_SCHEMA = StructType(
    [
        *DAMAGED_FILES_SCHEMA,
        COMMON_COLUMNS["line_id"],
        *_struct_with_comments(
            ("line", STRING, "The line as it was read"),
            ("reason", STRING, "Why it is no request: no_match, invalid or missing"),
            (
                "missing_fields",
                STRING_ARRAY,
                "Required columns that nothing on the line fills",
            ),
            (
                "invalid_fields",
                STRING_ARRAY,
                "Fields that hold a malformed number or time",
            ),
        ),
    ]
)

# How much of a file has been consumed. Offsets refer to the decompressed bytes, excluding any byte order mark.
READ_STATE_SCHEMA = _struct_with_comments(
    ("stop", LONG, "Bytes taken from the start of the text"),
    ("complete", LONG, "Those of them up to the last LF"),
    ("head", LONG, "Hash of the first line"),
    ("digest", LONG, "Digest of all complete lines, each with its position"),
    ("rest", LONG, "Hash of a last line that was taken without an LF"),
)

_FILE_KEY_FIELDS = (
    ("tp_partition", STRING, "Partition that read the file"),
    ("file_id", STRING, "Name that the file keeps when it is moved or compressed"),
)

PROGRESS_SCHEMA = _struct_with_comments(
    *_FILE_KEY_FIELDS,
    ("tp_run", LONG, "Run that made this record"),
    ("file_path", STRING, "Where that run found the file"),
    ("size", LONG, "Its size then"),
    ("modified", LONG, "Its modification time then, in nanoseconds"),
    ("taken", READ_STATE_SCHEMA, "How much of its text is taken"),
    ("has_rest", BOOLEAN, "Whether an unfinished last line was left for later"),
    ("range_start", TIMESTAMP, "First request time that the run wanted"),
    ("range_end", TIMESTAMP, "Request time before which the run stopped"),
    ("first_time", TIMESTAMP, "Least request time in the taken text, wanted or not"),
    ("last_time", TIMESTAMP, "Greatest such time"),
    (
        "filtered_lines",
        LONG,
        "Requests that the run wanted and the partition's filter dropped",
    ),
)

BLOCKS_SCHEMA = _struct_with_comments(
    *_FILE_KEY_FIELDS,
    ("start", LONG, "Where the block's first line begins in the text"),
    ("stop", LONG, "Where its last line ends"),
    ("complete", LONG, "Where its last line with an LF ends"),
    ("first_time", TIMESTAMP, "Least request time in the block, wanted or not"),
    ("last_time", TIMESTAMP, "Greatest such time"),
)

# Per-line metadata written during ingestion. Progress is aggregated from these fields rather than from the raw text.
TRACE_SCHEMA = _struct_with_comments(
    ("file", INT, "Number of the line's file within its portion"),
    ("piece", LONG, "About where the split or chunk with the line begins"),
    ("line_no", LONG, "Rises with the lines of that piece"),
    ("bytes", INT, "Length of the line without its LF"),
    ("hash", LONG, "Hash of those bytes"),
    ("is_open", BOOLEAN, "Whether the line has no LF, if the reader can tell"),
    ("is_filtered", BOOLEAN, "Whether the partition's filter dropped the request"),
)

_COLLECTED_RANGE_SCHEMA = _struct_with_comments(
    ("stop", LONG, "Position up to which the text is collected"),
    ("start", TIMESTAMP, "First request time for which it is"),
    ("end", TIMESTAMP, "Request time before which it is"),
)

# Per-run state of a listed file. Fields from its latest progress record are null if it matches no known file.
TRACKED_FILES_SCHEMA = StructType(
    [
        *(
            field
            for field in PROGRESS_SCHEMA
            if field.name
            not in ("tp_run", "range_start", "range_end", "filtered_lines")
        ),
        *_struct_with_comments(
            ("uri", STRING, "Where the cluster finds the file"),
            ("is_ordinary", BOOLEAN, "Whether Spark's text reader can take it"),
            (
                "is_unpacked",
                BOOLEAN,
                "Whether it is an archive that this run has already unpacked",
            ),
            ("paths", STRING_ARRAY, "All paths that it has had"),
            (
                "history",
                ArrayType(_COLLECTED_RANGE_SCHEMA),
                "What earlier runs have collected of it",
            ),
            ("unread", LONG, "Position from which its text is new"),
            (
                "is_due",
                BOOLEAN,
                "Whether the text before that may hold something for the run",
            ),
            (
                "half_line",
                BinaryType(),
                "What was once taken for its last line, if that has since grown",
            ),
        ),
    ]
)
