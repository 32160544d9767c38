"""Slow, pure-Python reference implementation of file, line and field parsing. Layouts are matched without regexes."""

import codecs
import gzip
import io
import math
import re
import zipfile
import zlib
from datetime import UTC, datetime
from functools import cache

from hitlake.functions import signatures
from hitlake.schema import LOG_COLUMNS
from tests.support.frames import read_rows

COLUMN_TYPES = {field.name: field.dataType.simpleString() for field in LOG_COLUMNS}
WHITESPACE = " \t\r\n\f"


def problem(format_type: str, layout: str) -> tuple[str | None, list[str]]:
    if layout == "":
        return "empty", []
    if format_type == "regex":
        try:
            re.compile(layout)
        except re.error:
            return "bad_regex", []
        return None, []
    if re.search(r"\$\w+\$\w", layout, re.ASCII):
        return "touching", []
    known_variables = {*COLUMN_TYPES, "request", "ssl_session_reused"}
    unknown_variables = [
        variable
        for variable in re.findall(r"\$\w+", layout, re.ASCII)
        if variable[1:] not in known_variables
    ]
    return ("unknown" if unknown_variables else None), unknown_variables


def _candidate_ends(line: str, start: int, delimiters: str, least: int = 0) -> range:
    """Return the possible end offsets of a capture beginning at ``start``, longest first."""
    limit = min(
        (
            index
            for index in (line.find(char, start) for char in delimiters)
            if index >= 0
        ),
        default=len(line),
    )
    return range(limit, start + least - 1, -1)


def _optional_word(line: str, start: int, field: str, delimiters: str):
    word_start = len(line) - len(line[start:].lstrip(" "))
    if word_start > start:
        yield from (
            (end, {field: line[word_start:end]})
            for end in _candidate_ends(line, word_start, delimiters, least=1)
        )
    yield start, {}


def _candidate_captures(variable: str, line: str, start: int):
    """Yield ``(end, fields)`` for each possible capture of a variable at ``start``, in backtracking order."""
    if variable == "request":
        for method_end in _candidate_ends(line, start, WHITESPACE, least=1):
            for uri_end, uri in _optional_word(line, method_end, "request_uri", " "):
                for end, protocol in _optional_word(
                    line, uri_end, "server_protocol", WHITESPACE
                ):
                    yield end, {
                        "request_method": line[start:method_end],
                        **uri,
                        **protocol,
                    }
        return
    if variable in ("request_uri", "http_referer", "http_user_agent"):
        ends = reversed(_candidate_ends(line, start, "\n"))
    elif variable in ("request_method", "server_protocol"):
        ends = _candidate_ends(line, start, WHITESPACE, least=1)
    else:
        ends = _candidate_ends(line, start, "]" if variable == "time_local" else " ")
    yield from ((end, {variable: line[start:end]}) for end in ends)


def _match_pieces(tokens: list[str], line: str, start: int) -> dict | None:
    if not line.startswith(tokens[0], start):
        return None
    if len(tokens) == 1:
        return {}
    remaining_tokens = tokens[2:]
    for end, fields in _candidate_captures(tokens[1], line, start + len(tokens[0])):
        if (remaining_fields := _match_pieces(remaining_tokens, line, end)) is not None:
            return {**fields, **remaining_fields}
    return None


def match_line(format_type: str, layout: str, line: str) -> dict | None:
    if format_type == "regex":
        match = re.match(layout, line, re.ASCII)
        return match and {
            name: value
            for name, value in match.groupdict().items()
            if value is not None
        }
    tokens = re.split(r"\$(\w+)", layout, flags=re.ASCII)
    return (
        _match_pieces(tokens, line, 0)
        if all(literal in line for literal in tokens[::2])
        else None
    )


def _convert(name: str, text: str):
    """Cast text to its column type, or to a timestamp for ``time_local``. Raises ValueError if it is malformed."""
    time_formats = {
        "time_local": (
            r"\d\d/[A-Z][a-z]{2}/\d{4}(:\d\d){3} [+-]\d{4}",
            "%d/%b/%Y:%H:%M:%S %z",
        ),
        "time_iso8601": (
            r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)",
            "%Y-%m-%dT%H:%M:%S%z",
        ),
    }
    if name in time_formats:
        if re.fullmatch(time_formats[name][0], text, re.ASCII):
            return (
                datetime.strptime(text, time_formats[name][1])
                .astimezone(UTC)
                .replace(tzinfo=None)
            )
    elif COLUMN_TYPES[name] == "string":
        return text
    elif text == "":
        return None
    elif COLUMN_TYPES[name] == "double":
        if re.fullmatch(r"-?\d+(\.\d+)?", text, re.ASCII) and math.isfinite(
            float(text)
        ):
            return float(text)
    elif re.fullmatch(r"-?\d+", text, re.ASCII):
        limit = 2**31 if COLUMN_TYPES[name] == "int" else 2**63
        if -limit <= int(text) < limit:
            return int(text)
    raise ValueError(text)


def assess(fields: dict | None) -> dict:
    """Validate a line's raw fields and compute all derived columns. ``fields`` is None for an unmatched line."""
    raw = fields or {}
    row = dict.fromkeys(COLUMN_TYPES)
    invalid_fields = []
    for name in sorted(set(raw) & set(COLUMN_TYPES)):
        try:
            row[name] = None if raw[name] == "-" else _convert(name, raw[name])
        except ValueError:
            invalid_fields.append(name)
    time_fields = [name for name in ("time_iso8601", "time_local") if row[name]]
    time_source = (
        "invalid"
        if {"time_iso8601", "time_local"} & set(invalid_fields)
        else [*time_fields, "missing"][0]
    )
    timestamp = row.get(time_source)
    reason = (
        "no_match"
        if fields is None
        else "invalid" if invalid_fields else None if timestamp else "missing"
    )
    domains = [
        raw[name] for name in ("host", "http_host") if raw.get(name, "-") != "-"
    ] or None
    return {
        **row,
        "time_local": row["time_local"] and raw["time_local"],
        "matched": fields is not None,
        "fields": (
            None if fields is None else [f"{name}={raw[name]}" for name in sorted(raw)]
        ),
        "time_source": time_source,
        "tp_timestamp": timestamp,
        "tp_date": timestamp and timestamp.date(),
        "reason": reason,
        "invalid_fields": invalid_fields,
        "missing_fields": ["tp_timestamp", "tp_date"] if reason == "missing" else [],
        "tp_source_ip": row["remote_addr"],
        "tp_ips": [
            raw[name]
            for name in ("remote_addr", "server_addr", "upstream_addr")
            if name in raw
        ]
        or None,
        "tp_domains": domains,
        "tp_akas": domains,
        "tp_usernames": None if row["remote_user"] is None else [row["remote_user"]],
    }


def round_trip(request: dict, layout, **overrides: str) -> dict:
    """Render a request in a layout, with ``overrides`` replacing some of its values, and parse it back."""
    method, *rest = (
        request[name] for name in ("request_method", "request_uri", "server_protocol")
    )
    values = request | {
        "request": " ".join(
            part
            for part in ["-" if method is None else method, *rest]
            if part is not None
        ),
        "time_iso8601": f"{request['tp_timestamp']:%Y-%m-%dT%H:%M:%SZ}",
        "time_local": f"{request['tp_timestamp']:%d/%b/%Y:%H:%M:%S} +0000",
        **overrides,
    }
    rendered = {
        name: "-" if value is None else str(value).replace("\n", " ")
        for name, value in values.items()
    }
    fields = match_line(
        "layout",
        layout.layout,
        re.sub(r"\$(\w+)", lambda match: rendered[match[1]], layout.layout),
    )
    parsed = assess(fields)
    is_same = all(
        parsed[name] == request[name]
        for name in fields or ()
        if not name.startswith("time_")
    )
    outcome = parsed["reason"] or ("same" if is_same else "misread")
    output_row = dict.fromkeys(parsed) if parsed["reason"] else parsed
    return {
        **output_row,
        "tp_id": request["tp_id"],
        "layout": layout.name,
        "outcome": outcome,
    }


def read_file_lines(path: str, content: bytes) -> list[str] | None:
    """Return a file's non-empty lines, or None if it is a corrupt archive."""
    try:
        if path.endswith(".zip"):
            archive = zipfile.ZipFile(io.BytesIO(content))
            members = [archive.read(member) for member in archive.infolist()]
        else:
            members = [gzip.decompress(content) if path.endswith(".gz") else content]
    except (OSError, EOFError, zlib.error, zipfile.BadZipFile):
        return None
    texts = (
        member.removeprefix(codecs.BOM_UTF8).decode(errors="replace")
        for member in members
    )
    lines = (line.removesuffix("\r") for text in texts for line in text.split("\n"))
    return [line for line in lines if line]


def load_live_snapshots(data_dir: str) -> dict[int, dict[str, bytes]]:
    """Return the latest snapshot of each file per run, ordered by run number."""
    runs = {}
    for row in sorted(
        read_rows(data_dir, "live_files"),
        key=lambda row: (row["run_no"], row["snapshot_id"]),
    ):
        runs.setdefault(row["run_no"], {})[row["file_path"]] = row["content"]
    return runs


def expected_new_lines(runs: dict[int, dict[str, bytes]]):
    """Yield ``(run_no, path, line)`` for each line that tailing must ingest, using all consumed text as checkpoints."""
    checkpoints: list[tuple[str, bytes]] = []
    for run_no, files in runs.items():
        texts = {
            path: (
                gzip.decompress(content) if path.endswith(".gz") else content
            ).removeprefix(codecs.BOM_UTF8)
            for path, content in files.items()
            if read_file_lines(path, content) is not None
        }
        candidates = [
            (path != old_path, -len(consumed), path, old_path, index)
            for index, (old_path, consumed) in enumerate(checkpoints)
            for path, text in texts.items()
            if text.startswith(consumed)
        ]
        matches = {}
        for _, _, path, _, index in sorted(candidates):
            if index not in matches.values():
                matches.setdefault(path, index)
        previous_checkpoints, checkpoints = checkpoints, [
            entry
            for index, entry in enumerate(checkpoints)
            if index not in matches.values()
        ]
        for path, text in texts.items():
            consumed = text if run_no == max(runs) else text[: text.rfind(b"\n") + 1]
            checkpoints += [(path, consumed)] if consumed else []
            new_bytes = (
                consumed[len(previous_checkpoints[matches[path]][1]) :]
                if path in matches
                else consumed
            )
            yield from (
                (run_no, path, line) for line in read_file_lines("", b"\n" + new_bytes)
            )


def partition_matches_path(partition: dict, path: str) -> bool:
    prefixes = []
    if partition["source_type"] == "file":
        prefixes = [
            folder.rstrip("/") + "/"
            for folder in partition["paths"] or []
            if folder is not None
        ]
    elif partition["source_type"] == "bucket" and partition["bucket_name"] is not None:
        prefixes = [f"s3://{partition['bucket_name']}/{partition['key_prefix'] or ''}"]
    layout = "%{DATA}" if partition["file_layout"] is None else partition["file_layout"]
    pattern = re.escape(layout).replace(re.escape("%{DATA}"), ".*")
    return any(
        path.startswith(prefix)
        and re.fullmatch(pattern, path[len(prefix) :], re.DOTALL)
        for prefix in prefixes
    )


@cache
class ReferenceDataset:
    """Expected job results for a dataset's log files and line feed."""

    def __init__(self, data_dir: str):
        formats = read_rows(data_dir, "log_formats")
        feed = read_rows(data_dir, "log_lines")
        self.formats = {
            row["format_name"]: (row["format_type"], row["layout"]) for row in formats
        }
        self.usable = {
            name
            for name, definition in self.formats.items()
            if not problem(*definition)[0]
        }
        self.partitions = {
            row["partition_name"]: row for row in read_rows(data_dir, "log_partitions")
        }
        self.files = read_rows(data_dir, "log_files")
        self.feed = [
            {**row, **self.assess(row["format_name"], row["line"])}
            for row in feed
            if row["line"]
        ]

    def is_usable(self, format_name: str | None) -> bool:
        return ("combined" if format_name is None else format_name) in self.usable

    def assess(self, format_name: str | None, line: str) -> dict:
        return assess(
            match_line(*self.formats[format_name or "combined"], line)
            if self.is_usable(format_name)
            else None
        )

    def selected(self, partition: str) -> list[dict]:
        return [
            file
            for file in self.files
            if partition_matches_path(self.partitions[partition], file["file_path"])
        ]

    def lines(self, partition: str) -> list[dict]:
        """Return every line in a partition's files with its outcome in ``fate``: good, filtered or a reject reason."""
        settings, rows = self.partitions[partition], []
        for file in self.selected(partition):
            for line in read_file_lines(file["file_path"], file["content"]) or []:
                row = self.assess(settings["format_name"], line)
                outcome = row["reason"] or (
                    "good" if ROW_FILTERS[settings["row_filter"]](row) else "filtered"
                )
                lineage = {
                    "tp_partition": partition,
                    "tp_source_location": file["file_path"],
                    "line": line,
                }
                rows.append(
                    {
                        **row,
                        **lineage,
                        "modified_at": file["modified_at"],
                        "fate": outcome,
                    }
                )
        return rows

    def stored(self, partition: str) -> list[dict]:
        return [row for row in self.lines(partition) if row["fate"] == "good"]


ROW_FILTERS = {
    None: lambda row: True,
    "status >= 400": lambda row: (row["status"] or 0) >= 400,
    "request_time > 0.1 and request_method <> 'HEAD'": lambda row: (
        (row["request_time"] or 0) > 0.1 and row["request_method"] not in (None, "HEAD")
    ),
}


def group_rows(rows, *keys: str) -> dict[tuple, list[dict]]:
    groups: dict[tuple, list[dict]] = {}
    for row in rows:
        groups.setdefault(tuple(row[key] for key in keys), []).append(row)
    return groups


def total_bytes(rows) -> int | None:
    sizes = [
        row["body_bytes_sent"] for row in rows if row["body_bytes_sent"] is not None
    ]
    return sum(sizes) if sizes else None


def time_span(rows) -> tuple:
    timestamps = [row["tp_timestamp"] for row in rows]
    return min(timestamps, default=None), max(timestamps, default=None)


def matching_uri_rules(uri: str | None) -> list[str]:
    """Return the names of the signature rules that match the URI."""
    uri = uri or ""
    lowercase_uri = uri.encode().lower().decode()

    def contains_in_order(fragments) -> bool:
        remainder = uri
        for fragment in fragments:
            _, found, remainder = remainder.partition(fragment)
            if not found:
                return False
        return True

    def contains_any(text, fragments) -> bool:
        return any(fragment in text for fragment in fragments)

    rules = {
        "security_threats": contains_any(lowercase_uri, signatures.PROBE_TARGETS)
        or contains_any(uri, signatures.PROBE_PAYLOADS),
        "sql_injection": contains_any(uri, signatures.SQL_FRAGMENTS),
        "directory_traversal": contains_any(uri, signatures.TRAVERSAL_FRAGMENTS)
        or any(map(contains_in_order, signatures.TRAVERSAL_SEQUENCES)),
    }
    return [rule for rule, is_match in rules.items() if is_match]
