"""Generate a small edge-case dataset. All data is synthetic, including the attack payloads and corrupt lines."""

import codecs
import gzip
import io
import random
import zipfile
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hitlake.formats import COMBINED_LAYOUT
from hitlake.schema import LOG_COLUMNS
from tests.support.frames import make_log_table

HOT_CLIENT_IP = "10.0.0.1"

_CLIENTS = [
    None,
    "",
    " 10.0.0.2",
    "10.0.0.02",
    "10.0.0.3\n",
    "10.0.1.256",
    "255.255.255.255",
    "0.0.0.0",
    "2001:DB8::1",
]
_CLIENTS += [
    f"{net}.{host}"
    for net in ("10.0.0", "10.0.17", "172.16.3", "192.0.2")
    for host in (15, 16, 99)
]
_URI_PIECES = [
    *"/ / // a b.tar.gz c. .. . ? ? & = x=1 x=2 x-y=3 #top é 🌱 ￮".split(),
    *r"% %2e %2E %2f %25 %252e %7f %C3%A9 + \ \\..\\ 5c".split(),
    *("\n", " ", "1=1", "'='"),
    *"/ADMIN wp-admİn .ſql union +select UNION <ScRiPt> %3Cscript%3e ${jndi: %24{${ \N{KELVIN SIGN}".split(),
]
_REFERERS = [None, "", "ftp://x", "http://", "https://shop.example/a#x?y"]
_AGENTS = [
    None,
    "",
    "-",
    "curl/1",
    "Nikto",
    "a python",
    "RoBoT",
    "ſpider",
    "Chrome Edge",
    "Edge",
    "MSIE",
    "x Firefox",
]
_HOSTS = [None, "", "k.example", "K.EXAMPLE", "\N{KELVIN SIGN}.example", "shop.example"]
_USERS = [None, None, "", "kim", "Kim", "İda"]
_BURST_START_TIMES = [
    datetime(2025, 3, 9, 1, 58),
    datetime(2025, 3, 16, 23, 57),
    datetime(2025, 3, 30, 22, 9, 30),
]

FORMATS = {
    "combined": ("layout", COMBINED_LAYOUT),
    "minimal": (
        "layout",
        "$time_local $request_uri $status $body_bytes_sent $remote_addr",
    ),
    "proxy": (
        "layout",
        " ".join(f"[${name}]" for name in [*LOG_COLUMNS.names, "ssl_session_reused"]),
    ),
    "twice": (
        "layout",
        '$host|$request_uri| $host "$request" $time_iso8601 ${status} $http_user_agent',
    ),
    "literal": ("layout", "no variables"),
    "balancer": (
        "regex",
        r'(?P<time_iso8601>[^ ]*) {(?P<status>[^]} ]*)} (HIT|MISS)(?: c="(?P<http_cookie>[^"]*)")?( (?P<line>.*))?',
    ),
    "unclosed": ("regex", "(?P<status>[0-9]+"),
    "nothing": ("layout", ""),
    "glued": ("layout", "$pid$status"),
    "strange": ("layout", "$pid $Status $pid"),
}

_FIELD_SAMPLES = {
    "time_local": (
        [
            "09/Mar/2025:02:30:00 +0000",
            "28/Mar/2025:23:59:59 -0330",
            "01/Apr/2025:00:00:00 +1945",
        ],
        [
            "29/Feb/2025:10:00:00 +0000",
            "29/Feb/2024:10:00:00 -0001",
            "01/mar/2025:10:00:00 +0000",
            "",
            "-",
        ]
        + [
            "1/Mar/2025:10:00:00 +0000",
            "01/Mar/2025:10:00:60 +0000",
            "10/Oct/1582:10:00:00 +0100",
        ],
    ),
    "time_iso8601": (
        [
            "2025-03-30T02:30:00Z",
            "2025-03-29T00:00:00+05:45",
            "2025-03-31T23:00:00-01:00",
            "-",
        ],
        [
            "2025",
            "2025-03-30 02:30:00Z",
            "2025-03-30T24:00:00Z",
            "2025-04-31T01:00:00Z",
            "1969-12-31T23:59:59Z",
            "",
        ],
    ),
    "int": (
        ["200", "404", "-"],
        ["", "+1", "-007", "2147483648", "1.0", "２００", "200\t"],
    ),
    "bigint": (
        ["0", "3000000000", "-"],
        ["", "9223372036854775808", "-5", "1e3", "1L"],
    ),
    "double": (["0.125", "3", "-"], ["", ".5", "5.", "1d", "NaN", "-0.5", "9" * 400]),
    "string": (
        ["a", "-", "10.0.0.1:80", "Ünï"],
        ["", "a b", 'a"b', "a\x0bb", "a\u2028b", "a\rb", "$1\\", "🌱"],
    ),
}


def write_edge_case_dataset(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    log_table = make_log_table(_generate_requests(rng))
    labels = [
        {"tp_id": tp_id, "label": rng.choice(["normal", "probe", None])}
        for tp_id in log_table["tp_id"].to_pylist()[::9]
    ]
    formats = [
        {
            "format_name": name,
            "format_type": format_type,
            "layout": layout,
            "description": "made up",
        }
        for name, (format_type, layout) in FORMATS.items()
    ]
    pq.write_table(log_table, folder / "access_log.parquet")
    for name, rows in {
        "request_labels": [*labels, {"tp_id": "no such request", "label": "probe"}],
        "log_formats": formats,
        "log_partitions": _generate_partitions(),
        "log_files": _generate_files(rng),
        "log_lines": _generate_feed(rng),
        "watchlist": _generate_watchlist(rng, log_table["tp_timestamp"].to_pylist()),
        "ip_ranges": _generate_ip_ranges(rng),
        "live_files": list(_generate_live_files(rng)),
    }.items():
        pq.write_table(pa.Table.from_pylist(list(rows)), folder / f"{name}.parquet")
    return str(folder)


def _generate_requests(rng: random.Random):
    for index in range(4500):
        if in_burst := index % 3:
            timestamp = rng.choices(_BURST_START_TIMES, [1, 1, 6])[0] + timedelta(
                seconds=rng.randrange(400)
            )
        else:
            timestamp = datetime(2025, 3, 3) + timedelta(
                minutes=30 * rng.randrange(28 * 48)
            )
        timestamp += timedelta(microseconds=rng.choice([0, 0, 1, 999_999]))
        uri = "".join(rng.choices(_URI_PIECES, k=rng.randrange(9)))
        row = {
            "tp_timestamp": timestamp,
            "tp_ingest_timestamp": timestamp + timedelta(days=rng.choice([0, 0, 0, 9])),
            "tp_partition": (
                rng.choices(["web", "007", "", "é/x=%41"], [20, 3, 1, 1])[0]
                if in_burst
                else "web"
            ),
            "tp_index": (
                rng.choice(["1.50", "__HIVE_DEFAULT_PARTITION__"])
                if in_burst
                else "1.50"
            ),
            "remote_addr": (
                HOT_CLIENT_IP
                if rng.random() < (0.6 if in_burst else 0.2)
                else rng.choice(_CLIENTS)
            ),
            "request_uri": rng.choice([uri, uri, "/a", "/b?x=1", None]),
            "status": rng.choices(
                [200, 204, 401, 404, 503, 0, None], [6, 1, 16, 2, 1, 1, 1]
            )[0],
            "body_bytes_sent": rng.choices(
                [None, -5, 99, 100, 10**6, 10**6 + 1, 10**7, 2**33], [30] * 5 + [1] * 3
            )[0],
            "request_method": rng.choice([None, "", "GET", "GET", "get", "PUT"]),
            "server_protocol": rng.choice(
                [None, "HTTP/1.1", "HTTP/HTTP/2", "http/1.0"]
            ),
            "http_user_agent": rng.choice(_AGENTS),
            "http_referer": rng.choice([*_REFERERS, f"http://k.example{uri}"]),
            "host": rng.choice(_HOSTS),
            "http_host": rng.choice(_HOSTS),
            "remote_user": rng.choice(_USERS),
            "server_addr": rng.choice([None, HOT_CLIENT_IP, "192.0.2.15"]),
            "upstream_addr": rng.choice([None, "", "192.0.2.15", "unix:/A.sock"]),
            "upstream_status": rng.choice([None, 200, 499, 500, 502, 504]),
            "upstream_response_time": rng.choice(
                [None, 0.0, 0.25, rng.uniform(-1, 30)]
            ),
            "request_time": rng.choice(
                [None, 0.0, -0.0, 1.0, 1 + rng.random() / 1e6, rng.expovariate(1)]
            ),
            "upstream_connect_time": rng.choice([None, 0.0, 0.125]),
            "upstream_header_time": rng.choice([None, 0.0, 0.25]),
            "connection_requests": rng.choice([None, 0, 1, 1, 7]),
            "pipe": rng.choice([None, "p", "."]),
            "gzip_ratio": rng.choice([None, 0.0, 0.5, 3.25]),
            "ssl_protocol": rng.choice(
                [None, "", "TLSv1", "tlsv1", "TLSv1.3", "SSLv3"]
            ),
            "ssl_cipher": rng.choice([None, "", "RC4"]),
        }
        yield from [row] * rng.choice([1] * 20 + [2])


def _generate_watchlist(rng: random.Random, timestamps: list[datetime]):
    indicators = {
        "ip": [*_CLIENTS, HOT_CLIENT_IP, "2001:db8::1", "UNIX:/a.sock"],
        "domain": _HOSTS,
        "username": _USERS,
    }
    for entry_id in range(150):
        kind = rng.choice(list(indicators))
        yield {
            "entry_id": entry_id,
            "kind": rng.choice([kind] * 9 + [kind.upper()]),
            "needle": rng.choice(
                [indicator for indicator in indicators[kind] if indicator is not None]
            ),
            "valid_from": rng.choice(timestamps),
            "valid_to": rng.choice(
                [None, rng.choice(timestamps), rng.choice(timestamps)]
            ),
        }


def _generate_ip_ranges(rng: random.Random):
    bounds = [(0, 2**31), (-5, 0), (2**32 - 1, 2**40), (9, 3)]
    for _ in range(120):
        centre = rng.choice(
            [0x0A000001, 0x0A00000F, 0x0A001110, 0xAC100363]
        ) + rng.randrange(-40, 40)
        bounds.append(
            (
                centre - rng.randrange(2 ** rng.randrange(22)),
                centre + rng.randrange(2 ** rng.randrange(22)),
            )
        )
    for range_id, (first_ip, last_ip) in enumerate(bounds + bounds[::4]):
        yield {
            "range_id": -range_id,
            "first_ip": first_ip,
            "last_ip": last_ip,
            "territory": rng.choice([None, *"ABCDEFGH"]),
        }


def generate_log_line(rng: random.Random, format_name: str) -> str:
    """Generate a log line in the given format, occasionally truncated or with a malformed field."""

    def sample_value(name: str, fault_rate: float) -> str:
        data_type = (
            LOG_COLUMNS[name].dataType.simpleString()
            if name in LOG_COLUMNS.names
            else "string"
        )
        typical_values, edge_cases = (
            _FIELD_SAMPLES.get(name) or _FIELD_SAMPLES[data_type]
        )
        return rng.choice(edge_cases if rng.random() < fault_rate else typical_values)

    if format_name == "balancer":
        suffix = rng.choice(
            ["", ' c=""', ' c="a; b"', ' c="open', ' c="" ', ' c="-" more', " 🌱"]
        )
        line = f"{sample_value('time_iso8601', 0.2)} {{{sample_value('status', 0.2)}}} HIT{suffix}"
    else:
        line = FORMATS[format_name][1]
        fault_rate = 0.7 / max(1, line.count("$"))
        for name in sorted(
            [*LOG_COLUMNS.names, "ssl_session_reused"], key=len, reverse=True
        ):
            while f"${name}" in line:
                line = line.replace(f"${name}", sample_value(name, fault_rate), 1)
        requests = ["GET /a HTTP/1.1"] * 6 + [
            "GET /../.git?1=1 HTTP/2",
            "-",
            "",
            "GET  /a",
            "GET /a b c",
            'G /"a\\" H',
        ]
        line = line.replace("$request", rng.choice(requests))
    return rng.choices(
        [line, line[: rng.randrange(len(line) + 1)], line + " " + line], [18, 1, 1]
    )[0]


def _generate_feed(rng: random.Random):
    format_names = [None, "absent", *FORMATS]
    for line_id in range(1500):
        format_name = rng.choices(format_names, [4, 1, 4, 4, 6, 4, 1, 4, 1, 1, 1, 1])[0]
        line = generate_log_line(
            rng,
            (
                format_name
                if format_name in FORMATS and format_name != "glued"
                else "combined"
            ),
        )
        row = {
            "line_id": line_id,
            "file_path": f"/live/{format_name}.log",
            "format_name": format_name,
            "read_at": datetime(2025, 3, 29)
            + timedelta(microseconds=rng.randrange(10**11)),
            "line": rng.choices(
                [line, None, "", line.replace("a", "\n", 1), line + "\n"],
                [30, 1, 1, 2, 1],
            )[0],
        }
        yield from [row] * rng.choice([1] * 9 + [2])


def _generate_partitions():
    defaults = {
        "paths": None,
        "bucket_name": None,
        "key_prefix": None,
        "format_name": None,
        "row_filter": None,
    }
    for name, settings in {
        "web": {"paths": ["/logs/web", "/logs/web/old/", None]},
        "007": {"paths": ["/logs/web/"], "row_filter": "status >= 400"},
        "archives": {"paths": ["/logs/archive"], "file_layout": None},
        "a proxy/é": {"paths": ["/logs/proxy"], "format_name": "proxy"},
        "balancer": {
            "paths": ["/logs"],
            "file_layout": "bal%{DATA}/%{DATA}.log",
            "format_name": "balancer",
        },
        "store": {
            "source_type": "bucket",
            "bucket_name": "b.example",
            "key_prefix": "logs/2025-",
            "file_layout": None,
        },
        "no_bucket": {"source_type": "bucket"},
        "no_folders": {},
        "other_kind": {"source_type": "queue", "paths": ["/logs/web"]},
        "refused": {"paths": ["/logs/web"], "format_name": "strange"},
        "unlisted": {"paths": ["/logs/web"], "format_name": "absent"},
    }.items():
        yield {
            "partition_name": name,
            "source_type": "file",
            **defaults,
            "file_layout": "%{DATA}.log",
            **settings,
        }


def make_zip(
    members: dict[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def _generate_files(rng: random.Random):
    def make_content(format_name: str = "combined") -> bytes:
        lines = (
            generate_log_line(rng, format_name).encode()
            + rng.choice([b"\n", b"\r\n", b"\n\r\n"])
            for _ in range(25)
        )
        return b"".join(lines).replace("Ü".encode(), b"\xed\xa0\x80\xf0\x9f", 3)[
            : rng.choice([None, -1])
        ]

    names = [
        "a.log",
        "old/a b.log",
        "_hidden.log",
        ".dot/.a.log",
        "12:00 [x]*{a,b}.log",
        "100%41+é.log",
        "d=1/a.log",
    ]
    files = {
        **{
            f"/logs/web/{name}": make_content()
            for name in [*names, "a.LOG", "a.log.1", "_x/a.log"]
        },
        "/logs/web/empty.log": b"",
        "/logs/web_old/a.log": make_content(),
        "/logs/proxy/a.log": make_content("proxy") * 2,
        "/logs/balancer/a.log": make_content("balancer"),
        "/logs/archive/two.gz": gzip.compress(make_content())
        + gzip.compress(make_content()),
        "/logs/archive/cut.gz": gzip.compress(make_content())
        + gzip.compress(make_content())[:-9],
        "/logs/archive/plain.GZ": make_content(),
        "/logs/archive/plain.bz2": make_content(),
        "/logs/archive/empty.gz": gzip.compress(b""),
        "/logs/archive/members.zip": make_zip(
            {"a": make_content()[:-1], "d/": b"", "d/b.gz": make_content()}
        ),
        "/logs/archive/cut.zip": make_zip({"a": make_content()})[:-30],
        "/logs/archive/empty.zip": b"",
        "s3://b.example/logs/2025-03/a.txt": make_content(),
        "s3://b.example/logs/2025-03/": b"",
        "s3://b.example/logs/2025-03//a.txt": make_content(),
        "s3://b.example/logs/2025-04.gz": gzip.compress(make_content()),
        "s3://b.example/logs/2024-12.log": make_content(),
    }
    for file_path, content in files.items():
        yield {
            "file_path": file_path,
            "modified_at": datetime(2025, 3, rng.randrange(27, 32)),
            "content": content,
        }


def _generate_live_files(rng: random.Random):
    """Generate snapshots from few names and distinct lines, so files often share prefixes and match ambiguously."""
    lines = [
        f'a - - [28/Mar/2025:10:00:00 +0000] "GET /{name} HTTP/1.1" 200 1 "-" "a\\"b"\n'.encode()
        for name in "xy"
    ]
    texts, snapshot_id = [], 0
    for run_no in pa.array([2, 3, 5, 8], pa.int32()):
        texts = [
            text + b"".join(rng.choices([*lines, b"junk\n"], k=rng.randrange(3)))
            for text in [*texts, *[b""] * 12]
        ]
        for name in rng.sample(
            [f"{index}.{suffix}" for index in range(20) for suffix in ("log", "gz")], 30
        ):
            content = (
                rng.choice([b"", codecs.BOM_UTF8])
                + rng.choice(texts)[: rng.choice([None, None, -1, -9])]
            )
            if name.endswith(".gz"):
                content = (gzip.compress(content[:20]) + gzip.compress(content[20:]))[
                    : rng.choice([None, None, None, -3])
                ]
            for snapshot in (b"replaced by the later snapshot\n", content):
                snapshot_id += 1
                yield {
                    "snapshot_id": snapshot_id,
                    "run_no": run_no,
                    "file_path": f"/live/{name}",
                    "content": snapshot,
                }
