"""Tests for layout and regex parsing, type casting and enrichment. All log lines are synthetic."""

import random
import re
import time
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hitlake.formats import COMBINED_LAYOUT, FormatError, LogFormat
from hitlake.layouts import KNOWN_VARIABLES
from hitlake.operators import enrich, parse
from hitlake.session import create_local_df
from tests.support import brute_force
from tests.support.frames import assert_rows_equal, get_executed_plan

TIME = "03/Mar/2023:01:02:03 -0500"
HEAD = '$remote_addr - $remote_user [$time_local] "$request" $status $body_bytes_sent'
LINE = f'192.0.2.7 - kim [{TIME}] "GET /a HTTP/1.1" 200 512'
FIELDS = {
    "remote_addr": "192.0.2.7",
    "remote_user": "kim",
    "time_local": TIME,
    "request_method": "GET",
    "request_uri": "/a",
    "server_protocol": "HTTP/1.1",
    "status": "200",
    "body_bytes_sent": "512",
}


def make_lines_df(spark, *lines):
    return create_local_df(spark, [(line,) for line in lines], "line string")


def collect_fields(parsed_df):
    rows = parsed_df.select(parse.captured_fields(parsed_df)).collect()
    return [
        None if pairs is None else dict(pair.split("=", 1) for pair in pairs)
        for (pairs,) in rows
    ]


def parse_and_assess(spark, layout, *lines):
    return enrich.assess(
        parse.parse_layout(make_lines_df(spark, *lines), layout)
    ).collect()


LAYOUT_CASES = {
    "combined": (
        COMBINED_LAYOUT,
        f'{LINE} "-" "Demo/1 (x y)" left over',
        {**FIELDS, "http_referer": "-", "http_user_agent": "Demo/1 (x y)"},
    ),
    "backend and encryption fields": (
        f"$scheme {HEAD} $upstream_addr $ssl_session_reused",
        f"http {LINE} 192.0.2.10:80 r",
        {
            **FIELDS,
            "scheme": "http",
            "upstream_addr": "192.0.2.10:80",
            "ssl_session_reused": "r",
        },
    ),
    "time without brackets": (
        HEAD.replace("[", "").replace("]", ""),
        LINE.replace("[", "").replace("]", ""),
        FIELDS,
    ),
    "escapes stay": (
        HEAD,
        LINE.replace("/a ", r"/x(\"a\") "),
        {**FIELDS, "request_uri": r"/x(\"a\")"},
    ),
    "punctuation is literal": (
        "($remote_addr)|.*",
        "(999.1.1.1)|.*",
        {"remote_addr": "999.1.1.1"},
    ),
    "white space must match": ("$status $host", "200\tx", None),
    "matching starts at the start": ("x$status", " x200", None),
    "braces make no variable": ("${status} $host", "${status} a", {"host": "a"}),
    "a lazy variable at the end takes nothing": (
        "$status $http_referer",
        "1 x",
        {"status": "1", "http_referer": ""},
    ),
    "a word holds no space even in quotes": ('"$http_cookie"', '"a=1; b=2"', None),
    "a request of one word": ('"$request"', '"-"', {"request_method": "-"}),
    "a request of two words": (
        '"$request"',
        '"GET  /a"',
        {"request_method": "GET", "request_uri": "/a"},
    ),
    "an empty request": ('"$request"', '""', None),
    "a request of four words": ('"$request"', '"GET /a b HTTP/1.1"', None),
    "the last capture counts": ("$host $host", "a b", {"host": "b"}),
    "but not a skipped one": (
        '$request_uri "$request"',
        '/a "GET"',
        {"request_uri": "/a", "request_method": "GET"},
    ),
    "only LF stops a lazy capture": (
        '"$http_referer"',
        '"a\r\u2028\x85b"',
        {"http_referer": "a\r\u2028\x85b"},
    ),
    "control characters are text": (
        "$host $scheme",
        "\x1f$1\\ \x1f\n",
        {"host": "\x1f$1\\", "scheme": "\x1f\n"},
    ),
    "control characters fake no match": ("[$host]", "+\x1fa\x1f", None),
}


@pytest.mark.parametrize(
    ("layout", "line", "expected"), LAYOUT_CASES.values(), ids=LAYOUT_CASES
)
def test_parse_layout(spark, layout, line, expected):
    assert collect_fields(parse.parse_layout(make_lines_df(spark, line), layout)) == [
        expected
    ]


@pytest.mark.parametrize(
    ("pattern", "lines", "expected"),
    [
        (
            r'a(?: "(?P<host>[^"]*)")?',
            ["a", 'a ""', 'a "x"', 'a "x'],
            [{}, {"host": ""}, {"host": "x"}, {}],
        ),
        (r"a|b", ["ab", "ba", "cb"], [{}, {}, None]),
        (
            r"(x|y)(?<own_field>\d+)(?P<Host>.)",
            ["y12z"],
            [{"own_field": "12", "Host": "z"}],
        ),
        (r"(?P<host>a)|(?P<host>b)", ["a", "b"], [{"host": "a"}, {"host": "b"}]),
        (r'{"h":(?P<host>[[:alpha:]&[]{2,3})}', ['{"h":a&[}'], [{"host": "a&["}]),
        (r"[(?P<x>]\(?P<y>(?P<host>\S+)", ["(P<y>a\x0bb c"], [{"host": "a\x0bb"}]),
    ],
)
def test_parse_regex(spark, pattern, lines, expected):
    assert (
        collect_fields(parse.parse_regex(make_lines_df(spark, *lines), pattern))
        == expected
    )


@pytest.mark.parametrize(
    ("log_format", "message"),
    [
        (LogFormat("f", ""), "empty"),
        (LogFormat("f", "$host$nope"), "nothing between them"),
        (
            LogFormat("f", "$nope $status $HOST $nope"),
            r"unknown variables \$nope \$HOST \$nope",
        ),
        (LogFormat("f", "a)(b", kind="regex"), "not a valid regular expression"),
        (
            LogFormat("f", r"(a+)\1(?=b)", kind="regex"),
            "not a valid regular expression",
        ),
    ],
)
def test_invalid_format_raises_before_reading_input(spark, log_format, message):
    unreadable_df = spark.range(1).selectExpr(
        "CAST(raise_error('read') AS STRING) AS line"
    )
    with pytest.raises(FormatError, match=message):
        parse.parse_format(unreadable_df, log_format)


def test_random_layouts_match_backtracking_reference(spark):
    rng = random.Random(3)
    variables = [
        "request",
        "request_uri",
        "request_method",
        "time_local",
        "host",
        "http_referer",
    ]
    assert KNOWN_VARIABLES.issuperset(variables)
    literals = [" ", "]", "-", " ]", "."]
    layouts = [
        "".join(f"${rng.choice(variables)}{rng.choice(literals)}" for _ in range(3))[
            : rng.choice([-1, None])
        ]
        for _ in range(12)
    ]
    rows = [
        (layout, "".join(rng.choices("a ] -.\t\n🌱", k=rng.randrange(1, 16))))
        for layout in layouts
        for _ in range(800)
    ]
    parsed_df = parse.parse_mixed(
        create_local_df(spark, rows, "format_name string, line string"),
        [LogFormat(layout, layout) for layout in layouts],
    )
    expected = [brute_force.match_line("layout", *row) for row in rows]
    assert sum(fields is not None for fields in expected) > 200
    assert collect_fields(parsed_df) == expected


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.datetimes(datetime(1000, 1, 1), datetime(9000, 1, 1)).map(
                lambda ts: ts.replace(microsecond=0)
            ),
            st.integers(-(2**63), 2**63 - 1),
            st.text(st.characters(codec="utf-8", exclude_characters='"\n')).filter(
                lambda text: text != "-"
            ),
        ),
        min_size=20,
    )
)
def test_combined_format_round_trip(spark, requests):
    lines = [
        f'a - - [{ts:%d/%b/%Y:%H:%M:%S} +0000] "GET /" 200 {size} "-" "{agent}"'
        for ts, size, agent in requests
    ]
    accepted_df = enrich.accepted_rows(
        enrich.assess(parse.parse_combined(make_lines_df(spark, *lines)))
    )
    assert_rows_equal(
        accepted_df.select("tp_timestamp", "body_bytes_sent", "http_user_agent"),
        requests,
    )


def test_long_lines_are_not_truncated_and_adversarial_lines_fail_fast(spark):
    uri = "/" + "é" * 500_000
    adversarial = [
        f'{LINE} "' + '" x' * 20_000,
        "a - b [" * 20_000,
        f'a - b [{TIME}] "GET' + " " * 3_000 + "x" * 3_000,
    ]
    start_time = time.monotonic()
    rows = parse_and_assess(
        spark,
        COMBINED_LAYOUT,
        LINE.replace("/a ", f"{uri} ") + ' "-" "-"',
        *adversarial,
    )
    assert [(row.reason, row.request_uri) for row in rows] == [(None, uri)] + [
        ("no_match", None)
    ] * 3
    assert time.monotonic() - start_time < 30


@pytest.mark.parametrize(
    "layout",
    [
        "$http_referer,$http_user_agent,$host;",
        "$request_uri, $status $request_method ,$http_user_agent, ;",
        "$host,$status;$scheme ,$http_referer;",
        "$http_referer,$request_method,$status a",
    ],
)
def test_backtracking_optimizations_preserve_matches(spark, layout):
    rng = random.Random(4)
    lines = [
        re.sub(
            r"\$\w+",
            lambda _: "".join(rng.choices("aa,,;  \n", k=rng.randrange(5))),
            layout * 2,
        )
        for _ in range(8000)
    ]
    expected = [brute_force.match_line("layout", layout, line) for line in lines]
    assert sum(fields is not None for fields in expected) > 200
    assert (
        collect_fields(parse.parse_layout(make_lines_df(spark, *lines), layout))
        == expected
    )


@pytest.mark.parametrize(
    ("layout", "line"),
    [
        (
            f'{COMBINED_LAYOUT} $scheme "$http_cookie" in=$content_length',
            f'{LINE} "' + '" "' * 100_000 + ' x y " in=',
        ),
        (
            '"$request_uri" $status "$http_user_agent" via $host',
            '"' + '" 1 "' * 100_000,
        ),
        ("$host:$server_port ($remote_addr)", "a:" * 100_000),
    ],
    ids=["quotes", "words between quotes", "joined words"],
)
def test_captures_avoid_catastrophic_backtracking(spark, layout, line):
    start_time = time.monotonic()
    assert collect_fields(parse.parse_layout(make_lines_df(spark, line), layout)) == [
        None
    ]
    assert time.monotonic() - start_time < 5


@pytest.mark.parametrize(
    "repeat", [r'(?:[^"\\]|\\.)*', r'([^"\\]|\\.)+', r'(?:\\"|[^"])*', r'(?:"|a|\\.)*']
)
def test_repeated_alternation_handles_long_values_and_still_backtracks(spark, repeat):
    rng = random.Random(5)
    pattern = f'"(?P<host>{repeat})"'
    lines = [
        '"'
        + "".join(
            rng.choices(["a", '\\"', '"', "\\"], [300, 30, 1, 1], k=rng.randrange(200))
        )
        for _ in range(500)
    ]
    lines += [
        '"' + value * count + '"' + "a" * 70
        for value in ("a", 'a\\"')
        for count in (63, 64, 4095, 4096, 100_000)
    ]
    assert collect_fields(parse.parse_regex(make_lines_df(spark, *lines), pattern)) == [
        brute_force.match_line("regex", pattern, line) for line in lines
    ]


@pytest.mark.parametrize(
    ("expression", "stays"),
    [
        (
            r'^(?P<host>\S+) \[(?P<time_local>[^\]]*)\] (HIT|MISS) (?P<status>\d{3})\d? "(?P<x>(?:[^"\\]|\\.)*)"$',
            True,
        ),
        (r'(?:\\"|[^"])*"', False),
        (r"(?P<host>.*),(?P<scheme>.*);", False),
        (r"a*b?a", False),
        (r"(?:a|)b", False),
        (r"(?:a+ ?)*b", False),
        (r"(?i)a", False),
    ],
)
def test_regex_runs_in_jvm_only_without_ambiguous_or_nested_quantifiers(
    spark, expression, stays
):
    assert (
        "Python"
        not in get_executed_plan(
            parse.parse_regex(make_lines_df(spark, "a"), expression)
        )
    ) == stays


def test_random_regexes_match_backtracking_reference_on_both_engines(spark):
    rng = random.Random(6)
    atoms = [
        "a",
        "b",
        ",",
        "[^,]",
        "[ab]",
        ".",
        r"\S",
        r"\d",
        "(a|b,)",
        "(?:ab|a)",
        r"\$",
    ]

    def random_subpattern() -> str:
        quantifiers = ["", "", "*", "+", "?", "{2}", "{0,2}", "{1,}"]
        return "".join(
            rng.choice(atoms) + rng.choice(quantifiers)
            for _ in range(rng.randrange(1, 3))
        )

    formats = [
        LogFormat(
            str(n),
            f"(?P<host>{random_subpattern()}){random_subpattern()}{'$' * (n % 2)}",
            "regex",
        )
        for n in range(60)
    ]
    assert 15 < sum(fmt.pattern().re2 is None for fmt in formats) < 45
    rows = [
        (fmt, "".join(rng.choices("aaabb,,1$\x0b🌱\n", k=rng.randrange(7))))
        for fmt in formats * 300
    ]
    lines_df = create_local_df(
        spark,
        [(fmt.name, line) for fmt, line in rows],
        "format_name string, line string",
    )
    expected = [
        re.match(re.sub(r"(?<!\\)\$", r"\\Z", fmt.layout).replace(r"\S", "[^\n]"), line)
        for fmt, line in rows
    ]
    assert sum(map(bool, expected)) > 1000
    assert collect_fields(parse.parse_mixed(lines_df, formats)) == [
        match and match.groupdict() for match in expected
    ]
    assert [
        matched
        for (matched,) in lines_df.select(parse.matches_format(formats)).collect()
    ] == list(map(bool, expected))


def measure_extra_parse_seconds(spark, parser, lines, expected) -> float:
    start_time = time.monotonic()
    collect_fields(parser(make_lines_df(spark, *["short"] * len(lines))))
    baseline_end = time.monotonic()
    assert collect_fields(parser(make_lines_df(spark, *lines))) == expected
    return (time.monotonic() - baseline_end) - (baseline_end - start_time)


@pytest.mark.parametrize(
    ("expression", "line", "host"),
    [
        (r"(?P<host>(?:.|\n)*);", "a\n" * 50_000 + ";", "a\n" * 50_000),
        (
            r'(?i)"(?P<host>(?:\\.|[^"])*)" ask',
            '"' + "é" * 100_000 + '" Aſ\u212a',
            "é" * 100_000,
        ),
        (r"(?:[^ ]+ ?)*(?P<host>!)", "ab " * 33_000 + "!", "!"),
        (r"(.*),(.*),(?P<host>.*);", "," * 100_000 + ";", ""),
    ],
    ids=["any character", "flag", "nested", "ambiguous"],
)
def test_regex_runs_in_linear_time_without_stack_overflow(
    spark, expression, line, host
):
    lines = [line, line[:-1]]
    expected = [{"host": host}, None]
    assert (
        measure_extra_parse_seconds(
            spark, lambda df: parse.parse_regex(df, expression), lines, expected
        )
        < 2
    )


@pytest.mark.parametrize("separator", ["|", "\t", '","'])
def test_long_separator_runs_parse_quickly_and_consistently_with_short_runs(
    spark, separator
):
    variables = [
        "remote_addr",
        "host",
        "request_method",
        "request_uri",
        "http_user_agent",
        "time_local",
        "status",
    ]
    layout = separator.join(f"${name}" for name in variables) + ";"

    def make_adversarial_lines(run: str) -> list[str]:
        valid_line = separator.join("abcdefg") + ";"
        return [
            run,
            f"{run} ;",
            valid_line + run,
            valid_line.replace("d", run),
            valid_line.replace("e", f"e {run}]"),
        ]

    # A long run yields the same captures as a short one, with the extra separators in the capture that has the most.
    short_run = separator * 20
    extra_run = separator * 100_000
    short_expected = [
        brute_force.match_line("layout", layout, line)
        for line in make_adversarial_lines(short_run)
    ]
    expected = [
        fields
        and {
            name: value.replace(separator * 10, separator * 10 + extra_run, 1)
            for name, value in fields.items()
        }
        for fields in short_expected
    ]
    lines = make_adversarial_lines(short_run) + make_adversarial_lines(
        short_run + extra_run
    )
    expected = short_expected + expected
    assert (
        measure_extra_parse_seconds(
            spark, lambda df: parse.parse_layout(df, layout), lines, expected
        )
        < 2
    )


def random_layout(rng) -> str:
    variables = [
        "request",
        "request_uri",
        "request_method",
        "time_local",
        "host",
        "status",
        "http_referer",
    ]
    literals = [" ", " ", ", ", " ,", ",", ",;", "]", "\t"]
    layout = "".join(
        f"${name}{rng.choice(literals)}"
        for name in rng.sample(variables, rng.randrange(2, 6))
    )
    return layout + rng.choice(
        ["", "", "$scheme", "$http_user_agent", "$server_protocol"]
    )


def test_random_layouts_parse_correctly_and_quickly_with_or_without_re2_fallback(spark):
    def random_line(layout: str) -> str:
        return re.sub(
            r"\$\w+",
            lambda _: "".join(rng.choices("aaaaaaaa ,;]\t\n", k=rng.randrange(4))),
            layout,
        )

    def parse_rows(rows):
        return parse.parse_mixed(
            create_local_df(spark, rows, "format_name string, line string"), formats
        )

    rng = random.Random(7)
    candidates = [
        LogFormat(layout, layout)
        for layout in dict.fromkeys(random_layout(rng) for _ in range(400))
    ]
    jvm_only, with_fallback = (
        [fmt for fmt in candidates if bool(fmt.pattern().re2) == uses_re2]
        for uses_re2 in (False, True)
    )
    formats = rng.sample(jvm_only, 30) + rng.sample(with_fallback, 20)
    rows = [
        (fmt.layout, random_line(fmt.layout * rng.choice([1, 1, 2])))
        for fmt in formats
        for _ in range(300)
    ]
    assert collect_fields(parse_rows(rows)) == [
        brute_force.match_line("layout", *row) for row in rows
    ]

    adversarial_rows = []
    for layout, line in rows[::40]:
        offset = rng.randrange(len(line))
        adversarial_rows.append(
            (
                layout,
                line[:offset]
                + (line[offset : offset + rng.randrange(1, 6)] * 60_000)[:60_000],
            )
        )
    start_time = time.monotonic()
    parse_rows(adversarial_rows).select("matched").collect()
    assert time.monotonic() - start_time < 30


def test_typical_delimited_lines_do_not_need_re2_fallback(spark):
    pattern = LogFormat(
        "f", "$host|$time_local|$request|$http_user_agent|$status;"
    ).pattern()
    lines_df = make_lines_df(
        spark,
        f"a|{TIME}|GET / HTTP/1.1|Demo (x; y)|200; rest",
        f"a|{TIME}|GET /a|b HTTP/1.1|-|200;",
    )
    assert [
        matched
        for (matched,) in lines_df.select(lines_df.line.rlike(pattern.java)).collect()
    ] == [True, False]


def test_event_time_prefers_iso8601_and_rejects_any_malformed_timestamp(spark):
    iso = "2023-03-03T01:02:03+02:00"
    lines = [
        f"[{TIME}] - 5",
        f"[-] {iso} 5",
        f"[{TIME}] {iso} 5",
        f"[31/Feb] {iso} 5",
        "[] 2023 5",
        "[-] - 5",
    ]
    rows = parse_and_assess(spark, "[$time_local] $time_iso8601 $msec", *lines)
    assert [
        (
            row.tp_timestamp,
            row.tp_date,
            row.reason,
            row.invalid_fields,
            row.missing_fields,
        )
        for row in rows
    ] == [
        (datetime(2023, 3, 3, 6, 2, 3), date(2023, 3, 3), None, [], []),
        (datetime(2023, 3, 2, 23, 2, 3), date(2023, 3, 2), None, [], []),
        (datetime(2023, 3, 2, 23, 2, 3), date(2023, 3, 2), None, [], []),
        (None, None, "invalid", ["time_local"], []),
        (None, None, "invalid", ["time_iso8601", "time_local"], []),
        (None, None, "missing", [], ["tp_timestamp", "tp_date"]),
    ]


def test_numeric_fields_are_cast_strictly(spark):
    texts = ["-007 3000000000 1.50", "-  -", "+1 1e3 1d", "2147483648 1.0 .5"]
    rows = parse_and_assess(
        spark,
        "[$time_local] $status $bytes_sent $gzip_ratio",
        *(f"[{TIME}] {text}" for text in texts),
    )
    numeric_fields = ["bytes_sent", "gzip_ratio", "status"]
    assert [
        (row.status, row.bytes_sent, row.gzip_ratio, row.invalid_fields) for row in rows
    ] == [
        (-7, 3_000_000_000, 1.5, []),
        (None, None, None, []),
        (None, None, None, numeric_fields),
        (None, None, None, numeric_fields),
    ]


def test_enrichment_builds_identifier_arrays(spark):
    parsed_df = parse.parse_layout(
        make_lines_df(spark, "1.1.1.1 - A A kim", "- 2.2.2.2:80 - - -"),
        "$remote_addr $upstream_addr $http_host $host $remote_user",
    )
    assert_rows_equal(
        enrich.enrich_identifiers(parsed_df).select(
            "tp_source_ip", "tp_ips", "tp_domains", "tp_akas", "tp_usernames"
        ),
        [
            ("1.1.1.1", ["1.1.1.1", "-"], ["A", "A"], ["A", "A"], ["kim"]),
            (None, ["-", "2.2.2.2:80"], None, None, None),
        ],
    )
    assert_rows_equal(
        enrich.enrich_ips(parsed_df, drop_placeholders=True).select("tp_ips"),
        [(["1.1.1.1"],), (["2.2.2.2:80"],)],
    )


def test_all_lines_are_rejected_without_valid_format(spark):
    lines_df = create_local_df(
        spark,
        [("bad", LINE), (None, LINE), (None, "")],
        "format_name string, line string",
    )
    assert_rows_equal(
        enrich.validate_lines(lines_df, [LogFormat("bad", "$nope")]).select("reason"),
        [("no_match",)] * 2,
    )
