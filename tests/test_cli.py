"""End-to-end CLI tests, from configuration file to query results. All log lines are synthetic."""

import pytest

from hitlake.cli import main
from hitlake.config import Config, ConfigError
from tests.support.frames import assert_rows_equal

CONFIG = """
[format.short]
layout = '$time_iso8601 $status'

[format.typo]
layout = '$time_iso8601 $stauts'

[partition.web]
paths = ["/var/log/web"]
file_layout = "%{{DATA}}.log"

[partition.api_errors]
bucket = "archive"
key_prefix = "api/"
format_name = "short"
row_filter = "status >= 400"

[partition.broken]
paths = ["/var/log/web"]
format_name = "typo"

[locations.mounts]
"/var/log/" = "{folder}/"
"s3://archive/" = "{folder}/"
"""


def test_collect_query_report_and_inspect(spark, tmp_path, capsys):
    for name, text in {
        "web/a.log": '192.0.2.1 - - [01/Mar/2025:10:00:00 +0000] "GET / HTTP/1.1" 200 5 "-" "-"\nnot a request\n',
        "api/a": "2025-03-02T10:00:00Z 200\n2025-03-02T10:00:00Z 503\n2025-03-09T10:00:00Z 504\n",
        "logs.toml": CONFIG.format(folder=tmp_path),
    }.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)

    def run_cli(*args):
        main([*args, "--table", f"{tmp_path}/table"])
        return capsys.readouterr().out

    config_args = ("--config", f"{tmp_path}/logs.toml")
    assert "refused" in run_cli("collect", *config_args, "--to", "2025-03-05")
    assert "703" in run_cli("query", "SELECT sum(status) FROM hits", "--name", "hits")
    assert "not a request" in run_cli("inspect", "rejected")
    assert "gzip_ratio" in run_cli("inspect")

    assert "|misread|" in run_cli("try-layout", "$time_iso8601|$status|$request_uri")
    main(["search", "web", *config_args, "--rule", "odd", "(?i)NOT (?P<evidence>.)"])
    assert "|not a request|odd |a       |false" in capsys.readouterr().out

    run_cli("recollect", "api_errors", "2025-03-02", "2025-03-09", *config_args)
    unused_output = run_cli("unused")
    assert "tp_date=2025-03-02" in unused_output
    assert "0000000002.json" not in unused_output
    run_cli(
        "report",
        "daily_requests",
        "--from",
        "2025-03-02",
        "--output",
        f"{tmp_path}/days",
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/days"), [("2025-03-02", 1), ("2025-03-09", 1)]
    )
    run_cli("replay", "web", *config_args)
    assert "load=" in run_cli("retain", "2025-03-02", "2025-03-03")
    assert "|503 " in run_cli(
        "query", "SELECT sum(status) FROM access_log", "--to", "2025-03-09"
    )

    for partition, expected_error in [
        ("broken", "$stauts"),
        ("absent", "no partition is named"),
    ]:
        with pytest.raises(SystemExit):
            run_cli("collect", partition, *config_args)
        assert expected_error in capsys.readouterr().err


def test_profile_loads_keys_from_credentials_file(tmp_path):
    # These are dummy credentials.
    (tmp_path / "keys").write_text(
        "[logging]\naws_access_key_id = made-up\naws_secret_access_key = also-made-up\n"
    )
    (tmp_path / "logs.toml").write_text(
        f"[profile.logging]\ncredentials_file = '{tmp_path}/keys'"
    )
    config = Config.from_toml(tmp_path / "logs.toml")
    assert config.locations_of("logging").options == {
        "fs.s3a.access.key": "made-up",
        "fs.s3a.secret.key": "also-made-up",
    }
    assert "made-up" not in repr(config)


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("[partition.a]", "needs either"),
        ("[partition.a]\npaths = '/one/folder'", "needs either"),
        ("[partition.a]\npaths = []\nfilter = 'true'", "filter"),
        ("[format.a]\nlayout = 'x'\nregex = 'x'", "needs either"),
        ("[partition", "logs.toml"),
    ],
)
def test_invalid_config_raises_config_error(tmp_path, text, complaint):
    (tmp_path / "logs.toml").write_text(text)
    with pytest.raises(ConfigError, match=complaint):
        Config.from_toml(tmp_path / "logs.toml")
