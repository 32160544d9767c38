"""Collect access logs into a request table, and query it."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlake.collection.collector import Collector
from hitlake.collection.search import search_raw_logs
from hitlake.config import Config, ConfigError
from hitlake.formats import FormatError, LogFormat
from hitlake.functions.measures import request_count
from hitlake.operators.render import check_layout_round_trip
from hitlake.reports import REPORTS
from hitlake.session import build_session
from hitlake.sources.stores import CredentialError
from hitlake.storage import upkeep
from hitlake.storage.requests import TABLE_NAME, RequestTable


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        result_df = options.run(
            SparkSession.getActiveSession() or build_session(), options
        )
    except (ConfigError, CredentialError, FormatError) as error:
        parser.error(str(error))
    if result_df is None:
        return
    if options.output:
        result_df.write.format(options.output_format).option("header", True).save(
            options.output
        )
    else:
        result_df.show(options.rows, truncate=False)


def _collect(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    collector = Collector(spark, Config.from_toml(options.config), options.table)
    collector.collect(options.partition, options.start, options.end, options.live)
    return collector.report()


def _recollect(spark: SparkSession, options: argparse.Namespace) -> None:
    collector = Collector(spark, Config.from_toml(options.config), options.table)
    collector.recollect(
        options.partition, options.first_day, options.last_day, options.live
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return RequestTable(spark, options.table).sql(
        options.sql, options.name, options.start, options.end
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return REPORTS[options.report](
        RequestTable(spark, options.table).between(options.start, options.end)
    )


def _inspect(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return _INSPECT_VIEWS[options.view](RequestTable(spark, options.table))


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    RequestTable(spark, options.table).compact()


def _replay_rejected(spark: SparkSession, options: argparse.Namespace) -> None:
    config = Config.from_toml(options.config)
    partition = config.partition(options.partition)
    upkeep.replay_rejected(
        RequestTable(spark, options.table), config.format_of(partition), partition
    )


def _test_layout(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    requests_df = RequestTable(spark, options.table).between(options.start, options.end)
    outcomes_df = check_layout_round_trip(
        requests_df, [LogFormat(layout, layout) for layout in set(options.layouts)]
    )
    return outcomes_df.groupBy("layout", "outcome").agg(
        request_count(), F.min("tp_id").alias("example_id")
    )


def _search(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    config = Config.from_toml(options.config)
    partition = config.partition(options.partition)
    locations = config.locations_of(partition.profile)
    return search_raw_logs(
        spark, partition.source, dict(options.rule), config.formats, locations
    ).hits


def _apply_retention(spark: SparkSession, options: argparse.Namespace) -> None:
    for location in upkeep.apply_retention(
        RequestTable(spark, options.table),
        options.delete_before,
        options.anonymize_before,
    ):
        print(location)


def _list_unused(spark: SparkSession, options: argparse.Namespace) -> None:
    stored_table = RequestTable(spark, options.table).stored
    for location in [*stored_table.unused_folders(), *stored_table.spent_markers()]:
        print(location)


_INSPECT_VIEWS = {
    "columns": RequestTable.describe,
    "filling": RequestTable.inspect,
    "rejected": RequestTable.rejected_lines,
    "damaged": RequestTable.damaged_files,
    "progress": RequestTable.progress,
    "blocks": RequestTable.blocks,
    "files": RequestTable.file_counts,
}


def _build_parser() -> argparse.ArgumentParser:
    table, source, period, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    table.add_argument("--table", required=True, help="folder of the request table")
    source.add_argument(
        "--config", required=True, help="TOML file with the partitions and formats"
    )
    source.add_argument(
        "--live", action="store_true", help="the files may still be written to"
    )
    period.add_argument(
        "--from",
        dest="start",
        type=datetime.fromisoformat,
        help="first request time (UTC)",
    )
    period.add_argument(
        "--to",
        dest="end",
        type=datetime.fromisoformat,
        help="request time to stop before (UTC)",
    )
    output.add_argument("--rows", type=int, default=100, help="how many rows to print")
    output.add_argument(
        "--output", help="write the whole result to this new folder instead of printing"
    )
    output.add_argument(
        "--output-format", default="parquet", choices=["parquet", "json", "csv"]
    )

    parser = argparse.ArgumentParser(prog="hitlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    collect = add_command(
        "collect",
        _collect,
        "add what is new in the sources",
        table,
        source,
        period,
        output,
    )
    collect.add_argument("partition", nargs="?", help="collect only this partition")

    recollect = add_command(
        "recollect", _recollect, "replace some days of one partition", table, source
    )
    recollect.add_argument("partition")
    recollect.add_argument("first_day", type=date.fromisoformat)
    recollect.add_argument("last_day", type=date.fromisoformat)

    query = add_command(
        "query", _query, "run Spark SQL on the table", table, period, output
    )
    query.add_argument("sql")
    query.add_argument(
        "--name", default=TABLE_NAME, help="what the query calls the table"
    )

    report = add_command(
        "report", _report, "run a ready-made report or detection", table, period, output
    )
    report.add_argument(
        "report",
        choices=sorted(REPORTS),
        metavar="report",
        help=", ".join(sorted(REPORTS)),
    )

    inspect = add_command(
        "inspect", _inspect, "show the table's columns or bookkeeping", table, output
    )
    inspect.add_argument(
        "view", nargs="?", default="columns", choices=list(_INSPECT_VIEWS)
    )

    replay = add_command(
        "replay",
        _replay_rejected,
        "parse a partition's rejected lines again by its present format",
        table,
    )
    replay.add_argument("partition")
    replay.add_argument(
        "--config", required=True, help="TOML file with the partitions and formats"
    )

    retain = add_command(
        "retain",
        _apply_retention,
        "drop or anonymize old requests, and list the folders to remove",
        table,
    )
    retain.add_argument("delete_before", type=date.fromisoformat)
    retain.add_argument("anonymize_before", type=date.fromisoformat)

    try_layout = add_command(
        "try-layout",
        _test_layout,
        "count the requests that layouts would lose",
        table,
        period,
        output,
    )
    try_layout.add_argument("layouts", nargs="+", metavar="layout")

    search = add_command(
        "search",
        _search,
        "find raw lines of a partition by regular expressions",
        output,
    )
    search.add_argument("partition")
    search.add_argument(
        "--config", required=True, help="TOML file with the partitions and formats"
    )
    search.add_argument(
        "--rule",
        required=True,
        action="append",
        nargs=2,
        metavar=("NAME", "EXPRESSION"),
    )

    add_command("compact", _compact, "merge small files", table)
    add_command(
        "unused",
        _list_unused,
        "list the folders and commit markers that the table no longer reads",
        table,
    )
    return parser
