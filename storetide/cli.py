"""Command-line interface for running batch jobs, streams and named queries.

Job and stream arguments are generated from the function signatures, which keeps the two in sync.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from storetide import __version__
from storetide.catalog import QUERIES, get_description, get_summary
from storetide.jobs import (
    archive,
    audit,
    compaction,
    erasure,
    extraction,
    full_run,
    intake,
    nightly,
    reports,
    visit_upkeep,
)
from storetide.session import build_session
from storetide.sources.json_lines import FORMATS
from storetide.sources.log_files import to_probe_log, read_log, watch_log
from storetide.sources.scratch import own_scratch
from storetide.sources.tables import read_table_at, read_table_stream_at
from storetide.streaming import (
    ingest,
    live_footfall,
    live_probes,
    live_reports,
    live_uploads,
    live_visits,
)
from storetide.streaming.sinks import await_all
from storetide.views import register_views

JOBS = {
    "extract": extraction.run_extraction,
    "day-report": reports.run_day_report,
    "entry-rate-report": reports.run_entry_rate_report,
    "bounce-report": reports.run_bounce_report,
    "departure-report": reports.run_departure_report,
    "flow-report": reports.run_flow_report,
    "all-reports": full_run.run_all_reports,
    "clean-uploads": intake.run_upload_cleaning,
    "validate": intake.run_validation,
    "archive": archive.run_archive,
    "audit": audit.run_audit,
    "compact": compaction.run_compaction,
    "erase": erasure.run_erasure,
    "merge": visit_upkeep.run_merge,
    "repair": visit_upkeep.run_repair,
    "registry": nightly.run_registry,
    "shop-days": nightly.run_shop_days,
}

STREAMS = {
    "live-ingest": ingest.start_ingest,
    "live-dedup": ingest.start_deduplication,
    "live-visits": live_visits.start_visits,
    "live-days": live_visits.start_day_figures,
    "live-footfall": live_footfall.start_minute_footfall,
    "live-crowds": live_footfall.start_crowd_gauge,
    "live-last-seen": live_footfall.start_last_seen,
    "live-bounces": live_reports.start_bounces_and_departures,
    "live-customers": live_reports.start_new_returning,
    "live-entry-rate": live_reports.start_entry_rate,
    "live-hours": live_uploads.start_hourly_reports,
    "live-silences": live_probes.start_silence_alerts,
}

# Readers for the current snapshot of each incrementally maintained table, keyed by command.
_READERS = {
    "archive": archive.read_archive,
    "erase": erasure.read_receipt,
    "merge": lambda *args: visit_upkeep.ShopVisitTable(*args).visits.read(),
    "repair": lambda *args: visit_upkeep.PooledVisitTable(*args).visits.read(),
    "registry": lambda *args: nightly.CustomerRegistry(*args).customers.read(),
    "shop-days": lambda *args: nightly.ShopDayReport(*args).read(),
    "live-ingest": ingest.read_ingested,
    "live-dedup": ingest.read_unique_sightings,
    "live-visits": live_visits.read_live_visits,
    "live-days": live_visits.read_day_figures,
    "live-footfall": lambda *args: live_footfall.get_minute_footfall_table(
        *args
    ).read(),
    "live-crowds": lambda *args: live_footfall.get_crowd_table(*args).read(),
    "live-last-seen": lambda *args: live_footfall.get_last_seen_table(*args).read(),
    "live-bounces": lambda *args: live_reports.get_bucket_table(*args).read(),
    "live-customers": lambda *args: live_reports.get_new_returning_table(*args).read(),
    "live-entry-rate": lambda *args: live_reports.get_entry_rate_table(*args).read(),
    "live-hours": lambda *args: live_uploads.HourlyTables(*args).report.read(),
    "live-silences": live_probes.read_alerts,
}

# Maps each DataFrame parameter to the input table that defines its schema.
_TABLES = {
    "log": "probe_log",
    "lines": "log_lines",
    "uploads": "probe_uploads",
    "records": "visit_records",
    "flow": "people_flow",
    "probes": "probes",
    "devices": "device_labels",
}

_ARGUMENTS = {
    **{
        name: {"help": f"Parquet files with the columns of {table}"}
        for name, table in _TABLES.items()
    },
    "log_files": {"help": "the folder in which JSON-lines log files land"},
    "log_path": {"help": "JSON-lines log files"},
    "visits_path": {"help": "a visit table, as JSON lines or Parquet"},
    "visits_format": {
        "choices": FORMATS,
        "help": "the format of the visit table; auto goes by its file names",
    },
    "flow_path": {"help": "a flow table, as JSON lines or Parquet"},
    "devices": {"help": "Parquet files with a column mac, all of which are erased"},
    "data_dir": {"help": "the folder with the input tables"},
    "output_dir": {"help": "the folder under which each output gets a subfolder"},
    "load_no": {"type": int, "help": "the number of this load, counted from 1"},
    "gap": {"type": int, "help": "seconds of silence beyond which a new visit starts"},
    "legacy": {
        "action": "store_true",
        "help": "let a visit last until the first sighting after the gap",
    },
    "parquet": {
        "action": "store_true",
        "help": "write the visits as Parquet, which is cheaper to report on",
    },
    "width": {"type": int, "help": "seconds per bucket"},
    "closed": {
        "action": argparse.BooleanOptionalAction,
        "help": "count a visit on an edge in both buckets",
    },
    "bounce": {"type": int, "help": "the longest stay of a bounce, in seconds"},
    "deep": {"type": int, "help": "the shortest stay of a deep visit, in seconds"},
    "backfill": {
        "action": "store_true",
        "help": "read all loads again, not only those from the last one on",
    },
    "batches": {
        "type": int,
        "help": "the number of commits to spread the new loads over",
    },
    "every": {"help": "run until stopped, with a batch this often, such as '1 minute'"},
    "max_delay": {
        "type": int,
        "help": "seconds that a sighting may take to reach the server",
    },
    "max_silence": {
        "type": int,
        "help": "seconds without an upload after which a probe is out",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    arguments = vars(_build_parser().parse_args(argv))
    arguments.pop("action")(**arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="storetide", description="Shop footfall analytics on PySpark."
    )
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, function: Callable, runner: Callable | None = None
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name,
            help=get_summary(function),
            description=get_description(function),
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        command.set_defaults(action=partial(runner, function) if runner else function)
        return command

    add_command("list", _list_queries)
    describe_parser = add_command("describe", _describe_query)
    query_parser = add_command("query", _run_query)
    sql_parser = add_command("sql", _run_sql)
    export_parser = add_command("export", _export)
    sql_parser.add_argument(
        "statement",
        help="Spark SQL over the tables, sightings, visits, shop_visits and entries",
    )
    export_parser.add_argument(
        "command", choices=_READERS, help="the command that keeps the table"
    )
    export_parser.add_argument("output_dir", help="the output folder of that command")
    for command in (describe_parser, query_parser):
        command.add_argument(
            "name",
            choices=QUERIES,
            metavar="name",
            help="one of those that 'list' prints",
        )
    for command in (query_parser, sql_parser):
        command.add_argument("data_dir", help="the folder with the input tables")
    for command in (query_parser, sql_parser, export_parser):
        command.add_argument(
            "--output",
            help="a new folder for the whole result; without it the first rows are shown",
        )
        command.add_argument(
            "--format",
            dest="file_format",
            choices=("parquet", "json", "csv"),
            default="parquet",
        )

    for functions, runner in ((JOBS, _run_job), (STREAMS, _run_stream)):
        for name, function in functions.items():
            command = add_command(name, function, runner)
            _add_parameters(command, function)
            if functions is STREAMS:
                command.add_argument(
                    "--batch-bytes",
                    type=int,
                    help="work off a backlog in batches of about this size",
                )
    return parser


def _add_parameters(command: argparse.ArgumentParser, function: Callable) -> None:
    for name, parameter in inspect.signature(function).parameters.items():
        if parameter.default is not parameter.empty:
            command.add_argument(
                f"--{name.replace('_', '-')}",
                default=parameter.default,
                **_ARGUMENTS[name],
            )
        elif name != "spark":
            command.add_argument(name, **_ARGUMENTS[name])
        if name == "log":
            command.add_argument(
                "--json-log",
                action="store_true",
                help="the log is a folder of JSON-lines files",
            )


def _list_queries() -> None:
    """Print the name and summary of each query."""
    for name, query in QUERIES.items():
        print(f"{name:30} {get_summary(query)}")


def _describe_query(name: str) -> None:
    """Print the description of a named query and its output."""
    print(get_description(QUERIES[name]))


def _run_query(name: str, data_dir: str, output: str | None, file_format: str) -> None:
    """Run a named query against the tables in a data directory."""
    spark = build_session()
    with own_scratch(spark):
        _write_or_show(QUERIES[name](spark, data_dir), output, file_format)


def _run_sql(
    statement: str, data_dir: str, output: str | None, file_format: str
) -> None:
    """Run a SQL statement against the tables in a data directory and the derived visit views."""
    spark = build_session()
    register_views(spark, data_dir)
    _write_or_show(spark.sql(statement), output, file_format)


def _export(
    command: str, output_dir: str, output: str | None, file_format: str
) -> None:
    """Export the current snapshot of a table maintained by a job or stream."""
    spark = build_session()
    with own_scratch(spark):
        _write_or_show(_READERS[command](spark, output_dir), output, file_format)


def _write_or_show(df: DataFrame, output: str | None, file_format: str) -> None:
    if output:
        df.write.option("header", True).save(output, format=file_format)
    else:
        df.show(truncate=False)


def _run_job(job: Callable, json_log: bool = False, **arguments) -> None:
    spark = build_session()
    for name in arguments.keys() & _TABLES:
        arguments[name] = _read_batch_input(spark, name, arguments[name], json_log)
    if "spark" in inspect.signature(job).parameters:
        arguments["spark"] = spark
    with own_scratch(spark):
        job(**arguments)


def _run_stream(
    start: Callable, batch_bytes: int | None, json_log: bool = False, **arguments
) -> None:
    spark = build_session()
    for name in arguments.keys() & {*_TABLES, "log_files"}:
        read_input = (
            _read_batch_input
            if name == "probes"
            else partial(_read_stream_input, batch_bytes=batch_bytes)
        )
        arguments[name] = read_input(spark, name, arguments[name], json_log)
    await_all(start(**arguments))


def _read_batch_input(
    spark: SparkSession, name: str, path: str, json_log: bool
) -> DataFrame:
    if name == "log" and json_log:
        return to_probe_log(read_log(spark, path))
    return read_table_at(spark, path, _TABLES[name])


def _read_stream_input(
    spark: SparkSession, name: str, path: str, json_log: bool, batch_bytes: int | None
) -> DataFrame:
    if name == "log_files":
        return watch_log(spark, path, batch_bytes)
    if name == "log" and json_log:
        return to_probe_log(watch_log(spark, path, batch_bytes))
    return read_table_stream_at(spark, path, _TABLES[name], batch_bytes)
