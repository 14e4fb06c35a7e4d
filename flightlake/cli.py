"""Command-line interface. See ``python -m flightlake --help``."""

import argparse
import logging
from collections.abc import Sequence

from flightlake.errors import LakeError
from flightlake.plans import audits, maintenance, runs
from flightlake.plans.lake import Lake
from flightlake.queries.catalog import all_queries
from flightlake.schemas import GOLD_LAYOUTS
from flightlake.session import build_session
from flightlake.sources.snapshots import scan_responses
from flightlake.sources.storage import join_path
from flightlake.streaming.ingest import ingest_stream
from flightlake.streaming.live import compact_logs
from flightlake.streaming.runner import StreamRunner, read_response_stream


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.command(options)
    except LakeError as error:
        raise SystemExit(f"flightlake: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="flightlake", description="An air-traffic data lake."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(command=handler)
        return subparser

    lake_parser = argparse.ArgumentParser(add_help=False)
    lake_parser.add_argument("--lake", required=True, help="the lake's root folder")
    landing_parser = argparse.ArgumentParser(add_help=False, parents=[lake_parser])
    landing_parser.add_argument(
        "--snapshots", required=True, help="a landing folder or a .parquet table"
    )
    landing_parser.add_argument(
        "--one-per-line", action="store_true", help="files hold many responses"
    )
    registry_parser = argparse.ArgumentParser(add_help=False)
    registry_parser.add_argument(
        "--registry", required=True, help="CSV files or a .parquet table"
    )

    run_parser = add_command("run", _run, landing_parser, registry_parser)
    run_parser.add_argument(
        "--layout", choices=GOLD_LAYOUTS, default="all", help="the columns of Gold"
    )
    add_command("audit", _audit, landing_parser, registry_parser)
    add_command("bulk", _bulk, landing_parser, registry_parser)
    add_command("ingest", _ingest, landing_parser).add_argument(
        "--every", help='keep running, e.g. "5 minutes"'
    )
    add_command("status", _status, lake_parser)
    add_command("compact", _compact, lake_parser)
    add_command("queries", _list_queries)
    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="the folder of the raw tables"
    )
    query_parser.add_argument(
        "--output", help="a new folder for the result; without it, rows are shown"
    )
    return parser


def _run(options: argparse.Namespace) -> None:
    """Load what is new and rebuild Gold."""
    runs.run_pipeline(*_resolve_run_inputs(options), layout=options.layout)


def _audit(options: argparse.Namespace) -> None:
    """Load, audit, export and show the headline figures."""
    runs.run_audited(*_resolve_run_inputs(options)).show(vertical=True, truncate=False)


def _bulk(options: argparse.Namespace) -> None:
    """Append snapshots without looking for repeats, and export the compact Gold."""
    runs.run_compact(*_resolve_run_inputs(options))


def _ingest(options: argparse.Namespace) -> None:
    """Stream landed snapshots into Bronze and Silver."""
    spark = build_session()
    responses = read_response_stream(
        spark, options.snapshots, one_per_line=options.one_per_line
    )
    runner = StreamRunner(
        join_path(options.lake, "checkpoints", "ingest"), options.every
    )
    ingest_stream(responses, Lake.at(spark, options.lake), runner).awaitTermination()


def _status(options: argparse.Namespace) -> None:
    """Show the size of each table, and the hours in which the layers are out of step."""
    lake = Lake.at(build_session(), options.lake)
    audits.table_inventory(lake).show()
    audits.reconcile(lake).filter("NOT in_step").orderBy("snapshot_hour").show(100)


def _compact(options: argparse.Namespace) -> None:
    """Merge small files of states and shorten the live tables. No job may write meanwhile."""
    lake = Lake.at(build_session(), options.lake)
    for table in (lake.bronze_states, lake.silver_states):
        print(f"{table.path}: rewrote {len(maintenance.compact(table))} hours")
    compact_logs(lake)


def _list_queries(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in all_queries().items():
        print(f"{name:28} {query.__doc__}")


def _query(options: argparse.Namespace) -> None:
    """Run a named query on raw tables."""
    result = all_queries()[options.name](build_session(), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _resolve_run_inputs(
    options: argparse.Namespace,
) -> tuple[Lake, runs.Input, runs.Input]:
    spark = build_session()
    responses = scan_responses(
        spark, options.snapshots, one_per_line=options.one_per_line
    )
    return Lake.at(spark, options.lake), responses, options.registry
