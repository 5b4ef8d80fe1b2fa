"""The command line. A job that fails ends the process with a non-zero status."""

import json
import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from tiermap import commands
from tiermap.commands import ACCESS_KEY_ENV_VAR
from tiermap.config import Rules
from tiermap.functions.dates import run_date_or_today
from tiermap.registry import named_queries
from tiermap.session import build_session
from tiermap.sources.lake import Lake
from tiermap.sources.places import CallLimits


def _lake_options(command: ArgumentParser) -> None:
    command.add_argument("--lake", required=True, help="the root folder of the lake")
    command.add_argument(
        "--name", default=Lake.name, help="the prefix of the lake's catalog databases"
    )


def _data_option(command: ArgumentParser) -> None:
    command.add_argument("--data", required=True, help="the folder of input tables")


def _rules_option(command: ArgumentParser) -> None:
    def rules(text: str) -> Rules:
        return Rules(**json.loads(text))

    command.add_argument(
        "--rules",
        type=rules,
        default=Rules(),
        help='overrides, such as {"gold_rating": 4.0}',
    )


def _run_date_argument(command: ArgumentParser) -> None:
    today = run_date_or_today()
    command.add_argument(
        "run_date",
        nargs="?",
        type=run_date_or_today,
        default=today,
        help="YYYY-MM-DD, or else today",
    )


def _lookup_options(command: ArgumentParser) -> None:
    _run_date_argument(command)
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--logs", help="a data folder whose response logs answer the lookups"
    )
    source.add_argument(
        "--fetchers",
        help=f"a module with fetch_search and fetch_details; needs {ACCESS_KEY_ENV_VAR}",
    )
    command.add_argument(
        "--call-tasks",
        type=int,
        default=CallLimits.tasks,
        help="tasks that make live calls",
    )
    command.add_argument(
        "--calls-per-task",
        type=int,
        default=CallLimits.calls_per_task,
        help="at the same time",
    )


def _parts_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--parts",
        action="store_true",
        help="write a folder of CSV parts instead of one file",
    )


def _export_options(command: ArgumentParser) -> None:
    _parts_option(command)
    command.add_argument(
        "--min-rows", type=int, default=1, help="refuse to export a map with fewer rows"
    )


def _format_option(command: ArgumentParser) -> None:
    command.add_argument("--format", choices=["csv", "parquet"], default="parquet")


def _save_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--save",
        help="a new folder for the result as Parquet; without it, some rows are shown",
    )


def build_parser() -> ArgumentParser:
    """The parser of all commands. Each sets `run` to the function in `commands` that carries it out."""
    parser = ArgumentParser(
        prog="tiermap",
        description="Rate, tier, locate and publish a provider directory.",
    )
    subparsers = parser.add_subparsers(required=True)

    def add(
        run: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for add_options in option_groups:
            add_options(command)
        return command

    command = add(
        commands.refresh, _lake_options, _lookup_options, _rules_option, _export_options
    )
    command.add_argument(
        "--seed",
        help="a CSV of providers that stands in when the date has no provider file",
    )
    command.add_argument(
        "--strict", action="store_true", help="fail on invalid coordinates"
    )

    add(commands.import_tables, _lake_options, _data_option)

    command = add(commands.ratings, _rules_option, _parts_option)
    command.add_argument("providers_csv")
    command.add_argument("output_folder")
    _lookup_options(command)

    command = add(commands.details, _lake_options)
    command.add_argument("run_folder")
    _lookup_options(command)

    command = add(commands.load_locations, _lake_options, _run_date_argument)
    command.add_argument("--source", help="load only this source's files")
    command.add_argument(
        "--strict", action="store_true", help="fail on invalid coordinates"
    )

    command = add(commands.backfill, _lake_options, _data_option, _rules_option)
    command.add_argument("run_dates", nargs="+", type=run_date_or_today)

    command = add(commands.backfill_locations, _lake_options, _data_option)
    command.add_argument("run_dates", nargs="+", type=run_date_or_today)

    add(commands.serve, _lake_options, _data_option, _run_date_argument, _rules_option)

    command = add(commands.migrate, _format_option)
    command.add_argument("table")
    command.add_argument("folder")
    command.add_argument(
        "--lake",
        help="the lake whose ratings table it is, if the catalog does not persist",
    )
    command.add_argument(
        "--name", default=Lake.name, help="the prefix of that lake's catalog databases"
    )

    command = add(commands.purge, _format_option, _save_option)
    command.add_argument("snapshots", help="partitioned by run_date")
    command.add_argument("ratings", help="partitioned by source and run_date")
    command.add_argument("locations", help="partitioned by source and run_date")

    command = add(commands.rebuild, _lake_options, _rules_option)
    command.add_argument("archive")
    command.add_argument(
        "run_date", nargs="?", help="YYYY-MM-DD, or else the newest that has providers"
    )

    add(
        commands.publish,
        _lake_options,
        _run_date_argument,
        _rules_option,
        _export_options,
    )

    command = add(commands.merge, _data_option)
    command.add_argument("table", choices=commands.MERGED_TABLES)
    command.add_argument("--folder", required=True, help="the folder of the table")
    _run_date_argument(command)

    command = add(commands.sql, _lake_options, _rules_option, _save_option)
    command.add_argument("statement")

    command = add(commands.scan, _save_option)
    command.add_argument(
        "kind", choices=["providers", "ratings", "locations", "guessed", "schemas"]
    )
    command.add_argument("folder")
    command.add_argument(
        "--lake", help="the lake whose quarantine keeps malformed ratings records"
    )
    command.add_argument(
        "--strict", action="store_true", help="fail on malformed ratings records"
    )

    command = add(commands.stream, _rules_option)
    command.add_argument("job", choices=commands.STREAMS)
    command.add_argument(
        "--inbox", required=True, help="the folder in which files arrive, by table"
    )
    command.add_argument(
        "--folder", required=True, help="the folder for the job's tables and checkpoint"
    )
    command.add_argument("--interval", help="such as '1 minute'")
    command.add_argument(
        "--data",
        help="for provider_map: the data folder with the directory and locations",
    )

    command = add(commands.query, _data_option, _save_option)
    command.add_argument(
        "query",
        choices=sorted(named_queries()),
        metavar="query",
        help="one of: %(choices)s",
    )
    command.add_argument(
        "--output",
        help="where a query that stores tables keeps them; a scratch folder by default",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tiermap").setLevel(logging.INFO)
    args.run(build_session(), args)
