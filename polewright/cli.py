"""The command line: run the prediction job from a settings file, or run a ready-made query."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import asdict

from polewright.errors import MissingDataError, SchemaError, SettingsError
from polewright.plans.predict import run_from_feed, run_pipeline
from polewright.queries import catalog
from polewright.runtime.session import start_session
from polewright.settings import RunSettings
from polewright.sources.session_store import SessionStore
from polewright.sources.tables import (
    TIMING_TABLES,
    TimingTables,
    check_schemas,
    read_table,
)


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("polewright").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (SettingsError, MissingDataError, SchemaError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _run_predict_command(arguments: argparse.Namespace) -> None:
    settings = RunSettings.from_file(arguments.settings)
    spark = start_session(arguments.master)
    check_schemas(
        spark,
        arguments.data,
        [*TIMING_TABLES, *(["session_feed"] if arguments.store else [])],
    )
    tables = TimingTables.read(spark, arguments.data)
    if arguments.store:
        feed = read_table(spark, arguments.data, "session_feed")
        run = run_from_feed(
            tables, feed, SessionStore(spark, arguments.store), settings
        )
    else:
        run = run_pipeline(tables, settings)
    print(json.dumps(asdict(run.scores)))


def _run_query_command(arguments: argparse.Namespace) -> None:
    query = catalog()[arguments.name]
    options = {"output_dir": arguments.output_dir} if arguments.output_dir else {}
    if options and "output_dir" not in inspect.signature(query).parameters:
        raise SettingsError(
            f"{arguments.name} writes no outputs of its own; use --result to keep its rows"
        )
    result = query(start_session(arguments.master), arguments.data, **options)
    if arguments.result:
        result.write.parquet(arguments.result)
    else:
        result.show(truncate=40)


def _list_queries(arguments: argparse.Namespace) -> None:
    for name, query in catalog().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    common_parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )

    parser = argparse.ArgumentParser(prog="polewright", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    predict_parser = subparsers.add_parser(
        "predict", parents=[common_parser], help="run the whole prediction job"
    )
    predict_parser.add_argument(
        "settings", help="YAML or JSON file, laid out like settings.example.yaml"
    )
    predict_parser.add_argument(
        "--store",
        help="session store to update from the feed first, and to predict from",
    )
    predict_parser.set_defaults(command=_run_predict_command)

    query_parser = subparsers.add_parser(
        "query", parents=[common_parser], help="run a ready-made query"
    )
    query_parser.add_argument(
        "name",
        choices=catalog(),
        metavar="name",
        help="one of the names that `list` prints",
    )
    query_parser.add_argument(
        "--result",
        help="new Parquet folder for the rows; without it, the first are printed",
    )
    query_parser.add_argument(
        "--output-dir", help="folder for the query's own tables and files"
    )
    query_parser.set_defaults(command=_run_query_command)

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        command=_list_queries
    )
    return parser
