"""The command line: one subcommand per job, with an option for each of its keyword arguments."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import astuple
from datetime import date
from pathlib import Path

from tillcast.jobs import JOBS
from tillcast.models.demand import ForestSettings
from tillcast.session import build_session
from tillcast.sources.database import Database, DatabaseSources, extract_sources
from tillcast.sources.mapping import SourceMapping, load_mapped_sources
from tillcast.storage.warehouse import DestinationSpec


def numbers(text: str) -> list[int]:
    """Read a list of numbers and inclusive ranges, such as `2-8,15`."""
    bounds = (part.partition("-") for part in text.split(",") if part)
    return [
        n
        for first, _, last in bounds
        for n in range(int(first), int(last or first) + 1)
    ]


def dates(text: str) -> list[date]:
    return [date.fromisoformat(part) for part in text.split(",")]


def names(text: str) -> list[str]:
    return text.split(",")


def forest(text: str) -> ForestSettings:
    tree_count, max_depth, *split_rule = text.split(",")
    return ForestSettings(int(tree_count), int(max_depth), *split_rule)


def destination(text: str) -> DestinationSpec:
    return Database(**_read_json(text)) if text.endswith(".json") else text


def databases(path: str) -> tuple[Database, Database]:
    described = _read_json(path)
    return Database(**described["warehouse"]), Database(**described["tracker"])


def mapping(path: str) -> SourceMapping:
    return SourceMapping(**_read_json(path))


# How an option of each type is written; all others are folders.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int, "metavar": "N"},
    float: {"type": float, "metavar": "X"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    date | None: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    str: {"metavar": "NAME"},
    Sequence[int]: {"type": numbers, "metavar": "N-M,K"},
    Sequence[str]: {"type": names, "metavar": "NAME,NAME"},
    Sequence[date] | None: {"type": dates, "metavar": "DATE,DATE"},
    ForestSettings: {"type": forest, "metavar": "TREES,DEPTH[,RULE]"},
    DestinationSpec: {
        "type": destination,
        "metavar": "FOLDER|catalog:NAME|DATABASE.json",
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillcast", description="Demand and repricing jobs."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")

    def add_command(job: Callable) -> argparse.ArgumentParser:
        text = inspect.getdoc(job)
        summary = text.splitlines()[0].replace("%", "%%")
        return commands.add_parser(job.__name__, help=summary, description=text)

    extract = add_command(extract_sources)
    extract.add_argument(
        "databases", type=databases, help="JSON file with a warehouse and a tracker"
    )
    extract.add_argument("output", help="folder to copy the source tables to")

    load = add_command(load_mapped_sources)
    load.add_argument("source", help="folder with the warehouse's own tables")
    load.add_argument(
        "mapping", type=mapping, help="JSON file with its relations and columns"
    )
    load.add_argument("output", help="folder to write the standard tables to")

    for job in JOBS.values():
        command = add_command(job)
        command.add_argument(
            "source", help="folder with tables as NAME.parquet, or DATABASES.json"
        )
        command.add_argument(
            "--result", metavar="FOLDER", help="new folder for the returned rows"
        )
        for option in inspect.signature(job).parameters.values():
            if option.kind is option.KEYWORD_ONLY:
                # A forgotten run day must not publish prices for some other day.
                required = option.name == "run_day"
                command.add_argument(
                    f"--{option.name.replace('_', '-')}",
                    required=required,
                    default=option.default,
                    help=(
                        "required"
                        if required
                        else f"default: {_format_default(option.default)}"
                    ),
                    **_ARGPARSE_KWARGS_BY_TYPE.get(
                        option.annotation, {"metavar": "FOLDER"}
                    ),
                )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(arguments))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)
    spark, name = build_session(), options.pop("job")
    if name == extract_sources.__name__:
        extract_sources(spark, *options["databases"], options["output"])
        return
    if name == load_mapped_sources.__name__:
        load_mapped_sources(spark, **options)
        return
    if options["source"].endswith(".json"):
        options["source"] = DatabaseSources(spark, *databases(options["source"]))
    result_folder = options.pop("result")
    result = JOBS[name](spark, **options)
    if result_folder:
        result.write.parquet(result_folder)
    else:
        result.show(truncate=40)


def _read_json(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _format_default(default: object) -> str:
    """A default value the way it would be typed."""
    if isinstance(default, range):
        return f"{default[0]}-{default[-1]}"
    if isinstance(default, ForestSettings):
        default = astuple(default)
    return ",".join(map(str, default)) if isinstance(default, tuple) else str(default)
