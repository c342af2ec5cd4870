"""Command-line interface: ``python -m cardsieve JOB DATA [options]``. Options map to the job's keyword arguments."""

import argparse
import inspect
import json
import logging
import types
import typing
from collections.abc import Callable, Sequence
from pathlib import Path

from cardsieve.catalog import MODULES, discover_jobs
from cardsieve.session import start_session
from cardsieve.sources.workspace import temporary_tables

_OPTION_HELP = {
    "out": "folder for the job's tables and reports",
    "models": "folder of the saved models and scaler; DATA unless given",
    "threshold": "flag from this probability up; by default the one saved with the model",
    "every": 'keep running and look for new files this often, such as "30 seconds"',
    "params": "boosting parameters, as a JSON object or @FILE",
    "space": "parameter ranges that replace the standard ones, as a JSON object or @FILE",
}


def build_parser(
    modules: Sequence[types.ModuleType] = MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cardsieve", description="Run a Spark job on a folder of tables."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        command.set_defaults(job=job)
        command.add_argument(
            "data",
            metavar="DATA",
            help="folder of the input tables, or the files to import",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                command.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    type=_get_argument_parser(parameter.annotation),
                    default=parameter.default,
                    help=_OPTION_HELP.get(parameter.name, "default: %(default)s"),
                )
        command.add_argument(
            "--result",
            metavar="PATH",
            help="store the returned rows as a new Parquet table",
        )
        command.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=40,
            help="rows to print; default: %(default)s",
        )
        command.add_argument(
            "--master", help="Spark master URL, unless spark-submit sets it"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[types.ModuleType] = MODULES
) -> None:
    options = vars(build_parser(modules).parse_args(argv))
    job, master, result_path, rows_to_show = (
        options.pop(name) for name in ("job", "master", "result", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cardsieve").setLevel(logging.INFO)
    spark = start_session(master)
    with temporary_tables(spark):
        result_df = job(spark, **options)
        if result_path:
            result_df.write.parquet(result_path)
            result_df = spark.read.parquet(result_path)
        result_df.show(rows_to_show, truncate=False)


def _get_argument_parser(annotation: type) -> Callable[[str], object]:
    arg_type = (
        typing.get_args(annotation)[0]
        if isinstance(annotation, types.UnionType)
        else annotation
    )
    return arg_type if arg_type in (str, int, float) else _parse_json_argument


def _parse_json_argument(text: str) -> object:
    return json.loads(Path(text[1:]).read_text() if text.startswith("@") else text)
