"""Command-line interface that runs a job on a data directory and writes its results to an output directory."""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyfork.jobs import JOBS
from tallyfork.plans.catalog import open_ledger
from tallyfork.plans.ledger import Ledger
from tallyfork.plans.stage_files import in_reading_order
from tallyfork.reports.analysts import run_sql
from tallyfork.rules import DEFAULT_RULES, Rules
from tallyfork.session import build_session
from tallyfork.sources.results import Results


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job and print the first rows of its result."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyfork").setLevel(logging.INFO)
    spark = build_session(options.pop("master"))
    job_name = options.pop("job")
    result_df = (
        run_query_file(spark, **options)
        if job_name == "sql"
        else run_job(spark, job_name, **options)
    )
    result_df.show(truncate=40)


def run_query_file(
    spark: SparkSession, file: Path, data_dir: str, output_dir: str, rules: Rules
) -> DataFrame:
    """Run a SQL file against the library's functions and save the result under the file's name.

    Uses the catalog in the output directory.
    """
    store = Results(spark, output_dir)
    query = file.read_text(encoding="utf-8")
    return store.save(
        f"queries/{file.stem}",
        run_sql(spark, open_ledger(data_dir, store, rules), query),
    )


def run_job(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output_dir: str,
    csv: bool = False,
    **options: Any,
) -> DataFrame:
    """Run a job, using the catalog in the output directory by default.

    If the job does not write its own output, its result is saved under the job name.
    """
    job = JOBS[name]
    store = Results(spark, output_dir)
    parameters = inspect.signature(job).parameters
    if "catalog_dir" in parameters:
        options.setdefault("catalog_dir", output_dir)
    if "output_dir" in parameters:
        result_df = job(spark, data_dir, output_dir, **options)
    else:
        result_df = store.save(name, job(spark, data_dir, **options))
    if csv:
        ledger = Ledger.open(spark, data_dir, options.get("rules", DEFAULT_RULES))
        store.save_csv(f"{name}_as_csv", in_reading_order(result_df, ledger))
    return result_df


def _load_rules_file(path: str) -> Rules:
    try:
        return Rules.from_settings(
            tomllib.loads(Path(path).read_text(encoding="utf-8"))
        )
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


_OPTION_TYPES = {
    "int": int,
    "float": float,
    "Decimal": Decimal,
    "Fraction": Fraction,
    "date": date.fromisoformat,
    "datetime": datetime.fromisoformat,
}


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="tallyfork", description="Finance jobs for restaurant delivery orders."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)

    def add_command(name: str, description: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data",
            dest="data_dir",
            required=True,
            help="folder with the input tables",
        )
        subparser.add_argument(
            "--output", dest="output_dir", required=True, help="folder for the results"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        return subparser

    command = add_command("sql", inspect.getdoc(run_query_file))
    command.add_argument("file", type=Path, help="file with one query")
    command.add_argument(
        "--rules",
        type=_load_rules_file,
        default=DEFAULT_RULES,
        help="TOML file of settings",
    )
    for name, job in JOBS.items():
        command = add_command(name, inspect.getdoc(job))
        command.add_argument(
            "--csv",
            action="store_true",
            help=f"also store the result as CSV, in {name}_as_csv",
        )
        for parameter in inspect.signature(job).parameters.values():
            flag = f"--{parameter.name.replace('_', '-')}"
            type_name = parameter.annotation.removesuffix(" | None")
            if type_name == "Rules":
                command.add_argument(
                    flag,
                    type=_load_rules_file,
                    default=parameter.default,
                    help="TOML file of settings",
                )
            elif type_name in _OPTION_TYPES:
                command.add_argument(
                    flag,
                    type=_OPTION_TYPES[type_name],
                    default=parameter.default,
                    help="default: %(default)s",
                )
    return parser
