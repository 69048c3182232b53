"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tidyacre.jobs import all_jobs
from tidyacre.session import build_session
from tidyacre.sources.sinks import write_table

Jobs = Mapping[str, Callable[..., DataFrame]]

OPTION_HELP = {
    "alpha": "significance level",
    "best": "number of features to select",
    "bins": "number of bins",
    "buckets": "number of parts of a new stored table; aim for about a gigabyte in each",
    "cache": "folder of the CSV cache",
    "column_share": "share of the rows in which a column needs a value",
    "count": "how many to return",
    "date_formats": "datetime patterns to try, in order",
    "files_per_batch": "most files in one micro-batch",
    "iterations": "number of k-means iterations",
    "k": "number of clusters",
    "max_categories": "most values that may get a dummy column",
    "max_cells": "most cells in the grid that summarises the points",
    "missing": "texts that stand for a missing value",
    "model": "folder of a saved model, to use without refitting",
    "output": "folder for this job's tables; otherwise a new one under spark.checkpoint.dir",
    "query": "SQL to run instead of the usual acquisition",
    "reach": "distance of the fences from the quartiles, in interquartile ranges",
    "refresh": "read the source and rewrite the cache",
    "row_share": "share of the columns in which a row needs a value",
    "scale": "min-max scale the measures on train",
    "seed": "seed of the draw",
    "share": "least share of its column that a value must have",
    "since": "first day of the delivery",
    "use_cache": "read the cache if it is complete",
}


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidyacre",
        description="Acquire, profile, clean, split, scale and cluster tables.",
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in (jobs or all_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "source", help="folder of Parquet or CSV tables, or a JDBC URL"
        )
        subparser.add_argument(
            "--result", help="also store the returned rows as Parquet here"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
        _add_job_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Parse the arguments and run the selected job. `jobs` defaults to all table jobs."""
    jobs = jobs or all_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    name, source, result, show = (
        options.pop(key) for key in ("job", "source", "result", "show")
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tidyacre").setLevel(logging.INFO)
    df = jobs[name](build_session(), source, **options)
    if result:
        df = write_table(df, result)
    if show:
        df.show(show)


def _add_job_options(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    hints = typing.get_type_hints(job)
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        hint = hints[parameter.name]
        value_type = (typing.get_args(hint) or [hint])[0]
        if value_type is bool:
            option_kwargs = {"action": argparse.BooleanOptionalAction}
        else:
            option_kwargs = {
                "type": date.fromisoformat if value_type is date else value_type
            }
        if typing.get_origin(hint) is Sequence:
            option_kwargs["nargs"] = "+"
        help_suffix = (
            "" if parameter.default is None else f" (default: {parameter.default})"
        )
        subparser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            default=parameter.default,
            help=OPTION_HELP.get(parameter.name, "") + help_suffix,
            **option_kwargs,
        )
