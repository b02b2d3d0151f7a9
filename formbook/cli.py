"""Command-line interface: ``python -m formbook <job> <data folder> [options]``.

A job's options are its keyword-only parameters, and its help text is its docstring.
"""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import SparkSession

from formbook.catalog import JOBS
from formbook.session import create_cluster_session, create_local_session

OPTION_HELP = {
    "output": "folder for the job's files; without it they last only as long as the application",
    "year": "take only this year's races",
    "years": "take and replace only these years",
    "start": "first day, as yyyyMMdd",
    "end": "last day, as yyyyMMdd",
    "venues": "venue codes 01-10, in the order wanted",
    "through": "the day, as yyyyMMdd, by which a month must be over",
    "file_per": "what one CSV file covers: year, month or day",
    "run_numbers": "the past runs that get columns; without it, a file has all that occur in its year",
    "charset": "decode every page with this, whatever it declares",
    "charset_model": "folder of a model from charset_guess_model, to decode undeclared pages by",
    "max_edits": "how many letters of a label may differ from the one that it is read as",
    "page_folder": "read a mirror of the site instead of the raw_captures table",
    "writes": "how many appends to serve the requests in",
    "windows_charsets": "also honour a page that declares Windows-31J or cp932",
    "dataset": "named, results, payouts or cards",
    "datasets": "any of named, results, payouts and cards; without it, all four",
    "pages_per_step": "how many pages to parse, in whole months of one year, before saving",
    "stop_after": "the last day, as yyyyMMdd, that the first run handles",
    "fetched_before": "the UTC day, as yyyyMMdd, from which captures count as not yet arrived",
    "stop_in_year": "the year in which the first run is stopped",
    "follow": "take in the files added to the table's folder since the last run, instead of replaying it",
    "holdout_year": "the first year that is forecast rather than learnt from",
    "bankroll_yen": "the opening bankroll",
    "stake_share": "the share of the opening bankroll staked on a race",
    "leaders": "how many of the likeliest horses the tickets are made from",
}


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    flag = f"--{option.name.replace('_', '-')}"
    option_type = (
        get_args(option.annotation)[0]
        if isinstance(option.annotation, UnionType)
        else option.annotation
    )
    help_text = OPTION_HELP[option.name] + (
        f" (default: {option.default})" if option.default else ""
    )
    if option_type is bool:
        parser.add_argument(flag, action="store_true", help=help_text)
    elif get_origin(option_type) is Sequence:
        parser.add_argument(
            flag, type=get_args(option_type)[0], nargs="+", help=help_text
        )
    else:
        parser.add_argument(
            flag, type=option_type, default=option.default, help=help_text
        )


def build_parser() -> argparse.ArgumentParser:
    """Return a parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="formbook", description="Extract and analyse horse-racing data."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in JOBS.items():
        doc = re.sub(":func:|`", "", inspect.getdoc(job))
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument("data_dir", help="folder with the input tables")
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result as Parquet instead of showing it",
        )
        for option in _get_job_options(job):
            _add_option(subparser, option)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job specified in ``args`` and save or show its result."""
    job = JOBS[args.job]
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    result_df = job(spark, args.data_dir, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the job in its own Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("formbook").setLevel(logging.INFO)
    app_name = f"formbook {args.job}"
    with (
        create_local_session(app_name, args.local)
        if args.local
        else create_cluster_session(app_name)
    ) as spark:
        run(spark, args)
