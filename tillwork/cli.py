"""Run any job from the command line: ``python -m tillwork JOB DATA_DIR [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType, NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from tillwork.operators.baskets import jobs as baskets
from tillwork.operators.browsing import jobs as browsing
from tillwork.operators.catalog import jobs as catalog
from tillwork.operators.customers import jobs as customers
from tillwork.operators.estimates import jobs as estimates
from tillwork.operators.inventory import jobs as inventory
from tillwork.operators.layout import jobs as layout
from tillwork.operators.loading import jobs as loading
from tillwork.operators.maintenance import jobs as maintenance
from tillwork.operators.models import jobs as models
from tillwork.operators.quality import jobs as quality
from tillwork.operators.reports import jobs as reports
from tillwork.session import build_session
from tillwork.streaming import jobs as streaming

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(
    *(loading, quality, maintenance, layout, browsing, reports),
    *(customers, catalog, inventory, baskets, estimates, models, streaming),
)


def main(
    argv: Sequence[str] | None = None, jobs: Jobs = JOBS, prog: str = "tillwork"
) -> None:
    args = vars(_build_parser(jobs, prog).parse_args(argv))
    job = jobs[args.pop("job")]
    result_dir = args.pop("result_dir")
    show_rows = args.pop("show")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillwork").setLevel(logging.INFO)
    spark = build_session(
        settings=dict(setting.partition("=")[::2] for setting in args.pop("conf"))
    )
    result_df = job(spark, args.pop("data_dir"), **args)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(show_rows, truncate=40)


def _build_parser(jobs: Jobs, prog: str) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and options derived from the job's signature."""
    parser = argparse.ArgumentParser(
        prog=prog, description="Run a Spark job on the tables in a folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="folder with the input tables and feeds, or a warehouse"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argument_options(parameter)
            )
        subparser.add_argument(
            "--result-dir", help="write the whole result to this new folder as Parquet"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print otherwise",
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def _argument_options(parameter: inspect.Parameter) -> dict[str, object]:
    arg_types = (
        get_args(parameter.annotation)
        if isinstance(parameter.annotation, UnionType)
        else [parameter.annotation]
    )
    arg_type = arg_types[0]
    empty_as_none = NoneType in arg_types and parameter.default is not None

    def convert(text: str) -> object:
        try:
            return None if empty_as_none and not text else arg_type(text)
        except (ValueError, ArithmeticError):
            raise argparse.ArgumentTypeError(
                f"{text!r} is not a valid {arg_type.__name__.lower()}"
            ) from None

    if parameter.default is parameter.empty:
        return {"type": convert, "required": True}
    options = {
        "default": parameter.default,
        "help": "default: %(default)s" + ("; '' for any" if empty_as_none else ""),
    }
    if arg_type is bool:
        return options | {"action": argparse.BooleanOptionalAction}
    if get_origin(arg_type) is list:
        return options | {"nargs": "+"}
    return options | {"type": convert}
