"""Run one job from the command line: `python -m cleanmart <job> --data <folder> [options]`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from cleanmart.operators.frames import small_frame
from cleanmart.plans import (
    auditing,
    cleaning,
    forecasts,
    identity,
    ingestion,
    listening,
    normalizing,
    profiling,
    sales,
    streams,
    warehousing,
)
from cleanmart.retail.warehouse import MONTH_KEY
from cleanmart.runtime.session import build_session
from cleanmart.sources.publishing import Publication
from cleanmart.sources.store import FORMAT_OPTIONS, Store

Jobs = dict[str, Callable[..., DataFrame]]

JOB_MODULES = (
    ingestion,
    normalizing,
    cleaning,
    auditing,
    profiling,
    warehousing,
    sales,
    listening,
    identity,
    forecasts,
    streams,
)

# Argument parsers by type annotation. Job parameters of other types are not exposed in the CLI.
OPTION_TYPES = {
    str: str,
    str | None: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}

# Help text for common parameters. Job-specific ones are documented in the job's docstring.
OPTION_HELP = {
    "output": "folder for the tables that the job stores; without it they are not kept",
    "landing": "folder of delivered files, whose sub-folders or names tell their feeds",
    "publish_to": "folder in which each table gets a fixed path",
    "run_time": "the time that the run takes for now (default: this machine's clock)",
    "limit": "how many places to report (default: %(default)s)",
}


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> Jobs:
    """Return jobs by name: the public functions in `modules` that return a DataFrame."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and job.__annotations__.get("return") is DataFrame
        and not name.startswith("_")
    }


def sql(spark: SparkSession, data: str, query: str = "SHOW VIEWS") -> DataFrame:
    """Run an ad hoc SQL query against the tables stored in the `data` folder."""
    for table in Store(spark, data).tables():
        table.register_view()
    return spark.sql(query)


def publish(spark: SparkSession, data: str, publish_to: str = "published") -> DataFrame:
    """Copy the tables stored in the `data` folder to stable paths for external tools to read.

    Returns the stale folders left by earlier runs, for manual cleanup.
    """
    store = Store(spark, data)
    publication = Publication(store, publish_to)
    publication.publish([table.name for table in store.tables()], without=[MONTH_KEY])
    return small_frame(spark, "unused_folder string", zip(publication.leftovers()))


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cleanmart", description="Run one job on Spark."
    )
    now = datetime.now().replace(microsecond=0)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in (
        jobs or {**discover_jobs(), "sql": sql, "publish": publish}
    ).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.formatter_class = argparse.RawDescriptionHelpFormatter
        command.set_defaults(job=job)
        command.add_argument("--data", default=".", help="folder of the input tables")
        command.add_argument(
            "--master", help="Spark master, unless spark-submit names one"
        )
        command.add_argument(
            "--conf", action="append", default=[], metavar="SPARK_SETTING=VALUE"
        )
        command.add_argument(
            "--save", help="new folder for the result, instead of showing it"
        )
        command.add_argument("--format", choices=FORMAT_OPTIONS, default="parquet")
        for param in list(inspect.signature(job).parameters.values())[2:]:
            if param.annotation in OPTION_TYPES:
                command.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    type=OPTION_TYPES[param.annotation],
                    default=now if param.name == "run_time" else param.default,
                    help=OPTION_HELP.get(param.name, "default: %(default)s"),
                )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job, master, save_path, file_format = map(
        options.pop, ["job", "master", "save", "format"]
    )
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cleanmart").setLevel(logging.INFO)
    result_df = job(build_session(master, spark_conf), **options)
    if save_path:
        result_df.write.save(save_path, file_format, **FORMAT_OPTIONS[file_format])
    else:
        result_df.show(50, truncate=60)
