"""CLI entry point: ``python -m roadtoll list`` and ``python -m roadtoll run JOB DATA OUTPUT``."""

import argparse
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from roadtoll import catalog
from roadtoll.session import build_session
from roadtoll.workspace import remove_scratch


def run_job(
    spark: SparkSession, name: str, data_dir: str, output_dir: str, **cleaning
) -> DataFrame:
    """Run a job by name and save its result as Parquet under ``<output_dir>/results/<name>``.

    Keyword arguments override fields of the job's default ``Cleaning``.
    """
    jobs = catalog.discover_jobs()
    if name not in jobs:
        raise ValueError(f"Unknown job {name!r}.")
    job_kwargs = {"output_dir": output_dir} if catalog.writes_files(jobs[name]) else {}
    if cleaning:
        if catalog.get_default_cleaning(jobs[name]) is None:
            raise ValueError(f"The job {name} takes no options for cleaning.")
        job_kwargs["cleaning"] = replace(
            catalog.get_default_cleaning(jobs[name]), **cleaning
        )
    path = f"{output_dir}/results/{name}"
    jobs[name](spark, data_dir, **job_kwargs).write.parquet(path, mode="overwrite")
    return spark.read.parquet(path)


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def main(argv: Sequence[str] | None = None) -> None:
    jobs = catalog.discover_jobs()
    parser = argparse.ArgumentParser(
        prog="roadtoll", description="Analyse road-crash records."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job and its purpose")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument(
        "job", choices=sorted(jobs), metavar="job", help="a name from the list"
    )
    run_parser.add_argument("data_dir", help="the folder that holds the input tables")
    run_parser.add_argument(
        "output_dir", help="the folder for results and published files"
    )
    run_parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set one"
    )
    run_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        help="a Spark setting, as KEY=VALUE",
    )
    run_parser.add_argument(
        "--cleaned", help="an output folder of preprocess_all for an analysis to read"
    )
    run_parser.add_argument(
        "--require", nargs="+", help="the columns that make a person a complete case"
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:28}{catalog.get_job_description(job)}")
        return
    cleaning_args = {"saved_dir": args.cleaned, "required_person_columns": args.require}
    overrides = {
        name: value for name, value in cleaning_args.items() if value is not None
    }
    spark = build_session(args.master, dict(args.conf))
    try:
        run_job(spark, args.job, args.data_dir, args.output_dir, **overrides).show()
    finally:
        remove_scratch(spark)
        spark.stop()
