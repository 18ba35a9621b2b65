"""CLI entry point: ``python -m roadtoll.llm JOB DATA OUTPUT``."""

import argparse

from roadtoll.llm.batches import CORPUS_CONF
from roadtoll.llm.jobs import JOBS
from roadtoll.session import build_session
from roadtoll.workspace import remove_scratch


def main() -> None:
    parser = argparse.ArgumentParser(
        prog="roadtoll.llm", description="Report on a text corpus."
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    parser.add_argument("output_dir", help="a new folder for the result, as Parquet")
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set one"
    )
    args = parser.parse_args()

    spark = build_session(args.master, CORPUS_CONF)
    try:
        JOBS[args.job](spark, args.data_dir).write.parquet(args.output_dir)
    finally:
        remove_scratch(spark)
        spark.stop()


if __name__ == "__main__":
    main()
