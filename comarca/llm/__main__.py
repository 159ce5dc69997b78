"""Run a corpus job and store its result: ``python -m comarca.llm JOB --data DATA --out OUT``."""

import argparse
import inspect
from collections.abc import Sequence

from comarca.folders import Folder
from comarca.llm import queries
from comarca.session import build_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(queries, inspect.isfunction)
    if job.__module__ == queries.__name__
    and "data_dir" in inspect.signature(job).parameters
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, write its result as Parquet to a new directory and show the first rows."""
    parser = argparse.ArgumentParser(prog="comarca.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--data", required=True, help="folder with the input tables")
    parser.add_argument("--out", required=True, help="new folder for the result")
    parser.add_argument("--master", help="Spark master, such as local[8]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if Folder(spark, args.out).has("."):
        parser.error(f"{args.out} exists already; choose another output folder.")
    JOBS[args.job](spark, args.data).write.parquet(args.out)
    spark.read.parquet(args.out).show(truncate=60)


if __name__ == "__main__":
    main()
