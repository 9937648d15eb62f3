"""Run one corpus job over a data folder, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from studylake.catalog import discover_jobs
from studylake.llm import queries
from studylake.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    jobs = discover_jobs(queries)
    parser = argparse.ArgumentParser(
        prog="python -m studylake.llm", description=__doc__
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    jobs[args.job](spark or build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
