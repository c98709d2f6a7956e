"""Run a built-in corpus job and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from playtally.llm import queries
from playtally.session import build_session

JOBS = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m playtally.llm", description=__doc__
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--tables", required=True, help="folder of <table>.parquet")
    parser.add_argument("--target", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](
        SparkSession.getActiveSession() or build_session(), args.tables
    ).write.parquet(args.target)


if __name__ == "__main__":
    main()
