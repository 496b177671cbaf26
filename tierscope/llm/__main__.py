"""CLI entry point for the training-data jobs: `python -m tierscope.llm JOB --tables DIR --save DIR`."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from tierscope.llm.jobs import JOBS
from tierscope.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job. `argv` defaults to the command-line arguments."""
    parser = ArgumentParser(
        prog="python -m tierscope.llm",
        description="Prepare text for training language models.",
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--tables",
            metavar="DIR",
            required=True,
            help="folder that holds <table>.parquet",
        )
        subparser.add_argument(
            "--save",
            metavar="DIR",
            required=True,
            help="new folder for the result, as Parquet",
        )
        subparser.add_argument(
            "--master", help="where to run, if spark-submit does not say"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(args.master), args.tables).write.parquet(args.save)


if __name__ == "__main__":
    main()
