"""Command-line interface for the corpus reports."""

import argparse
from collections.abc import Sequence

from stowline.llm.queries import REPORTS
from stowline.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    reports = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser(
        "stowline.llm", description="Run one report on a corpus."
    )
    parser.add_argument("name", choices=reports)
    parser.add_argument(
        "--data", required=True, help="folder that holds <table>.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    reports[args.name](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
