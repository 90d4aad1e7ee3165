"""Command-line entry point for schedulers: ``python -m meterbook {run,backfill,resume,retry,compact} --help``."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from meterbook.plans import maintenance, runs
from meterbook.plans.load import NothingLoadedError, retry_skipped
from meterbook.session import build_session
from meterbook.sources.store import Store

log = logging.getLogger("meterbook")


def _build_parser() -> argparse.ArgumentParser:
    store_parser = argparse.ArgumentParser(add_help=False)
    store_parser.add_argument(
        "--store", required=True, help="the folder that holds the tables"
    )

    lookup_parser = argparse.ArgumentParser(add_help=False, parents=[store_parser])
    lookup_parser.add_argument("--lookup-csv", help="the payment code list")
    lookup_parser.add_argument(
        "--waive",
        dest="waived",
        nargs=3,
        action="append",
        default=[],
        metavar=("TABLE", "COLUMN", "CHECK"),
        help="only record this check if it fails",
    )

    load_parser = argparse.ArgumentParser(add_help=False, parents=[lookup_parser])
    load_parser.add_argument(
        "--source", required=True, help="the folder of monthly trip files"
    )
    load_parser.add_argument(
        "--start", required=True, help="the first pickup date to load"
    )
    load_parser.add_argument(
        "--end", required=True, help="the last pickup date to load"
    )
    load_parser.add_argument(
        "--fleets", nargs="+", help="yellow, green or both (default: yellow)"
    )
    load_parser.add_argument(
        "--keep-going",
        dest="blocking",
        action="store_false",
        help="only record failed checks",
    )

    parser = argparse.ArgumentParser(
        prog="meterbook", description="Load, clean, check and report taxi trips."
    )
    commands = parser.add_subparsers(required=True)
    run_parser = commands.add_parser(
        "run",
        parents=[load_parser],
        help="load a window and bring all tables up to date",
    )
    run_parser.add_argument(
        "--full-refresh", action="store_true", help="replace all ingested history"
    )
    run_parser.set_defaults(job=runs.run)
    commands.add_parser(
        "backfill", parents=[load_parser], help="run month by month"
    ).set_defaults(job=runs.backfill)
    commands.add_parser(
        "resume", parents=[lookup_parser], help="restart the latest run"
    ).set_defaults(job=runs.resume)
    commands.add_parser(
        "retry", parents=[store_parser], help="ingest files that were skipped"
    ).set_defaults(job=retry_skipped)
    commands.add_parser(
        "compact", parents=[store_parser], help="collapse replayed rows"
    ).set_defaults(job=maintenance.compact)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 if the request is rejected, nothing is loaded or a check fails."""
    args = vars(_build_parser().parse_args(argv))
    job = args.pop("job")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        job(**args | {"store": Store(build_session(), args["store"])})
    except (
        ValueError,
        LookupError,
        AnalysisException,
        NothingLoadedError,
        runs.ChecksFailedError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
