"""CLI for the corpus jobs: ``python -m eyescreen.llm JOB --data FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from eyescreen.llm import jobs
from eyescreen.runtime import build_session

JOBS = (
    jobs.document_quality,
    jobs.document_languages,
    jobs.near_duplicate_groups,
    jobs.repeated_word_windows,
    jobs.repeated_byte_strings,
    jobs.personal_data,
    jobs.source_mix,
    jobs.token_counts,
    jobs.token_round_trip,
    jobs.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="eyescreen.llm", description="Reports on a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0]
        )
        subparser.add_argument(
            "--data", required=True, help="the folder that holds the input table"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result, as Parquet"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(f"eyescreen {args.job.__name__}"), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
