"""Run a corpus job on a folder of datasets, and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from partwise.llm import jobs
from partwise.runtime.scratch import discarding_scratch
from partwise.runtime.session import local_settings, start_session

JOBS = (
    jobs.document_languages,
    jobs.exact_duplicates,
    jobs.near_duplicates,
    jobs.repeated_passages,
    jobs.token_counts,
    jobs.source_mix,
    jobs.packed_sequences,
    jobs.similar_vectors,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m partwise.llm", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        subparser.add_argument("data_dir")
        subparser.add_argument("output", help="a new folder")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)

    cores = args.local
    spark = (
        start_session(f"local[{cores}]", local_settings(cores))
        if cores
        else start_session()
    )
    with discarding_scratch():
        args.job(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
