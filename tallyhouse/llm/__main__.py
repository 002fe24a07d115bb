"""Command-line entry point: `python -m tallyhouse.llm <job> DATA_DIR OUTPUT`."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from tallyhouse.llm import queries
from tallyhouse.session import build_session

JOBS = [
    queries.document_languages,
    queries.document_licences,
    queries.document_fingerprints,
    queries.near_duplicate_classes,
    queries.repeated_passages,
    queries.benchmark_overlap,
    queries.personal_data,
    queries.language_model_scores,
    queries.packed_sequences,
    queries.token_matrices,
]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result as Parquet."""
    parser = ArgumentParser(
        prog="tallyhouse.llm", description="Prepare a corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        subparser.add_argument(
            "data_dir", metavar="DATA_DIR", help="holds documents.parquet"
        )
        subparser.add_argument(
            "output", metavar="OUTPUT", help="a new folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
