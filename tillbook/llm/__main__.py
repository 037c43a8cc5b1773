"""Run a report on a corpus folder and write it as Parquet."""

import argparse
from collections.abc import Sequence

from tillbook.llm import queries
from tillbook.session import build_session, local_session

REPORTS = (
    queries.page_texts,
    queries.toxicity_scores,
    queries.near_duplicates,
    queries.chunk_dedup,
    queries.suffix_array_dedup,
    queries.benchmark_contamination,
    queries.token_counts,
    queries.sequence_packing,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report selected on the command line."""
    parser = argparse.ArgumentParser(prog="tillbook.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="report")
    for report in REPORTS:
        subparser = subparsers.add_parser(report.__name__, help=report.__doc__)
        subparser.set_defaults(report=report)
        subparser.add_argument("corpus", help="folder of Parquet tables")
        subparser.add_argument("output", help="new folder to write the result to")
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
    args = parser.parse_args(argv)
    spark = local_session(args.local) if args.local else build_session()
    args.report(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
