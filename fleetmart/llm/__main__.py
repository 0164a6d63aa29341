"""Run a corpus query over a folder of source tables and write its whole result as Parquet."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from fleetmart.llm import queries
from fleetmart.session import build_session

QUERIES = (
    queries.substring_dedup,
    queries.exact_dedup,
    queries.near_duplicate_classes,
    queries.url_verdicts,
    queries.personal_data_spans,
    queries.source_mix,
    queries.embedding_neighbours,
    queries.token_counts,
    queries.language_predictions,
    queries.piece_round_trips,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="fleetmart.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        command = commands.add_parser(query.__name__, help=inspect.getdoc(query))
        command.set_defaults(query=query)
        command.add_argument(
            "--data", required=True, help="folder of the source tables"
        )
        command.add_argument(
            "--output", required=True, help="new folder for the result"
        )
    args = parser.parse_args(argv)
    args.query(
        build_session(f"fleetmart {args.query.__name__}"), args.data
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
