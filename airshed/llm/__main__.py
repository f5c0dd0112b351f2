"""Run a predefined corpus query: ``python -m airshed.llm NAME --data FOLDER``."""

from __future__ import annotations

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from airshed.llm.queries import QUERIES
from airshed.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    query_help = "\n".join(
        f"{name}: {query.__doc__}" for name, query in QUERIES.items()
    )
    parser = ArgumentParser(
        prog="airshed.llm",
        epilog=query_help,
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument(
        "--output", help="new folder for the result; without it, rows are printed"
    )
    args = parser.parse_args(argv)
    result_df = QUERIES[args.name](build_session(f"airshed {args.name}"), args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
