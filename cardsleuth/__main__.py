"""Run the whole application: ``python -m cardsleuth (--data DIR | --csv PATH) --out DIR [--no-graph]``."""

from __future__ import annotations

import argparse

from cardsleuth.plans.etl import landed_transactions
from cardsleuth.plans.run import run_all
from cardsleuth.session import build_session
from cardsleuth.sources.csv_export import FILE_ORDER, read_csv_files


def main() -> None:
    parser = argparse.ArgumentParser(description="Clean, explore, graph and model landed card transactions.")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="folder holding card_txn.parquet")
    source.add_argument("--csv", help="CSV export file, or a folder of them; the cleaned tables are then written as CSV")
    parser.add_argument("--out", required=True, help="shared folder for the outputs")
    parser.add_argument("--no-graph", action="store_true", help="skip the graph stage")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args()
    spark = build_session(args.master)
    if args.csv:
        summary = run_all(read_csv_files(spark, args.csv), args.out, not args.no_graph, order_cols=FILE_ORDER, fmt="csv")
    else:
        summary = run_all(landed_transactions(spark, args.data), args.out, not args.no_graph)
    summary.show(100, truncate=False)


if __name__ == "__main__":
    main()
