"""Command line: ``python -m tabulo enrich (--data DIR | --accidents DIR --surveys DIR) --out DIR``
runs the road ETL job on the delivery tables or on folders of CSV files."""

from __future__ import annotations

import argparse
import logging

from tabulo.plans.road import run_enrichment
from tabulo.sources.csv_folder import deliveries_from_csv_folders
from tabulo.session import build_session
from tabulo.sources.deliveries import Deliveries


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tabulo")
    sub = parser.add_subparsers(dest="command", required=True)
    enrich = sub.add_parser("enrich", help="enrich accidents with road surveys and publish CSV")
    enrich.add_argument("--data", help="folder with the source_files, accident_rows and survey_rows tables")
    enrich.add_argument("--accidents", help="folder of accident CSV files (with --surveys, instead of --data)")
    enrich.add_argument("--surveys", help="folder of road-survey CSV files")
    enrich.add_argument("--encoding", default="ISO-8859-1", help="encoding of CSV files without a byte-order mark")
    enrich.add_argument("--out", required=True, help="folder to publish the CSV run under")
    enrich.add_argument("--sql-nulls", action="store_true", help="null keys never match")
    enrich.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if not args.data and not (args.accidents and args.surveys):
        parser.error("give --data, or --accidents and --surveys")
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    spark = build_session(args.master)
    if args.data:
        deliveries = Deliveries.from_parquet(spark, args.data)
    else:
        deliveries = deliveries_from_csv_folders(spark, args.accidents, args.surveys, args.encoding)
    run_enrichment(deliveries, args.out, match_nulls=not args.sql_nulls)


if __name__ == "__main__":
    main()
