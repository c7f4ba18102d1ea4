"""Command line: run the layered batch job.

    python -m ledgerline --raw <folder> [--format csv|parquet] (--contract <file.json> |
        --rules <rule table folder> --suite <name>) --out <folder> [--strict] [--run-name <name>]

Exit status 0 when the run finished (a failed contract is logged and, unless ``--strict``, does
not stop the run), 1 when the input is missing or a strict run stopped on a failed contract.
"""

from __future__ import annotations

import argparse
import logging
import sys

from ledgerline.plans.layers import run_batch
from ledgerline.quality.rules import ContractNotFoundError, suite_from_json, suite_from_table
from ledgerline.session import local_session
from ledgerline.sources.files import InputNotFoundError


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerline", description="Run the layered batch job.")
    parser.add_argument("--raw", required=True, help="raw input folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--contract", help="JSON contract file")
    parser.add_argument("--rules", help="rule table (Parquet folder)")
    parser.add_argument("--suite", default="raw_transactions_v1")
    parser.add_argument("--out", required=True, help="output root folder")
    parser.add_argument("--strict", action="store_true", help="stop before Silver on a failed contract")
    parser.add_argument("--run-name", default="run_001")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")

    spark = local_session("ledgerline-batch")
    suite = args.suite
    try:
        if args.contract:
            suite, rules = suite_from_json(args.contract)
        elif args.rules:
            rules = suite_from_table(spark.read.parquet(args.rules), suite)
        else:
            parser.error("give --contract or --rules")
    except ContractNotFoundError as exc:
        logging.error("contract not found: %s", exc)
        rules = None
    try:
        result = run_batch(spark, args.raw, rules, args.out, suite_name=suite,
                           run_name=args.run_name, strict=args.strict, raw_format=args.format)
    except InputNotFoundError as exc:
        logging.critical("input not found: %s", exc)
        return 1
    return 1 if (args.strict and not result.success) else 0


if __name__ == "__main__":
    sys.exit(main())
