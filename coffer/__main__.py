"""Run one query over a tables folder and write or show its result.

    python -m coffer leaders_report /data/ledger --show 20
    spark-submit --py-files coffer.zip coffer/__main__.py vault_balances /data/ledger --output /out/balances
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from coffer.plans import estimates, ledger, report, upserts, vaults
from coffer.session import apply_recommended
from coffer.sources import files


def available() -> dict:
    """Queries that take (spark, tables_dir), by name."""
    out = {}
    for module in (ledger, vaults, estimates, report, upserts):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "tables_dir"):
                    out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    queries = available()
    parser = argparse.ArgumentParser(prog="python -m coffer", description=__doc__.splitlines()[0])
    parser.add_argument("query", choices=sorted(queries))
    parser.add_argument("tables_dir", help="folder holding vault_entries.parquet and vault_master.parquet")
    parser.add_argument("--output", help="where to write the result; replaced if present")
    parser.add_argument("--format", choices=["parquet", "csv", "avro"], default="parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows instead of writing")
    args = parser.parse_args(argv)
    if not args.output and not args.show:
        parser.error("give --output or --show")
    spark = apply_recommended(SparkSession.builder.appName(f"coffer-{args.query}").getOrCreate())
    df = queries[args.query](spark, args.tables_dir)
    if args.show:
        df.show(args.show, truncate=False)
    elif args.format == "csv":
        files.write_csv(df, args.output, single_part=False)
    elif args.format == "avro":
        files.write_avro(df, args.output)
    else:
        df.write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
