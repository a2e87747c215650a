"""Command line: ``python -m tessera list`` or ``python -m tessera run JOB --data DIR [--show N]``."""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tessera")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the batch jobs")
    run = sub.add_parser("run", help="run one batch job over a folder of tables")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", help="folder for job outputs (default: beside spark.checkpoint.dir)")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--cores", type=int, default=8)
    args = parser.parse_args(argv)

    from tessera.plans.catalog import jobs
    catalog = jobs()
    if args.cmd == "list":
        for name in sorted(catalog):
            print(name)
        return 0
    if args.job not in catalog:
        print(f"unknown job {args.job!r}; try 'python -m tessera list'", file=sys.stderr)
        return 2
    from tessera.session import local_session
    spark = local_session(cores=args.cores)
    if args.out:
        spark.conf.set("tessera.output.dir", args.out)
    catalog[args.job](spark, args.data).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
