"""Run one named report: ``python -m erario REPORT ROOT [--out PATH] [--show N]``.

``ROOT`` is the folder holding the tables as ``<name>.parquet``. With
``--out`` the result is written as Parquet (replacing earlier output);
otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from erario.plans import file_reports, ledger_reports, stream_reports
from erario.session import build_session


def report_functions() -> dict:
    """Report name -> function taking ``(spark, root)``."""
    out = {}
    for module in (ledger_reports, file_reports, stream_reports):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                out[name] = fn
    return out


def main(argv=None) -> None:
    reports = report_functions()
    parser = argparse.ArgumentParser(prog="erario", description="Run a spending-ledger report.")
    parser.add_argument("report", choices=sorted(reports))
    parser.add_argument("root", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    df = reports[args.report](spark, args.root)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
