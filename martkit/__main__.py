"""Run one warehouse job from the command line.

    python -m martkit JOB FOLDER [--show N] [--write PATH]

JOB is a job name (``python -m martkit --list`` prints them), FOLDER the warehouse
folder. The result is shown, or written as Parquet with ``--write``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from martkit.plans import (backorders, customers_and_items, dimensions, extract, fact_load, fact_repair, facts, layouts, load_gate,
                           order_mart, orders, prospects, refresh, reports, sales_report, summaries, validation)
from martkit.session import configure

MODULES = (summaries, reports, orders, validation, dimensions, facts, prospects, extract, layouts, refresh, backorders,
           customers_and_items, fact_load, fact_repair, load_gate, order_mart, sales_report)


def jobs() -> dict:
    """Every public function of the job modules that takes (spark, folder)."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                    and code is not None and code.co_varnames[:2] == ("spark", "folder")
                    and code.co_argcount - len(fn.__defaults__ or ()) == 2):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m martkit", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--write")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    spark = configure(SparkSession.builder.appName(f"martkit-{args.job}").getOrCreate())
    result = available[args.job](spark, args.folder)
    if args.write:
        result.write.parquet(args.write)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
