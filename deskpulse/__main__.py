"""Run one job from the command line.

    python -m deskpulse <job> <base_dir> [--out PATH] [--format parquet|csv] [--show N] [--results DIR]
    python -m deskpulse run_standalone_sql <base_dir> --sql "SELECT ... FROM tickets JOIN agents ..."
    python -m deskpulse analyse_csv <tickets.csv> --agents <agents.csv> --results DIR
    spark-submit --py-files deskpulse.zip deskpulse/__main__.py <job> <base_dir> ...

``<job>`` is any function name of ``deskpulse.plans.jobs`` or
``deskpulse.plans.stream_jobs``; ``<base_dir>`` holds the stored tables.
``analyse_csv`` starts from two CSV files instead.
With ``--out`` the result is written (replacing PATH), otherwise the first
rows are printed.  Jobs that store results themselves keep them under
``--results``, replace them when run again, and resume streams there.
"""

from __future__ import annotations

import argparse
import inspect

from deskpulse.plans import jobs, stream_jobs
from deskpulse.plans.analysis import analyse_csv
from deskpulse.session import build_session, output_dir


def available_jobs() -> dict:
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="deskpulse", description="Run a ticket analytics job.")
    parser.add_argument("job", choices=sorted([*registry, "analyse_csv"]))
    parser.add_argument("base_dir", help="folder holding <table>.parquet datasets; for analyse_csv the ticket CSV")
    parser.add_argument("--agents", help="agent CSV, for analyse_csv")
    parser.add_argument("--no-line-breaks", action="store_true", help="for analyse_csv: no text holds a line break, so large files can be split")
    parser.add_argument("--sql", help="the SELECT that run_standalone_sql runs over the tables tickets and agents")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--results", help="folder for what jobs store; replaced or resumed by later runs")
    args = parser.parse_args(argv)
    if (args.job == "analyse_csv") != bool(args.agents):
        parser.error("analyse_csv, and no other job, needs --agents")
    if args.sql and args.job != "run_standalone_sql":
        parser.error("--sql goes with run_standalone_sql")

    spark = build_session()
    if args.results:
        spark.conf.set("spark.deskpulse.output.dir", args.results)
    if args.agents:
        result = analyse_csv(spark, args.base_dir, args.agents, output_dir(spark, "analysis"), not args.no_line_breaks)
    else:
        result = registry[args.job](spark, args.base_dir, **({"statement": args.sql} if args.sql else {}))
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
                "ignoreTrailingWhiteSpace", False
            ).csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
