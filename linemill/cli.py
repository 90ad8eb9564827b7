"""Command-line runner.

``python -m linemill list`` and ``run NAME DATA_DIR`` work on folders of Parquet tables,
``job NAME INPUT OUTPUT`` runs a file-to-file job on a folder of text files.
"""

from __future__ import annotations

import argparse
import sys

from linemill.plans import filetree, jobs, lookup, orders, quality, text, traffic, upserts
from linemill.sources.text import read_numbered_lines, read_text_folder


#: File-to-file jobs by name; each takes lines, an output folder and a quarantine folder.
TEXT_JOBS = {
    "word_count": lambda lines, out, bad: jobs.run_word_count_job(lines, out),
    "word_count_combined": lambda lines, out, bad: jobs.run_word_count_combined_job(lines, out),
    "flow_totals": lambda lines, out, bad: jobs.run_flow_totals_job(_log(lines), out, bad),
    "flow_sorted": lambda lines, out, bad: jobs.run_flow_sorted_job(_log(lines), out, bad),
    "flow_partitioned": lambda lines, out, bad: jobs.run_flow_partitioned_job(_log(lines), out, bad),
    "order_join": jobs.run_order_join_job,
}


def _log(lines):
    return lines.withColumnRenamed("file_name", "source_file")


def run_text_job(spark, name: str, source: str, out: str, lookup_file: str | None = None) -> None:
    """Run a job from a folder of text files to a new folder; invalid lines go to
    ``OUTPUT.quarantine``. ``order_lookup`` also takes the lookup file."""
    lines, quarantine = read_text_folder(spark, source), f"{out.rstrip('/')}.quarantine"
    if name == "order_lookup":
        jobs.run_order_lookup_job(lines, read_numbered_lines(spark, lookup_file), out, quarantine)
    else:
        TEXT_JOBS[name](lines, out, quarantine)


def catalog() -> dict:
    """Query name to ``(spark, data_dir) -> DataFrame`` function, for the batch queries."""
    out = {}
    for module in (text, traffic, orders, lookup, filetree, jobs, upserts, quality):
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or name.startswith("run_") or not callable(fn):
                continue
            if getattr(fn, "__module__", None) == module.__name__:
                out[name] = fn
    return dict(sorted(out.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="linemill")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query over a folder of tables")
    run.add_argument("name")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    run.add_argument("--rows", type=int, default=20, help="rows to print when not writing")
    job = sub.add_parser("job", help="run a file-to-file job on a folder of text files")
    job.add_argument("name", choices=[*TEXT_JOBS, "order_lookup"])
    job.add_argument("input")
    job.add_argument("output")
    job.add_argument("--lookup", help="the lookup file of order_lookup")
    args = parser.parse_args(argv)

    queries = catalog()
    if args.command == "list":
        width = max(len(name) for name in queries)
        for name, fn in queries.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:<{width}}  {doc[0] if doc else ''}")
        return 0
    if args.command == "run" and args.name not in queries:
        print(f"unknown query {args.name!r}; see 'python -m linemill list'", file=sys.stderr)
        return 2

    from linemill.session import local_session
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession() or local_session()
    if args.command == "job":
        run_text_job(spark, args.name, args.input, args.output, args.lookup)
        return 0
    result = queries[args.name](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0
