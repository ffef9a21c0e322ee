"""Command-line entry points for the file jobs.

Run with ``spark-submit`` (or ``python -m surfrank`` for a local session)::

    python -m surfrank build-graph      ADJACENCY_TEXT  OUT
    python -m surfrank iterate-state    STATE_TEXT      OUT
    python -m surfrank rank-driver      ADJACENCY_TEXT  OUT [--iterations 10]
    python -m surfrank rank-files       ADJACENCY_TEXT  OUT [--mode prune] [--order text]
                                                          [--rounding half_up] [--single-file]
    python -m surfrank view-ranks       STATE_TEXT      OUT
    python -m surfrank resume-ranking   STATE_TEXT      OUT [--from-step 4] [--to-step 10]
    python -m surfrank export-adjacency EDGE_TABLE      OUT

Inputs are text files or folders (a Parquet edge table for export-adjacency);
OUT must not exist, except for resume-ranking, which continues in it.
Jobs that rank in memory need ``spark.checkpoint.dir`` set to shared storage.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from surfrank.plans import jobs
from surfrank.sources.adjacency import read_lines


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="surfrank", description="Link ranking file jobs on Spark")
    sub = p.add_subparsers(dest="job", required=True)
    for name in ("build-graph", "iterate-state", "view-ranks", "export-adjacency"):
        s = sub.add_parser(name)
        s.add_argument("input")
        s.add_argument("output")
    s = sub.add_parser("rank-driver")
    s.add_argument("input")
    s.add_argument("output")
    s.add_argument("--iterations", type=int, default=10)
    s = sub.add_parser("rank-files")
    s.add_argument("input")
    s.add_argument("output")
    s.add_argument("--mode", choices=("keep", "prune"), default="prune")
    s.add_argument("--order", choices=("numeric", "text"), default="text")
    s.add_argument("--rounding", choices=("half_even", "half_up"), default="half_up")
    s.add_argument("--single-file", action="store_true")
    s.add_argument("--iterations", type=int, default=10)
    s = sub.add_parser("resume-ranking")
    s.add_argument("input")
    s.add_argument("output")
    s.add_argument("--from-step", type=int, default=4)
    s.add_argument("--to-step", type=int, default=10)
    return p


def main(argv=None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"surfrank {args.job}").getOrCreate()
    if args.job == "export-adjacency":
        jobs.export_adjacency_lines(spark.read.parquet(args.input), args.output)
        return 0
    lines = read_lines(spark, args.input)
    if args.job == "build-graph":
        jobs.build_graph(lines, args.output)
    elif args.job == "iterate-state":
        jobs.iterate_state(lines, args.output)
    elif args.job == "view-ranks":
        jobs.view_ranks(lines, args.output)
    elif args.job == "rank-driver":
        jobs.rank_driver(lines, args.output, iterations=args.iterations)
    elif args.job == "rank-files":
        jobs.rank_files(
            lines,
            args.output,
            mode=args.mode,
            order=args.order,
            rounding=args.rounding,
            single_file=args.single_file,
            iterations=args.iterations,
        )
    elif args.job == "resume-ranking":
        jobs.resume_ranking(lines, args.output, from_step=args.from_step, to_step=args.to_step)
    return 0


if __name__ == "__main__":
    sys.exit(main())
