"""Run a classic job from text files to a new text output folder.

    python -m linetally word_count <input> [<input> ...] <output>
    spark-submit -m linetally ...   (or pass this file to spark-submit)

Inputs are files or folders read as one bag of lines; the output folder must
not exist.  Rejected lines go to ``<output>-quarantine``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from linetally.plans import files

JOBS = {
    "word_count": files.word_count,
    "inverted_index": files.inverted_index,
    "score_average": files.score_average,
    "max_min": files.max_min,
    "top_costs": files.top_costs,
    "sorted_values": files.sorted_values,
    "price_filter_sum": files.price_filter_sum,
    "worker_department_join": files.worker_department_join,
    "member_address_join": files.member_address_join,
    "grandparents": files.grandparents,
    "url_hit_count": files.url_hit_count,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="linetally", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("paths", nargs="+", help="one or more inputs, then the output folder")
    parser.add_argument("--top", type=int, default=3, help="n for top_costs")
    args = parser.parse_args(argv)
    if len(args.paths) < 2:
        parser.error("give at least one input and an output folder")
    *inputs, out = args.paths
    spark = SparkSession.builder.appName(f"linetally-{args.job}").getOrCreate()
    kwargs = {"n": args.top} if args.job == "top_costs" else {}
    JOBS[args.job](spark, inputs, out, **kwargs)
    return 0


if __name__ == "__main__":
    sys.exit(main())
