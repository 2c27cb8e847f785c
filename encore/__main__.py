"""Run one job from the command line and write its result.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/encore --py-files encore.zip \\
        encore/__main__.py favorite_list /data/listening hdfs:///out/favorite_list

or, locally, ``python -m encore favorite_list /data/listening /tmp/out``. The
archive (``zip -r encore.zip encore``) brings the package to the workers. The
job names are the functions of ``encore.plans`` (see the README); the result
is written as Parquet (or CSV with ``--format csv``) and never over an
existing folder.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from encore.plans import approx, catalogue, charts, evaluation, factors, files, listening, model, reports, serving, streams, users

#: Where two modules have a job of one name, the first counts: that which writes its outputs.
MODULES = [serving, catalogue, users, reports, charts, listening, factors, model, evaluation, files, streams, approx]


def jobs() -> dict:
    """Every public job of the plans modules, by name."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) != module.__name__:
                continue
            code = getattr(fn, "__code__", None)
            if code is not None and code.co_varnames[:2] == ("spark", "tables_dir"):
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> int:
    known = jobs()
    parser = argparse.ArgumentParser(prog="python -m encore", description="Run one encore job.")
    parser.add_argument("job", choices=sorted(known), metavar="JOB", help="job name, e.g. favorite_list")
    parser.add_argument("tables_dir", help="folder holding the input tables (play_log.parquet, ...)")
    parser.add_argument("output", help="folder to write the result to; must not exist")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"encore-{args.job}").getOrCreate()
    result = known[args.job](spark, args.tables_dir)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", "true").csv(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
