"""Command line: run one job over a folder of tables and print or save its result.

    python -m hourcast refresh_facts /data/tables --as-of 2025-03-28T00:00
    python -m hourcast forecast_next_day /data/tables --output /data/out/forecast

The session comes from ``SparkSession.builder`` (configure it with
spark-submit options); ``spark.checkpoint.dir`` must name a shared folder on a
cluster.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from hourcast.plans import cleaning, evaluation, facts, history, modelling, raw, runs, series, transform
from hourcast.streaming import facts as streams

MODULES = [raw, series, cleaning, transform, evaluation, facts, history, modelling, runs, streams]


def jobs() -> dict:
    """Public jobs: ``(spark, data_dir, **defaults) -> DataFrame`` functions of the plan modules."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            if (fn.__module__ == mod.__name__ and not name.startswith("_")
                    and [p.name for p in params[:2]] == ["spark", "data_dir"]
                    and all(p.default is not inspect.Parameter.empty for p in params[2:])
                    and str(sig.return_annotation) == "DataFrame"
                    and name not in ("store", "calendar", "input_series", "dense")):
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hourcast", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("data_dir")
    parser.add_argument("--as-of", type=dt.datetime.fromisoformat, help="reference time of the job")
    parser.add_argument("--current", action="store_true", help="read tables as earlier jobs have updated them, not as delivered")
    parser.add_argument("--output", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"hourcast-{args.job}").getOrCreate()
    fn = jobs()[args.job]
    kwargs = {"as_of": args.as_of} if args.as_of and "as_of" in inspect.signature(fn).parameters else {}
    if args.current and "current" in inspect.signature(fn).parameters:
        kwargs["current"] = True
    result = fn(spark, args.data_dir, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
