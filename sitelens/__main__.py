"""Command line: run one job over a data folder and write or show its result.

    python -m sitelens list
    python -m sitelens rank_in_province --data /data/registry --param target=가정식백반 --out /data/out/r

Jobs are the ``run_<name>`` functions of :mod:`sitelens.plans`.  With ``--out`` the result
is written as Parquet (the folder must not exist); without it the first rows are shown.
The session comes from ``spark-submit`` when run on a cluster.
"""

from __future__ import annotations

import argparse
import inspect

from sitelens.plans import ingest, places, profiles, reports, scores, streams, tracks

MODULES = (scores, places, profiles, reports, tracks, streams, ingest)


def jobs() -> dict:
    """Job name -> function of (spark, data folder, **params)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == module.__name__:
                found[name.removeprefix("run_")] = fn
    return found


def _params(job, pairs: list[str]) -> dict[str, object]:
    """``key=value`` texts as arguments of the job, each converted to the type that the job declares for it."""
    declared = inspect.signature(job, eval_str=True).parameters
    values: dict[str, object] = {}
    for pair in pairs:
        key, _, value = pair.partition("=")
        if key not in declared:
            raise ValueError(f"unknown parameter {key!r}; the job takes {', '.join(list(declared)[2:]) or 'none'}")
        kind = declared[key].annotation
        values[key] = kind(value) if kind in (int, float) else value
    return values


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m sitelens", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("--data", help="folder holding the input tables")
    parser.add_argument("--param", action="append", default=[], help="job parameter as key=value")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    if args.job not in available or not args.data:
        parser.error(f"choose a job from 'list' and give --data (got {args.job!r})")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"sitelens-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data, **_params(available[args.job], args.param))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
