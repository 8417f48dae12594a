"""Command line: run one job over a data folder and write its result.

    python -m ledgerlens <job> --data DIR --out DIR [--as-of 2024-01-30T18:00:00Z] [--master local[8]]
        [--option key=value ...]

The result is written as Parquet to ``<out>/<job>/as_of=<UTC stamp>`` (or
``<out>/<job>`` for jobs without a reporting instant), replacing an earlier
run for the same instant.  ``--list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ledgerlens.functions.timeutil import to_utc
from ledgerlens.plans import (
    approximate,
    chain_activity,
    flows,
    graph_jobs,
    incremental,
    learning,
    loading,
    publishing,
    reports,
    token_jobs,
    token_risk,
    valuation,
)
from ledgerlens.session import build_session
from ledgerlens.streaming import bursts
from ledgerlens.streaming import jobs as streams

MODULES = [reports, chain_activity, token_jobs, token_risk, valuation, flows, publishing, approximate, graph_jobs, loading, incremental, learning, streams, bursts]


def available_jobs() -> dict:
    """Public job functions taking (spark, data_dir, ...), by name."""
    out = {}
    for m in MODULES:
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != m.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                out[name] = fn
    return out


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    if text.lower() in ("true", "false"):
        return text.lower() == "true"
    return text


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="ledgerlens")
    ap.add_argument("job", nargs="?")
    ap.add_argument("--data")
    ap.add_argument("--out")
    ap.add_argument("--as-of")
    ap.add_argument("--master")
    ap.add_argument("--option", action="append", default=[])
    ap.add_argument("--list", action="store_true")
    args = ap.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    fn = jobs[args.job]
    kwargs = dict(o.split("=", 1) for o in args.option)
    kwargs = {k: _value(v) for k, v in kwargs.items()}
    path = f"{args.out.rstrip('/')}/{args.job}"
    if "as_of" in inspect.signature(fn).parameters and args.as_of:
        kwargs["as_of"] = to_utc(args.as_of)
    if "as_of" in inspect.signature(fn).parameters:
        stamp = to_utc(kwargs.get("as_of")).strftime("%Y%m%dT%H%M%SZ")
        path = f"{path}/as_of={stamp}"
    spark = build_session(app_name=f"ledgerlens-{args.job}", master=args.master)
    fn(spark, args.data, **kwargs).write.mode("overwrite").parquet(path)
    print(path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
