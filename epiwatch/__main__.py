"""Command line: run one report over a data folder.

    python -m epiwatch list
    python -m epiwatch run top_per_region --folder /data/surveillance --out /shared/out/top5 --format parquet
    python -m epiwatch run entity_series --folder /data/surveillance --param entity=USA --show 20

``run`` builds the report's DataFrame and writes it (Parquet or headed CSV,
replacing earlier output) or shows its first rows. Parameters are passed as
``name=value`` and converted to the type of the job's default.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from epiwatch import streaming
from epiwatch.plans import reports, stages
from epiwatch.session import build_session
from epiwatch.sources.files import write_csv, write_parquet

_HELPERS = {"raw_panel", "cleaned_panel", "cleaned_snapshot", "cleaned_census", "locations", "counties", "world",
            "quarantine_split", "merge_into_panel", "panel_store", "run_report"}


def jobs() -> dict[str, Callable]:
    """Every job taking (spark, folder), by name."""
    found: dict[str, Callable] = {}
    for module in (reports, stages, streaming):
        for name, fn in vars(module).items():
            if name.startswith("_") or name in _HELPERS or not inspect.isfunction(fn):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"] and fn.__module__.startswith("epiwatch."):
                found[name] = fn
    return dict(sorted(found.items()))


def _convert(fn: Callable, name: str, text: str):
    default = inspect.signature(fn).parameters[name].default
    if isinstance(default, bool):
        return text.lower() in ("1", "true", "yes")
    if isinstance(default, int):
        return int(text)
    if isinstance(default, float):
        return float(text)
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="epiwatch", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run one report")
    run.add_argument("job")
    run.add_argument("--folder", required=True, help="folder holding {name}.parquet sources")
    run.add_argument("--out", help="output folder (written with --format)")
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    run.add_argument("--show", type=int, default=0, help="print the first N rows instead of writing")
    run.add_argument("--param", action="append", default=[], help="name=value passed to the job")
    run.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name, fn in available.items():
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job}; see 'list'")
    fn = available[args.job]
    kwargs = {}
    for item in args.param:
        key, _, value = item.partition("=")
        kwargs[key] = _convert(fn, key, value)
    spark = build_session(args.master, f"epiwatch-{args.job}")
    result = fn(spark, args.folder, **kwargs)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    else:
        (write_csv if args.format == "csv" else write_parquet)(result, args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
