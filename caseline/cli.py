"""Command line for the jobs: ``python -m caseline JOB --tables DIR [--set name=value ...]``.

Runs one job of ``caseline.plans.jobs`` on the extracts in DIR and either writes its
result as Parquet (``--out PATH``) or prints the first rows and how many more there are. Parameters are passed as
``name=value`` text (dates as yyyy-MM-dd, times as yyyy-MM-dd HH:mm); the jobs read them
as such. Under spark-submit the session comes from the submit settings; otherwise a local
one is started.
"""

from __future__ import annotations

import argparse
import inspect

from caseline.plans import jobs
from caseline.session import build_session

SHOWN = 20


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def _value(text: str):
    return int(text) if text.isdigit() else text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="caseline", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("--tables", required=True, help="folder holding cases, case_info, case_fields, report_cursors")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="job parameter")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--master", help="Spark master when not started by spark-submit")
    args = parser.parse_args(argv)

    params = dict(item.split("=", 1) for item in args.set)
    spark = build_session(f"caseline-{args.job}", master=args.master)
    result = getattr(jobs, args.job)(spark, args.tables, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result = result.persist()
        more = result.count() - SHOWN
        result.show(SHOWN, truncate=False)
        if more > 0:
            print(f"{more} more rows not shown; --out writes all of them")


if __name__ == "__main__":
    main()
