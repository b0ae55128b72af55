"""Run one analysis and write its result as Parquet.

    python -m viewlog <analysis> <tables folder> <output folder> [--master local[8]]

``<analysis>`` is a job name of :mod:`viewlog.jobs` (for example
``header_stats`` or ``build_report``); the output folder must not exist.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from viewlog import jobs
from viewlog.session import build_session


def available() -> list[str]:
    """Jobs of (spark, root) that return one DataFrame."""
    names = []
    for name, f in inspect.getmembers(jobs, inspect.isfunction):
        sig = inspect.signature(f)
        if (f.__module__ == jobs.__name__ and list(sig.parameters)[:2] == ["spark", "root"]
                and sig.return_annotation in ("DataFrame", DataFrame)):
            names.append(name)
    return sorted(names)


def main() -> None:
    parser = argparse.ArgumentParser(prog="viewlog", description=__doc__)
    parser.add_argument("analysis", choices=available())
    parser.add_argument("tables")
    parser.add_argument("output")
    parser.add_argument("--master", default=None)
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args()
    spark = build_session(args.master, args.shuffle_partitions)
    result = getattr(jobs, args.analysis)(spark, args.tables)
    result.write.parquet(args.output)


if __name__ == "__main__":
    main()
