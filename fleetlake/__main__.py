"""Command line: run one query over a folder of game logs and print or save its rows.

    python -m fleetlake <query> <source_dir> [--as-of YYYY-MM-DD] [--out PATH] [--show N]
    python -m fleetlake --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from fleetlake.registry import QUERIES
from fleetlake.session import session


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="fleetlake", description=__doc__.splitlines()[0])
    p.add_argument("query", nargs="?")
    p.add_argument("source_dir", nargs="?")
    p.add_argument("--as-of", dest="as_of")
    p.add_argument("--out", help="write the result as Parquet here instead of printing it")
    p.add_argument("--show", type=int, default=50)
    p.add_argument("--list", action="store_true", help="list the queries")
    a = p.parse_args(argv)
    if a.list or not a.query:
        print("\n".join(sorted(QUERIES)))
        return 0
    if a.query not in QUERIES or not a.source_dir:
        p.error("give a known query and a source directory (see --list)")
    spark = session(f"fleetlake-{a.query}")
    fn = QUERIES[a.query]
    kwargs = {"as_of": a.as_of} if a.as_of and "as_of" in inspect.signature(fn).parameters else {}
    df = fn(spark, a.source_dir, **kwargs)
    if a.out:
        df.write.mode("overwrite").parquet(a.out)
    else:
        df.show(a.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
