"""Run one job over a folder of tables: ``python -m replytone JOB TABLES_DIR [OUT]``.

Without ``OUT`` the first rows are printed; with it the result is written the
way that job writes its output (see ``replytone.sinks``).
"""

from __future__ import annotations

import argparse

from replytone import jobs
from replytone.session import build_session
from replytone.sinks import write_result


def main(argv: list[str] | None = None) -> None:
    names = sorted(n for n, f in vars(jobs).items()
                   if callable(f) and getattr(f, "__module__", "") == jobs.__name__ and not n.startswith("_"))
    parser = argparse.ArgumentParser(prog="replytone", description="Run one reply-sentiment job.")
    parser.add_argument("job", choices=names)
    parser.add_argument("tables_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("out", nargs="?", help="where to write the result")
    parser.add_argument("--master", default=None, help="Spark master; the cluster's default when omitted")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    df = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        write_result(args.job, df, args.out)
    else:
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()
