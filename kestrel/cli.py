"""Command line: list the jobs, run one over a folder of feeds and write the
result table.

    python -m kestrel list
    python -m kestrel run hot_items_top3 --data /data/feeds --out /data/out/hot_items
    python -m kestrel explain water_session_sum --data /data/feeds
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="kestrel")
    sub = p.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list job names with their first docstring line")
    for name in ("run", "explain"):
        r = sub.add_parser(name)
        r.add_argument("job")
        r.add_argument("--data", required=True, help="folder holding <feed>.parquet")
        r.add_argument("--master", default=None)
        r.add_argument("--preset", default=None, choices=["cluster"],
                       help="settings for large inputs (see kestrel.session.CLUSTER_CONF)")
        r.add_argument("--work", default=None,
                       help="shared work folder, when the session names none")
        if name == "run":
            r.add_argument("--out", required=True, help="result table folder")
            r.add_argument("--format", default="parquet")
            r.add_argument("--mode", default="errorifexists",
                           help="save mode; 'overwrite' replaces an existing result")
    a = p.parse_args(argv)

    from .plans import JOBS
    if a.cmd == "list":
        for n, f in sorted(JOBS.items()):
            doc = (f.__doc__ or "").strip().splitlines()
            print(f"{n}: {doc[0] if doc else ''}")
        return 0

    from .session import build_session
    spark = build_session(a.master, app=f"kestrel-{a.job}", checkpoint_dir=a.work,
                          preset=a.preset)
    df = JOBS[a.job](spark, a.data)
    if a.cmd == "explain":
        df.explain("formatted")
        return 0
    df.write.mode(a.mode).format(a.format).save(a.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
