"""Command line: run one job, or all, over a stored capture and publish its outputs.

    python -m streamlens JOB DATA_DIR OUT_DIR [--master local[8]]

JOB is one of the publishing jobs, or ``all``.
"""

from __future__ import annotations

import argparse

from streamlens.plans.publish import JOBS
from streamlens.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="streamlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS) + ["all"])
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    for name in (sorted(JOBS) if args.job == "all" else [args.job]):
        JOBS[name](spark, args.data_dir, f"{args.out_dir}/{name}")
        print(f"published {name} to {args.out_dir}/{name}")


if __name__ == "__main__":
    main()
