"""Run one job from the command line.

    python -m keyfold <job> <data_dir> [--out FOLDER] [--show N] [--master local[8]]

Prints the first rows of the result; with ``--out`` the result is also written there as
Parquet.  ``python -m keyfold --list`` lists the jobs.
"""

from __future__ import annotations

import argparse

from keyfold.jobs import job, job_names


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="keyfold")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if not args.data_dir:
        parser.error("data_dir is required")
    from keyfold.session import build_session

    spark = build_session(f"keyfold-{args.job}", master=args.master)
    result = job(args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
