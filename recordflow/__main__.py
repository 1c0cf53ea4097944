"""Run a job from the command line: ``python -m recordflow JOB DATA_DIR``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence

from recordflow import settings
from recordflow.plans.index import Job, all_jobs
from recordflow.session import get_session


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """List the available jobs, or run one and show or save its result."""
    jobs = jobs or all_jobs()
    parser = argparse.ArgumentParser(
        prog="recordflow",
        description="Run a job over a folder of tables, or list the jobs.",
    )
    parser.add_argument(
        "job", nargs="?", help="the job to run; leave it out to list them all"
    )
    parser.add_argument(
        "data_dir", nargs="?", help="the folder that holds <table>.parquet"
    )
    parser.add_argument(
        "--output", help="a new folder for the result, instead of showing it"
    )
    parser.add_argument(
        "--state-dir", help="keep tables and progress here between runs"
    )
    args = parser.parse_args(argv)
    if args.job is None:
        for name, job in jobs.items():
            print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")
        return
    if args.job not in jobs:
        parser.error(
            f"there is no job {args.job!r}; run without arguments to list them"
        )
    if args.data_dir is None:
        parser.error("a job needs a data_dir")

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("recordflow").setLevel(logging.INFO)
    config = {settings.STATE_DIR: args.state_dir} if args.state_dir else {}
    result_df = jobs[args.job](get_session(config=config), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
