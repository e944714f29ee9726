"""Command-line interface: ``python -m chartlake.llm JOB --data-dir TABLES [--output FOLDER]``."""

import argparse
import inspect
from collections.abc import Sequence

from chartlake.llm import jobs
from chartlake.session import build_session

JOBS = {
    name.replace("_", "-"): job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if not name.startswith("_")
    and list(inspect.signature(job).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and either show its first rows or write the full result as Parquet."""
    parser = argparse.ArgumentParser(
        "chartlake.llm", description="Run a job on the corpus tables."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in JOBS.items():
        command = commands.add_parser(name, help=job.__doc__.splitlines()[0])
        command.add_argument(
            "--data-dir", required=True, help="folder of the NAME.parquet tables"
        )
        command.add_argument(
            "--output", help="new folder to write the whole result to, as Parquet"
        )
        command.set_defaults(job=job)
    args = parser.parse_args(argv)
    result_df = args.job(build_session(), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
