"""Command-line interface: ``python -m coplay.llm JOB --source FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from coplay.llm import queries
from coplay.session import build_session
from coplay.sources.storage import Folder, VersionedFolder, scratch_scope

JOBS = {
    name: job
    for name, job in inspect.getmembers(queries, inspect.isfunction)
    if job.__module__ == queries.__name__ and not name.startswith("_")
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing keyword-only parameters as options."""
    parser = argparse.ArgumentParser(
        prog="coplay.llm", description="Run one of the corpus jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.add_argument("--source", required=True, help="the folder to read")
        subparser.add_argument("--output", required=True, help="the folder to write")
        for option, default in (job.__kwdefaults__ or {}).items():
            arg_type = str if default is None else type(default)
            flag = f"--{option.replace('_', '-')}"
            subparser.add_argument(
                flag, type=arg_type, default=default, help=f"default: {default}"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its result as Parquet to a new version under ``<output>/<job>``."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("job")
    output_path = options["output"]
    if "output" not in inspect.signature(JOBS[name]).parameters:
        del options["output"]
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(), VersionedFolder(
        Folder(spark, output_path) / name
    ).adding() as version_dir:
        JOBS[name](spark, **options).write.parquet(version_dir.path)
    print(version_dir.path)


if __name__ == "__main__":
    main()
