"""Command-line interface: ``python -m coplay JOB --source FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from coplay.cycles import CYCLE1, resolve_cycle
from coplay.plans import cycle_run, identity_run, live, runs
from coplay.plans.charts import queries as charts
from coplay.plans.funnel import queries as funnel
from coplay.plans.group import queries as group
from coplay.plans.inference import queries as inference
from coplay.plans.logs import queries as logs
from coplay.plans.network import queries as network
from coplay.plans.payouts import queries as payouts
from coplay.plans.pilot import queries as pilot
from coplay.plans.recruitment import queries as recruitment
from coplay.plans.study import SourceConfig
from coplay.plans.traits import queries as traits
from coplay.session import build_session
from coplay.sources.csv_files import publish_report
from coplay.sources.storage import Folder, scratch_scope

_JOB_MODULES = (
    logs,
    network,
    group,
    funnel,
    pilot,
    recruitment,
    payouts,
    charts,
    traits,
    inference,
)

# A job is any public function whose first two parameters are (spark, source).
# Its keyword-only parameters become CLI options.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (*_JOB_MODULES, runs, cycle_run, identity_run, live)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
}

# Options shared by all jobs: overrides for the cycle defaults, and source compatibility flags.
_CYCLE_OPTIONS = {
    "network_folder": (str, "the network game's log folder"),
    "group_folder": (str, "the group game's log folder"),
    "timed_folder": (str, "the timed game's log folder"),
    "opens": (str, "the ISO date or time from which questionnaires earn a payment"),
    "closes": (str, "the ISO date or time up to which they do"),
    "number": (int, "the cycle's own number, if its name is not Cycle<number>"),
}
_SOURCE_COMPAT_FLAGS = (
    "count_redundant",
    "common_final_round",
    "dedup_across_sessions",
)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="coplay", description="Run one of the study's jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        parameters = inspect.signature(job).parameters
        subparser.add_argument("--source", required=True, help="the folder to read")
        subparser.add_argument(
            "--output", required="output" in parameters, help="the folder to write"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        for parameter in parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter.name, parameter.default)
        study_group = subparser.add_argument_group("the study")
        _add_option(study_group, "cycle", CYCLE1.name)
        for option, (arg_type, help_text) in _CYCLE_OPTIONS.items():
            study_group.add_argument(
                f"--{option.replace('_', '-')}", type=arg_type, help=help_text
            )
        for flag in _SOURCE_COMPAT_FLAGS:
            _add_option(study_group, flag, getattr(SourceConfig, flag))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and print the first rows of its result.

    If ``--output`` is set and the job does not write its own files, save the result as CSV.
    """
    options = vars(build_parser().parse_args(argv))
    name, source_path, output_path, show_rows = (
        options.pop(key) for key in ("job", "source", "output", "show")
    )
    cycle = resolve_cycle(
        options.pop("cycle"),
        **{option: options.pop(option) for option in _CYCLE_OPTIONS},
    )
    source = SourceConfig(
        source_path, cycle, **{flag: options.pop(flag) for flag in _SOURCE_COMPAT_FLAGS}
    )
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    spark = SparkSession.getActiveSession() or build_session(settings=spark_conf)
    with scratch_scope():
        if "output" in inspect.signature(JOBS[name]).parameters:
            result_df = JOBS[name](spark, source, output_path, **options)
        else:
            result_df = JOBS[name](spark, source, **options)
            if output_path:
                result_df = publish_report(result_df, Folder(spark, output_path), name)
        if show_rows:
            result_df.show(show_rows, truncate=40)


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    if isinstance(default, bool):
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        kwargs = {"type": str if default is None else type(default)}
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help=f"default: {default}",
        **kwargs,
    )
