"""Command-line interface: build features or panels from any table, or run a built-in job."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from slopewise.jobs import features, models, panels, quality, reports, streams, tables
from slopewise.operators.panel import lag_panel
from slopewise.operators.trend import trend_features
from slopewise.plans.calendar import MODES
from slopewise.plans.names import Layout
from slopewise.plans.spec import (
    SELECTION_AGGREGATES,
    SUMMARY_AGGREGATES,
    PanelSpec,
    TrendSpec,
)
from slopewise.session import build_session

JOB_MODULES = (features, panels, tables, streams, quality, reports, models)

# Maps each supported job parameter type to the function that parses its command-line value.
CONVERTERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    Layout: Layout,
}


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run a CLI command, exposing the public functions of `modules` as jobs."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("slopewise").setLevel(logging.INFO)
    parser = _build_parser()
    options = argparse.Namespace(jobs=all_jobs(modules))
    _, options.job_arguments = parser.parse_known_args(argv, options)
    if options.job_arguments and options.command != "run":
        parser.error(f"unrecognized arguments: {' '.join(options.job_arguments)}")
    if "job" in options and options.job not in options.jobs:
        parser.error(f"there is no job {options.job!r}; see the list command")

    if options.command == "list":
        print(
            "\n".join(f"{name:35} {job.__doc__}" for name, job in options.jobs.items())
        )
    elif options.command == "describe":
        _build_job_parser(options.jobs[options.job]).print_help()
    else:
        # Validate settings before starting a Spark session so a typo does not waste cluster time.
        try:
            compute = options.prepare(options)
        except ValueError as error:
            parser.error(str(error))
        _write_result(compute(build_session(dict(options.conf))), options)


def all_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public job functions defined in `modules`, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def _features(options: argparse.Namespace) -> Callable[[SparkSession], DataFrame]:
    spec = _build_spec(TrendSpec, options)
    return lambda spark: trend_features(
        _read_source(spark, options), spec, options.layout
    )


def _panel(options: argparse.Namespace) -> Callable[[SparkSession], DataFrame]:
    spec = _build_spec(PanelSpec, options)
    return lambda spark: lag_panel(
        _read_source(spark, options), spec, wide=not options.by_age
    ).frame


def _job(options: argparse.Namespace) -> Callable[[SparkSession], DataFrame]:
    job = options.jobs[options.job]
    job_kwargs = vars(_build_job_parser(job).parse_args(options.job_arguments))
    if options.state_dir is not None:
        if "output_dir" not in inspect.signature(job).parameters:
            raise ValueError(f"{options.job} keeps no state")
        job_kwargs["output_dir"] = options.state_dir
    return lambda spark: job(spark, options.data_dir, **job_kwargs)


def _build_job_parser(job: Callable[..., DataFrame]) -> argparse.ArgumentParser:
    """Build a parser for the job parameters that have a default and a supported type."""
    parser = argparse.ArgumentParser(
        prog=f"slopewise run {job.__name__}", description=job.__doc__, add_help=False
    )
    hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.default is parameter.empty or name == "output_dir":
            continue
        value_type = next(iter(get_args(hints[name])), hints[name])
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        if value_type is bool:
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        elif value_type in CONVERTERS:
            nargs = "*" if get_origin(hints[name]) is Sequence else None
            help_default = (" ".join(map(str, default)) or None) if nargs else default
            parser.add_argument(
                flag,
                type=CONVERTERS[value_type],
                nargs=nargs,
                default=default,
                help=f"default: {help_default}",
            )
    return parser


def _build_spec[Spec: PanelSpec](
    spec_cls: type[Spec], options: argparse.Namespace
) -> Spec:
    kwargs = {
        field.name: getattr(options, field.name)
        for field in dataclasses.fields(spec_cls)
    }
    return spec_cls(
        **{name: value for name, value in kwargs.items() if value is not None}
    )


def _read_source(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.table:
        return spark.table(options.table)
    return spark.read.load(options.path, options.format, **dict(options.read_option))


def _write_result(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result_df.write.parquet(options.output)
    elif options.save_as:
        result_df.write.saveAsTable(options.save_as)
    else:
        result_df.show()


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="slopewise", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made jobs")
    subparsers.add_parser("describe", help="show a job's own options").add_argument(
        "job"
    )

    run_parser = subparsers.add_parser(
        "run",
        parents=[_build_run_options_parser()],
        help="run a ready-made job",
        epilog="The job's own options follow; the describe command shows them.",
        allow_abbrev=False,
    )
    run_parser.add_argument("job")
    run_parser.add_argument(
        "--data-dir", required=True, help="folder with one NAME.parquet per table"
    )
    run_parser.add_argument(
        "--state-dir", help="where the job keeps its tables; reuse it to resume"
    )
    run_parser.set_defaults(prepare=_job)

    parent_parsers = [_build_series_options_parser(), _build_run_options_parser()]
    features_parser = subparsers.add_parser(
        "features", parents=parent_parsers, help="velocity and acceleration"
    )
    features_parser.add_argument(
        "--window-size", type=int, help="periods per window (default 3)"
    )
    features_parser.add_argument(
        "--stride-size", type=int, help="periods between windows (default 2)"
    )
    features_parser.add_argument(
        "--start-period", type=int, help="the newest window's number (default 0)"
    )
    features_parser.add_argument(
        "--layout", choices=[layout.value for layout in Layout], default="wide"
    )
    features_parser.set_defaults(prepare=_features)

    panel_parser = subparsers.add_parser(
        "panel", parents=parent_parsers, help="recent values side by side"
    )
    panel_parser.add_argument(
        "--by-age", action="store_true", help="one row per age, not one column"
    )
    panel_parser.set_defaults(prepare=_panel)
    return parser


def _build_series_options_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--table", help="a table of the catalog")
    source_group.add_argument("--path", help="a file or folder")
    add = parser.add_argument
    add("--format", default="parquet", help="the format of --path (default parquet)")
    add(
        "--read-option",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    add("--keys", nargs="+", required=True, help="columns that identify an entity")
    add("--date-column", required=True, help="a date, timestamp or yyyy-MM-dd column")
    add("--period-column", help="assigns records to periods, if not the date column")
    add(
        "--measures",
        nargs="+",
        help="default: all numeric columns without another role",
    )
    add(
        "--exclude",
        nargs="+",
        help="columns that are never taken as measures by default",
    )
    add("--mode", choices=MODES, help="the length of a period (default monthly)")
    add("--feature-range", type=int, help="periods looked back (default 7)")
    add("--num-month", type=int, help="scoring dates, a month apart (default 4)")
    add(
        "--scoring-day",
        type=date.fromisoformat,
        help="default: the table's newest date",
    )
    add(
        "--aggregate",
        choices=SELECTION_AGGREGATES + SUMMARY_AGGREGATES,
        help="reduces a period (default first)",
    )
    add(
        "--order-by",
        action="append",
        help="repeat for several; --order-by=-NAME reverses",
    )
    return parser


def _build_run_options_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    output_group = parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--output", help="a new Parquet folder (default: show the first rows)"
    )
    output_group.add_argument("--save-as", help="a new table of the catalog")
    parser.add_argument(
        "--conf", type=_setting, action="append", default=[], metavar="NAME=VALUE"
    )
    return parser
