"""Command-line interface: ``ratingflow JOB DATA_DIR [options]``.

Options are generated from each job's function signature, so the two always stay in sync. Each field
of a settings dataclass becomes a separate option.
"""

import argparse
import dataclasses
import inspect
import logging
import time
from collections.abc import Callable, Sequence
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from ratingflow.plans import (
    collaborative,
    deliveries,
    factors,
    features,
    hybrid,
    loading,
    merging,
    recommendations,
    similarities,
    training,
)
from ratingflow.session import build_session
from ratingflow.sources.data_folder import STORED_FILES, DataFolder
from ratingflow.sources.output_folder import OutputFolder, publish
from ratingflow.streaming import ratings, refresh, scoring

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    loading,
    merging,
    features,
    similarities,
    collaborative,
    training,
    hybrid,
    deliveries,
    recommendations,
    factors,
    ratings,
    scoring,
    refresh,
)
_UNTRIMMED_CSV = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def discover_jobs() -> dict[str, Job]:
    """Return the functions in ``JOB_MODULES`` that take ``spark`` and ``data_dir`` first, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ratingflow", description="Rating prediction and recommendation on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        job_parser.add_argument(
            "data_dir", help="folder of Parquet tables, or of CSV and JSON Lines files"
        )
        job_parser.add_argument(
            "--output-dir",
            help="folder to publish to; without it, nothing outlasts the run",
        )
        job_parser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default: 20)",
        )
        for parameter in _get_job_options(job):
            if dataclasses.is_dataclass(parameter.default):
                _add_settings_options(job_parser, parameter.default)
            elif parameter.name != "output_dir":
                _add_option(
                    job_parser, parameter.name, parameter.annotation, parameter.default
                )
        if "files" not in inspect.signature(job).parameters:
            _add_settings_options(job_parser, STORED_FILES)

    export_parser = subparsers.add_parser(
        "export", help="Copy the current rows of a published table to plain files."
    )
    export_parser.add_argument("output_dir", help="folder that a job published to")
    export_parser.add_argument("table")
    export_parser.add_argument("target", help="folder to create")
    export_parser.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job. Report jobs write nothing themselves, so their result is published under the job name."""
    job = discover_jobs()[args.job]
    options = {
        parameter.name: _get_option_value(parameter.name, parameter.default, args)
        for parameter in _get_job_options(job)
    }
    stored_files = (
        STORED_FILES
        if "files" in options
        else _get_option_value("files", STORED_FILES, args)
    )
    result = job(spark, DataFolder(spark, args.data_dir, stored_files), **options)
    if args.output_dir and "output_dir" not in options:
        return publish(result, args.output_dir, args.job)
    return result


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ratingflow").setLevel(logging.INFO)
    spark = build_session(f"ratingflow {args.job}")
    start_time = time.monotonic()
    if args.job == "export":
        df = OutputFolder(spark, args.output_dir).read(args.table)
        df.write.save(args.target, args.format, **_UNTRIMMED_CSV)
    else:
        run_job(spark, args).show(args.show)
    log.info("%s took %.1f s", args.job, time.monotonic() - start_time)


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_settings_options(parser: argparse.ArgumentParser, defaults: Any) -> None:
    for field in dataclasses.fields(defaults):
        _add_option(parser, field.name, field.type, getattr(defaults, field.name))


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    type_args = get_args(annotation)
    if annotation is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(annotation) is tuple:
        kwargs = {
            "type": type_args[0],
            "nargs": "+" if type_args[-1] is Ellipsis else len(type_args),
        }
    else:
        kwargs = {"type": type_args[0] if type_args else annotation}
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help="default: %(default)s",
        **kwargs,
    )


def _get_option_value(name: str, default: Any, args: argparse.Namespace) -> Any:
    if dataclasses.is_dataclass(default):
        field_names = [field.name for field in dataclasses.fields(default)]
        return type(default)(
            **{field: _get_option_value(field, None, args) for field in field_names}
        )
    value = getattr(args, name)
    return tuple(value) if isinstance(value, list) else value
