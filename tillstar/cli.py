"""Command-line interface: ``python -m tillstar JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
import sys
import typing
from collections.abc import Sequence
from datetime import date
from types import UnionType

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillstar.catalog import Job, all_jobs
from tillstar.plans.loading.jobs import csv_to_reports
from tillstar.plans.quality.gate import ValidationFailed, require_checks_passed
from tillstar.plans.quality.jobs import validation_gate
from tillstar.session import build_session
from tillstar.sources.scratch import materialize, scratch_scope

VALIDATION_FAILED = 3


@scratch_scope()
def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return exit code 3 if validation fails, so schedulers can stop the pipeline."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    num_rows = options.pop("show")
    try:
        result = job(build_session(), **options)
        if job is validation_gate:
            result = materialize(result)
        if save_path:
            result.write.parquet(save_path)
        else:
            result.show(num_rows, truncate=False)
        _raise_on_failed_validation(job, result)
    except ValidationFailed as exc:
        print(exc, file=sys.stderr)
        return VALIDATION_FAILED
    return 0


def _raise_on_failed_validation(job: Job, result: DataFrame) -> None:
    if job is validation_gate:
        require_checks_passed(result)
    elif job is csv_to_reports:
        failed_checks = result.filter(
            (col("stage") == "validate") & (col("item_count") > 0)
        )
        if violations := dict(failed_checks.select("item", "item_count").collect()):
            raise ValidationFailed(violations)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillstar", description="Retail sales analytics on Spark"
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in all_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder of input tables")
        hints = typing.get_type_hints(job)
        for param in inspect.signature(job).parameters.values():
            if param.default is not param.empty:
                _add_option(subparser, param, hints[param.name])
        subparser.add_argument(
            "--save", metavar="NEW_DIR", help="write the result here as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=50, help="rows to print without --save"
        )
    return parser


def _add_option(
    parser: argparse.ArgumentParser, param: inspect.Parameter, hint: type
) -> None:
    if isinstance(hint, UnionType):
        hint = typing.get_args(hint)[0]
    value_type = (*typing.get_args(hint), hint)[0]
    parser.add_argument(
        "--" + param.name.replace("_", "-"),
        type=date.fromisoformat if value_type is date else value_type,
        nargs="+" if typing.get_origin(hint) is Sequence else None,
        default=param.default,
        help="default: %(default)s",
    )
