"""Command-line interface: ``python -m rigline JOB DATA_DIR [options]``.

Every public function in the job packages that takes ``(spark, data_dir)`` is exposed as a
subcommand, with its keyword arguments as options.
"""

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.sql import DataFrame

from rigline import plans, streaming
from rigline.session import session_builder, start_session
from rigline.sources.stored import PERIODS, Layout
from rigline.streaming.job import StreamOptions

Job = Callable[..., DataFrame]

_OPTION_STYLES = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    datetime: {"type": datetime.fromisoformat},
    Sequence[str]: {"nargs": "+"},
}


def discover_jobs() -> dict[str, Job]:
    """Return all job functions, keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, _is_job)
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then either show the first rows of its result or write it as Parquet."""
    options = vars(_build_parser().parse_args(argv))
    job, data_dir, save_as = (
        options.pop(name) for name in ("job", "data_dir", "save_as")
    )
    if "period" in options:
        options["layout"] = Layout(options.pop("period"), options.pop("buckets"))
    if "options" in inspect.signature(job).parameters:
        stream_kwargs = {
            field.name: options.pop(field.name) for field in fields(StreamOptions)
        }
        options["options"] = StreamOptions(**stream_kwargs)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("rigline").setLevel(logging.INFO)
    result = job(start_session(session_builder(job.__name__)), data_dir, **options)
    if save_as is None:
        result.show(truncate=40)
    else:
        result.write.parquet(save_as)


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return inspect.getfullargspec(member).args == ["spark", "data_dir"]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "rigline", description="Jobs for drying experiments."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(discover_jobs().items()):
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", nargs="?", default=".", help="the folder of the tables"
        )
        subparser.add_argument(
            "--save-as", help="a new folder for the result, as Parquet"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.annotation is StreamOptions:
        parser.add_argument("--output-root", help="use the same one again to resume")
        parser.add_argument("--files-per-batch", type=int)
        parser.add_argument(
            "--every-seconds", type=int, help="keep following the source"
        )
    if parameter.annotation in (StreamOptions, Layout):
        help_text = "how finely new tables are partitioned"
        parser.add_argument(
            "--period", choices=PERIODS, default=Layout.period, help=help_text
        )
        parser.add_argument(
            "--buckets", type=int, default=Layout.buckets, help=help_text
        )
        return
    value_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
    is_required = parameter.default is parameter.empty
    parser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        required=is_required,
        default=None if is_required else parameter.default,
        **_OPTION_STYLES[value_type],
    )
