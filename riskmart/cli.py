"""Run any job from the command line: ``python -m riskmart JOB DATA_DIR --out-dir DIR``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace

from pyspark.sql import DataFrame

from riskmart.plans import (
    evaluation,
    features,
    incremental,
    inspection,
    marts,
    portfolio,
    preparation,
    runs,
    selection,
    serving,
    splitting,
    training,
)
from riskmart.session import get_session
from riskmart.streaming import monitoring, payments, scoring

_JOB_MODULES = (
    inspection,
    features,
    marts,
    incremental,
    splitting,
    preparation,
    training,
    selection,
    runs,
    evaluation,
    serving,
    portfolio,
    scoring,
    payments,
    monitoring,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return public functions whose first parameters are ``spark`` and ``data_dir``, by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and print the first rows of its result."""
    options = vars(_build_parser().parse_args(argv))
    job = discover_jobs()[options.pop("job")]
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskmart").setLevel(logging.INFO)
    job(get_session(), **options).show(num_rows)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskmart")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            is_required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_get_argument_converter(parameter),
                required=is_required,
                default=argparse.SUPPRESS,
                help=None if is_required else f"default: {parameter.default}",
            )
    return parser


def _get_argument_converter(parameter: inspect.Parameter) -> Callable[[str], object]:
    """Return the argparse type converter for a job parameter.

    Strings are passed through and other types are parsed as JSON. If the default is a dataclass,
    the JSON object overrides its fields.
    """
    if parameter.annotation in (str, str | None):
        return str

    def json_value(text: str) -> object:
        value = json.loads(text)
        return (
            replace(parameter.default, **value)
            if is_dataclass(parameter.default)
            else value
        )

    return json_value
