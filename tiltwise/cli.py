"""Run any job from the command line: ``tiltwise JOB DATA_DIR [--output-dir DIR] [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tiltwise.plans import (
    audits,
    curves,
    detectors,
    diagnostics,
    experiments,
    exploration,
    features,
    files,
    logged,
    own_scores,
    saved_models,
    signals,
    studies,
    uploads,
)
from tiltwise.session import session_builder
from tiltwise.sources.workspace import Workspace
from tiltwise.streaming import files as file_streams
from tiltwise.streaming import predictions as prediction_streams
from tiltwise.streaming import samples as sample_streams

_JOB_MODULES = (
    *(
        files,
        signals,
        features,
        exploration,
        detectors,
        experiments,
        curves,
        diagnostics,
        studies,
    ),
    *(own_scores, audits, uploads, saved_models, logged),
    *(file_streams, sample_streams, prediction_streams),
)
_OPTION_TYPES = {int: int, float: float, str: str, int | None: int}


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Callable]:
    """Find the public ``(spark, data_dir, ...) -> DataFrame`` functions defined in ``modules``."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(job).return_annotation is DataFrame
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with a subcommand per job and an option per primitive-typed parameter."""
    parser = argparse.ArgumentParser(prog="tiltwise", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.add_argument(
            "data_dir", help="folder with the input tables or recording files"
        )
        command.add_argument(
            "--output-dir", help="folder for the result and all stored tables"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            flag = "--" + parameter.name.replace("_", "-")
            if parameter.annotation is bool:
                command.add_argument(flag, action="store_true")
            elif arg_type := _OPTION_TYPES.get(parameter.annotation):
                default = parameter.default
                command.add_argument(
                    flag, type=arg_type, default=default, help=f"default: {default}"
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    options = vars(build_parser(modules).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tiltwise").setLevel(logging.INFO)
    name = options.pop("job")
    job = discover_jobs(modules)[name]
    spark = session_builder(f"tiltwise {name}").getOrCreate()
    workspace = Workspace(spark, options.pop("output_dir"))
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = workspace.root
    workspace.write(name, job(spark, **options)).show(truncate=False)
    print(f"Result written to {workspace.location(name)}")
