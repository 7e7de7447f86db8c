"""Command-line interface. Exposes each job and plan as a subcommand with its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import is_dataclass
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame

from citeweave.jobs import comparisons, ingest, pipelines, scoring
from citeweave.plans import (
    clusters,
    delivery,
    evaluation,
    features,
    graph,
    models,
    pairs,
    similarity,
    streams,
    text,
    updates,
)
from citeweave.session import build_session

PLAN_MODULES = (
    delivery,
    text,
    pairs,
    features,
    similarity,
    clusters,
    graph,
    models,
    evaluation,
    updates,
    streams,
)
JOBS = (
    ingest.check_delivery,
    ingest.ingest_papers,
    ingest.ingest_pairs,
    ingest.ingest_citations,
    ingest.load_delivery,
    pipelines.run_content_job,
    pipelines.run_similarity_job,
    pipelines.run_graph_job,
    pipelines.run_report,
    comparisons.compare_graph_features,
    comparisons.compare_matchers,
    scoring.train_model,
    scoring.score_requests,
)


def get_plan_functions() -> list[Callable[..., DataFrame]]:
    """Return the public functions defined in the plan modules."""
    return [
        function
        for module in PLAN_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    ]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all jobs and plans."""
    return build_command_parser(
        (*JOBS, *get_plan_functions()),
        "citeweave",
        "Citation link prediction on Spark.",
    )


def build_command_parser(
    functions: Sequence[Callable], prog: str, description: str
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function, using its signature and docstring."""
    parser = argparse.ArgumentParser(prog, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in functions:
        docstring = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            function.__name__.replace("_", "-"),
            help=docstring.splitlines()[0],
            description=docstring,
        )
        subparser.set_defaults(function=function)
        for parameter in _iter_cli_parameters(function):
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_get_argument_options(parameter),
            )
        subparser.add_argument(
            "--save-as", help="a new folder to write the returned table to"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run one command and show the first rows of its result."""
    options = vars((parser or build_parser()).parse_args(argv))
    function = options.pop("function")
    save_as = options.pop("save_as")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("citeweave").setLevel(logging.INFO)
    spark = build_session(f"citeweave {function.__name__}")
    result = _call_with_args(function, options | {"spark": spark})
    if result is None:
        return
    if save_as:
        result.write.parquet(save_as)
        result = spark.read.schema(result.schema).parquet(save_as)
    result.show(truncate=40)


def _iter_cli_parameters(function: Callable) -> Iterator[inspect.Parameter]:
    """Yield all parameters except ``spark``, flattening config dataclasses into their fields."""
    for parameter in inspect.signature(function).parameters.values():
        if is_dataclass(parameter.annotation):
            yield from _iter_cli_parameters(parameter.annotation)
        elif parameter.name != "spark":
            yield parameter


def _call_with_args(function: Callable, options: dict):
    kwargs = {
        name: (
            _call_with_args(p.annotation, options)
            if is_dataclass(p.annotation)
            else options[name]
        )
        for name, p in inspect.signature(function).parameters.items()
    }
    return function(**kwargs)


def _get_argument_options(parameter: inspect.Parameter) -> dict:
    if parameter.default is parameter.empty:
        return {"required": True}
    annotation = parameter.annotation
    options = {"default": parameter.default, "help": "[%(default)s]"}
    if annotation is bool:
        return options | {"action": argparse.BooleanOptionalAction}
    if get_origin(annotation) is Literal:
        return options | {"choices": get_args(annotation)}
    if get_origin(annotation) is Sequence:
        options["nargs"] = "+"
    return options | {
        "type": get_args(annotation)[0] if get_args(annotation) else annotation
    }
