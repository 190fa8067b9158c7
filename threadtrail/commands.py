"""Running plain functions as the subcommands of a command line."""

import argparse
import inspect
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence

from pyspark.sql import SparkSession

from threadtrail.session import cluster_session


def session() -> SparkSession:
    """The running session, or else a new one."""
    return SparkSession.getActiveSession() or cluster_session("threadtrail")


def summary(function: Callable) -> str:
    """The first line of a function's docstring."""
    return inspect.getdoc(function).splitlines()[0]


def run_command(
    program: str,
    commands: Iterable[Callable],
    arguments: Sequence[str] | None = None,
    choices: Mapping[str, Collection[str]] | None = None,
) -> None:
    """Call the one of `commands` that `arguments` name. Parameters with a default become options.

    `choices` has the allowed values of parameters, by name.
    """
    parser = argparse.ArgumentParser(prog=program)
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for command in commands:
        name = command.__name__.replace("_", "-")
        subcommand = subcommands.add_parser(
            name, help=summary(command), description=summary(command)
        )
        subcommand.set_defaults(command=command)
        for parameter in inspect.signature(command).parameters.values():
            details = {
                "type": parameter.annotation,
                "choices": (choices or {}).get(parameter.name),
            }
            if parameter.default is parameter.empty:
                subcommand.add_argument(parameter.name, **details)
            else:
                option = f"--{parameter.name.replace('_', '-')}"
                subcommand.add_argument(option, default=parameter.default, **details)
    values = vars(parser.parse_args(arguments))
    values.pop("command")(**values)
