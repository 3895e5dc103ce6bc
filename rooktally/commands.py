"""Build a CLI from functions that take a Spark session followed by scalar arguments."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping, Sequence

from rooktally.session import build_session

Command = Callable[..., None]

_log = logging.getLogger("rooktally")


def run_command(
    program: str,
    description: str,
    commands: Sequence[Command],
    arguments: Sequence[str] | None = None,
    epilogs: Mapping[Command, str] | None = None,
) -> int:
    """Parse ``arguments`` and run the selected command. Return 0 on success and 1 on failure."""
    parser = ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for command in commands:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            epilog=(epilogs or {}).get(command),
            formatter_class=RawDescriptionHelpFormatter,
        )
        _add_command_arguments(subparser, command)

    options = vars(parser.parse_args(arguments))
    command = options.pop("command")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    _log.setLevel(logging.INFO)
    try:
        command(build_session(f"{program} {command.__name__}"), **options)
    except Exception:
        _log.exception("%s failed", command.__name__)
        return 1
    return 0


def _add_command_arguments(parser: ArgumentParser, command: Command) -> None:
    """Add CLI arguments from the signature of ``command``.

    Parameters with a default become options. Numbers are parsed according to their annotation.
    """
    parser.set_defaults(command=command)
    for parameter in list(
        inspect.signature(command, eval_str=True).parameters.values()
    )[1:]:
        arg_type = parameter.annotation if parameter.annotation in (int, float) else str
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, type=arg_type)
        else:
            option = "--" + parameter.name.replace("_", "-")
            parser.add_argument(option, type=arg_type, default=parameter.default)
