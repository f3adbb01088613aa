"""Run a sprintgauge job on a folder of Parquet tables."""

import inspect
import logging
import pkgutil
from argparse import (
    SUPPRESS,
    ArgumentParser,
    BooleanOptionalAction,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import UTC, date, datetime, time
from types import UnionType

from sprintgauge.catalog import JOBS
from sprintgauge.reports.commentary import LanguageModel
from sprintgauge.reports.mailing import MailOptions
from sprintgauge.session import build_session
from sprintgauge.settings import Generation, Settings, Thresholds, Vocabulary
from sprintgauge.sources.tables import StoredTable
from sprintgauge.streaming.runner import StreamOptions

log = logging.getLogger(__name__)

# Keyword arguments for add_argument(), by parameter type.
_OPTION_STYLES = {
    bool: {"action": BooleanOptionalAction},
    int: {"type": int, "metavar": "N"},
    float: {"type": float, "metavar": "X"},
    str: {"metavar": "TEXT"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": datetime.fromisoformat, "metavar": "UTC-TIME"},
    tuple[str, ...]: {"nargs": "+", "metavar": "WORD"},
    Sequence[str]: {"nargs": "+", "metavar": "NAME"},
    Sequence[str | Sequence[str]]: {"nargs": "+", "metavar": "ADDRESS"},
    LanguageModel: {"type": pkgutil.resolve_name, "metavar": "MODULE:OBJECT"},
}

# Parameters of these types are expanded into one option per field.
_OPTION_GROUPS = (
    Settings,
    Vocabulary,
    Thresholds,
    Generation,
    MailOptions,
    StreamOptions,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line, and write or print its result."""
    cli_args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("sprintgauge").setLevel(logging.INFO)

    name, spark = cli_args["job"], build_session()
    result = JOBS[name](
        spark, cli_args["source"], **_build_job_kwargs(JOBS[name], cli_args)
    )
    if cli_args["output"]:
        table = StoredTable(spark, f"{cli_args['output']}/results/{name}")
        table.replace(result)
        log.info("Wrote the result to %s", table.latest().folder)
    else:
        result.show(truncate=40)


def build_parser() -> ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's keyword parameters as options."""
    parser = ArgumentParser(prog="sprintgauge", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--source",
            required=True,
            nargs="+",
            help="the folders in which to look for each table",
        )
        subparser.add_argument(
            "--output",
            help="the folder for the job's tables; without it, the first rows are shown",
        )
        for param in _get_keyword_parameters(job):
            _add_parameter_options(subparser, subparser, param.name, param.annotation)
        subparser.set_defaults(as_of=datetime.combine(datetime.now(UTC).date(), time()))
    return parser


def _get_keyword_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.default is not param.empty
    ]


def _add_parameter_options(
    subparser: ArgumentParser, section, name: str, annotation: object
) -> None:
    """Add a parameter's option to `section`, or add a documented argument group for an `_OPTION_GROUPS` type."""
    param_type = (
        annotation.__args__[0] if isinstance(annotation, UnionType) else annotation
    )
    if param_type in _OPTION_GROUPS:
        group = subparser.add_argument_group(name, inspect.getdoc(param_type))
        for field in fields(param_type):
            _add_parameter_options(subparser, group, field.name, field.type)
    elif param_type in _OPTION_STYLES and name != "output":
        section.add_argument(
            f"--{name.replace('_', '-')}",
            default=SUPPRESS,
            **_OPTION_STYLES[param_type],
        )


def _build_job_kwargs(job: Callable, cli_args: dict[str, object]) -> dict[str, object]:
    """Build a job's keyword arguments from the parsed options, falling back to its defaults."""
    return {
        param.name: _resolve_argument(param.name, param.default, cli_args)
        for param in _get_keyword_parameters(job)
    }


def _resolve_argument(
    name: str, default: object, cli_args: dict[str, object]
) -> object:
    if isinstance(default, _OPTION_GROUPS):
        return replace(
            default,
            **{
                field: _resolve_argument(field, value, cli_args)
                for field, value in vars(default).items()
            },
        )
    value = cli_args.get(name, default)
    return tuple(value) if isinstance(value, list) else value
