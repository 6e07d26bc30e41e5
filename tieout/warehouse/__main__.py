"""Run a warehouse check and print its result or write it to Parquet."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tieout.cli import Parser
from tieout.session import session_builder
from tieout.warehouse import (
    diagnosis,
    exact,
    keys,
    learned,
    live,
    schemas,
    screening,
    tolerance,
    totals,
    upkeep,
    validation,
)

CHECKS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (
        validation,
        exact,
        tolerance,
        keys,
        diagnosis,
        totals,
        screening,
        schemas,
        upkeep,
        learned,
        live,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI, exposing each check as a subcommand and its parameters as options."""
    parser = Parser("python -m tieout.warehouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="check", required=True, metavar="CHECK")
    for name, check in CHECKS.items():
        subparser = subparsers.add_parser(
            name, help=check.__doc__.replace("%", "%%"), description=check.__doc__
        )
        subparser.add_argument(
            "--result", help="store the whole result as Parquet in this new folder"
        )
        for parameter in list(inspect.signature(check).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=int if parameter.annotation is int else str,
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
            )

    options = vars(parser.parse_args(argv))
    check = CHECKS[options.pop("check")]
    result_path = options.pop("result")
    result_df = check(
        SparkSession.getActiveSession() or session_builder().getOrCreate(), **options
    )
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
