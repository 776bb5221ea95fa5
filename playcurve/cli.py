"""Command-line interface: ``python -m playcurve JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from playcurve import plans
from playcurve.plans.base import JOBS
from playcurve.session import build_session

Jobs = dict[str, Callable[..., DataFrame]]


def get_jobs() -> Jobs:
    """Discover all jobs in ``playcurve.plans`` and return them keyed by name."""
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        importlib.import_module(module.name)
    return dict(sorted(JOBS.items()))


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser with a subcommand per job and an option per string or integer parameter."""
    parser = argparse.ArgumentParser(
        prog="playcurve", description="Game store analytics on Spark."
    )
    commands = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in (jobs or get_jobs()).items():
        summary = inspect.getdoc(job)
        command = commands.add_parser(
            name, help=summary.splitlines()[0], description=summary
        )
        command.add_argument(
            "data_dir", help="folder of the input tables, each NAME.parquet"
        )
        command.add_argument(
            "--result", help="write the returned rows to this new Parquet folder"
        )
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        for param in inspect.signature(job).parameters.values():
            if isinstance(param.default, (str, int, type(None))):
                command.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    type=int if isinstance(param.default, int) else str,
                    default=param.default,
                    help="default: %(default)s",
                )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run a job and either write its result to Parquet or show the first rows."""
    jobs = jobs or get_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    result_dir = options.pop("result")
    result_df = job(build_session(options.pop("master")), **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(40, truncate=60)
