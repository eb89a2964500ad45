"""Run a job on a directory of input tables: ``python -m daybook.jobs NAME --data-dir FOLDER``."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Collection, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from daybook import plans, streaming
from daybook.session import build_session

Jobs = dict[str, Callable[..., DataFrame]]

# argparse settings for each supported job parameter type.
OPTION_TYPES = {
    int: {"type": int, "help": "default: %(default)s"},
    str: {"help": "default: %(default)s"},
    date: {"type": date.fromisoformat, "help": "default: %(default)s"},
    Collection[date]: {
        "type": date.fromisoformat,
        "nargs": "+",
        "metavar": "YYYY-MM-DD",
    },
}


def find_jobs() -> Jobs:
    """Discover all jobs in the ``plans`` and ``streaming`` packages, sorted by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs.update(find_module_jobs(importlib.import_module(module_info.name)))
    return dict(sorted(jobs.items()))


def find_module_jobs(module: ModuleType) -> Jobs:
    """Return a module's jobs by name: public functions that take ``spark, data_dir`` first."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if _get_parameter_names(function)[:2] == ["spark", "data_dir"]
        and not name.startswith("_")
    }


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    run_chosen(find_jobs(), "daybook.jobs", arguments)


def run_chosen(jobs: Jobs, program: str, arguments: Sequence[str] | None) -> None:
    """Run one job and either preview its result or write it to Parquet."""
    parser = argparse.ArgumentParser(prog=program, description=run_chosen.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data-dir", required=True, help="where the input tables lie"
        )
        subparser.add_argument(
            "--result-dir", help="a new folder for the result, as Parquet"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            option = "--" + parameter.name.replace("_", "-")
            default = parameter.default
            if parameter.name.endswith("_dir"):
                subparser.add_argument(
                    option, help="where the job keeps what it writes"
                )
            elif parameter.annotation in OPTION_TYPES:
                subparser.add_argument(
                    option, default=default, **OPTION_TYPES[parameter.annotation]
                )

    options = vars(parser.parse_args(arguments))
    job = options.pop("job")
    result_dir = options.pop("result_dir")
    result_df = job(build_session(), **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show()


def _get_parameter_names(function: Callable) -> list[str]:
    return list(inspect.signature(function).parameters)


if __name__ == "__main__":
    main()
