"""Run one corpus job: ``python -m daybook.llm NAME --data-dir FOLDER``."""

from collections.abc import Sequence

from daybook.jobs import find_module_jobs, run_chosen
from daybook.llm import jobs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    run_chosen(find_module_jobs(jobs), "daybook.llm", arguments)


if __name__ == "__main__":
    main()
