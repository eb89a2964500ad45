"""Run the daily job: ``python -m daybook --run-date 2024-01-01``."""

import argparse
import json
from collections.abc import Sequence

from daybook.plans.daily.batch import run_daily_job
from daybook.session import build_session
from daybook.sources.csv_files import parse_run_date


def main(arguments: Sequence[str] | None = None) -> None:
    """Process one batch and print its quality report."""
    parser = argparse.ArgumentParser(prog="daybook", description=main.__doc__)
    parser.add_argument(
        "--run-date", required=True, help="the date in the file names, YYYY-MM-DD"
    )
    parser.add_argument(
        "--input-dir", default="data", help="where the two CSV files lie"
    )
    parser.add_argument(
        "--output-dir", default="output", help="where the outputs are replaced"
    )
    args = parser.parse_args(arguments)
    try:
        parse_run_date(args.run_date)
    except ValueError as error:
        parser.error(str(error))
    output = run_daily_job(
        build_session(), args.run_date, args.input_dir, args.output_dir
    )
    report_json = output.report().selectExpr("to_json(struct(*))").first()[0]
    print(json.dumps(json.loads(report_json), indent=2))


if __name__ == "__main__":
    main()
