"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import date

from claimtrail.catalog import JOBS
from claimtrail.plans import loads
from claimtrail.session import build_session

_COMMANDS = {
    **JOBS,
    "import_order_export": loads.import_order_export,
    "compact_table": loads.compact_table,
    "roll_back_order_refresh": loads.roll_back_order_refresh,
    "roll_back_order_correction": loads.roll_back_order_correction,
}

_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "source_dir": {"help": "folder of the source tables"},
    "export_dir": {"help": "folder of exported text files"},
    "output_dir": {
        "help": "folder of the stored tables; use the same one for every run"
    },
    "patient_decisions": {
        "help": "Parquet or .csv file of further decisions on patient pairs"
    },
    "facility_decisions": {
        "help": "Parquet or .csv file of decisions on facility pairs"
    },
    "table_name": {"help": "a stored table in the output folder"},
    "sort_by": {
        "help": "column by which to sort the files, best one that rises with time"
    },
    "report_date": {**_DATE_OPTION, "help": "day from which lookbacks are counted"},
    "threshold": {"type": float, "help": "score that a match needs"},
    "require_timing": {
        "action": "store_true",
        "help": "keep only matches served within the claim window",
    },
    "thresholds": {
        "type": json.loads,
        "metavar": "JSON",
        "help": "alert thresholds by check name",
    },
    "reload_months": {
        **_DATE_OPTION,
        "nargs": "+",
        "help": "a day of each month to load again",
    },
    "months_per_pass": {"type": int, "help": "months to load and publish at a time"},
    "holdout_from": {**_DATE_OPTION, "help": "first day that is kept out of training"},
    "retrain": {
        "action": argparse.BooleanOptionalAction,
        "help": "fit a new model, or use the stored one",
    },
    "files_per_batch": {"type": int, "help": "most files to take into one batch"},
    "poll_interval": {
        "help": "keep running, and look for new files this often, e.g. '4 hours'"
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="claimtrail", description="Follow equipment orders to their billed claims."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, job in _COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **kwargs,
                **_OPTIONS[parameter.name],
            )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to this new Parquet folder",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then write its result to Parquet or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("command")
    result_dir = options.pop("save")
    result_df = _COMMANDS[job_name](build_session(f"claimtrail {job_name}"), **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=40)
