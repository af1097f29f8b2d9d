import pytest

from claimtrail import cli
from claimtrail.catalog import JOBS
from tests.support import (
    clinic,
    day,
    make_order,
    collect_sorted_rows,
    read_output_table,
)


def test_every_job_is_a_subcommand():
    parser = cli.build_parser()
    for name in JOBS:
        assert parser.parse_args([name, "--source-dir", "tables"]).command == name


def test_options_are_parsed_as_job_parameter_types():
    parser = cli.build_parser()
    options = parser.parse_args(
        "claim_denial_model --source-dir tables --no-retrain --report-date 2025-01-31".split()
    )
    assert (options.retrain, options.report_date) == (False, day("2025-01-31"))
    with pytest.raises(SystemExit):
        parser.parse_args(["claim_denial_model"])


def test_job_runs_from_command_line(spark, make_sources, output_dir, tmp_path, capsys):
    source_dir = make_sources(**clinic(order_log=[make_order("R1", "2023-05-01")]))
    command = [
        "fulfillment_summary_report",
        "--source-dir",
        source_dir,
        "--report-date",
        "2023-06-01",
    ]
    cli.main([*command, "--output-dir", output_dir, "--save", str(tmp_path / "result")])
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "result")), "patient_number", "dme_ordered"
    ) == [("M1", 1)]
    assert read_output_table(spark, output_dir, "fulfillment_details").count() == 1
    cli.main(command)
    assert "dme_filled" in capsys.readouterr().out
