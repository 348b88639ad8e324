"""Tests for the command-line interface."""

import pytest

from clickloom.cli import build_parser, run
from clickloom.jobs import discover_jobs
from tests.support import assert_matches_specification


def test_every_job_has_subcommand_with_help(capsys):
    parser = build_parser()
    for job_name in discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job_name, "--help"])
        assert "--source" in capsys.readouterr().out


def test_report_job_applies_options_and_prints_rows(spark, awkward, capsys):
    options = ["--start", "", "--end", "", "--funnel", "1, 2", "--task-id", "nightly"]
    run(
        spark,
        build_parser().parse_args(
            ["page_flow_conversion", "--source", awkward, *options]
        ),
    )
    stdout = capsys.readouterr().out
    assert "|nightly|1-2" in stdout and "2-3" not in stdout


def test_streaming_job_accepts_max_files_and_writes_output(spark, awkward, tmp_path):
    output_path = str(tmp_path / "output")
    options = [
        "--store",
        str(tmp_path / "store"),
        "--max-files",
        "1",
        "--output",
        output_path,
    ]
    run(
        spark,
        build_parser().parse_args(
            ["ad_daily_city_totals", "--source", awkward, *options]
        ),
    )
    assert_matches_specification(
        spark.read.parquet(output_path), awkward, "ad_daily_city_totals"
    )
