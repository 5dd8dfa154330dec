"""Tests for the command-line interface."""

from datetime import datetime

import pytest

from cleanmart.cli import discover_jobs, build_parser, main
from cleanmart.sources.store import Store


def test_help_describes_every_job():
    help_text = build_parser().format_help()
    assert all(
        name in help_text and job.__doc__ for name, job in discover_jobs().items()
    )


def test_job_help_shows_docstring_summary(capsys):
    parser = build_parser()
    for name, job in discover_jobs().items():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert job.__doc__.splitlines()[0] in capsys.readouterr().out


def test_options_are_derived_from_job_signature():
    args = build_parser().parse_args(["retail_etl", "--run-time", "2026-05-01T06:00"])
    assert (args.run_time, args.output) == (datetime(2026, 5, 1, 6), None)


def test_run_time_defaults_to_now():
    run_time = build_parser().parse_args(["retail_etl"]).run_time
    assert abs(run_time - datetime.now()).total_seconds() < 60


def test_result_is_printed_or_saved(spark, tiny_data, output, capsys):
    main(["top_album_in_genre", "--data", tiny_data, "--limit", "3", "--save", output])
    assert spark.read.parquet(output).count() == 3
    main(["monthly_listens", "--data", tiny_data])
    assert "total_listens" in capsys.readouterr().out


def test_ad_hoc_sql_runs_on_stored_tables(spark, output, tmp_path):
    Store(spark, output).table("numbers").replace(spark.range(4))
    save_path = str(tmp_path / "saved")
    query = "SELECT sum(id) AS total FROM numbers"
    main(
        [
            "sql",
            "--data",
            output,
            "--query",
            query,
            "--save",
            save_path,
            "--format",
            "csv",
        ]
    )
    assert spark.read.csv(save_path, header=True).first().total == "6"


def test_any_stored_output_can_be_published(spark, output, tmp_path):
    Store(spark, output).table("numbers").replace(spark.range(4))
    main(["publish", "--data", output, "--publish-to", str(tmp_path / "public")])
    assert spark.read.parquet(str(tmp_path / "public" / "numbers")).count() == 4
