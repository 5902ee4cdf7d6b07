"""Tests for the command-line interface and its settings file."""

import inspect
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from clickloom.cli import build_parser, main
from clickloom.jobs import JOBS
from tests.comparing import tuples
from tests.tables import make_timestamp, make_event, write_tables


def test_job_uses_funnel_events_from_settings_file(spark, tmp_path):
    (tmp_path / "site.toml").write_text('funnel_events = ["search", "buy"]')
    data_dir = write_tables(
        tmp_path, all_events=[make_event(1, 1, make_timestamp("10:00"), name="search")]
    )
    main(
        [
            "funnel_step_report",
            data_dir,
            "--settings",
            f"{tmp_path}/site.toml",
            "--output",
            f"{tmp_path}/report",
        ]
    )
    report_df = spark.read.parquet(f"{tmp_path}/report")
    assert sorted(tuples(report_df.select("event_name", "event_count"))) == [
        ("buy", 0),
        ("search", 1),
    ]


def test_prints_preview_when_output_is_omitted(spark, empty_dir, capsys):
    main(["source_freshness", empty_dir, "--as-of", "2025-01-01"])
    assert capsys.readouterr().out.count("warn") == 4


def test_fail_if_exits_only_when_rows_match(spark, empty_dir):
    main(["source_key_tests", empty_dir, "--fail-if", "NOT passed"])
    with pytest.raises(SystemExit, match="4 rows"):
        main(
            [
                "source_freshness",
                empty_dir,
                "--as-of",
                "2025-01-01",
                "--fail-if",
                "status = 'warn'",
            ]
        )


def test_jobs_have_no_hardcoded_date_defaults(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["source_freshness", "in"])
    assert "required: --as-of" in capsys.readouterr().err
    defaults = [
        parameter.default
        for job in JOBS.values()
        for parameter in inspect.signature(job).parameters.values()
    ]
    assert "datetime.datetime(" not in repr(defaults)


def test_options_are_derived_from_job_parameters():
    options = build_parser().parse_args(
        ["source_freshness", "in", "--as-of", "2025-01-02T03:00", "--warn-after", ".5"]
    )
    assert (options.as_of, options.warn_after) == (
        datetime(2025, 1, 2, 3),
        timedelta(hours=12),
    )


def test_every_job_has_docstring_and_readme_entry():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name, job in JOBS.items()
        if not inspect.getdoc(job) or f"`{name}`" not in readme
    ] == []
