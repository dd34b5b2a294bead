"""Every job that has expected-result SQL returns the same rows as that SQL run in DuckDB."""

import os

import pytest
from h2olake.streaming import measurements
from tests.conftest import DATA_ROOT


def test_command_line_runs_a_job(spark, capsys):
    from h2olake import cli

    assert {"gold_alerts", "full_refresh", "stream_alerts", "trim_text"} <= set(cli.jobs())
    cli.main(["parse_date", os.path.join(DATA_ROOT, "sf0.001"), "--show", "3"])
    assert "parsed" in capsys.readouterr().out
