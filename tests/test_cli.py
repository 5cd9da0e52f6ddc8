"""What the command line prints."""

from __future__ import annotations

from caseline import cli
from caseline.plans import jobs


def test_rows_that_are_not_shown_are_counted(spark, sf0001, capsys):
    rows = jobs.new_cases_report(spark, sf0001).count()
    cli.main(["new_cases_report", "--tables", sf0001])
    assert rows > cli.SHOWN and f"{rows - cli.SHOWN} more rows not shown" in capsys.readouterr().out
