"""End-to-end CLI tests, from loading exports to querying results."""

from __future__ import annotations

import os

import pytest

from orderlens import cli
from orderlens.jobs import discover_jobs
from tests.test_golden import write_exports


@pytest.fixture(autouse=True)
def own_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark.newSession())


def test_load_run_sql_and_diff_commands(spark, tmp_path, capsys):
    # Use a relative warehouse path, as users typically do.
    warehouse = os.path.relpath(tmp_path / "warehouse")
    output = str(tmp_path / "late")
    cli.main(["load", write_exports(tmp_path), warehouse])
    assert "rows_loaded" in capsys.readouterr().out

    cli.main(
        [
            "run",
            "sla_breaches",
            warehouse,
            "--states",
            "SP",
            "--set",
            "limit_pct=50",
            "--output",
            output,
        ]
    )
    assert [tuple(row) for row in spark.read.parquet(output).collect()] == [
        ("2017-11", 2, 1, 50.0, False)
    ]

    cli.main(["sql", warehouse, "SELECT max(category) FROM v_top_categories"])
    assert "Unknown" in capsys.readouterr().out

    cli.main(["diff", warehouse, warehouse, "--output", output + "-differences"])
    assert spark.read.parquet(output + "-differences").isEmpty()


def test_list_shows_every_job_with_description(capsys):
    cli.main(["list"])
    listed_jobs = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [name for name, _ in listed_jobs] == list(discover_jobs())


@pytest.mark.parametrize(
    "arguments", [["no_such_job", "data"], ["dim_sellers", "data", "--states", "SP"]]
)
def test_invalid_arguments_exit_with_error_message(arguments, capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments])
    assert arguments[0] in capsys.readouterr().err


def test_load_reports_export_with_missing_columns(tmp_path):
    exports = write_exports(tmp_path)
    (tmp_path / "sellers.csv").write_text("seller_id\n")
    with pytest.raises(SystemExit, match="sellers lacks the columns"):
        cli.main(["load", exports, str(tmp_path / "warehouse")])
