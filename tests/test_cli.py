"""Tests that the CLI parses typed options and passes them to the jobs."""

from datetime import date

import pytest

from tillcast import cli
from tillcast.jobs import JOBS
from tillcast.models.demand import ForestSettings


def test_parses_options_by_type():
    command = "nightly_repricing_run raw --run-day 2025-01-02 --offsets 2-4,9 --rebuild"
    options = cli.build_parser().parse_args(
        [*command.split(), "--forest", "5,3,absolute_error"]
    )
    assert options.run_day == date(2025, 1, 2)
    assert options.offsets == [2, 3, 4, 9]
    assert options.forest == ForestSettings(5, 3, "absolute_error")
    assert (options.rebuild, options.seed, options.output) == (True, 42, None)


def test_run_day_is_required(capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.build_parser().parse_args(["nightly_repricing_run", "raw"])
    assert "required: --run-day" in capsys.readouterr().err


def test_destination_accepts_catalog_or_database_config_file(tmp_path):
    (tmp_path / "warehouse.json").write_text('{"url": "jdbc:x", "connections": 3}')
    argv = "nightly_repricing_run raw --run-day 2025-01-02 --destination".split()
    parse = cli.build_parser().parse_args
    assert parse([*argv, "catalog:prices"]).destination == "catalog:prices"
    assert parse([*argv, f"{tmp_path}/warehouse.json"]).destination.connections == 3


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser()
    for name in JOBS:
        assert name in parser.format_help()
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert JOBS[name].__doc__.split()[0] in capsys.readouterr().out


def test_runs_job_and_writes_result(spark, small_shop, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    result_path = str(tmp_path / "result")
    argv = [
        "selected_feature_matrix",
        small_shop,
        "--features",
        "sales",
        "--result",
        result_path,
    ]
    cli.main([*argv, "--run-day", "2024-07-01"])
    assert spark.read.parquet(result_path).columns == ["sku", "sales"]
