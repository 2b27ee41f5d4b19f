"""End-to-end tests for the command-line interface."""

from pathlib import Path

import pytest

from fieldmetrics.cli import main
from fieldmetrics.session import materialise_table
from tests.support import local_path


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_build_load_refresh_query_and_publish(run, small_folder, tmp_path):
    warehouse_path = tmp_path / "farms"
    inbox_path = f"{small_folder}/yield_inbox.parquet"
    assert "quarterly_scorecard" in run(
        "build", small_folder, warehouse_path, "--clock", "2025-03-31"
    )
    assert "skipped=0" in run("load", "fact_yield", inbox_path, warehouse_path)
    assert "loaded=0, rejected=0" in run(
        "load", "fact_yield", inbox_path, warehouse_path
    )
    assert "updated=0" in run(
        "refresh-weekly", warehouse_path, "--clock", "2025-03-13T06:00"
    )
    assert "2026" in run(
        "sql", warehouse_path, "SELECT max(year) FROM vw_monthly_yield"
    )
    assert "vw_input_utilisation" in run(
        "publish", warehouse_path, "--database", "planning"
    )
    assert (
        run("compact", warehouse_path)
        != run("compact", warehouse_path)
        == "0 folders fewer\n"
    )
    assert "2026" in run(
        "sql", warehouse_path, "SELECT max(year) FROM planning.vw_monthly_yield"
    )
    assert "price_ngn_mt" in run(
        "load-prices", f"{small_folder}/crop_prices.parquet", warehouse_path
    )
    assert "revenue" in run(
        "dashboard",
        warehouse_path,
        tmp_path / "dashboard",
        "Q4 2024",
        "--crop",
        "Maize",
    )
    assert "trend_forecast_export" in run("exports", small_folder, tmp_path / "exports")


def test_report_previews_or_exports(run, small_folder, tmp_path):
    assert "share_pct" in run("report", "crop_mix", small_folder)
    folder = run(
        "report", "crop_mix", small_folder, "--output", tmp_path, "--file-format", "csv"
    )
    assert folder.strip() == f"file:{tmp_path}/crop_mix"
    assert run(
        "report", "crop_mix", small_folder, "--output", tmp_path / "kept"
    ) == run("folders", tmp_path / "kept")
    (csv_file,) = Path(folder.strip().removeprefix("file:")).glob("*.csv")
    assert csv_file.read_text(encoding="utf-8").startswith(
        "quarter_str,crop_name,total_yield_mt,share_pct\n"
    )


def test_period_option_is_passed_to_report(run, small_folder):
    output = run(
        "report", "actual_forecast_target", small_folder, "--period", "Q4 2023"
    )
    assert "2023-10-01" in output and "2024-03-01" in output and "2025-" not in output


def test_only_old_scratch_tables_are_listed_for_retention(spark, run):
    (file,) = materialise_table(
        spark.range(1, numPartitions=1), "kept_a_while"
    ).inputFiles()
    folder = local_path(file.replace("file://", "file:")).parent
    (folder.parent / "someone_elses").mkdir(exist_ok=True)
    output = run("scratch-folders", "2999-01-01")
    assert folder.name in output and "someone_elses" not in output and folder.is_dir()
    assert not run("scratch-folders", "2000-01-01").strip()


def test_rejects_unknown_report(run):
    with pytest.raises(SystemExit):
        run("report", "no_such_report", "anywhere")
