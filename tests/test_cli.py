"""End-to-end CLI tests, from generated CSV files and API polls to the dashboard."""

import uuid

import pytest

from storemart.cli import main
from storemart.ingest.queries import ingest_orders
from storemart.sources.tables import read_table


@pytest.fixture
def run(spark, tmp_path):
    options = ["--warehouse", str(tmp_path / "warehouse"), "--as-of", "2026-03-31"]
    options += ["--default-schema", f"cli_{uuid.uuid4().hex[:8]}"]
    return lambda command, *args: main([command, *options, *map(str, args)])


def test_csv_to_dashboard_pipeline(run, tmp_path, capsys):
    assert (
        main(
            ["generate", str(tmp_path / "csv"), "--customers", "20", "--orders", "300"]
        )
        == 0
    )
    assert run("build", tmp_path / "csv", "--grain", "year") == 0
    assert run("test", "--as-of", "2024-01-01", "--select", "reporting") == 0
    assert run("test", "--as-of", "2024-01-01") == 1
    assert run("freshness", "--at", "2026-01-01T00:00:00") == 0
    assert run("freshness", "--at", "2026-06-01T00:00:00") == 1
    assert run("snapshot") == run("export") == run("docs") == 0
    capsys.readouterr()

    assert run("dashboard", "--regions", "Málaga") == run("quality") == 0
    stdout = capsys.readouterr().out
    assert "Málaga" in stdout and "Madrid" not in stdout
    assert "no_future_dates_fct_orders_order_date" in stdout


def test_api_polls_to_marts_pipeline(run, mixed_dir, tmp_path, capsys):
    outbox = tmp_path / "outbox"
    assert run("ingest", mixed_dir, outbox, "--dry-run") == 0
    assert not outbox.exists() and not (tmp_path / "warehouse").exists()
    assert run("ingest", mixed_dir, outbox, "--count", "1") == 0
    assert run("load-batches", outbox) == 0
    assert (
        run(
            "run",
            "--source",
            "batches",
            "--select",
            "fct_orders",
            "--lookback-days",
            "3",
        )
        == 0
    )
    assert "rpt_daily_revenue" in capsys.readouterr().out


def test_watch_batches_loads_all_ingested_polls(spark, run, mixed_dir, tmp_path):
    outbox, preview_dir, quality_dir = (
        str(tmp_path / name) for name in ("outbox", "preview", "page")
    )
    assert run("ingest", mixed_dir, outbox, "--dry-run", "--output", preview_dir) == 0
    assert run("ingest", mixed_dir, outbox, "--until-done") == 0
    assert run("watch-batches", outbox, "load", "--until-done") == 0
    assert run("quality", "--source", "batches", "--output", quality_dir) == 0

    poll_count = read_table(spark, mixed_dir, "api_fetches").count()
    order_count = ingest_orders(spark, mixed_dir).select("order_id").distinct().count()
    metrics = spark.read.parquet(f"{quality_dir}/figures")
    assert spark.read.parquet(preview_dir).count() == poll_count
    assert (
        metrics.filter("subject = 'raw_orders' AND measure = 'rows'").first().value
        == order_count
    )


def test_watch_orders_and_query_commands(spark, run, mixed_dir, tmp_path):
    assert run("watch-orders", mixed_dir, "daily-revenue", "--until-done") == 0
    assert (
        main(["query", mixed_dir, "dashboard_kpis", "--output", str(tmp_path / "kpis")])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "kpis")).count() == 1
