"""Tests for the CLI, using the shared test SparkSession."""

import pytest

from dockledger import cli
from dockledger.registry import all_queries


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args, status=0):
        assert cli.main([str(arg) for arg in args]) == status
        return capsys.readouterr().out

    return run_cli


def test_end_to_end_from_generated_files_to_reports(spark, run, tmp_path):
    raw_dir = tmp_path / "raw"
    mart_dir = tmp_path / "mart"
    run("generate", "--output", raw_dir, "--orders", 321)
    input_args = ("--orders", raw_dir / "orders", "--inventory", raw_dir / "inventory")
    assert "kpi_order_status" in run("etl", *input_args, "--output", mart_dir)
    assert "sql_quarterly" in run("report", "--tables", mart_dir)
    assert "321" in run("sql", "--tables", mart_dir, "SELECT count(*) FROM orders")
    run(
        "sql",
        "--tables",
        mart_dir,
        "--export",
        "stock",
        "SELECT product_id, unit_cost FROM inventory",
    )
    assert list(mart_dir.glob("current/data/processed/stock.csv/*.csv"))

    assert "false" not in run("check-drops", "--drops", raw_dir / "orders")
    load_args = ("--drops", raw_dir / "orders", "--output", mart_dir / "current")
    assert "ORD-" in run("load-drops", "orders", *load_args)
    assert run("superseded", "--tables", mart_dir).startswith(
        f"{mart_dir}/current/_replaced/"
    )

    # Add a synthetic file with a date that the default format cannot parse.
    header = next((raw_dir / "inventory").glob("*.csv")).read_text().splitlines()[0]
    (raw_dir / "inventory" / "late.csv").write_text(
        f"{header}\nP1,Tools,5,1,2.5,2024/01/15\n"
    )
    assert "refused" in run("etl", *input_args, "--output", mart_dir, status=1)
    run("refresh", *input_args, "--output", mart_dir, status=1)
    run(
        "etl",
        *input_args,
        "--output",
        mart_dir,
        "--date-format",
        "%Y/%m/%d",
        "--database",
        "from_cli",
    )
    assert spark.newSession().table("from_cli.inventory").count() == 11


def test_missing_input_exits_with_status_2(run, tmp_path):
    run("report", "--tables", tmp_path, status=2)
    run("query", "kpi_cards", "--feeds", tmp_path, status=2)


def test_queries_write_results_to_output_folder(run, awkward_folder, tmp_path):
    run("query", "kpi_cards", "--feeds", awkward_folder, "--output", tmp_path)
    run("query", "inventory_clean", "--feeds", awkward_folder, "--output", tmp_path)
    assert list(tmp_path.glob("data/processed/kpi_cards.csv/*.csv"))
    assert list(tmp_path.glob("tables/inventory/*.parquet"))


def test_lists_every_query_with_one_line_description(run):
    entries = [line.split(maxsplit=1) for line in run("list").splitlines()]
    assert [name for name, _ in entries] == list(all_queries())
    assert all(description.endswith(".") for _, description in entries)
