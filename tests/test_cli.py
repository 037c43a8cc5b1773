"""Test that the CLI reports success and failure through its exit code."""

import re
from pathlib import Path

import pytest

from tests.shops import write_export
from tests.worked_example import FILES
from tillbook.cli import main


def test_refresh_then_validate_and_query(spark, tmp_path, capsys):
    write_export(tmp_path / "landing", "2026-05-01", FILES)
    target_args = ["--target", str(tmp_path / "warehouse")]
    assert (
        main(
            [
                "refresh",
                str(tmp_path / "landing"),
                *target_args,
                "--as-of",
                "2026-05-01",
            ]
        )
        == 0
    )
    assert main(["validate", *target_args]) == 0
    capsys.readouterr()

    assert main(["sql", "SELECT avg_ticket FROM stg_q4_avg_ticket", *target_args]) == 0
    assert "377.50" in capsys.readouterr().out
    assert (
        main(
            ["query", "never_buyers", target_args[1], "--output", str(tmp_path / "out")]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 4


def test_failures_return_nonzero_exit_code(spark, tmp_path, capsys):
    # The malformed line is synthetic test data.
    export_dir = write_export(
        tmp_path, "2026-05-01", {"customers 1.csv": "header\nbroken\n"}
    )
    target_args = ["--target", str(tmp_path / "warehouse")]
    assert main(["load", export_dir, *target_args]) == 1
    assert "customers 1.csv" in capsys.readouterr().out
    assert main(["load-all", str(tmp_path), *target_args]) == 1
    assert main(["refresh", str(tmp_path), *target_args]) == 1
    assert main(["refresh", str(tmp_path / "nowhere"), *target_args]) == 1
    assert main(["validate", *target_args]) == 1
    assert main(["sql", "SELECT * FROM no_such_table", *target_args]) == 1
    assert main(["query", "product_history", target_args[1]]) == 1
    assert main(["quarantine", str(tmp_path), *target_args]) == 0


def test_stream_processes_available_data_and_exits(dirty_shop, warehouse):
    assert (
        main(["stream", "captured-totals", dirty_shop, "--target", warehouse.path]) == 0
    )
    assert not warehouse.table("live_captured_totals").read().isEmpty()


def test_lists_queries_and_rejects_unsupported_options(capsys):
    assert main(["list"]) == 0
    assert "cohort_retention" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["query", "average_ticket", "anywhere", "--cutoff", "2026-01-01"])
