"""End-to-end CLI tests covering argument handling, console output and written files."""

import re
from pathlib import Path

import pytest

from tests.comparison import assert_same_rows
from tests.samples import (
    ALL_NULLABLE_SCHEMA,
    SHOP_LINES,
    SHOP_REPORTS,
    to_parquet_bytes,
    write_files,
    write_tables,
)
from tillbook.cli import JOBS, main

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def source(tmp_path):
    return write_files(
        tmp_path / "source", {"lines.parquet": to_parquet_bytes(SHOP_LINES)}
    )


def test_export_can_be_audited_and_read(source, tmp_path, capsys):
    destination = str(tmp_path / "out")
    assert main(["export", source, destination]) == 0
    assert re.search(rf"tblKpiSummary.*{destination}/data/", capsys.readouterr().out)
    assert main(["audit", destination]) == 0
    assert capsys.readouterr().out.count("|true") == 11
    assert main(["show", destination, "country_performance", "--rows", "1"]) == 0
    stdout = capsys.readouterr().out
    assert "UK" in stdout and "France" not in stdout


def test_sql_command_prints_result_or_error(source, capsys):
    assert main(["sql", source, "SELECT sum(order_value) FROM customer_orders"]) == 0
    assert "60.000" in capsys.readouterr().out
    assert main(["sql", source, "SELECT margin FROM customer_orders"]) == 1
    assert "`margin` cannot be resolved" in capsys.readouterr().err


def test_schema_mismatch_prints_error_and_returns_nonzero_exit_code(tmp_path, capsys):
    source = write_files(
        tmp_path, {"loose.parquet": to_parquet_bytes(SHOP_LINES, ALL_NULLABLE_SCHEMA)}
    )
    assert main(["inspect", source]) == 1
    assert "loose.parquet does not fit" in capsys.readouterr().err
    assert main(["inspect", source, "--allow-optional"]) == 0


def test_job_writes_full_result(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", curated_transactions=SHOP_LINES)
    output_path = str(tmp_path / "result")
    assert main(["run", "monthly_sales", data_dir, "--output", output_path]) == 0
    assert_same_rows(spark.read.parquet(output_path), SHOP_REPORTS["monthly_sales"])


def test_rejects_destination_for_job_that_persists_no_tables(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["run", "monthly_sales", str(tmp_path), "--destination", str(tmp_path)])
    assert "keeps no tables" in capsys.readouterr().err


def test_help_describes_each_job_on_one_line(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    job_lines = capsys.readouterr().out.partition("jobs:\n")[2].splitlines()
    assert [line.split()[0] for line in job_lines] == list(JOBS)


def test_readme_documents_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
