"""Tests for every CLI command, invoked the way a scheduler would invoke it."""

import re
from pathlib import Path

import pytest

from tallyhouse.cli import main
from tallyhouse.jobs import JOBS
from tallyhouse.sources.schemas import ORDERS, WAREHOUSE_SOURCES
from tests.made_up import five_orders
from tests.support import assert_same_rows, get_expected_rows, write_csv


def test_batch_command_loads_valid_flat_exports_and_passes_checks(
    spark, tmp_path, capsys
):
    tables = five_orders()
    tables[ORDERS] = tables[ORDERS][:3]
    args = ["batch", "--raw-namespace", "flat_raw", "--production-namespace", "flat"]
    for table in WAREHOUSE_SOURCES:
        write_csv(tmp_path / "inbox" / f"shop_{table.name}.csv", table, tables[table])
        args += ["--files", f"{table.name}=shop_{table.name}.csv"]
    for dir_name in ("inbox", "lake", "warehouse"):
        args += [f"--{dir_name}", str(tmp_path / dir_name)]

    assert main(args) == 0
    assert "passed" in capsys.readouterr().out
    assert spark.table("flat.fct_orders").count() == 5


def test_dashboard_command_fails_when_warehouse_is_not_built(spark, tmp_path):
    warehouse_args = [
        "--warehouse",
        str(tmp_path),
        "--raw-namespace",
        "unbuilt_raw",
        "--production-namespace",
        "unbuilt",
    ]
    with pytest.raises(FileNotFoundError, match="has the warehouse been built"):
        main(["dashboard", *warehouse_args, "--output", f"{tmp_path}/datasets"])


@pytest.mark.parametrize("name", ["dominant_payment"])
def test_job_command_writes_output(spark, five_orders_dir, tmp_path, name):
    assert (
        main(["job", name, "--data", five_orders_dir, "--output", str(tmp_path)]) == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path)), get_expected_rows(five_orders_dir, name)
    )


def test_job_parameters_are_parsed_as_declared_types(spark, five_orders_dir, capsys):
    parameters = [
        "--set",
        "first_date=2018-01-07",
        "--set",
        "last_date=2018-01-07",
        "--set",
        "state=SP",
    ]
    assert main(["job", "fact_drilldown", "--data", five_orders_dir, *parameters]) == 0
    output_lines = [
        line.replace(" ", "")
        for line in capsys.readouterr().out.splitlines()
        if "SP" in line
    ]
    assert output_lines == ["|SP|alpha|1|1|44.0|5.25|"]


@pytest.mark.parametrize(
    ("setting", "complaint"),
    [("size=3", "no parameter size"), ("count=x", "no valid count")],
)
def test_rejects_invalid_job_parameters(five_orders_dir, capsys, setting, complaint):
    with pytest.raises(SystemExit):
        main(["job", "top_categories", "--data", five_orders_dir, "--set", setting])
    assert complaint in capsys.readouterr().err


def test_list_command_describes_every_job(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs/jobs.md").read_text(encoding="utf-8")
    assert sorted(re.findall(r"^### (\w+)$", job_docs, re.MULTILINE)) == sorted(JOBS)
