"""Tests for the command-line interface."""

import json
from datetime import date

import pytest

from settlebook import cli
from tests.support.files import detail, make_extract, write_files
from tests.support.rows import (
    make_entry,
    make_settlement,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture
def data_dir(tmp_path):
    entries = [
        make_entry(),
        make_settlement(),
        make_entry(txn_nsu=2, store_id="S2", txn_date=date(2024, 4, 1)),
    ]
    products = [("Visa Crédito", "credit")]
    return write_tables(
        tmp_path / "data", settlement_entries=entries, dim_product=products
    )


def run_cli_job(spark, *argv):
    return cli.run_job(spark, cli.build_parser().parse_args(argv))


def test_every_job_has_a_command_with_help(capsys):
    parser = cli.build_parser()
    for name in cli.JOBS:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name.replace("_", "-"), "--help"])
        assert exc_info.value.code == 0 and "--save" in capsys.readouterr().out


def test_prints_result_to_stdout(spark, data_dir, capsys):
    cli.main(["mdr-by-product-for-month", data_dir, "--month", "2024-04-01"])
    assert "|Visa Crédito|credit     |1           |100.00" in capsys.readouterr().out


def test_loads_rate_card_from_file_and_saves_result(spark, data_dir, tmp_path):
    rate_card_path = tmp_path / "card.json"
    rate_card_path.write_text(
        json.dumps({"Visa Crédito": {"a_vista": {"mdr_percentual": 1.5}}})
    )
    options = [
        "--rate-card",
        str(rate_card_path),
        "--save",
        f"{tmp_path}/series",
        "--format",
        "csv",
    ]
    cli.main(["simulate-rate-change-monthly", data_dir, *options])
    series_df = spark.read.csv(f"{tmp_path}/series", header=True)
    assert collect_sorted_tuples(series_df, "total_impact") == [("-1.00000000",)] * 2


def test_options_configure_expected_header(spark, tmp_path):
    extract_dir = write_files(
        tmp_path, {"theirs": make_extract(detail(), recipient="000000001")}
    )
    validation_df = run_cli_job(
        spark, "check-extract-files", extract_dir, "--recipient", "000000001"
    )
    assert collect_sorted_tuples(validation_df, "verdict") == [("ok",)]


def test_run_sql_queries_tables_with_bound_parameters(spark, data_dir):
    query = "SELECT count(*) FROM sales JOIN dim_product USING (product) WHERE store_id = :id"
    count_df = run_cli_job(
        spark, "run-sql", data_dir, query, "--parameters", '{"id": "S1"}'
    )
    assert collect_sorted_tuples(count_df) == [(1,)]


def test_list_arguments_accept_multiple_values():
    parse_args = cli.build_parser().parse_args
    assert parse_args(["withdraw-files", "warehouse", "a", "b"]).file_names == [
        "a",
        "b",
    ]
    assert parse_args(["mdr-by-ticket-band", "data", "--bounds", "5", "50"]).bounds == [
        5,
        50,
    ]


@pytest.mark.parametrize(
    "command_line",
    [
        ["mdr-by-product"],
        ["read-monthly-sales", "store"],
        ["mdr-last-30-days", "data", "--as-of", "2024-02-31"],
        ["simulate-rate-change", "data", "--rate-card", "missing.json"],
    ],
)
def test_rejects_invalid_arguments_before_starting_spark(command_line):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(command_line)
    assert exc_info.value.code == 2
