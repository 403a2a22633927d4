"""Tests for the side-output tables and warnings that jobs emit alongside their results."""

import pytest

from settlebook.plans import audits, cash, extracts, pricing
from settlebook.sources.schemas import WAREHOUSE_TABLES
from tests.support.rows import make_entry, collect_sorted_tuples, write_tables


@pytest.mark.parametrize(
    ("job", "output", "condition"),
    [
        (
            cash.forecast_vs_settlement,
            "settlement_alerts",
            "match_state IN ('overdue', 'late', 'amount_differs')",
        ),
        (cash.reconcile_receipts, "receipt_discrepancies", "match_state != 'matched'"),
        (cash.reconcile_bank_credits, "bank_alerts", "settled_amt != credited_amt"),
        (
            cash.trace_sales_to_bank,
            "cash_alerts",
            "cash_state IN ('not_reported', 'unconfirmed')",
        ),
        (extracts.quarantine_bad_records, "quarantine", "TRUE"),
        (audits.export_star_entries, "star_entries", "TRUE"),
    ],
)
def test_side_output_matches_filtered_result(
    spark, awkward_dir, tmp_path, job, output, condition
):
    result = job(spark, awkward_dir, output_dir=str(tmp_path))
    written_rows = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/{output}").drop("run")
    )
    assert written_rows and written_rows == collect_sorted_tuples(
        result.where(condition)
    )


def test_invalid_scenarios_are_reported_instead_of_simulated(
    spark, awkward_dir, tmp_path
):
    pricing.simulate_all_scenarios(spark, awkward_dir, output_dir=str(tmp_path))
    rejected = spark.read.parquet(f"{tmp_path}/rejected_scenarios")
    assert collect_sorted_tuples(rejected, "scenario") == [
        ("no_key",),
        ("no_rate",),
        ("repeated",),
    ]


@pytest.fixture
def faulty_warehouse(tmp_path):
    """Create a warehouse containing only one entry, with negative amounts and null text fields."""
    invalid_entry = make_entry(
        entry_id=7, gross_amt=-1, net_amt=-1, card_no=None, bank=None
    )
    tables = {name: [] for name in WAREHOUSE_TABLES} | {
        "settlement_entries": [invalid_entry]
    }
    return write_tables(tmp_path / "warehouse", **tables)


def test_constraint_audit_writes_keys_of_violating_rows(
    spark, faulty_warehouse, tmp_path
):
    summary = audits.audit_check_constraints(
        spark, faulty_warehouse, output_dir=str(tmp_path)
    )
    assert collect_sorted_tuples(summary, "rows_checked", "violations") == [
        (0, 0)
    ] * 6 + [(1, 0), (1, 1), (1, 1)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/violations").drop("run")
    ) == [
        ("entry_gross", "settlement_entries", "7"),
        ("entry_net", "settlement_entries", "7"),
    ]


def test_profile_warns_of_nulls_only_in_required_columns(
    spark, faulty_warehouse, caplog
):
    profile = audits.profile_warehouse_columns(spark, faulty_warehouse)
    assert caplog.messages == ["settlement_entries.card_no is required but has 1 nulls"]
    empty_table_profile = profile.where(
        "table_name = 'dim_product' AND column_name = 'product'"
    )
    assert collect_sorted_tuples(empty_table_profile) == [
        ("dim_product", "product", 0, 0, 0, None)
    ]
