"""Tests that reports on empty tables return no rows and keep their expected schemas."""

import pytest
from pyspark.sql.types import StructType

from settlebook.cli import JOBS
from settlebook.sources.schemas import SCHEMAS
from tests.support.rows import write_tables

EXPECTED_SCHEMAS = {
    "preview_extract_details": """
        file_name string, detail_no int, line_no int, store_id string, txn_nsu string,
        txn_date string, product string, gross_amt decimal(15,2)
    """,
    "invalid_code_report": """
        file_name string, field_name string, bad_value string, problem string, occurrences bigint,
        line_nos array<int>
    """,
    "upsert_dim_date": """
        cal_date date, weekday string, cal_month int, cal_year int, is_new boolean
    """,
    "upsert_product_and_payment_dims": """
        dimension string, label string, attribute string, is_new boolean
    """,
    "store_attribute_conflicts": """
        store_id string, sale_merchant string, pay_merchant string, pay_tax_id string,
        in_dimension boolean, details bigint, first_seen date, last_seen date
    """,
    "missing_file_sequences": """
        feed string, first_missing int, last_missing int, missing_files int
    """,
    "load_quality_monitor": """
        load_date date, attempts bigint, files bigint, loaded bigint, failed bigint,
        failure_rate_7d double, top_error string
    """,
    "entry_amount_check": """
        entry_id bigint, check_name string, file_id bigint, difference decimal(25,2)
    """,
    "clean_warehouse": """
        entry_id bigint, file_id bigint, gross_amt decimal(15,2), net_amt decimal(15,2),
        outcome string, kept_entry_id bigint
    """,
    "mdr_by_brand_and_payment_form": """
        brand string, payment_kind string, product_kind string, capture_mode string,
        installment_kind string, transactions bigint, gross_total decimal(25,2),
        fee_total decimal(25,2), mdr_percent double
    """,
    "mdr_by_store": """
        store_id string, txn_month date, pay_merchant string, pay_tax_id string, sales bigint,
        gross_total decimal(25,2), fee_total decimal(25,2), mdr_percent double
    """,
    "mdr_by_calendar": """
        cal_year int, cal_month int, weekday string, trading_days bigint, sales bigint,
        gross_total decimal(25,2), fee_total decimal(25,2), mdr_percent double, gross_per_day double
    """,
    "mdr_share_by_product": """
        product string, family string, fee_total decimal(25,2), fee_share double,
        family_fee_share double, volume_share double
    """,
    "top_products_by_mdr": """
        rate_rank int, product string, gross_total decimal(25,2), fee_total decimal(25,2),
        mdr_percent double
    """,
    "mdr_monthly_evolution": """
        product string, txn_month date, transactions bigint, gross_total decimal(25,2),
        fee_total decimal(25,2), mdr_percent double, previous_month_percent double,
        previous_year_percent double, fee_change decimal(25,2), fee_year_to_date decimal(25,2)
    """,
    "mdr_rollup": """
        depth int, txn_month date, product string, installment_kind string, transactions bigint,
        gross_total decimal(25,2), fee_total decimal(25,2), mdr_percent double
    """,
    "all_in_cost_breakdown": """
        txn_month date, product string, gross_total decimal(25,2), fee_total decimal(25,2),
        interchange_total decimal(25,2), admin_total decimal(25,2), unitemised_total decimal(25,2),
        early_fee_total decimal(25,2), all_in_percent double
    """,
    "best_scenario_per_store": """
        store_id string, best_scenario string, current_fee decimal(25,2),
        proposed_fee decimal(35,8), saving decimal(35,8)
    """,
    "fit_fee_schedule": """
        store_id string, product string, installment_kind string, sales bigint, rate_percent double,
        fee_at_100 double
    """,
    "receivables_aging": """
        store_id string, age_bucket string, receivables bigint, open_amt decimal(25,2),
        oldest_due_date date
    """,
    "expected_cash_calendar": """
        store_id string, pay_date date, receivables bigint, expected_amt decimal(25,2),
        cumulative_amt decimal(25,2)
    """,
    "installment_plan_check": """
        store_id string, txn_nsu bigint, txn_date date, installment_total int,
        gross_amt decimal(15,2), installments_seen bigint, installments_gross decimal(25,2),
        missing_installments array<int>
    """,
    "early_settlement_rate": """
        store_id string, pay_month date, receivables bigint, received_amt decimal(25,2),
        early_fee decimal(25,2), monthly_percent double
    """,
    "close_monthly_receivables": """
        store_id string, close_month date, opening_amt decimal(25,2), booked_amt decimal(25,2),
        received_amt decimal(25,2), early_fee_amt decimal(25,2), adjustment_amt decimal(25,2),
        closing_amt decimal(25,2)
    """,
    "receivable_operations": """
        store_id string, due_month date, recv_op_type string, receivables bigint, operations bigint,
        op_amt decimal(25,2), open_op_amt decimal(25,2), due_amt decimal(25,2),
        free_amt decimal(25,2)
    """,
    "trace_sales_to_bank": """
        receipt_id bigint, store_id string, amount decimal(15,2), linked_nsu bigint,
        receivables bigint, open_amt decimal(25,2), banked_amt decimal(25,2),
        unconfirmed_amt decimal(25,2), gap_amt decimal(25,2), cash_state string
    """,
    "unusual_fee_alerts": """
        store_id string, txn_nsu bigint, txn_date date, brand string, product string,
        installment_total int, gross_amt decimal(15,2), net_amt decimal(15,2), fee decimal(25,2),
        expected_fee double, fee_alert boolean, day_gross decimal(25,2), expected_day_gross double,
        day_alert boolean
    """,
    "audit_stray_entries": """
        file_id bigint, file_name string, problem string, entries bigint, gross_total decimal(25,2)
    """,
    "mdr_by_ticket_band": """
        product string, band_from int, sales bigint, gross_total decimal(25,2),
        fee_total decimal(25,2), mdr_percent double
    """,
    "rate_card_sensitivity": """
        product string, installment_kind string, volume decimal(25,2), proposed_rate decimal(9,4),
        break_even_percent double, difference decimal(35,8), fee_per_basis_point decimal(35,8)
    """,
    "days_to_cash": """
        product string, installment_kind string, receivables bigint, paid_amt decimal(25,2),
        agreed_days double, actual_days double
    """,
    "revised_receivables": """
        store_id string, txn_nsu bigint, txn_date date, installment_no int, side string,
        versions bigint, amount_change decimal(25,2), days_moved int, revised_at timestamp_ntz
    """,
    "unusual_trading_days": """
        store_id string, txn_date date, sales bigint, expected_sales double, score double
    """,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, []))


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_report_on_empty_tables_has_expected_schema_and_no_rows(spark, empty_dir, name):
    report_df = JOBS[name](spark, empty_dir)
    assert (
        report_df.schema.simpleString()
        == StructType.fromDDL(EXPECTED_SCHEMAS[name]).simpleString()
    )
    assert report_df.collect() == []
