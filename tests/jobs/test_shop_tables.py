"""Tests for the tables that shop jobs write in addition to their returned results."""

from datetime import date
from decimal import Decimal

import pytest

from rowsteward.operators.integrity import enforce
from rowsteward.plans import shop
from rowsteward.plans.shop.tables import (
    CUSTOMERS,
    ORDER_DETAILS,
    ORDERS,
    PRODUCTS,
    SHOP_TABLES,
)
from rowsteward.sources.tables import Version, read_table
from tests.awkward_tables import generate_edge_case_tables
from tests.support import to_multiset, index_by_key, values, write_inputs


def test_load_enforces_constraints_and_quarantines_invalid_rows(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "in", **generate_edge_case_tables(seed=2))
    shop.shop_constrained_load(
        spark, input_dir, tmp_path / "out", as_of=date(2030, 1, 1)
    )
    version = Version.newest(spark, tmp_path / "out")
    parent_dfs = {spec.name: version.read(spec) for spec in SHOP_TABLES}
    for spec in SHOP_TABLES:
        staged_df = read_table(spark, input_dir, spec)
        quarantined_df = version.read(f"{spec.name}_quarantine")
        enforce(version.table(spec), parent_dfs)
        rejected_df = staged_df.join(version.read(spec), "row_no", "left_anti")
        assert (
            to_multiset(quarantined_df.drop("verdict"))
            == to_multiset(rejected_df)
            != to_multiset(staged_df)
        )

    staged_dates = index_by_key(
        read_table(spark, input_dir, ORDERS), "row_no", "order_date"
    )
    for row_no, order_date in index_by_key(
        version.read(ORDERS), "row_no", "order_date"
    ).items():
        assert order_date == (staged_dates[row_no] or date(2030, 1, 1))


def test_null_date_defaults_to_run_date(spark, tmp_path):
    customer = {"row_no": 1, "customer_id": 1, "name": "n", "email": "e"}
    order = {
        "row_no": 1,
        "order_id": 1,
        "total_amount": Decimal(0),
        "status": "pending",
    }
    input_dir = write_inputs(
        tmp_path / "in", shop_customers=[customer], shop_orders=[order]
    )
    shop.shop_constrained_load(spark, input_dir, tmp_path / "out")
    version = Version.newest(spark, tmp_path / "out")
    assert values(version.read(CUSTOMERS), "registration_date") == [date(2026, 2, 28)]
    assert values(version.read(ORDERS), "order_date") == [date(2026, 2, 28)]


def test_cascade_delete_commits_retained_rows_in_one_version(
    spark, small_dir, tmp_path
):
    deleted_df = shop.customer_cascade_delete(spark, small_dir, tmp_path)
    version = Version.newest(spark, tmp_path)
    assert version.manifest.number == 1
    for spec in (CUSTOMERS, ORDERS, ORDER_DETAILS):
        table_deletes_df = deleted_df.filter(deleted_df.table_name == spec.name)
        retained_df = read_table(spark, small_dir, spec).join(
            table_deletes_df, "row_no", "left_anti"
        )
        assert not table_deletes_df.isEmpty() and to_multiset(
            version.read(spec)
        ) == to_multiset(retained_df)


def test_cascade_delete_removes_cancelled_orders(spark, small_dir, tmp_path):
    shop.cancelled_order_cascade(spark, small_dir, tmp_path)
    expected_df = read_table(spark, small_dir, ORDERS).filter(
        "status IS DISTINCT FROM 'cancelled'"
    )
    assert to_multiset(read_table(spark, tmp_path, ORDERS)) == to_multiset(expected_df)


@pytest.mark.parametrize(("ordered_product", "remaining"), [(1, [1, 2, 3]), (3, [3])])
def test_referenced_product_aborts_entire_restricted_delete(
    spark, tmp_path, ordered_product, remaining
):
    stock = {1: 0, 2: 0, 3: None}
    input_dir = write_inputs(
        tmp_path / "in",
        shop_products=[
            {"row_no": n, "product_id": n, "stock_quantity": stock[n]} for n in stock
        ],
        order_details=[{"row_no": 1, "product_id": ordered_product}],
    )
    shop.product_restricted_delete(spark, input_dir, tmp_path / "out")
    assert (
        values(read_table(spark, tmp_path / "out", PRODUCTS), "product_id") == remaining
    )
    assert read_table(spark, tmp_path / "out", ORDER_DETAILS).count() == 1
