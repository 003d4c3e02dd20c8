"""Data quality reports for the staged shop tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsteward.functions.logic import first_matching_label
from rowsteward.functions.numbers import exact_sum, zero_if_null
from rowsteward.operators.integrity import (
    offenders,
    find_duplicate_keys,
    find_violations,
)
from rowsteward.operators.ordering import first_per_key
from rowsteward.operators.rollups import ChildAggregation, roll_up
from rowsteward.plans.shop.tables import (
    CUSTOMERS,
    ORDER_DETAILS,
    ORDER_STATUSES,
    ORDERS,
    PRODUCTS,
)
from rowsteward.schema import Check, PrimaryKey, max_length, not_null
from rowsteward.sources.literals import literal_rows
from rowsteward.sources.tables import read_table

CATALOG_RULES = [
    Check(
        "valid_discount", "price > 0 AND discount_price > 0 AND discount_price < price"
    ),
    Check("stock_nonnegative", "stock_quantity >= 0"),
    not_null("required", "name", "price", "stock_quantity"),
    max_length("name_length", name=50),
    max_length("description_length", description=100),
]
ORDER_LINE_KEY = PrimaryKey("order_line_key", ["order_id", "product_id"])


def product_rule_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find all catalog rule violations for each product row in a single scan."""
    violations = find_violations(read_table(spark, input_dir, PRODUCTS), CATALOG_RULES)
    return violations.select("row_no", "rule_name", "product_id")


def duplicate_customer_emails(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return duplicate emails with the number of distinct customers using each."""
    return find_duplicate_keys(
        read_table(spark, input_dir, CUSTOMERS),
        ["email"],
        F.count_distinct("customer_id").alias("customer_count"),
        F.min("row_no").alias("first_row_no"),
    )


def order_line_key_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return order lines that would violate a primary key on ``(order_id, product_id)``."""
    violation_type = first_matching_label(
        {"null_key": F.isnull("key_rows")}, "duplicate_key"
    )
    return offenders(
        read_table(spark, input_dir, ORDER_DETAILS), ORDER_LINE_KEY
    ).select(
        "row_no", *ORDER_LINE_KEY.columns, violation_type.alias("problem"), "key_rows"
    )


def order_total_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile order totals against line totals and return the discrepancies.

    Reports mismatches as well as missing orders, lines or totals. Both inputs are deduplicated
    by primary key, keeping the first row.
    """
    orders = read_table(spark, input_dir, ORDERS).select(
        "row_no", "order_id", "total_amount"
    )
    lines = read_table(spark, input_dir, ORDER_DETAILS).drop("product_id")
    line_totals = (
        _deduplicate_by_key(lines, "order_detail_id")
        .filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            zero_if_null(F.sum(F.col("quantity") * F.col("unit_price"))).alias(
                "line_total"
            ),
            F.count("*").alias("line_count"),
        )
    )
    discrepancy_conditions = {
        "no_order": F.isnull("row_no"),
        "no_lines": F.isnull("line_count"),
        "no_total": F.isnull("total_amount"),
        "mismatch": F.col("total_amount") != F.col("line_total"),
    }
    return (
        _deduplicate_by_key(orders, "order_id")
        .join(line_totals, "order_id", "full")
        .select(
            "order_id",
            first_matching_label(discrepancy_conditions).alias("problem"),
            "total_amount",
            zero_if_null("line_total").cast("decimal(32,2)").alias("line_total"),
            zero_if_null("line_count").alias("line_count"),
        )
        .filter(F.col("problem").isNotNull())
    )


def _deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    return first_per_key(df.filter(F.col(key).isNotNull()), [key], "row_no")


def order_status_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the order row count and total amount per allowed status, including unused statuses."""
    stages = [(status, stage) for stage, status in enumerate(ORDER_STATUSES, start=1)]
    orders = read_table(spark, input_dir, ORDERS).filter(
        F.col("status").isin(ORDER_STATUSES)
    )
    return roll_up(
        literal_rows(spark, stages, {"status": "string", "stage": "int"}),
        "status",
        ChildAggregation(
            orders, "order_rows", {"total_amount": exact_sum("total_amount", 24, 2)}
        ),
    )
