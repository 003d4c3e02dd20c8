"""Cascading and restricted deletes that enforce the shop tables' foreign keys."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsteward.functions.numbers import zero_if_null
from rowsteward.operators.cascades import cascade_delete
from rowsteward.operators.joins import lookup_join, union_all
from rowsteward.plans.shop.tables import CUSTOMERS, ORDER_DETAILS, ORDERS, PRODUCTS
from rowsteward.sources.database import Database, Draft

logger = logging.getLogger(__name__)


def customer_cascade_delete(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    registered_until: date = date(2020, 1, 1),
) -> DataFrame:
    """Delete customers registered on or before ``registered_until``, and return all deleted rows.

    The delete cascades to orders and order lines. All three tables are committed atomically.
    """
    database = Database(spark, input_dir, output_dir)
    version = database.apply(
        "delete early customers", _delete_customers, registered_until
    )
    return version.read("removed_rows")


def _delete_customers(draft: Draft, registered_until: date) -> None:
    tables = [draft.table(spec) for spec in (CUSTOMERS, ORDERS, ORDER_DETAILS)]
    changes = cascade_delete(
        tables, CUSTOMERS.name, F.col("registration_date") <= registered_until
    )
    deleted_df = union_all(
        change.affected.select(
            F.lit(name).alias("table_name"),
            "row_no",
            F.col(change.table.spec.primary_key[0]).alias("own_id"),
        )
        for name, change in changes.items()
    )
    draft.write(*(change.table for change in changes.values()), removed_rows=deleted_df)


def cancelled_order_cascade(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete cancelled orders and their lines, and return the remaining order lines."""
    database = Database(spark, input_dir, output_dir)
    version = database.apply("delete cancelled orders", _delete_cancelled)
    return version.read(ORDER_DETAILS)


def _delete_cancelled(draft: Draft) -> None:
    tables = [draft.table(ORDERS), draft.table(ORDER_DETAILS)]
    changes = cascade_delete(tables, ORDERS.name, F.col("status") == "cancelled")
    draft.write(*(change.table for change in changes.values()))


def product_restricted_delete(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Try to delete sold-out products, and return the number of order lines referencing each.

    If any of these products is still referenced, none is deleted.
    """
    database = Database(spark, input_dir, output_dir)
    version = database.apply("delete sold-out products", _delete_sold_out)
    return version.read("sold_out_products")


def _delete_sold_out(draft: Draft) -> None:
    products = draft.table(PRODUCTS)
    lines = draft.table(ORDER_DETAILS)
    sold_out = F.col("stock_quantity") == 0
    line_count = zero_if_null("count")
    reference_counts = lines.rows.groupBy("product_id").count()
    delete_candidates = lookup_join(
        products.rows.filter(sold_out), reference_counts, "product_id"
    )
    draft.write(
        sold_out_products=delete_candidates.select(
            "row_no",
            "product_id",
            line_count.alias("referencing_lines"),
            (line_count > 0).alias("blocked"),
        )
    )
    if draft.read("sold_out_products").filter("blocked").isEmpty():
        draft.write(
            cascade_delete([products, lines], PRODUCTS.name, sold_out)[
                PRODUCTS.name
            ].table
        )
    else:
        logger.warning("no product was deleted; see the table sold_out_products")
