"""Constrained loads, cascading deletes and quality checks for customers, products and orders."""

from rowsteward.plans.shop.checks import (
    duplicate_customer_emails,
    order_line_key_check,
    order_status_summary,
    order_total_reconciliation,
    product_rule_violations,
)
from rowsteward.plans.shop.deletes import (
    cancelled_order_cascade,
    customer_cascade_delete,
    product_restricted_delete,
)
from rowsteward.plans.shop.loading import (
    customer_insert_replay,
    shop_constrained_load,
    shop_incremental_load,
)

__all__ = [
    "cancelled_order_cascade",
    "customer_cascade_delete",
    "customer_insert_replay",
    "duplicate_customer_emails",
    "order_line_key_check",
    "order_status_summary",
    "order_total_reconciliation",
    "product_restricted_delete",
    "product_rule_violations",
    "shop_constrained_load",
    "shop_incremental_load",
]
