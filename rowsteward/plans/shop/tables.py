"""Schemas and constraints for the shop tables. Constraints are not enforced on staged data.

``row_no`` is the arrival order. Constraints are listed in the order a load applies them, and
each constraint's name is the verdict assigned to rows that violate it.
"""

from rowsteward.schema import (
    NOW,
    Check,
    Field,
    ForeignKey,
    PrimaryKey,
    TableSpec,
    Unique,
    max_length,
    not_null,
    one_of,
)

# Allowed order statuses, in lifecycle order.
ORDER_STATUSES = ["pending", "processing", "shipped", "delivered", "cancelled"]

CUSTOMERS = TableSpec(
    "shop_customers",
    [
        Field("row_no", "bigint"),
        Field("customer_id", "bigint"),
        Field("name", "string"),
        Field("email", "string"),
        Field("phone", "string"),
        Field("registration_date", "date", default=NOW),
    ],
    rules=[
        not_null("not_null", "customer_id", "name", "email"),
        max_length("too_long", name=50, email=50, phone=50),
        PrimaryKey("duplicate_key", ["customer_id"]),
        Unique("duplicate_email", ["email"]),
    ],
)

PRODUCTS = TableSpec(
    "shop_products",
    [
        Field("row_no", "bigint"),
        Field("product_id", "bigint"),
        Field("name", "string"),
        Field("description", "string"),
        Field("price", "decimal(10,2)"),
        Field("discount_price", "decimal(10,2)"),
        Field("stock_quantity", "int"),
    ],
    rules=[
        not_null("not_null", "product_id", "name", "price", "stock_quantity"),
        max_length("too_long", name=50, description=100),
        Check("check", "price >= 0 AND stock_quantity >= 0"),
        PrimaryKey("duplicate_key", ["product_id"]),
    ],
)

ORDERS = TableSpec(
    "shop_orders",
    [
        Field("row_no", "bigint"),
        Field("order_id", "bigint"),
        Field("customer_id", "bigint"),
        Field("order_date", "date", default=NOW),
        Field("total_amount", "decimal(10,2)"),
        Field("status", "string"),
    ],
    rules=[
        not_null("not_null", "order_id", "status"),
        Check("check", "total_amount >= 0"),
        one_of("check", "status", ORDER_STATUSES),
        ForeignKey(
            "foreign_key", ["customer_id"], "shop_customers", ["customer_id"], "cascade"
        ),
        PrimaryKey("duplicate_key", ["order_id"]),
    ],
)

ORDER_DETAILS = TableSpec(
    "order_details",
    [
        Field("row_no", "bigint"),
        Field("order_detail_id", "bigint"),
        Field("order_id", "bigint"),
        Field("product_id", "bigint"),
        Field("quantity", "int"),
        Field("unit_price", "decimal(10,2)"),
    ],
    rules=[
        not_null("not_null", "order_detail_id", "quantity", "unit_price"),
        Check("check", "quantity > 0 AND unit_price > 0"),
        ForeignKey("foreign_key", ["order_id"], "shop_orders", ["order_id"], "cascade"),
        ForeignKey(
            "foreign_key", ["product_id"], "shop_products", ["product_id"], "restrict"
        ),
        PrimaryKey("duplicate_key", ["order_detail_id"]),
    ],
)

SHOP_TABLES = [CUSTOMERS, PRODUCTS, ORDERS, ORDER_DETAILS]
