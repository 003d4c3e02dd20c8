"""Full and incremental loads of the staged shop tables with constraint validation."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import date
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsteward.functions.logic import is_true
from rowsteward.operators.admission import find_rejected_inserts
from rowsteward.operators.integrity import (
    validate_rows,
    resolve_flagged_rows,
    prevalidate_rows,
)
from rowsteward.operators.joins import union_all, with_exists
from rowsteward.plans import DEFAULT_AS_OF
from rowsteward.plans.shop.tables import (
    CUSTOMERS,
    ORDER_DETAILS,
    ORDERS,
    PRODUCTS,
    SHOP_TABLES,
)
from rowsteward.schema import Check, Field, Table, TableSpec, Unique
from rowsteward.sources.database import Database, Draft
from rowsteward.sources.scratch import materialize
from rowsteward.sources.tables import read_table

LOAD_STAGES = [[CUSTOMERS, PRODUCTS], [ORDERS], [ORDER_DETAILS]]
BATCH_VERDICTS = {
    "not_null": "invalid",
    "too_long": "invalid",
    "check": "invalid",
    "duplicate_key_stored": "key_stored",
    "duplicate_email_stored": "email_stored",
}
LOAD_LOG = TableSpec(
    "shop_load_log",
    [
        Field("table_name", "string"),
        Field("row_no", "bigint"),
        Field("batch_no", "int"),
        Field("verdict", "string"),
    ],
)


def shop_constrained_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Load the four shop tables with all constraints enforced, and return each row's verdict.

    Each table is committed together with ``<table>_quarantine``, which holds its rejected rows
    unchanged. Child rows are validated against the loaded parent tables, so rejections cascade
    to dependent rows. Null dates default to ``as_of``.
    """
    database = Database(spark, input_dir, output_dir)
    for stage in LOAD_STAGES:
        steps = {
            f"load {spec.name}": partial(_load, spec=spec, as_of=as_of)
            for spec in stage
        }
        database.apply_concurrently(steps)
    result_dfs = []
    for spec in SHOP_TABLES:
        version = database.after(f"load {spec.name}")
        loaded_df = version.read(spec).withColumn("verdict", F.lit("loaded"))
        for df in (loaded_df, version.read(_quarantine(spec))):
            result_dfs.append(
                df.select(F.lit(spec.name).alias("table_name"), "row_no", "verdict")
            )
    return union_all(result_dfs)


def _load(draft: Draft, spec: TableSpec, as_of: date) -> None:
    rejected_df = _validate_and_store(draft, draft.table(spec), as_of)
    draft.write(Table.of(_quarantine(spec), rejected_df))


def _validate_and_store(
    draft: Draft, staged: Table, as_of: date, existing_df: DataFrame | None = None
) -> DataFrame:
    """Write the valid rows and return the rejected rows with their verdicts.

    Valid rows are appended to ``existing_df`` if it is given, and replace the table otherwise.
    The table's constraints are enforced from then on.
    """
    spec = replace(staged.spec, enforced=True)
    if existing_df is None:
        draft.drop(spec)
    elif not draft.folders(spec.name):
        draft.write(Table(spec, existing_df))
    # Staged rows cannot omit a column, so nulls are replaced with the column default.
    defaults = {
        field.name: F.coalesce(
            field.name, F.when(F.isnull("verdict"), field.default_value(as_of))
        )
        for field in spec.fields
        if field.default
    }
    prevalidated_df = prevalidate_rows(
        staged.rows, spec.rules, draft.parents(spec), existing_df
    )
    flagged_df = draft.append_unless(
        Table(spec, prevalidated_df.withColumns(defaults)), "verdict"
    )
    valid_df, rejected_df = resolve_flagged_rows(flagged_df, spec.rules, "row_no")
    draft.append(
        Table(spec, valid_df.withColumn("verdict", F.lit(None)).withColumns(defaults))
    )
    draft.vouch_for(spec.name)
    return rejected_df


def shop_incremental_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    second_from: date = date(2025, 1, 1),
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Load historical shop data, append the rest as a second batch, and return each row's verdict.

    The first batch contains customers and orders dated before ``second_from``, those orders' lines
    and the products they reference. See :func:`load_batch` for how each batch is validated. The
    verdict is ``loaded``, ``invalid`` (failed a row-level check), ``foreign_key`` (missing parent),
    ``key_stored`` or ``email_stored`` (duplicate of a row from an earlier batch), or
    ``duplicate_key`` or ``duplicate_email`` (duplicate within the batch).
    """
    database = Database(spark, input_dir, output_dir)
    for batch_no in (1, 2):
        step = f"load shop batch {batch_no}"
        version = database.apply(step, _load_dated_batch, batch_no, second_from, as_of)
    return version.read(LOAD_LOG)


def load_batch(
    draft: Draft, batch: Mapping[str, DataFrame], batch_no: int, as_of: date
) -> None:
    """Append staged rows, keyed by table name, to the four shop tables in dependency order.

    Rows are validated against the keys and parent rows loaded so far, and existing rows are not
    rewritten. Rejected rows go to ``<table>_batch_quarantine``, and each row's verdict is logged
    to ``shop_load_log``. The first batch overwrites tables that have never been loaded.
    """
    log_dfs = []
    for declared_spec in chain.from_iterable(LOAD_STAGES):
        name = declared_spec.name
        spec = draft.locate(declared_spec).spec
        existing_df = draft.read(spec) if spec.enforced else None
        rejected_df = _validate_and_store(
            draft, Table(spec, batch[name]), as_of, existing_df
        )
        rejected_df = rejected_df.replace(BATCH_VERDICTS, subset="verdict")
        quarantine_name = f"{name}_batch_quarantine"
        draft.append(
            Table.of(
                quarantine_name, rejected_df.withColumn("batch_no", F.lit(batch_no))
            )
        )
        quarantined_df = draft.read(quarantine_name).filter(
            F.col("batch_no") == batch_no
        )
        result_df = batch[name].join(
            quarantined_df.select("row_no", "verdict"), "row_no", "left"
        )
        log_dfs.append(
            result_df.select(F.lit(name).alias("table_name"), "row_no", "verdict")
        )
    log_df = (
        union_all(log_dfs)
        .withColumn("batch_no", F.lit(batch_no))
        .fillna({"verdict": "loaded"})
    )
    draft.append(Table(LOAD_LOG, log_df))


def _load_dated_batch(
    draft: Draft, batch_no: int, second_from: date, as_of: date
) -> None:
    customers, products, orders, details = map(draft.origin.read, SHOP_TABLES)
    customers = customers.withColumn(
        "early", is_true(F.col("registration_date") < second_from)
    )
    orders = orders.withColumn("early", is_true(F.col("order_date") < second_from))
    details = materialize(
        with_exists(details, orders.filter("early"), "order_id", "early")
    )
    products = materialize(
        with_exists(products, details.filter("early"), "product_id", "early")
    )
    batch = {
        spec.name: df.filter(F.col("early") == (batch_no == 1)).drop("early")
        for spec, df in zip(SHOP_TABLES, (customers, products, orders, details))
    }
    load_batch(draft, batch, batch_no, as_of)


def _quarantine(spec: TableSpec) -> str:
    return f"{spec.name}_quarantine"


def customer_insert_replay(spark: SparkSession, input_dir: str) -> DataFrame:
    """Simulate row-by-row inserts of the staged customers, and return each row's verdict.

    Unlike in a bulk load, a row rejected for its email does not reserve its id. For a duplicate,
    ``blocked_by`` identifies the previously accepted row it conflicts with.
    """
    checks = [rule for rule in CUSTOMERS.rules if isinstance(rule, Check)]
    keys = [rule for rule in CUSTOMERS.rules if isinstance(rule, Unique)]
    validated_df = validate_rows(
        read_table(spark, input_dir, CUSTOMERS), checks, "row_no"
    )
    validated_df = validated_df.withColumnRenamed("verdict", "row_verdict")
    duplicates = find_rejected_inserts(
        validated_df.filter(F.isnull("row_verdict")), keys, "row_no"
    )
    verdict = F.coalesce("row_verdict", "verdict", F.lit("accepted"))
    return validated_df.join(duplicates, "row_no", "left").select(
        "row_no", verdict.alias("verdict"), "blocked_by"
    )
