"""Parse text dumps into typed tables.

A dump has the columns ``line_no``, ``table_name`` and ``line``. Each line contains its table's
fields in schema order, tab-delimited and unquoted. The first field is the key.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsteward.functions.fields import parse_field
from rowsteward.functions.logic import first_matching_label
from rowsteward.operators.changes import insert
from rowsteward.operators.joins import union_all
from rowsteward.operators.ordering import first_per_key
from rowsteward.schema import Field, Table, TableSpec
from rowsteward.sources.database import Draft
from rowsteward.sources.scratch import materialize

# Dump format: the field delimiter and the markers for null and omitted fields.
SEPARATOR = "\t"
NULL_FIELD = "\\N"
OMITTED_FIELD = "\\D"


def parse_lines(
    dump: DataFrame, spec: TableSpec, key_may_be_omitted: bool = False
) -> DataFrame:
    """Parse one table's lines, adding their typed fields as the struct column ``row``.

    ``verdict`` is ``bad_shape`` for a wrong field count, ``bad_value`` for an invalid value or a
    missing key, and null otherwise. ``bad_column`` names the first invalid field.
    """
    tokens = F.col("_cells")
    # A column for each field keeps the generated code short enough for the JVM to compile it.
    raw_fields = {
        f"_text_{field.name}": F.try_element_at(tokens, F.lit(position))
        for position, field in enumerate(spec.fields, start=1)
    }
    values, error_conditions = [], {}
    for field, raw in zip(spec.fields, map(F.col, raw_fields)):
        is_key = field is spec.fields[0]
        has_value = (raw != NULL_FIELD) & (raw != OMITTED_FIELD)
        value = F.when(has_value, parse_field(raw, field.type))
        if field.default is not None and not is_key:
            value = value.when(raw == OMITTED_FIELD, field.default_value())
        values.append(value.alias(field.name))
        is_null = F.col("row")[field.name].isNull()
        null_allowed = (
            (raw == OMITTED_FIELD) & F.lit(key_may_be_omitted) if is_key else ~has_value
        )
        error_conditions[field.name] = is_null & ~null_allowed

    # Predicate pushdown inlines projected expressions into downstream filters, which would split
    # and parse each line many times. The generator (explode) acts as a pushdown barrier.
    row = F.explode(
        F.array(F.when(F.size(tokens) == len(spec.fields), F.struct(*values)))
    )
    valid_shape = F.isnotnull("row")
    verdict = first_matching_label(
        {"bad_shape": ~valid_shape, "bad_value": F.isnotnull("bad_column")}
    )
    return (
        dump.filter(F.col("table_name") == spec.name)
        .withColumn("_cells", F.split("line", SEPARATOR))
        .withColumns(raw_fields)
        .withColumn("row", row)
        .withColumn(
            "bad_column", F.when(valid_shape, first_matching_label(error_conditions))
        )
        .select(*dump.columns, "row", "bad_column", verdict.alias("verdict"))
    )


def parse_table(dump: DataFrame, spec: TableSpec) -> Table:
    """Parse one table's valid lines, keeping the first per key and ``line_no`` as a helper."""
    valid = (
        parse_lines(dump, spec).filter(F.isnull("verdict")).select("row.*", "line_no")
    )
    return Table(spec, first_per_key(valid, spec.columns[:1], "line_no"))


def load_dump(
    draft: Draft, dump: DataFrame, specs: Sequence[TableSpec], quarantine: str
) -> None:
    """Write one typed table per spec, and quarantine the other lines with a rejection reason.

    Loaded rows keep their ``line_no``, so every dump line can be traced to exactly one table.
    """
    names = [spec.name for spec in specs]
    table_index = F.array_position(F.lit(names), F.col("table_name"))
    partitioned = materialize(
        dump.withColumn("_target", table_index), split_by="_target"
    )
    tables = [
        Table(
            replace(spec, fields=[*spec.fields, Field("line_no", "bigint")]),
            parse_table(partitioned.filter(F.col("_target") == index), spec).rows,
        )
        for index, spec in enumerate(specs, start=1)
    ]
    draft.write(*tables)

    loaded = union_all(draft.read(name).select("line_no") for name in names)
    rejected = materialize(dump.join(loaded, "line_no", "left_anti"))
    unknown_table_lines = rejected.filter(~F.col("table_name").isin(names))
    quarantine_dfs = [_add_rejection_reasons(rejected, spec) for spec in specs]
    quarantine_dfs.append(
        unknown_table_lines.withColumn("verdict", F.lit("unknown_table"))
    )
    draft.write(Table.of(quarantine, union_all(quarantine_dfs)))


def _add_rejection_reasons(rejected: DataFrame, spec: TableSpec) -> DataFrame:
    """Label rejected lines with a reason. Any that parse successfully must be duplicates by key."""
    is_valid = F.isnull("verdict")
    return parse_lines(rejected, spec).select(
        *rejected.columns,
        F.coalesce("verdict", F.lit("duplicate_key")).alias("verdict"),
        "bad_column",
        F.when(is_valid, F.col("row")[spec.columns[0]]).alias("record_key"),
    )


def retry_lines(
    lines: DataFrame, dump_spec: TableSpec, table: Table
) -> tuple[Table, DataFrame]:
    """Reparse lines in ``dump_spec`` field order using the table's current types and defaults.

    Fields of dropped columns are not validated, and omitted keys are generated in line order.
    Returns the rows to append, and every line with its ``verdict`` (``recovered``, ``bad_value``
    or ``duplicate_key``), ``bad_column`` and ``record_key``.
    """
    spec, key = table.spec, table.spec.serial
    fields = [
        spec[name] if name in spec.columns else Field(name, "string")
        for name in dump_spec.columns
    ]
    parsed = materialize(
        parse_lines(
            lines, replace(dump_spec, fields=fields), key_may_be_omitted=True
        ).withColumn("record_key", F.when(F.isnull("verdict"), F.col("row")[key]))
    )
    valid = parsed.filter(F.isnull("verdict")).select("row.*", "line_no")
    deduplicated = first_per_key(valid.dropna(subset=key), [key], "line_no")
    keyed_insert = insert(
        table, materialize(deduplicated.join(table.rows, key, "left_anti"))
    )
    inserted = keyed_insert.delta
    if not (keyless := valid.filter(F.isnull(key)).drop(key)).isEmpty():
        auto_keyed = insert(keyed_insert.table, keyless, ["line_no"]).delta
        inserted = auto_keyed.with_rows(inserted.rows.unionByName(auto_keyed.rows))

    new_keys = inserted.rows.select("line_no", F.col(key).alias("_new_key"))
    insert_status = first_matching_label(
        {"recovered": F.isnotnull("_new_key")}, "duplicate_key"
    )
    outcomes = parsed.join(new_keys, "line_no", "left").select(
        *lines.columns,
        F.coalesce("verdict", insert_status).alias("verdict"),
        "bad_column",
        F.coalesce("record_key", "_new_key").alias("record_key"),
    )
    return inserted, outcomes
