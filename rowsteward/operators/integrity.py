"""Queries that count or list integrity rule violations and validate incoming batches.

Parquet tables do not enforce constraints, so these checks run before a write. Key rules aggregate
to one row per key before any shuffle. ``parents`` maps table names to the DataFrames that foreign
keys reference.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsteward.errors import IntegrityError
from rowsteward.functions.logic import all_not_null, explode_matching_labels
from rowsteward.functions.numbers import zero_if_null
from rowsteward.operators.joins import (
    clear_output_partitioning,
    lookup_join,
    union_all,
    where_not_exists,
    with_exists,
    with_parent_flag,
)
from rowsteward.operators.ordering import first_per_key
from rowsteward.schema import Check, ForeignKey, PrimaryKey, Rule, Table, Unique
from rowsteward.sources.scratch import materialize

Parents = Mapping[str, DataFrame]

KEY_CONFLICT = "contested"

_SKETCH_LOG2_ENTRIES = 14
_SKETCH_MERGE_GROUPS = 1000


def find_duplicate_keys(
    df: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each duplicated non-null key with its ``row_count`` and any extra ``aggregates``."""
    return (
        df.filter(all_not_null(columns))
        .groupBy(*columns)
        .agg(F.count("*").alias("row_count"), *aggregates)
        .filter(F.col("row_count") > 1)
    )


def profile_key(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of key statistics: ``total_rows``, ``keyed_rows`` and ``approx_distinct``.

    The last two exclude keys that contain a null. No input rows are shuffled. Per-task sketches are
    merged in two stages to avoid a single-task bottleneck. The estimate's standard error is 0.8%.
    """
    has_key = all_not_null(columns)
    sketch = F.theta_sketch_agg(
        F.when(has_key, F.xxhash64(*columns)), _SKETCH_LOG2_ENTRIES
    )
    merged_sketch = F.theta_union_agg("sketch", _SKETCH_LOG2_ENTRIES)
    return (
        df.groupBy(F.spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .agg(
            F.count("*").alias("all"),
            F.count_if(has_key).alias("keyed"),
            sketch.alias("sketch"),
        )
        .agg(
            zero_if_null(F.sum("all")).alias("total_rows"),
            zero_if_null(F.sum("keyed")).alias("keyed_rows"),
            F.theta_sketch_estimate(merged_sketch).alias("approx_distinct"),
        )
    )


def find_orphan_keys(df: DataFrame, rule: ForeignKey, parents: Parents) -> DataFrame:
    """Return each non-null foreign key value that has no parent row, with its ``row_count``."""
    grouped = df.filter(all_not_null(rule.columns)).groupBy(*rule.columns)
    key_counts = grouped.agg(F.count("*").alias("row_count"))
    return lookup_join(key_counts, parents[rule.parent], rule.on, "left_anti")


def offenders(
    df: DataFrame,
    rule: Rule,
    parents: Parents | None = None,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that violate ``rule``.

    All rows with a duplicate key are returned, with their count in ``key_rows``. If ``df`` is a
    batch for a table that already contains ``stored``, the stored keys are counted too.
    """
    if isinstance(rule, Check):
        return df.filter(_failure_condition(rule))
    has_key = all_not_null(rule.columns)
    if isinstance(rule, ForeignKey):
        return where_not_exists(df.filter(has_key), parents[rule.parent], rule.on)
    keys = union_all(
        part.select(*rule.columns) for part in (df, stored) if part is not None
    )
    duplicate_keys = find_duplicate_keys(keys, rule.columns).withColumnRenamed(
        "row_count", "key_rows"
    )
    duplicates = lookup_join(df, duplicate_keys, rule.columns, "inner")
    return (
        union_all([duplicates, df.filter(~has_key)])
        if isinstance(rule, PrimaryKey)
        else duplicates
    )


def find_violations(
    df: DataFrame,
    rules: Sequence[Rule],
    parents: Parents | None = None,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Return each row once per rule it violates, identifying the rule in ``rule_name``."""
    checks = _failure_conditions_by_name(rules)
    parts = (
        [df.withColumn("rule_name", explode_matching_labels(checks))]
        if checks or not rules
        else []
    )
    for rule in rules:
        if not isinstance(rule, Check):
            violations = offenders(df, rule, parents, stored)
            parts.append(
                violations.select(*df.columns, F.lit(rule.name).alias("rule_name"))
            )
    return union_all(parts)


def enforce(
    table: Table, parents: Parents | None = None, stored: DataFrame | None = None
) -> None:
    """Raise :class:`IntegrityError` if any row violates one of the table's rules."""
    violations = find_violations(table.rows, table.spec.rules, parents, stored)
    example = violations.select("rule_name").first()
    if example is not None:
        raise IntegrityError(
            f"table {table.spec.name} breaks rule {example.rule_name}", violations
        )


def audit(
    df: DataFrame, rules: Sequence[Rule], parents: Parents | None = None
) -> DataFrame:
    """Return one row per rule with ``rule_name``, ``rows_checked`` and the ``violations`` count.

    All row-level checks share a single scan, and no count requires a join back to the input.
    """
    checks = _failure_conditions_by_name(rules)
    parts = [_count_violations(df, F.lit(1), checks)] if checks else []
    for rule in rules:
        if isinstance(rule, Check):
            continue
        key_counts = df.groupBy(*rule.columns).agg(F.count("*").alias("_rows"))
        has_key = all_not_null(rule.columns)
        is_duplicate = F.col("_rows") > 1
        if isinstance(rule, ForeignKey):
            key_counts = with_exists(
                key_counts, parents[rule.parent], rule.on, "_has_parent"
            )
            is_violation = has_key & ~F.col("_has_parent")
        else:
            is_violation = (
                (is_duplicate | ~has_key)
                if isinstance(rule, PrimaryKey)
                else (is_duplicate & has_key)
            )
        parts.append(
            _count_violations(key_counts, F.col("_rows"), {rule.name: is_violation})
        )
    return union_all(parts)


def _count_violations(
    df: DataFrame, weight: Column, failure_conditions: Mapping[str, Column]
) -> DataFrame:
    rule_counts = (
        F.struct(
            F.lit(name).alias("rule_name"),
            zero_if_null(F.sum(weight)).alias("rows_checked"),
            zero_if_null(F.sum(F.when(condition, weight))).alias("violations"),
        )
        for name, condition in failure_conditions.items()
    )
    return df.agg(F.array(*rule_counts).alias("_tallies")).select(F.inline("_tallies"))


def validate_rows(
    df: DataFrame,
    rules: Sequence[Rule],
    sequence_col: str,
    parents: Parents | None = None,
) -> DataFrame:
    """Add a ``verdict`` column naming the first rule each row violates, or null if it is valid.

    Each rule applies only to rows that passed the earlier rules. Among rows with the same key, the
    one with the lowest ``sequence_col`` (a unique number) passes, so valid rows satisfy every rule.
    """
    if all(isinstance(rule, Check) for rule in rules):
        failures = (F.when(_failure_condition(rule), rule.name) for rule in rules)
        return df.withColumn(
            "verdict", F.coalesce(*failures, F.lit(None).cast("string"))
        )
    rejections = find_rejections(df, rules, sequence_col, parents)
    return df.join(rejections, sequence_col, "left").select(*df.columns, "verdict")


def find_rejections(
    df: DataFrame,
    rules: Sequence[Rule],
    sequence_col: str,
    parents: Parents | None = None,
) -> DataFrame:
    """Return ``sequence_col`` and ``verdict`` for the rows that :func:`validate_rows` rejects.

    Only key columns and check results are carried through the joins.
    """
    checks = {
        f"_check_{n}": _failure_condition(rule)
        for n, rule in enumerate(rules)
        if isinstance(rule, Check)
    }
    key_cols = (
        column
        for rule in rules
        if not isinstance(rule, Check)
        for column in rule.columns
    )
    validated = df.withColumns(checks).select(
        *dict.fromkeys([sequence_col, *key_cols]), *checks
    )
    validated = validated.withColumn("verdict", F.lit(None).cast("string"))
    is_joined = False
    for index, rule in enumerate(rules):
        if isinstance(rule, Check):
            validated = _mark_rejected(validated, F.col(f"_check_{index}"), rule.name)
            continue
        has_key = all_not_null(rule.columns)
        if isinstance(rule, ForeignKey):
            validated = with_exists(validated, parents[rule.parent], rule.on, "_found")
            is_violation = has_key & ~F.col("_found")
        else:
            # A unique rule scans its input twice, so materialize to avoid recomputing earlier joins.
            validated = materialize(validated) if is_joined else validated
            grouped = validated.filter(has_key & F.isnull("verdict")).groupBy(
                *rule.columns
            )
            first_occurrences = grouped.agg(F.min(sequence_col).alias("_first"))
            validated = with_parent_flag(
                validated, first_occurrences, {sequence_col: "_first"}, "_found"
            )
            is_duplicate = has_key & ~F.col("_found")
            is_violation = (
                (is_duplicate | ~has_key)
                if isinstance(rule, PrimaryKey)
                else is_duplicate
            )
        validated = _mark_rejected(validated, is_violation, rule.name)
        is_joined = True
    return materialize(
        validated.select(sequence_col, "verdict").filter(F.isnotnull("verdict"))
    )


def prevalidate_rows(
    df: DataFrame,
    rules: Sequence[Rule],
    parents: Parents | None = None,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Run the single-pass part of :func:`validate_rows`, for loads that check uniqueness last.

    A row whose key already exists in ``stored`` gets the verdict ``<rule>_stored``. An otherwise
    valid row whose key is duplicated within the batch is flagged ``KEY_CONFLICT`` and deferred to
    :func:`resolve_flagged_rows`. Parent and stored rows must satisfy their own key constraints.
    """
    validated = df.withColumn("verdict", F.lit(None).cast("string"))
    key_rules = [rule for rule in rules if isinstance(rule, Unique)]
    for rule in rules:
        if isinstance(rule, Check):
            validated = _mark_rejected(validated, _failure_condition(rule), rule.name)
        elif isinstance(rule, ForeignKey):
            flagged = with_parent_flag(
                validated, parents[rule.parent], rule.on, "_found"
            )
            validated = _mark_rejected(
                flagged, all_not_null(rule.columns) & ~F.col("_found"), rule.name
            )
        elif isinstance(rule, PrimaryKey):
            validated = _mark_rejected(
                validated, ~all_not_null(rule.columns), rule.name
            )
    conflict_checks = [
        (key_rule, stored, f"{key_rule.name}_stored")
        for key_rule in key_rules
        if stored is not None
    ]
    conflict_checks += [
        (key_rule, find_duplicate_keys(df, key_rule.columns), KEY_CONFLICT)
        for key_rule in key_rules
    ]
    for key_rule, conflicting_keys, verdict in conflict_checks:
        flagged = with_parent_flag(
            clear_output_partitioning(validated),
            conflicting_keys,
            key_rule.columns,
            "_found",
        )
        validated = _mark_rejected(flagged, F.col("_found"), verdict)
    return validated


def resolve_flagged_rows(
    flagged: DataFrame, rules: Sequence[Rule], sequence_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split the rows flagged by :func:`prevalidate_rows` into valid and rejected DataFrames."""
    has_conflict = F.col("verdict") == KEY_CONFLICT
    valid = flagged.filter(has_conflict).drop("verdict")
    rejected = [flagged.filter(~has_conflict)]
    for key_rule in (rule for rule in rules if isinstance(rule, Unique)):
        candidates = valid.withColumn(
            "_exempt", F.when(~all_not_null(key_rule.columns), F.col(sequence_col))
        )
        deduplicated = first_per_key(
            candidates, [*key_rule.columns, "_exempt"], sequence_col
        ).drop("_exempt")
        duplicates = valid.join(deduplicated, sequence_col, "left_anti")
        rejected.append(duplicates.withColumn("verdict", F.lit(key_rule.name)))
        valid = deduplicated
    return valid, union_all(rejected)


def _mark_rejected(df: DataFrame, is_violation: Column, verdict: str) -> DataFrame:
    first_failure = F.coalesce("verdict", F.when(is_violation, verdict))
    return df.withColumn("verdict", first_failure).drop("_found")


def _failure_conditions_by_name(rules: Sequence[Rule]) -> dict[str, Column]:
    """Map check names to failure conditions, combining checks that share a name with OR."""
    conditions: dict[str, Column] = {}
    for rule in rules:
        if isinstance(rule, Check):
            conditions[rule.name] = conditions.get(
                rule.name, F.lit(False)
            ) | _failure_condition(rule)
    return conditions


def _failure_condition(rule: Check) -> Column:
    return ~F.expr(rule.condition)
