"""Predicates for three-valued logic, and sort orders that treat null as the highest value."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(condition: Column) -> Column:
    """Apply SQL ``IS TRUE``: null becomes false, so the negation includes null conditions."""
    return F.coalesce(condition, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true where all of the columns are non-null."""
    return all_of(F.col(column).isNotNull() for column in columns)


def first_matching_label(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first label whose condition is true, or ``otherwise`` if none match."""
    expr = None
    for label, condition in cases.items():
        expr = F.when(condition, label) if expr is None else expr.when(condition, label)
    return (
        F.lit(otherwise).cast("string") if expr is None else expr.otherwise(otherwise)
    )


def explode_matching_labels(cases: Mapping[str, Column]) -> Column:
    """Explode into one row for each label whose condition is true."""
    # Avoid array_compact: it is interpreted and would break whole-stage code generation.
    labels = F.array(
        *(F.when(condition, label).otherwise("") for label, condition in cases.items())
    )
    return F.explode(F.array_remove(labels, ""))


def ascending(column: str) -> Column:
    """Sort ascending with nulls last."""
    return F.asc_nulls_last(column)


def descending(column: str) -> Column:
    """Sort descending with nulls first."""
    return F.desc_nulls_first(column)
