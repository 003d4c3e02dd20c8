"""Subquery forms that Spark does not support, or runs only by broadcasting the whole subquery.

``EXISTS``, ``NOT EXISTS`` and ``IN`` are plain semi and anti joins; see ``operators.joins``.
"""

import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsteward.functions.numbers import zero_if_null
from rowsteward.operators.joins import (
    JoinKeys,
    normalize_join_keys,
    lookup_join,
    where_not_exists,
)

# An ANY inequality reduces to a single comparison against the minimum or maximum value.
_ANY_COMPARISONS = {
    ">": (operator.gt, F.min),
    ">=": (operator.ge, F.min),
    "<": (operator.lt, F.max),
    "<=": (operator.le, F.max),
}


def where_any(
    df: DataFrame, column: str, comparison: str, subquery: DataFrame
) -> DataFrame:
    """Filter by ``column > ANY (subquery)`` or another inequality. ``subquery`` has one column."""
    compare, agg_func = _ANY_COMPARISONS[comparison]
    (value_column,) = subquery.columns
    return df.filter(
        compare(F.col(column), subquery.agg(agg_func(value_column)).scalar())
    )


def where_not_in(df: DataFrame, column: str, subquery: DataFrame) -> DataFrame:
    """Filter by ``column NOT IN (subquery)``, with SQL null semantics.

    Returns no rows if the subquery contains a null, and all rows if it is empty.
    """
    (value_column,) = subquery.columns
    has_null = subquery.agg(F.bool_or(F.col(value_column).isNull())).scalar()
    passes_null_check = has_null.isNull() | (~has_null & F.col(column).isNotNull())
    return where_not_exists(
        df.filter(passes_null_check), subquery, {column: value_column}
    )


def scalar_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    value_column: str,
    matches: str | None = None,
) -> DataFrame:
    """Add ``value_column`` from the matching row of ``lookup_df``, or null if there is no match.

    Multiple matches fail the job. If ``matches`` names an output column, they yield null instead
    and that column holds the match count.
    """
    count_column = matches or "_matches"
    aggregated = lookup_df.groupBy(*normalize_join_keys(on).values()).agg(
        F.count("*").alias(count_column), F.min(value_column).alias(value_column)
    )
    scalar_value = F.when(F.col(count_column) == 1, F.col(value_column))
    joined = lookup_join(df, aggregated, on)
    if matches:
        return joined.withColumns(
            {value_column: scalar_value, count_column: zero_if_null(count_column)}
        )
    error = F.raise_error(f"the lookup of {value_column} found more than one row")
    return joined.withColumn(
        value_column, scalar_value.when(F.col(count_column) > 1, error)
    ).drop(count_column)
