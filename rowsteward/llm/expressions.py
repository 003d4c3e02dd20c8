"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def empty_if_null(name: str) -> Column:
    return F.coalesce(name, F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas, so an array referenced by a
    lambda would otherwise be recomputed for every element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns with the same names.

    The struct is evaluated once per row, regardless of downstream filters or projections.
    """
    fields = F.inline(F.array(struct))
    passthrough_columns = df.drop(*df.select(fields).columns).columns
    return df.select(*map(quoted, passthrough_columns), fields)


def quoted(name: str) -> Column:
    """Reference a column by its exact name, backtick-quoted so that dots are treated literally."""
    return F.col("`{}`".format(name.replace("`", "``")))
