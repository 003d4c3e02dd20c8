"""String expressions with explicit null handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(
    first_name_col: str = "first_name", last_name_col: str = "last_name"
) -> Column:
    """Concatenate the first and last name with a space, returning null if either is null."""
    return F.concat(first_name_col, F.lit(" "), last_name_col)


def format_text(template: str, *columns: str) -> Column:
    """Fill a template's ``%s`` placeholders. Nulls render as empty; decimals keep their scale."""
    format_args = (
        F.coalesce(F.col(column).cast("string"), F.lit("")) for column in columns
    )
    return F.format_string(template, *format_args)
