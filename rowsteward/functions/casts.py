"""Assignment casts that convert a value to the declared type of its target column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowsteward.schema.types import (
    BOUNDED_TEXT_KINDS,
    INTEGER_KINDS,
    get_base_type,
    get_type_length,
    storage_type,
)


def try_assign(value: Column, declared: str) -> Column:
    """Cast a value to the declared type, returning null if it does not fit.

    Numbers are rounded to the nearest representable value, whereas Spark's integer cast truncates.
    Strings may exceed the length limit only by trailing spaces: ``char`` trims all of them and
    ``varchar`` trims only the excess.
    """
    base_type = get_base_type(declared)
    if base_type in BOUNDED_TEXT_KINDS:
        text = value.cast("string")
        max_length = get_type_length(declared)
        trimmed = (
            F.rtrim(text) if base_type == "char" else F.substring(text, 1, max_length)
        )
        return F.when(F.length(F.rtrim(text)) <= max_length, trimmed)
    if base_type in INTEGER_KINDS:
        value = value.try_cast("decimal(38,0)")
    return value.try_cast(storage_type(declared))


def fits(value: Column, declared: str) -> Column:
    """Check whether the declared type can store the value. Null always fits."""
    return value.isNull() | try_assign(value, declared).isNotNull()


def assign(value: Column, declared: str) -> Column:
    """Cast like :func:`try_assign`, but fail the job if a value does not fit.

    For non-string types, the error relies on Spark's ANSI mode, which is enabled by default.
    """
    base_type = get_base_type(declared)
    if base_type in BOUNDED_TEXT_KINDS:
        length_error = F.raise_error(f"a value is too long for {declared}")
        return F.coalesce(
            try_assign(value, declared), F.when(value.isNotNull(), length_error)
        )
    if base_type in INTEGER_KINDS:
        value = value.cast("decimal(38,0)")
    return value.cast(storage_type(declared))
