"""Strict parsing of a dump's text fields into their declared types."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowsteward.functions.casts import try_assign
from rowsteward.schema.types import INTEGER_KINDS, get_base_type, storage_type

# Accepted format for each type. Spark's casts alone would also accept whitespace, exponents and
# partial dates.
_NUMBER = r"-?[0-9]+(\.[0-9]+)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_TIME = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_UTC_OFFSET = r"[+-](0[0-9]|1[0-5])(:[0-5][0-9])?"
_TYPE_PATTERNS = {
    **dict.fromkeys(INTEGER_KINDS, r"-?[0-9]+"),
    "decimal": _NUMBER,
    "numeric": _NUMBER,
    "boolean": r"(?i:t|true|f|false)",
    "date": _DATE,
    "time": _TIME,
    "interval": r"[0-9]{2}:[0-5][0-9]:[0-5][0-9]",
    "timestamp_ntz": f"{_DATE} {_TIME}",
    "timestamp": f"{_DATE} {_TIME}{_UTC_OFFSET}",
}


def parse_field(text: Column, declared: str) -> Column:
    """Parse a field as the declared type, returning null if it is malformed or does not fit."""
    base_type = get_base_type(declared)
    if base_type not in _TYPE_PATTERNS:
        return try_assign(text, declared)
    is_duration = base_type in ("time", "interval")
    value = (
        _parse_duration(text) if is_duration else text.try_cast(storage_type(declared))
    )
    return F.when(text.rlike(rf"\A{_TYPE_PATTERNS[base_type]}\z"), value)


def _parse_duration(hh_mm_ss: Column) -> Column:
    hours, minutes, seconds = (
        F.substring(hh_mm_ss, start, 2).cast("int") for start in (1, 4, 7)
    )
    return F.make_dt_interval(F.lit(0), hours, minutes, seconds)
