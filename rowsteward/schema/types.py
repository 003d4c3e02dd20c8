"""Declared column types and their Spark storage types.

A declared type is either a Spark type in ``DataFrame.dtypes`` format, or one of the SQL types
that Parquet tables lack: ``numeric``, ``varchar(n)``, ``char(n)``, ``time`` and ``interval``.
"""

INTEGER_KINDS = frozenset({"tinyint", "smallint", "int", "bigint"})
BOUNDED_TEXT_KINDS = frozenset({"varchar", "char"})

_STORAGE_TYPES = {
    "numeric": "decimal(28,8)",
    # Map explicitly, since the meaning of a bare "timestamp" depends on spark.sql.timestampType.
    "timestamp": "timestamp_ltz",
    "time": "interval day to second",
    "interval": "interval day to second",
}


def get_base_type(declared_type: str) -> str:
    """Return the type without its parameters, e.g. ``varchar`` for ``varchar(50)``."""
    return declared_type.partition("(")[0]


def get_type_length(declared_type: str) -> int:
    """Return the length ``n`` of ``varchar(n)`` or ``char(n)``."""
    return int(declared_type.partition("(")[2].removesuffix(")"))


def storage_type(declared_type: str) -> str:
    """Return the Spark type used to store values of the declared type."""
    if get_base_type(declared_type) in BOUNDED_TEXT_KINDS:
        return "string"
    return _STORAGE_TYPES.get(declared_type, declared_type)
