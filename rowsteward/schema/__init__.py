"""Table definitions: columns, types, defaults and integrity constraints."""

from rowsteward.schema.rules import (
    Check,
    ForeignKey,
    PrimaryKey,
    Rule,
    Unique,
    max_length,
    not_null,
    one_of,
)
from rowsteward.schema.tables import NOW, Field, Table, TableSpec

__all__ = [
    "NOW",
    "Check",
    "Field",
    "ForeignKey",
    "PrimaryKey",
    "Rule",
    "Table",
    "TableSpec",
    "Unique",
    "max_length",
    "not_null",
    "one_of",
]
