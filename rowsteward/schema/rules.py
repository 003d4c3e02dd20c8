"""Integrity constraints, defined as plain data so they can be serialized with their table."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any, Literal


@dataclass(frozen=True)
class Check:
    """A row-level check constraint in Spark SQL. Only false is a violation; null passes."""

    name: str
    condition: str


@dataclass(frozen=True)
class Unique:
    """A unique constraint on ``columns``. Rows with a null in any of them are exempt."""

    name: str
    columns: Sequence[str]


@dataclass(frozen=True)
class PrimaryKey(Unique):
    """A unique constraint that also forbids nulls."""


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key referencing ``parent``. Rows with a null in any of ``columns`` are exempt."""

    name: str
    columns: Sequence[str]
    parent: str
    parent_columns: Sequence[str]
    on_delete: Literal["restrict", "cascade"] = "restrict"

    @property
    def on(self) -> dict[str, str]:
        """The join keys, as a mapping from child column to parent column."""
        return dict(zip(self.columns, self.parent_columns, strict=True))


Rule = Check | Unique | ForeignKey

_RULE_CLASSES = {cls.__name__: cls for cls in (Check, Unique, PrimaryKey, ForeignKey)}


def not_null(name: str, *columns: str) -> Check:
    """Build a check that none of the columns is null."""
    return Check(name, " AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def max_length(name: str, /, **limits: int) -> Check:
    """Build a check that limits each column's length in code points, ignoring trailing spaces."""
    conditions = (
        f"length(rtrim(`{column}`)) <= {limit}" for column, limit in limits.items()
    )
    return Check(name, " AND ".join(conditions))


def one_of(name: str, column: str, values: Sequence[str]) -> Check:
    """Build a check that the column is null or one of ``values``."""
    quoted = (
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )
    return Check(name, f"`{column}` IN ({', '.join(quoted)})")


def rule_to_json(rule: Rule) -> dict[str, Any]:
    return {"kind": type(rule).__name__, "arguments": asdict(rule)}


def rule_from_json(data: dict[str, Any]) -> Rule:
    return _RULE_CLASSES[data["kind"]](**data["arguments"])
