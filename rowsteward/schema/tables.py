"""Table specs, and tables that pair a spec with a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsteward.errors import SchemaMismatchError
from rowsteward.functions.dates import as_of_timestamp
from rowsteward.schema.rules import PrimaryKey, Rule, rule_from_json, rule_to_json
from rowsteward.schema.types import storage_type

NOW = "now()"


@dataclass(frozen=True)
class Field:
    """A column definition. ``default`` is a Spark SQL constant, or ``NOW`` for the as-of time."""

    name: str
    type: str
    default: str | None = None

    @property
    def storage_type(self) -> str:
        return storage_type(self.type)

    def default_value(self, as_of: date | None = None) -> Column:
        """Return the column's default value, or null if it has none, cast to its storage type."""
        value = (
            as_of_timestamp(as_of)
            if self.default == NOW
            else F.expr(self.default or "NULL")
        )
        return value.cast(self.storage_type)


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints.

    ``serial`` names the auto-increment column, if any, and ``last_id`` is its high-water mark,
    including deleted IDs. The constraints of an ``enforced`` table hold for all its rows, and a
    step that violates one is not published. ``read_as`` is for tables that store deltas: a
    merge-on-read Spark SQL query over ``{rows}`` that gives every reader the current rows.
    """

    name: str
    fields: Sequence[Field]
    rules: Sequence[Rule] = field(default_factory=list)
    serial: str | None = None
    last_id: int | None = None
    enforced: bool = False
    read_as: str | None = None

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def dtypes(self) -> list[tuple[str, str]]:
        return [(column.name, column.storage_type) for column in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.dtypes)

    @property
    def primary_key(self) -> Sequence[str]:
        return next(
            (rule.columns for rule in self.rules if isinstance(rule, PrimaryKey)), []
        )

    def __getitem__(self, name: str) -> Field:
        if name not in self.columns:
            raise SchemaMismatchError(f"table {self.name} has no column {name}")
        return self.fields[self.columns.index(name)]

    def with_defaults_of(self, other: TableSpec) -> TableSpec:
        """Return a copy of this spec with the column defaults of another version of the table."""
        defaults = {column.name: column.default for column in other.fields}
        fields = [
            replace(column, default=defaults.get(column.name)) for column in self.fields
        ]
        return replace(self, fields=fields)

    def require_layout(self, df: DataFrame) -> None:
        """Raise ``SchemaMismatchError`` if ``df`` has missing, extra or wrongly typed columns."""
        expected = set(self.dtypes)
        actual = {(name, storage_type(t)) for name, t in df.dtypes}
        if expected != actual:
            raise SchemaMismatchError(
                f"table {self.name} lacks {sorted(expected - actual)}"
                f" and has the undeclared {sorted(actual - expected)}"
            )

    def to_json(self) -> dict[str, Any]:
        return asdict(self) | {"rules": [rule_to_json(rule) for rule in self.rules]}

    @classmethod
    def from_json(cls, data: dict[str, Any]) -> TableSpec:
        fields = [Field(**column) for column in data["fields"]]
        rules = [rule_from_json(rule) for rule in data["rules"]]
        return cls(**data | {"fields": fields, "rules": rules})


@dataclass(frozen=True)
class Table:
    """A DataFrame and its spec. Columns not in the spec are helper columns and never written."""

    spec: TableSpec
    rows: DataFrame

    @classmethod
    def of(cls, name: str, df: DataFrame) -> Table:
        """Create a table with the schema of ``df`` and no defaults or constraints."""
        return cls(TableSpec(name, [Field(*column) for column in df.dtypes]), df)

    @classmethod
    def empty(cls, spark: SparkSession, spec: TableSpec) -> Table:
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in spec.dtypes
        )
        return cls(spec, spark.range(0).selectExpr(*null_exprs))

    def with_rows(self, df: DataFrame) -> Table:
        return replace(self, rows=df)
