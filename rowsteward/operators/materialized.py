"""Materialized views: stored query results that change only when explicitly refreshed.

Each view is defined in Spark SQL and published with the database, so a later run needs only the
view's name to refresh it.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsteward.errors import NotPopulatedError, RowstewardError, UnknownTableError
from rowsteward.functions.logic import first_matching_label
from rowsteward.operators.integrity import enforce
from rowsteward.schema import PrimaryKey, Table
from rowsteward.sources.database import Draft
from rowsteward.sources.tables import Version


@dataclass(frozen=True)
class MaterializedView:
    """A view definition: a query with ``{source}`` placeholders and the result's key columns."""

    name: str
    query: str
    key: Sequence[str] = ()


def define(draft: Draft, view: MaterializedView) -> None:
    """Store the view definition without running its query."""
    draft.set_note(_metadata_key(view.name), asdict(view))


def read(version: Version, name: str) -> DataFrame:
    """Return the result of the last refresh, or raise ``NotPopulatedError`` if never refreshed."""
    _load_definition(version, name)
    if name not in version.written_tables():
        raise NotPopulatedError(f"materialized view {name} has not been refreshed yet")
    return version.read(name)


def refresh(draft: Draft, name: str, /, **sources: DataFrame) -> None:
    """Fully recompute the view as a new version, without affecting current readers."""
    draft.write(
        Table.of(name, draft.spark.sql(_load_definition(draft, name).query, **sources))
    )


def refresh_with_changes(draft: Draft, name: str, /, **sources: DataFrame) -> DataFrame:
    """Refresh and return the :func:`diff_rows` result. The key must be unique before and after."""
    key_cols = _load_definition(draft, name).key
    if not key_cols:
        raise RowstewardError(
            f"materialized view {name} has no key to compare its rows by"
        )

    def read_and_validate() -> DataFrame:
        df = read(draft, name)
        spec = replace(
            draft.locate(name).spec, rules=[PrimaryKey(f"{name}_key", key_cols)]
        )
        enforce(Table(spec, df))
        return df

    old_df = read_and_validate()
    refresh(draft, name, **sources)
    return diff_rows(old_df, read_and_validate(), key_cols)


def diff_rows(
    old_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows that differ between ``old_df`` and ``new_df``, with a ``change_type``.

    ``added`` and ``changed`` rows contain their new values, and ``removed`` rows their old values.
    """
    values = F.struct(*(column for column in new_df.columns if column not in key_cols))
    before, after = F.col("_before"), F.col("_after")
    change_type = first_matching_label(
        {"added": before.isNull(), "removed": after.isNull()}, "changed"
    )
    return (
        old_df.select(*key_cols, values.alias("_before"))
        .join(new_df.select(*key_cols, values.alias("_after")), list(key_cols), "full")
        .filter(~before.eqNullSafe(after))
        .select(
            *key_cols,
            change_type.alias("change_type"),
            F.coalesce(after, before).alias("_shown"),
        )
        .select(*key_cols, "change_type", "_shown.*")
    )


def _load_definition(version: Version, name: str) -> MaterializedView:
    definition = version.note(_metadata_key(name))
    if definition is None:
        raise UnknownTableError(f"no materialized view is named {name}")
    return MaterializedView(**definition)


def _metadata_key(name: str) -> str:
    return f"materialized view {name}"
