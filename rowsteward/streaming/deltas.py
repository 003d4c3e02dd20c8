"""Merge-on-read tables that store each micro-batch as a plain Parquet append."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from rowsteward.schema import Table
from rowsteward.sources.database import Draft


@dataclass(frozen=True)
class DeltaTable:
    """A merge-on-read table that appends each batch as a folder without reading existing data.

    If ``key`` is set, rows with the same key are merged by the SQL aggregates in ``merged``, which
    must support re-aggregating their own output. The merge query, or the custom query ``shown``
    over the stored ``{rows}``, is saved with the table so that every reader gets current rows.

    When the folder count exceeds ``fan_in``, one Spark job compacts the whole table into a single
    folder, ordered by ``sorted_by``. Readers therefore never open more than ``fan_in`` folders;
    a larger value makes compaction less frequent.
    """

    name: str
    key: Sequence[str] = ()
    merged: Mapping[str, str] = field(default_factory=dict)
    shown: str | None = None
    sorted_by: str | None = None
    fan_in: int = 8

    @property
    def merge_query(self) -> str | None:
        key = ", ".join(self.key)
        aggregates = ", ".join(
            f"{expr} AS {column}" for column, expr in self.merged.items()
        )
        return (
            f"SELECT {key}, {aggregates} FROM {{rows}} GROUP BY {key}" if key else None
        )

    def add(self, draft: Draft, df: DataFrame) -> DataFrame:
        """Append a batch, compact if needed, and return the batch as read back from storage."""
        spec = replace(
            Table.of(self.name, df).spec, read_as=self.shown or self.merge_query
        )
        df = df.sortWithinPartitions(self.sorted_by) if self.sorted_by else df
        draft.add_folder(Table(spec, df))
        folders = draft.locate(self.name).folders
        reader = draft.spark.read.schema(spec.ddl)
        if len(folders) > self.fan_in:
            draft.write(Table(spec, self._compacted(reader.parquet(*folders))))
        return reader.parquet(folders[-1])

    def _compacted(self, df: DataFrame) -> DataFrame:
        df = df.sparkSession.sql(self.merge_query, rows=df) if self.key else df
        return df.orderBy(self.sorted_by) if self.sorted_by else df
