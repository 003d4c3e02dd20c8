"""Versioned, resumable updates to Parquet tables that never overwrite or delete table data.

Each step writes its tables to new folders and then publishes a single manifest that lists them.
Steps are therefore atomic for readers, earlier versions stay readable, and a restarted job skips
the steps that it has already published.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from numbers import Number
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsteward.errors import ConflictError
from rowsteward.operators.integrity import enforce
from rowsteward.schema import ForeignKey, Table, TableSpec
from rowsteward.session import map_concurrently
from rowsteward.sources import files, scratch
from rowsteward.sources.manifest import Manifest, StoredTable
from rowsteward.sources.tables import Version

logger = logging.getLogger(__name__)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Draft(Version):
    """A step's uncommitted version. Its writes are visible only to itself until published."""

    def __init__(self, spark: SparkSession, root: str, manifest: Manifest):
        super().__init__(spark, root, manifest)
        self.changed_tables: dict[str, StoredTable] = {}
        self.changed_notes: dict[str, Any] = {}
        self._vouched_for: set[str] = set()

    def table(self, table: TableSpec | str) -> Table:
        """Load a table to modify. Reject inputs with undeclared columns, which would be lost."""
        loaded = super().table(table)
        if loaded.spec.name not in self.written_tables():
            self.require_layout(table)
        return loaded

    def write(self, /, *tables: Table, **named_dfs: DataFrame) -> None:
        """Create or replace tables. A DataFrame passed by keyword uses it as the table name."""
        for table, folder in self._store_all(tables, named_dfs):
            self._record(table.spec, [folder])

    def write_split(self, table: Table, rows_per_file: int) -> None:
        """Create or replace a table, writing at most ``rows_per_file`` rows to each file."""
        self._record(table.spec, [self._store(table, rows_per_file)])

    def append(self, /, *tables: Table, **named_dfs: DataFrame) -> None:
        """Append rows to tables without rewriting them, creating any that do not exist.

        A ``Table`` that exists only in the input is copied once, along with the new rows, to avoid
        mixing input and output files. DataFrames passed by keyword do not inherit input rows.
        """
        additions = [self._with_input_rows(table) for table in tables]
        for table, folder in self._store_all(additions, named_dfs):
            spec = table.spec
            existing_folders = self.folders(table.spec.name)
            if existing_folders:
                self.locate(spec).spec.require_layout(table.rows.select(spec.columns))
            self._record(spec, [*existing_folders, folder])

    def append_unless(self, table: Table, label_col: str) -> DataFrame:
        """Append the rows where the string column ``label_col`` is null, and return the rest.

        Both sets are computed in one pass. A table not yet stored in this database starts empty.
        """
        spec = table.spec
        folder = f"{table.spec.name}/{uuid4().hex}"
        df = table.rows.select(*spec.columns, label_col)
        path = f"{self.root}/{folder}"
        spec.require_layout(df.drop(label_col))
        df.write.parquet(path, partitionBy=label_col)
        null_partition = f"{folder}/{label_col}={_NULL_PARTITION}"
        if files.exists(self.spark, f"{self.root}/{null_partition}"):
            self._record(spec, [*self.folders(spec.name), null_partition])
        else:
            self.add_folder(Table.empty(self.spark, spec))
        return (
            self.spark.read.schema(df.schema)
            .parquet(path)
            .filter(F.isnotnull(label_col))
        )

    def add_folder(self, table: Table) -> None:
        """Append rows as a new folder. A table not yet stored in this database starts empty."""
        self._record(table.spec, [*self.folders(table.spec.name), self._store(table)])

    def declare(self, spec: TableSpec) -> None:
        """Update the constraints or defaults of a table stored in this database."""
        self._record(spec, self.manifest.tables[spec.name].folders)

    def vouch_for(self, *names: str) -> None:
        """Skip constraint checks for tables whose rows the step has just validated."""
        self._vouched_for.update(names)

    def enforce_rules(self) -> None:
        """Raise ``IntegrityError`` if the step violates a constraint of an enforced table.

        Foreign keys of unchanged tables are also checked if the step changed their parent table.
        """
        changed = self.changed_tables
        for name, spec in self.written_tables().items():
            affected_rules = [
                rule
                for rule in spec.rules
                if name in changed
                or (isinstance(rule, ForeignKey) and rule.parent in changed)
            ]
            if spec.enforced and affected_rules and name not in self._vouched_for:
                validation_spec = replace(spec, rules=affected_rules)
                enforce(
                    Table(validation_spec, self.read(name)),
                    self.parents(validation_spec),
                )

    def drop(self, *tables: TableSpec | str) -> None:
        for table in tables:
            self._record(self.locate(table).spec, [])

    def folders(self, name: str) -> list[str]:
        """Return a table's folders in this database, or ``[]`` if it exists only in the input."""
        stored = self.manifest.tables.get(name)
        return stored.folders if stored else []

    def set_note(self, key: str, value: Any) -> None:
        self.changed_notes[key] = value
        self.manifest = self.merged_into(self.manifest)

    def merged_into(self, manifest: Manifest) -> Manifest:
        return replace(
            manifest,
            tables=manifest.tables | self.changed_tables,
            notes=manifest.notes | self.changed_notes,
        )

    def _record(self, spec: TableSpec, folders: list[str]) -> None:
        self._vouched_for.discard(spec.name)
        self.changed_tables[spec.name] = StoredTable(spec, folders)
        self.manifest = self.merged_into(self.manifest)

    def _with_input_rows(self, delta: Table) -> Table:
        spec = delta.spec
        if self.folders(spec.name) or not self.has_table(spec):
            return delta
        return delta.with_rows(
            self.read(spec).unionByName(delta.rows.select(spec.columns))
        )

    def _store_all(
        self, tables: Sequence[Table], named_dfs: Mapping[str, DataFrame]
    ) -> Iterator[tuple[Table, str]]:
        tables = [*tables, *(Table.of(name, df) for name, df in named_dfs.items())]
        return zip(tables, map_concurrently(self.spark, self._store, tables))

    def _store(self, table: Table, rows_per_file: int | None = None) -> str:
        df = table.rows.select(table.spec.columns)
        table.spec.require_layout(df)
        folder = f"{table.spec.name}/{uuid4().hex}"
        options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
        df.write.options(**options).parquet(f"{self.root}/{folder}")
        return folder


class Database(Version):
    """The tables in ``input_dir``, overlaid with the changes published under ``output_dir``.

    Pass the same ``output_dir`` again to resume. If it is omitted, changes go to a new folder
    under ``spark.checkpoint.dir``. Only one process at a time may write to an output folder.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, output_dir: str | None = None
    ):
        source = files.qualify_path(spark, input_dir)
        root = files.qualify_path(
            spark, output_dir or scratch.new_scratch_path(spark, "database")
        )
        if root == source:
            raise ConflictError(f"{root} cannot be both input and output")
        manifest = Manifest.newest(spark, root)
        if manifest is None:
            manifest = Manifest(source, Version.newest(spark, source).manifest.number)
        if manifest.input_dir != source:
            raise ConflictError(
                f"{root} holds changes to {manifest.input_dir}, not to {source}"
            )
        super().__init__(spark, root, manifest)
        self._publishing = Lock()

    def has_applied(self, step: str, batch: int = 0) -> bool:
        return (
            step in self.manifest.steps and self.manifest.batches.get(step, 0) >= batch
        )

    def apply(
        self, step: str, step_fn: Callable[..., None], *args: Any, batch: int = 0
    ) -> Version:
        """Call ``step_fn(draft, *args)`` and publish the draft, unless the step is already applied.

        In both cases, returns the version that the step published. Rerunning a completed step with
        different number, date or string arguments raises ``ConflictError``. Recurring steps, such
        as streaming micro-batches, pass increasing ``batch`` numbers and run once per batch.
        """
        options = _extract_options(partial(step_fn, *args))
        if self.has_applied(step, batch):
            recorded = self.manifest.options.get(step, options)
            if recorded != options and step not in self.manifest.batches:
                raise ConflictError(
                    f"{self.root} has had {step!r} with {recorded}, not {options}"
                )
            logger.info("skipping %r, which %s already has", step, self.root)
            return self.after(step)
        draft = Draft(self.spark, self.root, self.manifest)
        with scratch.freed_afterwards(self.spark):
            step_fn(draft, *args)
            draft.enforce_rules()
        with self._publishing:
            version = self.manifest.number + 1
            new_manifest = replace(
                draft.merged_into(self.manifest),
                number=version,
                steps=self.manifest.steps | {step: version},
                batches=self.manifest.batches | ({step: batch} if batch else {}),
                options=self.manifest.options | ({step: options} if options else {}),
            )
            new_manifest.publish(self.spark, self.root)
            self.manifest = new_manifest
        logger.info("published %r as version %d of %s", step, version, self.root)
        return Version(self.spark, self.root, new_manifest)

    def apply_concurrently(self, steps: Mapping[str, Callable[[Draft], None]]) -> None:
        """Concurrently run steps that write to disjoint tables. Each publishes on completion."""
        map_concurrently(self.spark, lambda step: self.apply(step, steps[step]), steps)

    def after(self, step: str) -> Version:
        """Return the version published by ``step``, ignoring any later changes."""
        return Version.numbered(self.spark, self.root, self.manifest.steps[step])

    def before(self, step: str) -> Version:
        """Return the version that was current just before ``step`` was published."""
        version = self.manifest.steps[step] - 1
        return (
            Version.numbered(self.spark, self.root, version) if version else self.origin
        )


def _extract_options(call: partial) -> list[str]:
    arguments = *call.args, *call.keywords.values()
    return [str(value) for value in arguments if isinstance(value, str | Number | date)]
