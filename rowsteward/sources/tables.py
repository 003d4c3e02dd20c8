"""Read tables from a plain input folder or from the output of an upstream job."""

from __future__ import annotations

from functools import cached_property, lru_cache
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rowsteward.errors import SchemaMismatchError, UnknownTableError
from rowsteward.schema import Field, ForeignKey, Table, TableSpec
from rowsteward.sources import files
from rowsteward.sources.manifest import Manifest, StoredTable


class Version:
    """A point-in-time snapshot of a folder's tables. Steps committed later are not visible.

    Look up a table by its spec, or by name if a job has written it. A spec stored with the
    table, for example after a migration, takes precedence over the one passed in.
    """

    def __init__(self, spark: SparkSession, root: str, manifest: Manifest):
        self.spark = spark
        self.root = root
        self.manifest = manifest

    @staticmethod
    def newest(spark: SparkSession, folder: str) -> Version:
        folder = str(folder)
        return Version(
            spark, folder, Manifest.newest(spark, folder) or Manifest(folder)
        )

    @staticmethod
    def numbered(spark: SparkSession, folder: str, version_number: int) -> Version:
        """Load a committed version. Version 0 refers to the files of a plain input folder."""
        manifest = (
            Manifest.load(spark, folder, version_number)
            if version_number
            else Manifest(folder)
        )
        return Version(spark, folder, manifest)

    @cached_property
    def origin(self) -> Version | None:
        """The upstream version that this folder is based on, or None for a plain input folder."""
        if self.manifest.input_dir == self.root:
            return None
        return Version.numbered(
            self.spark, self.manifest.input_dir, self.manifest.input_version
        )

    def written_tables(self) -> dict[str, TableSpec]:
        """Return the specs of the tables written by jobs, in this folder or upstream."""
        local_tables = self.manifest.tables
        upstream_specs = self.origin.written_tables() if self.origin else {}
        inherited = {
            name: spec
            for name, spec in upstream_specs.items()
            if name not in local_tables
        }
        return inherited | {
            name: stored.spec for name, stored in local_tables.items() if stored.folders
        }

    def locate(self, table: TableSpec | str) -> StoredTable:
        """Resolve a table to its effective spec and full data paths."""
        name = table if isinstance(table, str) else table.name
        stored = self.manifest.tables.get(name)
        if stored is not None:
            if not stored.folders:
                raise UnknownTableError(
                    f"table {name} has been dropped from {self.root}"
                )
            return StoredTable(
                stored.spec, [f"{self.root}/{folder}" for folder in stored.folders]
            )
        if self.origin:
            return self.origin.locate(table)
        if isinstance(table, str):
            raise UnknownTableError(f"no job has written a table named {name}")
        return StoredTable(table, [f"{self.root}/{name}.parquet"])

    def has_table(self, table: TableSpec | str) -> bool:
        try:
            return files.exists(self.spark, self.locate(table).folders[0])
        except UnknownTableError:
            return False

    def table(self, table: TableSpec | str) -> Table:
        return Table(self.locate(table).spec, self.read(table))

    def read(self, table: TableSpec | str) -> DataFrame:
        """Read the table's current rows. Raise if an input is missing a declared column."""
        stored = self.locate(table)
        spec = stored.spec
        df = self.spark.read.schema(spec.ddl).parquet(*stored.folders)
        self.require_columns(spec)
        return self.spark.sql(spec.read_as, rows=df) if spec.read_as else df

    def parents(self, spec: TableSpec) -> dict[str, DataFrame]:
        """Return the parent tables referenced by the spec's foreign keys, keyed by name."""
        parent_keys: dict[str, dict[str, Field]] = {}
        for rule in spec.rules:
            if isinstance(rule, ForeignKey):
                fields = {
                    key: Field(key, spec[column].type)
                    for column, key in rule.on.items()
                }
                parent_keys.setdefault(rule.parent, {}).update(fields)
        return {
            name: self.read(TableSpec(name, [*keys.values()]))
            for name, keys in parent_keys.items()
        }

    def read_as_found(self, table: TableSpec | str) -> DataFrame:
        """Read a table with the merged schema of its files, including undeclared columns."""
        return self.spark.read.parquet(*self.locate(table).folders, mergeSchema=True)

    def note(self, key: str) -> Any:
        """Return the metadata that a step stored under ``key``, in this folder or upstream."""
        if key in self.manifest.notes or not self.origin:
            return self.manifest.notes.get(key)
        return self.origin.note(key)

    def require_columns(self, spec: TableSpec) -> None:
        """Raise if an input is missing a declared column, which Spark would read as nulls."""
        if spec.name not in self.written_tables():
            (path,) = self.locate(spec).folders
            file_columns = _read_footer_columns(
                self.spark, path, *files.get_file_state(self.spark, path)
            )
            if file_columns and (
                missing := [
                    name for name in spec.columns if name.lower() not in file_columns
                ]
            ):
                raise SchemaMismatchError(
                    f"table {spec.name} in {path} lacks {missing}"
                )

    def require_layout(self, table: TableSpec | str) -> None:
        """Raise if the columns or types in a table's files differ from its declared schema."""
        self.locate(table).spec.require_layout(self.read_as_found(table))


@lru_cache
def _read_footer_columns(spark: SparkSession, path: str, *state: int) -> frozenset[str]:
    """Return the lowercased column names from one Parquet footer, or none for an empty folder."""
    try:
        return frozenset(map(str.lower, spark.read.parquet(path).columns))
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return frozenset()


def register_tables(spark: SparkSession, folder: str, *tables: TableSpec | str) -> None:
    """Register tables from the latest version as session-scoped temp views for Spark SQL."""
    version = Version.newest(spark, folder)
    for table in map(version.table, tables):
        table.rows.createOrReplaceTempView(table.spec.name)


def read_table(spark: SparkSession, folder: str, table: TableSpec | str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, or the latest version if the folder is a job's output."""
    return Version.newest(spark, folder).read(table)
