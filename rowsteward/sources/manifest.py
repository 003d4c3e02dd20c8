"""Manifest files, which list the Parquet folders that make up each version of a database."""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from rowsteward.errors import ConflictError
from rowsteward.schema import TableSpec
from rowsteward.sources import files


@dataclass(frozen=True)
class StoredTable:
    """A table's spec and data folders. An empty folder list marks a dropped table."""

    spec: TableSpec
    folders: list[str]


@dataclass(frozen=True)
class Manifest:
    """Metadata for one version. Unlisted tables are read from ``input_dir`` at ``input_version``.

    ``steps`` maps each completed step to the version it published, and ``batches`` maps each
    recurring step to its last processed batch. ``options`` records each step's scalar arguments.
    ``notes`` holds other metadata that must be committed with the tables, such as view definitions.
    """

    input_dir: str
    input_version: int = 0
    number: int = 0
    steps: dict[str, int] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    options: dict[str, list[str]] = field(default_factory=dict)
    tables: dict[str, StoredTable] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def publish(self, spark: SparkSession, root: str) -> None:
        """Atomically write this manifest as the latest version under ``root``."""
        tables = {
            name: {"spec": table.spec.to_json(), "folders": table.folders}
            for name, table in self.tables.items()
        }
        text = json.dumps(vars(self) | {"tables": tables}, indent=1)
        if not files.create_text_atomically(
            spark, _manifest_path(root, self.number), text
        ):
            raise ConflictError(
                f"another writer has published version {self.number} of {root}"
            )

    @classmethod
    def load(cls, spark: SparkSession, root: str, version: int) -> Manifest:
        data = json.loads(files.read_text(spark, _manifest_path(root, version)))
        tables = {
            name: StoredTable(TableSpec.from_json(table["spec"]), table["folders"])
            for name, table in data["tables"].items()
        }
        return cls(**data | {"tables": tables})

    @classmethod
    def newest(cls, spark: SparkSession, root: str) -> Manifest | None:
        """Load the latest manifest under ``root``, or return ``None`` if none is published."""
        filename = files.last_name(spark, f"{root}/_versions/*.json")
        return (
            cls.load(spark, root, int(filename.removesuffix(".json")))
            if filename
            else None
        )


def _manifest_path(root: str, version: int) -> str:
    return f"{root}/_versions/{version:08d}.json"
