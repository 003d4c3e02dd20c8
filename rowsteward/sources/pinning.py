"""Input fingerprinting, to ensure all steps of a run read the same data, even after a resume."""

from collections.abc import Sequence

from pyspark.sql import functions as F

from rowsteward.errors import ConflictError
from rowsteward.schema import TableSpec
from rowsteward.session import map_concurrently
from rowsteward.sources import files
from rowsteward.sources.database import Draft
from rowsteward.sources.tables import Version


def pin_inputs(draft: Draft, tables: Sequence[TableSpec]) -> None:
    """Validate the tables' schemas and record their file fingerprint. No data is copied."""
    map_concurrently(draft.spark, draft.require_layout, tables)
    draft.set_note(_fingerprint_note_key(tables), file_fingerprint(draft, tables))


def require_pinned_inputs(version: Version, tables: Sequence[TableSpec]) -> None:
    """Raise :class:`ConflictError` if the tables' files have changed since they were pinned."""
    if version.note(_fingerprint_note_key(tables)) != file_fingerprint(version, tables):
        raise ConflictError(
            f"the {_fingerprint_note_key(tables)} has changed; start again in a new output folder"
        )


def file_fingerprint(version: Version, tables: Sequence[TableSpec]) -> int | None:
    """Hash the tables' file metadata to detect added, replaced or removed files."""
    paths = [path for spec in tables for path in version.locate(spec).folders]
    return (
        files.list_data_files(version.spark, paths)
        .agg(F.bit_xor(F.xxhash64("*")))
        .first()[0]
    )


def _fingerprint_note_key(tables: Sequence[TableSpec]) -> str:
    return f"state of {', '.join(spec.name for spec in tables)}"
