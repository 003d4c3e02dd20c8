"""Read a table as a stream and commit each micro-batch as one database step."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from math import ceil
from os.path import commonprefix

from pyspark.sql import DataFrame

from rowsteward.errors import ConflictError
from rowsteward.schema import Table, TableSpec
from rowsteward.sources import files
from rowsteward.sources.database import Database, Draft
from rowsteward.sources.tables import Version

BATCHES = 3
MAX_FILES_PER_BATCH = 1000
MAX_LANDED_FILE_ROWS = 250_000


def stream_table(
    database: Database, spec: TableSpec, batches: int = BATCHES
) -> DataFrame:
    """Read a table with its declared schema as a stream of about ``batches`` micro-batches.

    Folders are read in place, and later runs pick up newly added files and folders. A single file
    is first split into several landing files with the same rows. If previously streamed data has
    been replaced, new rows cannot be identified and ``ConflictError`` is raised.
    """
    spark = database.spark
    in_manifest = spec.name in database.manifest.tables
    version = database if in_manifest else Version.newest(spark, database.origin.root)
    version.require_columns(spec)
    source = version.locate(spec)
    folders, is_file = source.folders, files.is_file(spark, source.folders[0])
    _track_source_parts(
        database,
        spec,
        {
            path: files.get_file_state(spark, path) if is_file else []
            for path in folders
        },
    )
    if is_file:
        landing = f"{spec.name}_landing"
        landing_version = database.apply(
            f"land {spec.name}", _write_landing_files, spec, landing, batches
        )
        folders = landing_version.locate(landing).folders
    file_count = files.list_data_files(spark, folders).count()
    files_per_batch = min(max(ceil(file_count / batches), 1), MAX_FILES_PER_BATCH)
    reader = spark.readStream.schema(source.spec.ddl).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(_to_glob_pattern(folders))


def _to_glob_pattern(folders: list[str]) -> str:
    """Combine folders into one glob pattern, since a streaming source accepts only one path."""
    prefix = commonprefix(folders)
    suffixes = ",".join(folder.removeprefix(prefix) for folder in folders)
    return f"{prefix}{{{suffixes}}}" if suffixes else prefix


def _track_source_parts(
    database: Database, spec: TableSpec, parts: dict[str, list[int]]
) -> None:
    """Record a streamed table's source paths and file state. Later runs may only add paths."""
    note_key = f"streamed parts of {spec.name}"
    previous_parts = database.manifest.notes.get(note_key, {})
    if any(parts.get(path) != state for path, state in previous_parts.items()):
        raise ConflictError(
            f"{spec.name} has been replaced; start again in a new output folder"
        )
    database.apply(
        f"follow {len(parts)} parts of {spec.name}", Draft.set_note, note_key, parts
    )


def _write_landing_files(
    draft: Draft, spec: TableSpec, landing: str, batches: int
) -> None:
    df = draft.read(spec)
    rows_per_file = min(ceil(df.count() / batches), MAX_LANDED_FILE_ROWS)
    draft.write_split(Table.of(landing, df), rows_per_file)


@contextmanager
def laid_out_by(rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Cache a static table, partitioned and sorted by its unique key, for reuse across batches.

    A join on that key then shuffles only the micro-batch. Lost partitions are recomputed.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cached_df = (
        rows.repartition(num_partitions, key).sortWithinPartitions(key).persist()
    )
    try:
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()


def process_available_batches(
    database: Database,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[Draft, DataFrame], None],
) -> None:
    """Call ``process_batch(draft, rows)`` for every currently available micro-batch, then stop.

    The batch ID is committed in the same manifest as the batch's rows, which makes processing
    idempotent: a batch that Spark replays after a restart is detected and skipped.
    """

    def commit_batch(rows: DataFrame, batch_id: int) -> None:
        database.apply(name, process_batch, rows, batch=batch_id)

    query = (
        stream_df.writeStream.option(
            "checkpointLocation", f"{database.root}/_streams/{name}"
        )
        .foreachBatch(commit_batch)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not database.has_applied(name):
        # No files have arrived yet. Create empty tables so that readers can still query them.
        empty_df = Table.empty(database.spark, Table.of(name, stream_df).spec).rows
        database.apply(f"prepare {name}", process_batch, empty_df)
