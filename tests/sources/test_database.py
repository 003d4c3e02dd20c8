"""Test that database steps commit atomically, are idempotent and preserve earlier versions."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from functools import partial

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rowsteward.errors import ConflictError, SchemaMismatchError, UnknownTableError
from rowsteward.schema import Check, Field, ForeignKey, PrimaryKey, Table, TableSpec
from rowsteward.session import map_concurrently
from rowsteward.sources import files
from rowsteward.sources.database import Database, Draft
from rowsteward.sources.scratch import materialize
from rowsteward.sources.tables import read_table, register_tables
from tests.support import to_multiset, create_dataframe, table, values, write_parquet

NUMBERS_SPEC = TableSpec("numbers", [Field("id", "bigint")])


@pytest.fixture
def reopen(spark, tmp_path):
    """Return a factory that reopens the same database to simulate a job restart."""
    write_parquet(
        tmp_path / "in put" / "numbers.parquet", NUMBERS_SPEC, [{"id": 1}, {"id": 2}]
    )
    return partial(Database, spark, tmp_path / "in put", tmp_path / "out put")


def multiply(draft, factor=10):
    numbers = draft.table(NUMBERS_SPEC)
    draft.write(numbers.with_rows(numbers.rows.withColumn("id", F.col("id") * factor)))


def test_step_is_idempotent_and_preserves_input_and_earlier_versions(
    spark, reopen, tmp_path
):
    for _ in range(2):
        reopen().apply("first", multiply)
        reopen().apply("second", multiply, 3)
    assert values(read_table(spark, tmp_path / "out put", NUMBERS_SPEC), "id") == [
        30,
        60,
    ]
    assert values(reopen().after("first").read(NUMBERS_SPEC), "id") == [10, 20]
    assert values(read_table(spark, tmp_path / "in put", NUMBERS_SPEC), "id") == [1, 2]


def test_failed_step_does_not_commit_partial_writes(spark, reopen):
    def write_then_fail(draft):
        multiply(draft)
        draft.write(
            good=spark.range(3), bad=spark.range(3).select((1 / F.col("id")).alias("x"))
        )

    with pytest.raises((PySparkException, Py4JJavaError)):
        reopen().apply("step", write_then_fail)
    assert values(reopen().read(NUMBERS_SPEC), "id") == [1, 2]
    with pytest.raises(UnknownTableError):
        reopen().read("good")
    reopen().apply("step", multiply)
    assert values(reopen().read(NUMBERS_SPEC), "id") == [10, 20]


def test_recurring_step_processes_each_batch_exactly_once(spark, reopen):
    def append_batch(draft, batch_id):
        draft.append(log=spark.range(batch_id, batch_id + 1, 1, 1))

    for batch_id in [0, 0, 1, 2, 2, 1, 3, 4, 5]:
        reopen().apply("stream", append_batch, batch_id, batch=batch_id)
    assert values(reopen().read("log"), "id") == [0, 1, 2, 3, 4, 5]


def test_append_to_input_table_preserves_existing_rows(spark, reopen):
    for number in (3, 4):
        reopen().apply(
            f"add {number}", Draft.append, table(spark, NUMBERS_SPEC, [(number,)])
        )
    assert values(reopen().read(NUMBERS_SPEC), "id") == [1, 2, 3, 4]
    assert all("out put" in folder for folder in reopen().locate(NUMBERS_SPEC).folders)


def test_concurrent_steps_all_commit(spark, reopen):
    def write(draft, size):
        draft.write(Table.of(f"t{size}", spark.range(size)))

    reopen().apply_concurrently(
        {f"step {n}": partial(write, size=n) for n in range(11)}
    )
    assert [reopen().read(f"t{n}").count() for n in range(11)] == list(range(11))


def test_downstream_database_pins_upstream_version(spark, reopen, tmp_path):
    reopen().apply("first", multiply)
    open_downstream = partial(Database, spark, tmp_path / "out put", tmp_path / "next")
    open_downstream().apply("start", Draft.set_note, "started", True)
    reopen().apply("second", multiply)
    assert values(open_downstream().read(NUMBERS_SPEC), "id") == [10, 20]


def test_latest_version_is_resolved_after_old_versions_expire(reopen, tmp_path):
    for step in ("first", "second"):
        reopen().apply(step, multiply)
    (tmp_path / "out put" / "_versions" / "00000001.json").unlink()
    assert values(reopen().apply("third", multiply).read(NUMBERS_SPEC), "id") == [
        1000,
        2000,
    ]


def test_registered_tables_are_pinned_to_version_at_registration(
    spark, reopen, tmp_path
):
    reopen().apply("first", multiply)
    register_tables(spark, tmp_path / "out put", NUMBERS_SPEC)
    reopen().apply("second", multiply)
    assert spark.sql("SELECT sum(id) FROM numbers").collect() == [(30,)]


def test_dropped_table_does_not_fall_back_to_input(spark, reopen):
    reopen().apply("drop", Draft.drop, NUMBERS_SPEC)
    with pytest.raises(UnknownTableError):
        reopen().read(NUMBERS_SPEC)
    reopen().apply("create", Draft.write, Table.empty(spark, NUMBERS_SPEC))
    assert reopen().read(NUMBERS_SPEC).collect() == []


def test_conflicting_uses_of_output_dir_are_rejected(spark, reopen, tmp_path):
    stale_writer = reopen()
    reopen().apply("first", multiply)
    with pytest.raises(ConflictError, match="another writer"):
        stale_writer.apply("other", multiply)
    with pytest.raises(ConflictError, match="holds changes to"):
        Database(spark, tmp_path / "elsewhere", tmp_path / "out put")
    with pytest.raises(ConflictError, match="both input and output"):
        Database(spark, tmp_path, f"{tmp_path}/")


def test_write_and_append_reject_schema_mismatch(spark, reopen):
    string_ids_df = create_dataframe(spark, "id string", [("1",)])
    with pytest.raises(SchemaMismatchError):
        reopen().apply("write", Draft.write, Table(NUMBERS_SPEC, string_ids_df))
    reopen().apply("first", multiply)
    with pytest.raises(SchemaMismatchError):
        reopen().apply("append", Draft.append, Table.of("numbers", string_ids_df))


def test_rejects_change_that_would_drop_undeclared_column(reopen, tmp_path):
    extended_spec = TableSpec("numbers", [*NUMBERS_SPEC.fields, Field("extra", "int")])
    write_parquet(
        tmp_path / "in put" / "numbers.parquet", extended_spec, [{"id": 1, "extra": 1}]
    )
    assert values(reopen().read(NUMBERS_SPEC), "id") == [1]
    with pytest.raises(SchemaMismatchError, match="extra"):
        reopen().apply("first", multiply)


def test_all_types_and_table_spec_round_trip(spark, reopen):
    samples = {
        "bigint": 2**62,
        "smallint": -32768,
        "numeric": Decimal("0.00000001"),
        "decimal(3,2)": Decimal("9.99"),
        "varchar(2)": "é ",
        "char(2)": "😀",
        "boolean": True,
        "date": date(1, 1, 1),
        "time": timedelta(seconds=86399),
        "interval": timedelta(hours=99),
        "timestamp_ntz": datetime(1582, 10, 10, 2, 30),
        "timestamp": datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
    }
    spec = TableSpec(
        "typed",
        [
            Field(f"c{n}", declared_type, "NULL")
            for n, declared_type in enumerate(samples)
        ],
        [
            PrimaryKey("k", ["c0"]),
            Check("c", "c1 < 0"),
            ForeignKey("f", ["c0"], "p", ["id"]),
        ],
        serial="c0",
        last_id=2**62,
    )
    original = table(spark, spec, [tuple(samples.values()), [None] * len(samples)])
    reopen().apply("write", Draft.write, original)
    reloaded = reopen().table("typed")
    assert reloaded.spec == spec
    assert to_multiset(reloaded.rows) == to_multiset(original.rows)


def test_empty_table_is_written_as_standard_parquet_with_schema(spark, reopen):
    reopen().apply("create", Draft.write, Table.empty(spark, NUMBERS_SPEC))
    (folder,) = reopen().locate(NUMBERS_SPEC).folders
    assert pq.read_table(folder.removeprefix("file:")).column_names == ["id"]


def test_step_cleans_up_only_its_own_intermediate_results(spark, reopen):
    existing_df = materialize(spark.range(1))
    step_dfs = []

    def write(draft):
        step_dfs.extend(
            map_concurrently(spark, materialize, [existing_df, existing_df])
        )
        draft.write(result=step_dfs[0].union(step_dfs[1]))

    assert values(reopen().apply("write", write).read("result"), "id") == [0, 0]
    assert not any(
        files.exists(spark, path) for df in step_dfs for path in df.inputFiles()
    )
    assert existing_df.count() == 1
