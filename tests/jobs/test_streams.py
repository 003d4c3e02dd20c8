"""Check that streaming jobs match their SQL after each incremental load, in any arrival order."""

from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException

from rowsteward.errors import ConflictError
from rowsteward.plans import access, staffing
from rowsteward.sources.database import Database, Draft
from rowsteward.sources.manifest import Manifest
from rowsteward.sources.tables import Version, read_table
from rowsteward.streaming.deltas import DeltaTable
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    INPUT_TABLES,
    assert_matches_sql,
    to_multiset,
    create_dataframe,
    index_by_key,
    table,
    write_inputs,
    write_parquet,
)

OUTPUT_TABLE_BY_JOB = {
    staffing.stream_assignment_gate: "quarantined_assignments",
    staffing.stream_project_hours: "monthly_hours",
    staffing.stream_employee_upserts: "employee_state",
    access.stream_role_memberships: "role_memberships",
}

parametrize_streams = pytest.mark.parametrize(
    ("job", "streamed"),
    [
        (staffing.stream_assignment_gate, "assignments"),
        (staffing.stream_project_hours, "assignments"),
        (staffing.stream_employee_upserts, "employee_changes"),
        (access.stream_role_memberships, "access_log"),
    ],
)


@parametrize_streams
def test_rerun_ingests_new_files(spark, tmp_path, job, streamed):
    input_dir = tmp_path / "in"
    tables = generate_edge_case_tables(seed=3)
    records = tables.pop(streamed)
    for name, rows in tables.items():
        write_parquet(input_dir / f"{name}.parquet", INPUT_TABLES[name], rows)
    landing_dir = input_dir / f"{streamed}.parquet"
    landing_dir.mkdir()
    assert job(spark, input_dir, tmp_path / "out").isEmpty()

    for part in range(4):
        write_parquet(
            landing_dir / f"{part}.parquet", INPUT_TABLES[streamed], records[part::4]
        )
        result_df = job(spark, input_dir, tmp_path / "out")
        assert_matches_sql(job, result_df, input_dir)
        stored_df = read_table(spark, tmp_path / "out", OUTPUT_TABLE_BY_JOB[job])
        assert_matches_sql(job, stored_df.select(result_df.columns), input_dir)


@parametrize_streams
def test_rerun_ingests_directories_appended_by_upstream_job(
    spark, tmp_path, job, streamed
):
    tables = generate_edge_case_tables(seed=3)
    spec = INPUT_TABLES[streamed]
    input_dir = write_inputs(tmp_path / "in", **tables)
    rows = [
        [record.get(column) for column in spec.columns] for record in tables[streamed]
    ]
    source_db = Database(spark, input_dir, tmp_path / "source")
    for part, write_fn in enumerate([Draft.write, Draft.append]):
        source_db.apply(
            f"deliver half {part}", write_fn, table(spark, spec, rows[part::2])
        )
        result_df = job(spark, source_db.root, tmp_path / "out")
    assert_matches_sql(job, result_df, input_dir)


@parametrize_streams
def test_replaced_source_file_raises_conflict(spark, tmp_path, job, streamed):
    job(spark, write_inputs(tmp_path / "in"), tmp_path / "out")
    with pytest.raises(ConflictError, match="replaced"):
        job(
            spark,
            write_inputs(tmp_path / "in", **generate_edge_case_tables(seed=3)),
            tmp_path / "out",
        )


@parametrize_streams
def test_single_file_is_split_into_micro_batches(
    spark, small_dir, tmp_path, job, streamed
):
    job(spark, small_dir, tmp_path)
    (last_batch_id,) = Version.newest(spark, tmp_path).manifest.batches.values()
    assert last_batch_id >= 2


@parametrize_streams
def test_replayed_micro_batch_is_applied_exactly_once(
    spark, small_dir, tmp_path, monkeypatch, job, streamed
):
    original_publish = Manifest.publish

    def publish_then_crash(manifest, *args):
        original_publish(manifest, *args)
        if manifest.batches:
            raise RuntimeError("stopped before Spark could note the batch as done")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Manifest, "publish", publish_then_crash)
        job(spark, small_dir, tmp_path)
    assert_matches_sql(job, job(spark, small_dir, tmp_path), small_dir)


def test_accepted_and_quarantined_assignments_reconcile_with_input(
    spark, small_dir, tmp_path
):
    staffing.stream_assignment_gate(spark, small_dir, tmp_path)
    version = Version.newest(spark, tmp_path)
    spec = INPUT_TABLES["assignments"]
    quarantined_df = version.read("quarantined_assignments").select(spec.columns)
    assert to_multiset(version.read("accepted_assignments")) + to_multiset(
        quarantined_df
    ) == to_multiset(version.read(spec))


def test_project_hours_are_empty_without_matching_projects(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path, assignments=generate_edge_case_tables(seed=3)["assignments"]
    )
    assert staffing.stream_project_hours(spark, input_dir).collect() == []


def test_reads_return_latest_state_across_compactions(spark, tmp_path):
    database = Database(spark, tmp_path / "in", tmp_path / "out")
    merge_exprs = {"seq": "max(seq)", "v": "max_by(v, seq)", "n": "sum(n)"}
    state_table = DeltaTable("state", ["k"], merge_exprs, fan_in=2)
    history_by_key = defaultdict(list)
    for batch_id, seq in enumerate([3, 1, 7, 2, 8, 4, 6, 5]):
        rows = [
            (batch_id % 3, seq, batch_id, 1),
            (None, seq, None if batch_id % 2 else batch_id, 1),
        ]
        batch_df = create_dataframe(spark, "k int, seq int, v int, n bigint", rows)
        database.apply("take", state_table.add, batch_df, batch=batch_id)
        for key, _, value, _ in rows:
            history_by_key[key].append((seq, value))
        expected = {
            key: (*max(history), len(history))
            for key, history in history_by_key.items()
        }
        assert (
            index_by_key(
                read_table(spark, tmp_path / "out", "state"), "k", *merge_exprs
            )
            == expected
        )
        assert len(database.locate("state").folders) == batch_id % 2 + 1


def test_append_only_table_bounds_directory_count_without_manifest_notes(
    spark, tmp_path
):
    journal = DeltaTable("journal", sorted_by="seq", fan_in=2)

    def append_batch(draft, batch_df):
        assert to_multiset(journal.add(draft, batch_df)) == to_multiset(batch_df)

    for batch_id in range(7):
        database = Database(spark, tmp_path / "in", tmp_path / "out")
        database.apply(
            "take",
            append_batch,
            create_dataframe(spark, "seq int", [(batch_id,), (batch_id,)]),
            batch=batch_id,
        )
        assert len(database.locate("journal").folders) <= journal.fan_in
    assert to_multiset(database.read("journal")) == {
        (batch_id,): 2 for batch_id in range(7)
    }
    assert database.manifest.notes == {}
