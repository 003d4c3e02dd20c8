"""Tests for the tables that the campus jobs write, in addition to the rows they return."""

import pytest

from rowsteward.errors import UnknownTableError
from rowsteward.operators.changes import insert
from rowsteward.plans import campus
from rowsteward.plans.campus.loading import QUARANTINE
from rowsteward.plans.campus.tables import CAMPUS_DUMP, DUMPED_TABLES, PROFESSORS
from rowsteward.plans.catalog import get_equivalent_sql
from rowsteward.sources.database import Database
from rowsteward.sources.dumps import parse_table
from rowsteward.sources.tables import Version
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    to_multiset,
    create_dataframe,
    index_by_key,
    run_sql,
    values,
    write_inputs,
)


def write_professors_dump(folder, *years):
    """Write a dump of synthetic professor records with the given years of experience."""
    lines = [
        f"{n}\tA\tB\ta@b\tR1\t2001-2-3\t1.5\t\\D\t{value}"
        for n, value in enumerate(years)
    ]
    rows = [
        {"line_no": n, "table_name": "professors", "line": s}
        for n, s in enumerate(lines)
    ]
    return write_inputs(folder, campus_dump=rows)


def test_every_line_is_loaded_or_quarantined_unchanged(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "in", **generate_edge_case_tables(seed=2))
    campus.campus_typed_load(spark, input_dir, tmp_path / "out")
    version = Version.newest(spark, tmp_path / "out")
    dump_df = unloaded_df = version.read(CAMPUS_DUMP)
    for spec in DUMPED_TABLES:
        assert to_multiset(version.read(spec)) == to_multiset(
            parse_table(dump_df, spec).rows
        )
        unloaded_df = unloaded_df.join(version.read(spec), "line_no", "left_anti")
    assert to_multiset(version.read(QUARANTINE).select(dump_df.columns)) == to_multiset(
        unloaded_df
    )


@pytest.mark.parametrize(
    ("name", "later_defaults"),
    [
        ("students", {"gpa": 0, "student_status": "ACTIVE"}),
        ("courses", {"credits": 3, "lab_required": False}),
        ("student_records", {"extra_credit_points": 0}),
        ("class_schedule", {}),
    ],
)
def test_migration_preserves_old_version_and_stores_new_defaults(
    spark, small_dir, tmp_path, name, later_defaults
):
    getattr(campus, f"{name}_migration")(spark, small_dir, tmp_path)
    database = Database(spark, small_dir, tmp_path)
    old_table = database.after(f"load {name}").table(name)
    new_table = database.table(name)
    assert old_table.spec in DUMPED_TABLES and not old_table.rows.isEmpty()
    database.require_layout(name)

    key_only_df = create_dataframe(spark, f"{new_table.spec.serial} bigint", [(-1,)])
    inserted_row = (
        insert(new_table, key_only_df)
        .affected.drop(new_table.spec.serial)
        .first()
        .asDict()
    )
    assert {
        column: value for column, value in inserted_row.items() if value is not None
    } == later_defaults


def test_professors_migration_succeeds_when_all_values_are_in_range(spark, tmp_path):
    campus.professors_migration(
        spark, write_professors_dump(tmp_path / "in", 3, 32767), tmp_path / "out"
    )
    migrated_table = Version.newest(spark, tmp_path / "out").table(PROFESSORS)
    assert migrated_table.spec["years_experience"].type == "smallint"
    assert migrated_table.spec["is_tenured"].default == "false"
    assert values(migrated_table.rows, "is_tenured") == [None, None]


def test_out_of_range_value_blocks_professors_migration(spark, tmp_path):
    campus.professors_migration(
        spark, write_professors_dump(tmp_path / "in", 3, 40000), tmp_path / "out"
    )
    version = Version.newest(spark, tmp_path / "out")
    assert version.table(PROFESSORS).spec == PROFESSORS
    assert values(version.read("professors_blocking"), "years_experience") == [40000]


def test_upgrade_backs_up_all_loaded_rows(spark, sample_dir, tmp_path):
    report_df = campus.campus_database_upgrade(spark, sample_dir, tmp_path)
    load_sql = get_equivalent_sql(campus.campus_typed_load)
    load_stats = run_sql(
        sample_dir,
        f"SELECT table_name, count(*), sum(record_key) FROM ({load_sql})"
        " WHERE verdict = 'loaded' GROUP BY ALL",
    )
    new_table_stats = [
        (name, 0, 0) for name in ("departments", "grade_scale", "semester_calendar")
    ]
    expected = [*zip(*load_stats.to_pydict().values()), *new_table_stats]
    assert to_multiset(
        report_df.select("table_name", "row_count", "key_sum")
    ) == to_multiset(expected)

    live = Version.newest(spark, tmp_path)
    backup = Version.newest(spark, tmp_path / "backup")
    for name, *_ in expected:
        assert backup.table(name).spec == live.table(name).spec
        assert to_multiset(backup.read(name)) == to_multiset(live.read(name))
    assert "description" in live.read("grade_scale").columns
    with pytest.raises(UnknownTableError):
        live.read("library_books")


def test_upgrade_continues_after_blocked_migration(spark, tmp_path):
    report_df = campus.campus_database_upgrade(
        spark, write_professors_dump(tmp_path, 3, 40000)
    )
    outcomes = index_by_key(
        report_df, "table_name", "outcome", "blocking_rows", "row_count"
    )
    assert outcomes["professors"] == ("blocked", 1, 2)
    assert outcomes["students"] == ("migrated", 0, 0)
    assert outcomes["departments"] == ("created", 0, 0)
