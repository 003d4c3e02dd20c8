import pytest

from rowsteward.errors import CopyMismatchError, SchemaMismatchError
from rowsteward.schema import Field, TableSpec
from rowsteward.sources.backups import CONTENTS_TABLE, back_up, measure
from rowsteward.sources.database import Database, Draft
from tests.support import to_multiset, create_dataframe, write_parquet

NOTES_SPEC = TableSpec(
    "notes", [Field("id", "bigint"), Field("a", "string"), Field("b", "string")]
)
RECORDS = [{"id": 2**63 - 1, "a": ""}, {"id": 2**63 - 2}]


@pytest.fixture
def backup(spark, tmp_path):
    write_parquet(tmp_path / "in" / "notes.parquet", NOTES_SPEC, RECORDS)
    return Database(spark, tmp_path / "in", tmp_path / "backup")


def test_backup_is_independent_of_source(backup, tmp_path):
    assert back_up(backup, [NOTES_SPEC]).collect() == [("notes", 2, 2**64 - 3, 3)]
    write_parquet(tmp_path / "in" / "notes.parquet", NOTES_SPEC, [])
    assert to_multiset(backup.read(NOTES_SPEC)) == to_multiset(
        [(2**63 - 1, "", None), (2**63 - 2, None, None)]
    )


def test_corrupt_backup_is_not_committed(backup, monkeypatch):
    original_write = Draft.write
    monkeypatch.setattr(
        Draft,
        "write",
        lambda d, t: original_write(d, t.with_rows(t.rows.replace("", "x"))),
    )
    with pytest.raises(CopyMismatchError):
        back_up(backup, [NOTES_SPEC])
    assert not {"notes", CONTENTS_TABLE} & backup.manifest.tables.keys()


def test_backup_rejects_column_missing_from_spec(backup):
    with pytest.raises(SchemaMismatchError):
        back_up(backup, [TableSpec("notes", NOTES_SPEC.fields[:2])])


def test_checksum_ignores_row_order_but_not_null_position(spark):
    def compute_checksum(*rows):
        return measure(create_dataframe(spark, "a string, b string", rows))["checksum"]

    assert compute_checksum(("x", None), ("y", "z")) == compute_checksum(
        ("y", "z"), ("x", None)
    )
    assert compute_checksum(("x", None)) != compute_checksum((None, "x"))
