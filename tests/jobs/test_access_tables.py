"""Tests for how retiring roles updates the object catalog and the access log."""

import pytest

from rowsteward.plans import access
from rowsteward.plans.access.tables import ACCESS_LOG, DB_OBJECTS
from rowsteward.sources.tables import read_table
from tests.awkward_tables import generate_edge_case_tables
from tests.support import to_multiset, values, write_inputs


@pytest.mark.parametrize("awkward", [False, True])
def test_revokes_all_privileges_from_retired_roles_only(
    spark, sample_dir, tmp_path, awkward
):
    input_dir = (
        write_inputs(tmp_path / "in", **generate_edge_case_tables(seed=4))
        if awkward
        else sample_dir
    )
    output_dir = tmp_path / "out"
    report_df = access.access_retire_dormant_roles(
        spark, input_dir, output_dir, custodian="keeper"
    )
    retired_roles = set(values(report_df, "role_name"))
    assert retired_roles

    privileges_before, privileges_after = (
        access.access_effective_privileges(spark, folder).collect()
        for folder in (input_dir, output_dir)
    )
    assert to_multiset(
        row for row in privileges_after if row.principal != "keeper"
    ) == to_multiset(
        row for row in privileges_before if row.principal not in retired_roles
    )
    reassigned_df = read_table(spark, output_dir, DB_OBJECTS).filter(
        "owner_role = 'keeper'"
    )
    assert reassigned_df.count() == sum(values(report_df, "reassigned_objects"))
    assert to_multiset(read_table(spark, input_dir, ACCESS_LOG)) < to_multiset(
        read_table(spark, output_dir, ACCESS_LOG)
    )

    rerun_dir = tmp_path / "again"
    assert access.access_retire_dormant_roles(
        spark, output_dir, rerun_dir, custodian="keeper"
    ).isEmpty()
    assert to_multiset(read_table(spark, rerun_dir, ACCESS_LOG)) == to_multiset(
        read_table(spark, output_dir, ACCESS_LOG)
    )
