"""Check that each job with equivalent SQL matches the result of running that SQL in DuckDB."""

import pytest

from rowsteward.errors import RowstewardError
from rowsteward.plans.campus import campus_quarantine_replay
from rowsteward.plans.catalog import JOBS, get_equivalent_sql
from tests.awkward_tables import generate_edge_case_tables, generate_skewed_tables
from tests.support import assert_matches_sql, session_settings, write_inputs

JOBS_WITH_SQL = [job for job in JOBS.values() if get_equivalent_sql(job)]

# Results must not depend on the time zone, the timestamp type or broadcast joins.
NON_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}

parametrize_jobs = pytest.mark.parametrize(
    "job", JOBS_WITH_SQL, ids=lambda job: job.__name__
)


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("crowded"), **generate_skewed_tables(seed=1)
    )


@parametrize_jobs
def test_matches_sql_on_sample_tables(spark, sample_dir, job):
    result_df = job(spark, sample_dir)
    assert not result_df.isEmpty()
    assert_matches_sql(job, result_df, sample_dir)


@pytest.mark.parametrize(
    "job",
    [job for job in JOBS_WITH_SQL if job is not campus_quarantine_replay],
    ids=lambda job: job.__name__,
)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, job):
    with session_settings(spark, NON_DEFAULT_SETTINGS):
        assert_matches_sql(job, job(spark, awkward_dir), awkward_dir)


def test_edge_case_dump_replays_only_without_max_bigint_key(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(RowstewardError, match="exceed a bigint"):
        campus_quarantine_replay(spark, awkward_dir)
    dump = generate_edge_case_tables(seed=1)["campus_dump"]
    dump_without_max_key = [
        row for row in dump if not (row["line"] or "").startswith(str(2**63 - 1))
    ]
    input_dir = write_inputs(tmp_path, campus_dump=dump_without_max_key)
    with session_settings(spark, NON_DEFAULT_SETTINGS):
        replayed_df = campus_quarantine_replay(spark, input_dir)
        assert_matches_sql(campus_quarantine_replay, replayed_df, input_dir)


@parametrize_jobs
def test_matches_sql_on_empty_tables(spark, empty_dir, job):
    assert_matches_sql(job, job(spark, empty_dir), empty_dir)


@pytest.mark.parametrize(
    "name",
    [
        "access_effective_privileges",
        "access_net_grants",
        "access_wildcard_gaps",
        "department_roster_export",
        "employee_location_matrix",
        "employee_project_options",
    ],
)
def test_matches_sql_above_skew_join_thresholds(spark, crowded_dir, name):
    assert_matches_sql(JOBS[name], JOBS[name](spark, crowded_dir), crowded_dir)


def test_jobs_without_sql_have_dedicated_tests():
    assert JOBS.keys() - {job.__name__ for job in JOBS_WITH_SQL} == {
        "approx_key_profile",
        "approx_project_team_sizes",
        "approx_salary_bands",
        "campus_database_upgrade",
        "customer_insert_replay",
        "employee_rule_adoption",
        "missing_salary_estimates",
    }
