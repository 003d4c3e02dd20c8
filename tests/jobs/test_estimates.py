"""Compare approximate aggregates with exact results and test the salary model on holdout data."""

from collections import defaultdict
from decimal import Decimal
from math import isfinite
from random import Random
from statistics import median

import pytest

from rowsteward.operators.regression import fit_robust_regression
from rowsteward.plans import staffing
from rowsteward.plans.staffing.estimates import CANDIDATE_KEYS, SALARY_QUANTILES
from rowsteward.sources.tables import read_table
from tests.awkward_tables import generate_edge_case_tables
from tests.support import create_dataframe, index_by_key, read_records, write_inputs


@pytest.fixture(scope="module", params=["large", "awkward", "empty"])
def folder(request, spark, data_root, tmp_path_factory):
    if request.param == "large":
        return str(data_root / "sf0.1")
    tables = generate_edge_case_tables(seed=1) if request.param == "awkward" else {}
    return write_inputs(tmp_path_factory.mktemp(request.param), **tables)


def test_approx_team_sizes_are_within_tolerance(spark, folder):
    teams = defaultdict(list)
    for row in read_records(folder, "assignments"):
        teams[row["project_id"]].append(row["employee_id"])
    teams.pop(None, None)
    result_df = staffing.approx_project_team_sizes(spark, folder)
    assert index_by_key(result_df, "project_id", "entries") == {
        project_id: len(team) for project_id, team in teams.items()
    }
    exact_counts = {
        project_id: len(set(team) - {None}) for project_id, team in teams.items()
    }
    assert index_by_key(result_df, "project_id", "approx_employees") == pytest.approx(
        exact_counts, rel=0.05
    )


def test_approx_key_profile_is_within_tolerance(spark, folder):
    expected = {}
    for name, (spec, columns) in CANDIDATE_KEYS.items():
        keys = [
            tuple(row[c] for c in columns) for row in read_records(folder, spec.name)
        ]
        non_null_keys = [key for key in keys if None not in key]
        expected[name] = (
            len(keys),
            len(non_null_keys),
            pytest.approx(len(set(non_null_keys)), rel=0.03),
        )
    result_df = staffing.approx_key_profile(spark, folder)
    assert (
        index_by_key(
            result_df, "key_name", "total_rows", "keyed_rows", "approx_distinct"
        )
        == expected
    )


def test_approx_salary_bands_are_within_rank_tolerance(spark, folder):
    location_by_dept = {
        row["dept_id"]: row["location"] for row in read_records(folder, "departments")
    }
    salaries_by_location = defaultdict(list)
    for row in read_records(folder, "employees"):
        if row["dept_id"] in location_by_dept and row["salary"] is not None:
            salaries_by_location[location_by_dept[row["dept_id"]]].append(row["salary"])
    bands = staffing.approx_salary_bands(spark, folder).collect()
    assert {band.location for band in bands} == salaries_by_location.keys()
    for band in bands:
        salaries = salaries_by_location[band.location]
        assert band.salary_count == len(salaries)
        for name, quantile in SALARY_QUANTILES.items():
            assert band[name] in salaries
            rank = quantile * len(salaries)
            tolerance = 0.005 * len(salaries) + 1
            assert sum(salary < band[name] for salary in salaries) <= rank + tolerance
            assert sum(salary <= band[name] for salary in salaries) >= rank - tolerance


def test_every_employee_has_finite_positive_estimate(spark, folder):
    result_df = staffing.missing_salary_estimates(spark, folder)
    estimates = index_by_key(result_df, "emp_id", "estimated_salary")
    assert len(estimates) == len(read_records(folder, "employees"))
    assert all(isfinite(estimate) and estimate > 0 for estimate in estimates.values())


@pytest.mark.parametrize("salary", [None, Decimal(50000)])
def test_model_handles_zero_or_one_training_row(spark, tmp_path, salary):
    employees = [{"emp_id": 1, "salary": salary}, {"emp_id": 2}]
    result_df = staffing.missing_salary_estimates(
        spark, write_inputs(tmp_path, employees=employees)
    )
    expected = pytest.approx(float(salary or 1), rel=1e-5)
    assert index_by_key(result_df, "emp_id", "estimated_salary") == {
        1: expected,
        2: expected,
    }


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_model_outperforms_median_baseline_on_holdout(
    spark, data_root, tmp_path, scale
):
    rows = staffing.missing_salary_estimates(
        spark, data_root / scale, tmp_path
    ).collect()
    train_median = median(float(row.salary) for row in rows if row.split == "train")
    test_rows = [row for row in rows if row.split == "test"]
    model_error = median(
        abs(float(row.salary) - row.estimated_salary) for row in test_rows
    )
    baseline_error = median(abs(float(row.salary) - train_median) for row in test_rows)
    assert model_error <= 0.6 * baseline_error
    reported_metrics = read_table(spark, tmp_path, "salary_model_error").first()
    assert tuple(reported_metrics) == pytest.approx(
        (len(test_rows), model_error, baseline_error), rel=0.05
    )


def test_holdout_salaries_do_not_leak_into_estimates(spark, sample_dir, tmp_path):
    departments = read_records(sample_dir, "departments")
    employees = read_records(sample_dir, "employees")
    for row in employees:
        if row["emp_id"] % 5 == 0 and (row["salary"] or 0) > 0:
            row["salary"] = Decimal("123.45")
    modified_dir = write_inputs(
        tmp_path, employees=employees[::-1], departments=departments
    )
    original_estimates, modified_estimates = (
        index_by_key(
            staffing.missing_salary_estimates(spark, input_dir),
            "emp_id",
            "estimated_salary",
        )
        for input_dir in (sample_dir, modified_dir)
    )
    assert original_estimates == modified_estimates


def test_regression_recovers_slope_and_intercepts_despite_outliers(spark):
    rng = Random(0)
    intercepts = {"a": 10.0, "b": 12.0, None: 7.0}
    points = []
    for n in range(3000):
        group = rng.choice(list(intercepts))
        x = rng.uniform(0, 10)
        noise = 500 if n % 100 == 0 else rng.gauss(0, 0.1)
        points.append((group, x, 1.0, intercepts[group] + 0.5 * x + noise))
    train_df = create_dataframe(
        spark, "g string, x double, constant double, y double", points
    )
    model = fit_robust_regression(train_df, "y", ["x", "constant"], group="g")
    assert model.slopes == pytest.approx({"x": 0.5, "constant": 0}, abs=0.01)
    zero_x_df = create_dataframe(
        spark, "g string, x double, constant double", [(g, 0, 1) for g in intercepts]
    )
    assert index_by_key(model.predict(zero_x_df, "y"), "g", "y") == pytest.approx(
        intercepts, abs=0.05
    )
