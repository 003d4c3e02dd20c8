"""Approximate aggregations for expensive queries, and a regression model for missing salaries."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsteward.functions.logic import first_matching_label, is_true
from rowsteward.functions.numbers import approx_distinct_count, zero_if_null
from rowsteward.operators.integrity import profile_key
from rowsteward.operators.joins import lookup_join, union_all
from rowsteward.operators.regression import fit_robust_regression
from rowsteward.plans import DEFAULT_AS_OF
from rowsteward.plans.shop.tables import CUSTOMERS, ORDER_DETAILS
from rowsteward.plans.staffing.tables import ASSIGNMENTS, DEPARTMENTS, EMPLOYEES
from rowsteward.sources.database import Database, Draft
from rowsteward.sources.scratch import materialize
from rowsteward.sources.tables import read_table

CANDIDATE_KEYS = {
    "employee_email": (EMPLOYEES, ["email"]),
    "employee_name": (EMPLOYEES, ["first_name", "last_name"]),
    "booking": (ASSIGNMENTS, ["employee_id", "project_id", "assignment_date"]),
    "customer_email": (CUSTOMERS, ["email"]),
    "order_product": (ORDER_DETAILS, ["order_id", "product_id"]),
}
SALARY_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# One in every HOLDOUT_MODULUS employees is held out to evaluate the salary model.
HOLDOUT_MODULUS = 5


def approx_project_team_sizes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count assignments and estimate distinct employees (about 2% error) per project."""
    return (
        read_table(spark, input_dir, ASSIGNMENTS)
        .filter(F.col("project_id").isNotNull())
        .groupBy("project_id")
        .agg(
            F.count("*").alias("entries"),
            approx_distinct_count(F.col("employee_id")).alias("approx_employees"),
        )
    )


def approx_key_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the cardinality of each candidate key without shuffling rows.

    A key is unique if its distinct count equals the number of rows with a non-null key.
    """
    return union_all(
        profile_key(read_table(spark, input_dir, spec), columns).select(
            F.lit(name).alias("key_name"), "*"
        )
        for name, (spec, columns) in CANDIDATE_KEYS.items()
    )


def approx_salary_bands(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate salary quartiles and the 90th percentile per location, as a basis for pay grades."""
    employees = read_table(spark, input_dir, EMPLOYEES).filter(
        F.col("salary").isNotNull()
    )
    locations = read_table(spark, input_dir, DEPARTMENTS).select("dept_id", "location")
    quantiles = F.percentile_approx(
        "salary", list(SALARY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        lookup_join(employees, locations, "dept_id", "inner")
        .groupBy("location")
        .agg(
            F.count("*").alias("salary_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(SALARY_QUANTILES)
            ),
        )
    )


def missing_salary_estimates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Predict each employee's salary so that missing or invalid values can be reviewed.

    Log salary is modelled as linear in tenure and age, with an intercept per location. The model
    is fitted on the ``train`` split only. The table ``salary_model_error`` compares its median
    absolute error on the ``test`` split with a baseline that always predicts the training median.
    """
    database = Database(spark, input_dir, output_dir)
    version = database.apply("estimate salaries", _estimate_salaries, as_of)
    return version.read("salary_estimates")


def _estimate_salaries(draft: Draft, as_of: date) -> None:
    salary = F.col("salary")
    is_holdout = F.col("emp_id") % HOLDOUT_MODULUS == 0
    split = first_matching_label(
        {"missing": ~is_true(salary > 0), "test": is_holdout}, "train"
    )
    features = _build_salary_features(as_of)
    locations = draft.read(DEPARTMENTS).select("dept_id", "location")
    features_df = materialize(
        lookup_join(draft.read(EMPLOYEES), locations, "dept_id")
        .withColumns(features)
        .select("emp_id", split.alias("split"), "salary", "location", *features)
    )

    train_df = features_df.filter(F.col("split") == "train").withColumn(
        "log_pay", F.log(salary)
    )
    model = fit_robust_regression(train_df, "log_pay", list(features), group="location")
    # Clamp estimates so they always fit the salary column, regardless of the inputs.
    estimate = _clamp(F.round(F.exp("log_estimate"), 2), 0.01, 99_999_999.99)
    draft.write(
        salary_estimates=model.predict(features_df, "log_estimate").select(
            "emp_id", "split", "salary", estimate.alias("estimated_salary")
        )
    )
    draft.write(salary_model_error=_compute_test_errors(draft.read("salary_estimates")))


def _build_salary_features(as_of: date) -> dict[str, Column]:
    """Build tenure and age features in years, each with a missing-value indicator.

    Nulls and out-of-range ages are imputed with zero and flagged. Tenure is clamped to 0-60 years.
    """
    hire_date, age = F.col("hire_date"), F.col("age")
    tenure_years = F.datediff(F.lit(as_of), hire_date) / 365.25
    features = {
        "service": F.when(hire_date.isNotNull(), _clamp(tenure_years, 0, 60)),
        "years_old": F.when(age.between(18, 65), age.cast("double")),
    }
    null_flags = {
        f"{name}_unknown": col.isNull().cast("double") for name, col in features.items()
    }
    return {name: zero_if_null(col) for name, col in features.items()} | null_flags


def _clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    return F.least(F.greatest(value, F.lit(lower_bound)), F.lit(upper_bound))


def _compute_test_errors(estimates: DataFrame) -> DataFrame:
    def approx_median(value: Column) -> Column:
        return F.percentile_approx(value, 0.5, QUANTILE_ACCURACY)

    salary = F.col("salary").cast("double")
    train_median = (
        estimates.filter(F.col("split") == "train").agg(approx_median(salary)).scalar()
    )
    test_df = estimates.filter(F.col("split") == "test").withColumn(
        "typical", train_median
    )
    return test_df.agg(
        F.count("*").alias("test_rows"),
        approx_median(F.abs(salary - F.col("estimated_salary"))).alias(
            "model_median_error"
        ),
        approx_median(F.abs(salary - F.col("typical"))).alias("constant_median_error"),
    )
