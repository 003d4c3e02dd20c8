"""Test column expressions on edge cases where they differ from the closest Spark built-in."""

from datetime import UTC, date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rowsteward.functions.casts import assign, fits, try_assign
from rowsteward.functions.dates import (
    as_of_timestamp,
    completed_years,
    to_utc_timestamp_ntz,
)
from rowsteward.functions.fields import parse_field
from rowsteward.functions.logic import (
    ascending,
    descending,
    explode_matching_labels,
    first_matching_label,
    is_true,
)
from rowsteward.functions.numbers import (
    approx_distinct_count,
    exact_sum,
    zero_if_null,
    rounded_mean,
    rounded_ratio,
)
from rowsteward.functions.text import format_text, full_name
from tests.support import to_multiset, create_dataframe, session_settings


def evaluate(spark, expression):
    return spark.range(1).select(expression).first()[0]


def test_is_true_treats_null_as_false(spark):
    df = create_dataframe(spark, "p boolean", [(True,), (False,), (None,)])
    assert df.filter(~is_true(F.col("p"))).count() == 2


def test_labels_skip_null_conditions(spark):
    df = create_dataframe(spark, "n int", [(9,), (3,), (0,), (None,)])
    cases = {"large": F.col("n") > 5, "positive": F.col("n") > 0}
    assert to_multiset(
        df.select("n", first_matching_label(cases, "other"))
    ) == to_multiset([(9, "large"), (3, "positive"), (0, "other"), (None, "other")])
    assert to_multiset(df.select("n", explode_matching_labels(cases))) == to_multiset(
        [(9, "large"), (9, "positive"), (3, "positive")]
    )


def test_null_sorts_highest(spark):
    df = create_dataframe(spark, "n int", [(2,), (None,), (1,)])
    assert [row.n for row in df.orderBy(ascending("n")).collect()] == [1, 2, None]
    assert [row.n for row in df.orderBy(descending("n")).collect()] == [None, 2, 1]


@given(
    st.lists(
        st.tuples(st.integers(-(10**30), 10**30), st.integers(1, 10**12)), min_size=20
    )
)
@example([(49999, 100000), (1, 2), (-1, 2), (3, 2), (0, 5)])
def test_ratio_rounds_half_up_without_double_rounding(spark, cents_and_counts):
    with localcontext(prec=80):
        pairs = [
            (Decimal(cents).scaleb(-2), count) for cents, count in cents_and_counts
        ]
        expected = [
            (a, n, (a / n).quantize(Decimal("0.01"), ROUND_HALF_UP)) for a, n in pairs
        ]
    df = create_dataframe(spark, "amount decimal(38,2), n bigint", pairs)
    assert to_multiset(
        df.select("*", rounded_ratio(F.col("amount"), F.col("n")))
    ) == to_multiset(expected)


def test_ratio_is_null_for_zero_denominator(spark):
    assert evaluate(spark, rounded_ratio(F.lit(Decimal(5)), F.lit(0))) is None


def test_mean_just_below_half_cent_rounds_down(spark):
    amount = (
        F.when(F.col("id") < 49999, Decimal("0.01")).otherwise(0).cast("decimal(10,2)")
    )
    df = spark.range(100000).select(amount.alias("amount"))
    assert df.agg(F.round(F.avg("amount"), 2)).first()[0] == Decimal("0.01")
    assert df.agg(rounded_mean("amount")).first()[0] == Decimal("0.00")


def test_mean_of_integers_is_decimal_and_skips_nulls(spark):
    df = create_dataframe(spark, "n int", [(1,), (2,), (2,), (None,)])
    assert df.agg(rounded_mean("n")).first()[0] == Decimal("1.67")
    assert df.filter("n IS NULL").agg(rounded_mean("n")).first()[0] is None


def test_sum_has_requested_precision_and_scale(spark):
    df = create_dataframe(spark, "amount decimal(10,2)", [])
    total_df = df.agg(zero_if_null(exact_sum("amount", 24, 2)).alias("total"))
    assert (total_df.dtypes, total_df.first()[0]) == ([("total", "decimal(24,2)")], 0)


def test_approx_distinct_count_ignores_duplicates_and_order(spark):
    def estimate(df):
        return df.agg(approx_distinct_count(F.col("id"))).first()[0]

    distinct_df = spark.range(0, 100_000, 1, 1)
    assert estimate(distinct_df) == estimate(
        spark.range(99_999, 500, -1, 7).union(distinct_df)
    )
    assert estimate(distinct_df) == pytest.approx(100_000, rel=0.05)
    assert estimate(spark.range(3000)) == 3000


def test_text_functions_handle_nulls(spark):
    df = create_dataframe(
        spark, "a string, b string, c decimal(5,2)", [("50%s", None, Decimal("-0.5"))]
    )
    result = df.select(full_name("a", "b"), format_text("%s|%s|$%s", "a", "b", "c"))
    assert tuple(result.first()) == (None, "50%s||$-0.50")


@pytest.mark.parametrize(
    ("start", "end", "years"),
    [
        ("2020-02-29", "2021-02-28", 0),
        ("2020-02-29", "2021-03-01", 1),
        ("2021-02-28", "2026-02-28", 5),
        ("2027-02-27", "2026-02-28", 0),
        ("2028-02-29", "2026-02-28", -2),
        (None, "2026-02-28", None),
    ],
)
def test_completed_years(spark, start, end, years):
    years_col = completed_years(F.lit(start).cast("date"), F.lit(end).cast("date"))
    assert evaluate(spark, years_col) == years


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Kiritimati"])
def test_timestamps_ignore_session_time_zone(spark, zone):
    timestamp = as_of_timestamp(
        datetime(2024, 3, 10, 4, 30, tzinfo=timezone(timedelta(hours=2)))
    )
    expected_utc = datetime(2024, 3, 10, 2, 30)
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate(spark, timestamp.cast("timestamp_ntz")) == expected_utc
        assert (
            evaluate(spark, to_utc_timestamp_ntz(timestamp.cast("timestamp")))
            == expected_utc
        )
        assert evaluate(spark, as_of_timestamp(date(2026, 2, 28)).cast("date")) == date(
            2026, 2, 28
        )


def test_as_of_timestamp_captures_current_time_once(spark):
    now = as_of_timestamp().cast("timestamp_ntz")
    first_result = evaluate(spark, now)
    assert first_result == evaluate(spark, now)
    assert abs(first_result.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(
        minutes=5
    )


@pytest.mark.parametrize(
    ("value", "declared", "stored"),
    [
        (Decimal("49.5"), "int", 50),
        (Decimal("-2.5"), "smallint", -3),
        (Decimal("1.005"), "decimal(3,2)", Decimal("1.01")),
        (Decimal("0.125"), "numeric", Decimal("0.125")),
        ("ab  ", "char(3)", "ab"),
        ("ab  ", "varchar(3)", "ab "),
        ("2025-9-6", "date", date(2025, 9, 6)),
        (None, "varchar(1)", None),
    ],
)
def test_assignment_cast_converts_valid_values(spark, value, declared, stored):
    casts = (cast(F.lit(value), declared) for cast in (assign, try_assign, fits))
    assert tuple(spark.range(1).select(*casts).first()) == (stored, stored, True)


@pytest.mark.parametrize(
    ("value", "declared"),
    [
        (40000, "smallint"),
        (Decimal("9.995"), "decimal(3,2)"),
        ("abc", "varchar(2)"),
        ("x", "date"),
    ],
)
def test_assignment_cast_rejects_invalid_values(spark, value, declared):
    assert evaluate(spark, fits(F.lit(value), declared)) is False
    assert evaluate(spark, try_assign(F.lit(value), declared)) is None
    with pytest.raises(PySparkException):
        evaluate(spark, assign(F.lit(value), declared))


@pytest.mark.parametrize(
    ("declared", "fitting", "misspelled"),
    [
        (
            "smallint",
            {"-007": -7, "32767": 32767},
            ["32768", "+1", " 1", "1.0", "1\n", ""],
        ),
        ("decimal(3,2)", {"-1.005": Decimal("-1.01")}, ["9.995", ".5", "5.", "1e0"]),
        ("boolean", {"T": True, "False": False}, ["yes", "1", "t "]),
        (
            "date",
            {"2024-2-29": date(2024, 2, 29)},
            ["2023-2-29", "0000-1-1", "2024", "2024-1-1T"],
        ),
        ("time", {"23:59:59": timedelta(seconds=86399)}, ["24:00:00", "1:00:00"]),
        (
            "interval",
            {"99:00:01": timedelta(hours=99, seconds=1)},
            ["100:00:00", "00:60:00"],
        ),
        (
            "timestamp_ntz",
            {"2024-1-2 03:04:05": datetime(2024, 1, 2, 3, 4, 5)},
            ["2024-1-2"],
        ),
        ("char(2)", {"é😀  ": "é😀", "": ""}, ["abc", " ab"]),
    ],
)
def test_dump_fields_are_parsed_strictly(spark, declared, fitting, misspelled):
    expected = fitting | dict.fromkeys(misspelled)
    df = create_dataframe(spark, "text string", [(text,) for text in expected])
    assert (
        dict(df.select("text", parse_field(F.col("text"), declared)).collect())
        == expected
    )
