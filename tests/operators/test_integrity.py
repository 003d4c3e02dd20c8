from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from rowsteward.errors import IntegrityError
from rowsteward.operators.integrity import (
    audit,
    enforce,
    offenders,
    validate_rows,
    find_violations,
)
from rowsteward.schema import (
    Check,
    ForeignKey,
    PrimaryKey,
    Table,
    Unique,
    max_length,
    not_null,
    one_of,
)
from tests.support import to_multiset, create_dataframe, index_by_key, values

# Each rule paired with the `n` values of the fixture rows that violate it.
EXPECTED_VIOLATIONS = [
    (Check("guests", "guests BETWEEN 1 AND 10"), [2]),
    (Check("across_columns", "room < guests AND guests < 11"), [2, 4]),
    (not_null("required", "room", "code"), [5, 6]),
    (max_length("short", code=4), [4]),
    (one_of("listed", "code", ["a", "it's"]), [4, 5]),
    (Unique("unique", ["code"]), [1, 2]),
    (Unique("unique_pair", ["room", "code"]), [1, 2]),
    (PrimaryKey("key", ["room"]), [1, 2, 5, 6]),
    (ForeignKey("known_room", ["room"], "rooms", ["number"]), [4]),
]
RULES = [rule for rule, _ in EXPECTED_VIOLATIONS]


@pytest.fixture(scope="module")
def rows(spark):
    return create_dataframe(
        spark,
        "n bigint, room int, guests int, code string",
        [
            (1, 1, 10, "a"),
            (2, 1, 11, "a"),
            (3, 2, None, "it's"),
            (4, 9, 1, "fiver"),
            (5, None, 1, "A      "),
            (6, None, 1, None),
        ],
    )


@pytest.fixture(scope="module")
def parents(spark):
    return {"rooms": create_dataframe(spark, "number int", [(1,), (1,), (2,), (None,)])}


@pytest.mark.parametrize(
    ("rule", "broken"), EXPECTED_VIOLATIONS, ids=[rule.name for rule in RULES]
)
def test_finds_violating_rows_for_each_rule_type(rows, parents, rule, broken):
    assert values(offenders(rows, rule, parents), "n") == broken


def test_violations_match_audit_counts(rows, parents):
    violations = find_violations(rows, RULES, parents).select("rule_name", "n")
    assert to_multiset(violations) == to_multiset(
        (rule.name, n) for rule, row_ids in EXPECTED_VIOLATIONS for n in row_ids
    )
    counts = index_by_key(
        audit(rows, RULES, parents), "rule_name", "rows_checked", "violations"
    )
    assert counts == {
        rule.name: (6, len(row_ids)) for rule, row_ids in EXPECTED_VIOLATIONS
    }


def test_empty_table_satisfies_all_rules(rows, parents):
    counts = audit(rows.limit(0), RULES, parents)
    assert to_multiset(counts) == to_multiset((rule.name, 0, 0) for rule in RULES)


def test_checks_with_same_name_count_as_one_rule(rows):
    checks = [Check("sane", "guests < 11"), Check("sane", "n <> 2 AND n <> 3")]
    assert values(find_violations(rows, checks), "n") == [2, 3]
    assert audit(rows, checks[::-1]).collect() == [("sane", 6, 2)]


def test_batch_is_checked_against_stored_keys(rows):
    stored = rows.filter("n = 1")
    batch = rows.filter("n > 1")
    assert values(offenders(batch, Unique("unique", ["code"]), stored=stored), "n") == [
        2
    ]


def test_enforce_raises_with_rule_name_and_violating_rows(rows):
    spec = replace(Table.of("bookings", rows).spec, rules=RULES[:1])
    enforce(Table(spec, rows.filter("n <> 2")))
    with pytest.raises(IntegrityError, match="bookings breaks rule guests") as exc_info:
        enforce(Table(spec, rows))
    assert values(exc_info.value.offenders, "n") == [2]


def test_validate_rows_reports_first_violation_and_accepts_only_valid_rows(
    rows, parents
):
    rules = [RULES[-1], PrimaryKey("key", ["room"]), Check("crowded", "guests < 10")]
    validated = validate_rows(rows, rules, "n", parents)
    assert index_by_key(validated, "n", "verdict") == {
        1: "crowded",
        2: "key",
        3: None,
        4: "known_room",
        5: "key",
        6: "key",
    }
    assert find_violations(
        validated.filter(F.isnull("verdict")), rules, parents
    ).isEmpty()


def test_row_rejected_by_earlier_rule_does_not_cause_key_conflict(rows):
    validated = validate_rows(
        rows, [Check("not_first", "n > 1"), Unique("unique", ["code"])], "n"
    )
    assert values(validated.filter(F.isnotnull("verdict")), "n") == [1]
