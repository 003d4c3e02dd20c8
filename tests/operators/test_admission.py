"""Compare block-wise insert validation with sequential row-by-row inserts."""

from random import Random

import pytest

from rowsteward.operators.admission import BLOCK_ROWS, find_rejected_inserts
from rowsteward.plans.shop import customer_insert_replay
from rowsteward.schema import Unique
from tests.awkward_tables import generate_edge_case_tables
from tests.support import to_multiset, create_dataframe, read_records, write_inputs

KEYS = [Unique(name, [name]) for name in "abc"]


def insert_sequentially(rows, key_names):
    unique_index, rejected = {}, []
    for row_no, *key_values in sorted(rows):
        non_null_keys = [
            key for key in zip(key_names, key_values) if key[1] is not None
        ]
        conflicts = [key for key in non_null_keys if key in unique_index]
        if conflicts:
            rejected.append((row_no, conflicts[0][0], unique_index[conflicts[0]]))
        else:
            unique_index |= dict.fromkeys(non_null_keys, row_no)
    return rejected


def random_rows(seed):
    rng = Random(seed)
    return [
        (n, *rng.choices([*range(70), None], k=3)) for n in rng.sample(range(999), 150)
    ]


BATCHES = {
    "no_conflicts": [(1, 1, 1, None), (2, 2, 2, None)],
    "chain": [(n, n // 2, (n + 1) // 2, None) for n in range(150)],
    "one_hot_value": [(n, n // 3, 0 if n % 3 else n + 1, n) for n in range(150)],
    "random_1": random_rows(1),
    "random_2": random_rows(2),
}


@pytest.mark.parametrize("block_rows", [35, BLOCK_ROWS])
@pytest.mark.parametrize("rows", BATCHES.values(), ids=BATCHES)
def test_matches_sequential_inserts_for_any_block_size(spark, rows, block_rows):
    batch = create_dataframe(spark, "n bigint, a int, b int, c int", rows)
    assert to_multiset(
        find_rejected_inserts(batch, KEYS, "n", block_rows)
    ) == to_multiset(insert_sequentially(rows, "abc"))


def test_resolves_long_conflict_chain(spark):
    chain = spark.range(100_000).selectExpr(
        "id AS n", "id DIV 2 AS a", "(id + 1) DIV 2 AS b"
    )
    rejected = find_rejected_inserts(chain, KEYS[:2], "n", block_rows=40_000)
    assert to_multiset(rejected) == to_multiset(
        (n, "a", n - 1) for n in range(1, 100_000, 2)
    )


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_customer_insert_replay(spark, sample_dir, tmp_path, tables):
    records = {
        "sample": read_records(sample_dir, "shop_customers"),
        "awkward": generate_edge_case_tables(seed=1)["shop_customers"],
        "empty": [],
    }[tables]
    expected, candidates = {}, []
    for row in records:
        if None in (row["customer_id"], row["name"], row["email"]):
            expected[row["row_no"]] = "not_null", None
        elif any(
            len((row[name] or "").rstrip(" ")) > 50
            for name in ("name", "email", "phone")
        ):
            expected[row["row_no"]] = "too_long", None
        else:
            expected[row["row_no"]] = "accepted", None
            candidates.append((row["row_no"], row["customer_id"], row["email"]))
    for row_no, *outcome in insert_sequentially(
        candidates, ["duplicate_key", "duplicate_email"]
    ):
        expected[row_no] = outcome

    result = customer_insert_replay(
        spark, write_inputs(tmp_path, shop_customers=records)
    )
    assert to_multiset(result) == to_multiset(
        (row_no, *outcome) for row_no, outcome in expected.items()
    )
