"""Compare bulk validation of writes to a unique column with sequential execution."""

from random import Random

import pytest

from rowsteward.operators.claims import MAX_REPLAY_ROWS, find_rejected_claims
from tests.support import create_dataframe, values


@pytest.mark.parametrize(
    "max_replayed", [0, MAX_REPLAY_ROWS], ids=["in passes", "in one task"]
)
def test_rejected_claims_match_sequential_execution(spark, max_replayed):
    rng = Random(0)
    existing_rows = [(owner, owner if owner % 3 else None) for owner in range(60)]
    claims = [
        (
            rng.choice([*range(60), 7, 7, 7, None]),
            rng.choice([*range(60), *[1] * 20, None]),
            n,
        )
        for n in range(200)
    ]
    value_by_owner = dict(existing_rows)
    expected_rejected = []
    for owner, value, sequence in claims:
        owner = f"new {sequence}" if owner is None else owner
        if value is not None and any(
            v == value and o != owner for o, v in value_by_owner.items()
        ):
            expected_rejected.append(sequence)
        else:
            value_by_owner[owner] = value
    rejected = find_rejected_claims(
        create_dataframe(spark, "owner int, value int", existing_rows),
        create_dataframe(spark, "owner int, value int, sequence bigint", claims),
        max_replayed,
    )
    assert values(rejected, "sequence") == expected_rejected
