from random import Random

import numpy as np
import pyarrow as pa
import pytest

from rowsteward.llm.near_duplicates import (
    Settings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from rowsteward.llm.shingles import CirculantMinHash, shingle_sets
from tests.llm.brute_force import find_duplicate_groups, shingles_of
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_keyed_documents,
    generate_text,
    add_conflicting_columns,
    replace_words,
)
from tests.support import to_multiset, index_by_key


def build_corpus() -> list[str | None]:
    """Build a shuffled corpus of deduplication test cases.

    Covers exact duplicates, edited variants with pairs that match only each other, a transitive
    chain of matches, a pair exactly at the similarity threshold, and texts sharing a passage.
    """
    rng = Random(0)
    base_text = generate_text(0, 200)
    long_text = generate_text(1, 20_000)
    variants = [base_text] * 40
    for i in range(60):
        edits = {pos: f"edit{i}" for pos in rng.sample(range(200), 1 + i % 7)}
        variants.append(edited := replace_words(base_text, edits))
        if i % 3 == 0:
            variants.append(replace_words(edited, {rng.randrange(200): "again"}))
    chain_words = generate_text(2, 400).split()
    boundary_words = generate_text(3, 104).split()
    chain = [" ".join(chain_words[start : start + 104]) for start in range(0, 150, 7)]
    shared_prefix_texts = [
        f"{generate_text(4, 80)} {generate_text(seed, seed)}" for seed in range(5, 35)
    ]
    texts = [
        *variants,
        *chain,
        *shared_prefix_texts,
        *EDGE_CASE_TEXTS * 2,
        long_text,
        long_text.upper() + " end",
    ]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:89]),
        " ".join(boundary_words[16:]),
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "settings",
    [Settings(), Settings(threshold=0.85, block_sets=6, max_broadcast_ids=0)],
    ids=["one block", "tiles and no broadcast"],
)
def test_groups_match_brute_force_reference(spark, settings):
    texts = build_corpus()
    docs = add_conflicting_columns(
        make_documents(spark, texts), "kept", "member", "version"
    )
    groups = index_by_key(
        find_near_duplicate_groups(docs, settings),
        "doc_id",
        "n_shingles",
        "component_id",
        "kept",
    )
    expected = find_duplicate_groups(dict(enumerate(texts)), str(settings.threshold))
    assert groups == {
        n: (n_shingles, min_id, min_id == n)
        for n, (n_shingles, min_id) in expected.items()
    }


def test_signatures_match_circulant_minhash_definition_and_estimate_jaccard():
    texts = [
        generate_text(0, 3000),
        f"{generate_text(0, 2000)} {generate_text(1, 1000)}",
    ]
    minhash = CirculantMinHash(5, 64, 4)
    shingle_hashes = shingle_sets(pa.array(texts), 5)
    permutation = minhash.shifts[:, 0]
    universe_size = len(minhash.scatter)
    assert (np.sort(permutation) == np.sort(minhash.scatter)).all()
    positions = minhash.scatter[shingle_hashes[0] % universe_size]
    sig_a, sig_b = map(minhash.signature, shingle_hashes)
    assert sig_a.tolist() == [
        permutation[(positions + shift) % universe_size].min() for shift in range(256)
    ]
    a, b = map(shingles_of, texts)
    assert (sig_a == sig_b).mean() == pytest.approx(len(a & b) / len(a | b), abs=0.1)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(0, 100)
    other_text = generate_text(1, 100)
    expected_rows = [
        (1, text),
        (3, other_text),
        (4, None),
        (5, None),
        (6, ""),
        (None, text),
    ]
    docs = make_keyed_documents(
        spark, [(2, f"{text} more"), (1, text), (4, None), *expected_rows]
    )
    deduplicated = drop_near_duplicates(add_conflicting_columns(docs, "kept", "row"))
    assert to_multiset(deduplicated) == to_multiset(
        (*row, "extra", "extra", "extra") for row in expected_rows
    )
