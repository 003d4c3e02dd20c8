import json
from collections import Counter, defaultdict
from itertools import accumulate
from math import ceil
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rowsteward.errors import RowstewardError
from rowsteward.llm.packing import assemble_sequences, tokenize_and_split, pack
from rowsteward.llm.tables import get_tokenizer_path
from rowsteward.llm.word_tokens import encodes_word_by_word, text_encoder
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_keyed_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import to_multiset, create_dataframe

TRICKY_CHARACTERS = st.sampled_from("aAsStéÉß'<.1 \n\u0301\u0338\u00a0")


def make_reference_encoder(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def group_and_check_sequences(rows, capacity):
    """Group rows by sequence in offset order, asserting each is contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *starts, end = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == starts and end <= capacity
    return sequences


@pytest.fixture(scope="module")
def word_encoders():
    tokenizer_json = Path(get_tokenizer_path("word_bpe_49k.json")).read_text(
        encoding="utf-8"
    )
    assert encodes_word_by_word(json.loads(tokenizer_json))
    return text_encoder(tokenizer_json, word_by_word=True), make_reference_encoder(
        "word_bpe_49k.json"
    )


@settings(max_examples=500)
@given(st.lists(st.text(TRICKY_CHARACTERS | st.characters(codec="utf-8"))))
def test_word_by_word_encoding_matches_reference_tokenizer(word_encoders, texts):
    encode, reference_encode = word_encoders
    assert encode(pa.array(texts, pa.string())).to_pylist() == [
        as_bytes(reference_encode(t)) for t in texts
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_splits_token_ids_at_capacity(spark, name):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 20_000), "a" + " a" * 62]),
        (3, "word"),
        (None, "a " * 64),
    ]
    docs = add_conflicting_columns(make_keyed_documents(spark, rows), "ids", "piece")
    encode = make_reference_encoder(name)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*encode(text), 0]
        for start in range(0, len(ids), 64):
            piece = ids[start : start + 64]
            expected[doc_id, start // 64, start, len(piece), as_bytes(piece)] += 1
    assert (
        to_multiset(tokenize_and_split(docs, get_tokenizer_path(name), capacity=64))
        == expected
    )


def test_assemble_sequences_concatenates_pieces_in_order(spark):
    docs = make_keyed_documents(spark, [(n, generate_text(n, n)) for n in range(40)])
    packed = pack(
        tokenize_and_split(docs, get_tokenizer_path("word_bpe_49k.json"), 64), 64
    )
    expected = {
        sequence_id: (
            b"".join(p.ids for p in pieces),
            [p.doc_id for p in pieces],
            [p.offset for p in pieces],
        )
        for sequence_id, pieces in group_and_check_sequences(
            packed.collect(), 64
        ).items()
    }
    assert {row[0]: row[1:] for row in assemble_sequences(packed).collect()} == expected


def test_merging_partial_bins_keeps_packing_near_optimal_with_small_groups(spark):
    rng = Random(0)
    lengths = [rng.randint(1, 40) for _ in range(300)]
    pieces = create_dataframe(
        spark, "length int", [(length,) for length in lengths]
    ).coalesce(1)
    packed = pack(
        add_conflicting_columns(pieces, "item", "bin", "row", "offset"),
        512,
        group_items=30,
    ).collect()
    assert sorted(row.length for row in packed) == sorted(lengths)
    assert {(row.item, row.bin, row.row) for row in packed} == {("extra",) * 3}
    assert len(group_and_check_sequences(packed, 512)) <= ceil(sum(lengths) / 512) + 1


def test_pack_terminates_when_bins_cannot_merge(spark):
    packed = pack(
        create_dataframe(spark, "length int", [(60,)] * 20), 100, group_items=8
    )
    assert len(group_and_check_sequences(packed.collect(), 100)) == 20


def test_empty_input_produces_no_pieces(spark):
    pieces = tokenize_and_split(
        make_keyed_documents(spark, []), get_tokenizer_path("word_bpe_49k.json")
    )
    assert pack(pieces).collect() == []


def test_pack_rejects_invalid_lengths(spark):
    with pytest.raises(RowstewardError, match="3 lengths"):
        pack(create_dataframe(spark, "length int", [(None,), (0,), (10,), (11,)]), 10)
