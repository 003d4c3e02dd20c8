import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from rowsteward.errors import RowstewardError
from rowsteward.llm.byte_bpe import (
    PRE_TOKEN_PATTERN,
    decode,
    encode,
    read_ranks,
    round_trip,
    serialise_model,
)
from rowsteward.llm.tables import get_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import to_multiset, create_dataframe, index_by_key

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


def assert_equals_tiktoken(spark, ranks, texts):
    reference = tiktoken.Encoding(
        "test", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = {
        n: (
            np.array(reference.encode_ordinary(text or ""), "<u4").tobytes(),
            (text or "").encode(),
        )
        for n, text in enumerate(texts)
    }
    docs = add_conflicting_columns(make_documents(spark, texts), "ids", "decoded")
    assert (
        index_by_key(
            round_trip(docs, serialise_model(ranks)), "doc_id", "ids", "decoded"
        )
        == expected
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"]
)
def test_token_ids_match_tiktoken(spark, name):
    whitespace_texts = [
        generate_text(n, 6, [*"a1.'sé \n\t\u00a0\u2003", "  "]) for n in range(2000)
    ]
    texts = [*EDGE_CASE_TEXTS, *whitespace_texts, generate_text(0, 100_000), " " * 5000]
    assert_equals_tiktoken(spark, read_ranks(get_tokenizer_path(name)), texts)


@settings(max_examples=3)
@given(st.lists(st.text(), min_size=50))
def test_token_unreachable_by_merges_requires_exact_match(spark, texts):
    ranks = SINGLE_BYTES | {b"abc": 256, b"aa": 257}
    assert_equals_tiktoken(spark, ranks, ["abc", "abcd", "aaa", *texts])


def test_stored_ids_decode_to_original_texts(spark):
    model = serialise_model(SINGLE_BYTES)
    docs = make_documents(spark, ["é 😀", "é 😀", None])
    ids = (
        encode(docs, model)
        .select("ids")
        .union(create_dataframe(spark, "ids binary", [(None,)]))
    )
    assert to_multiset(decode(ids, model).select("decoded")) == {
        ("é 😀".encode(),): 2,
        (b"",): 2,
    }
    assert decode(encode(make_documents(spark, []), model), model).collect() == []


@pytest.mark.parametrize("ranks", [{b"a": 0}, SINGLE_BYTES | {b"ab": 300}])
def test_rejects_incomplete_vocabulary(ranks):
    with pytest.raises(RowstewardError):
        serialise_model(ranks)
