from types import SimpleNamespace

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from rowsteward.llm import near_duplicates, packing, toxicity
from rowsteward.llm.queries import PACKING_TOKENIZER
from rowsteward.llm.tables import get_tokenizer_path
from tests.llm.samples import generate_text
from tests.support import values

MAX_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
N_DOCS = 400


@pytest.fixture
def docs(spark):
    """Create about 5 MB of synthetic text in one partition, with the session's batch size unset."""
    ids = spark.newSession().range(N_DOCS, numPartitions=1).toDF("doc_id")
    return ids.withColumn("text", F.lit(generate_text(0, 1600)))


def with_batch_size_check(factory):
    """Wrap ``factory`` so the function it returns fails on texts from an Arrow batch over 2 MB."""

    def checked_factory(*args):
        batch_fn = factory(*args)

        def checked_batch_fn(texts):
            if texts.get_total_buffer_size() > 2 << 20:
                raise MemoryError(f"a batch of {texts.get_total_buffer_size()} bytes")
            return batch_fn(texts)

        return checked_batch_fn

    return checked_factory


def length_scorer():
    return lambda texts: pc.binary_length(texts).cast(pa.float64())


@pytest.mark.parametrize(
    ("operator", "n_rows"),
    [(toxicity.score_toxicity, N_DOCS), (toxicity.drop_toxic, 0)],
)
def test_texts_are_scored_in_small_batches(docs, operator, n_rows):
    model = SimpleNamespace(score=with_batch_size_check(length_scorer)())
    assert len(operator(docs, model).drop("text").collect()) == n_rows


def test_minhash_is_computed_in_small_batches(docs, monkeypatch):
    checked_minhash = with_batch_size_check(near_duplicates.CirculantMinHash)
    monkeypatch.setattr(near_duplicates, "CirculantMinHash", checked_minhash)
    assert (
        values(near_duplicates.find_near_duplicate_groups(docs), "component_id")
        == [0] * N_DOCS
    )


def test_texts_are_tokenised_in_small_batches(docs, monkeypatch):
    monkeypatch.setattr(
        packing, "text_encoder", with_batch_size_check(packing.text_encoder)
    )
    pieces = packing.tokenize_and_split(docs, get_tokenizer_path(PACKING_TOKENIZER))
    assert values(pieces.filter("piece = 0"), "doc_id") == list(range(N_DOCS))


def test_text_exceeding_batch_size_is_not_truncated(docs):
    long_docs = docs.filter("doc_id < 2").withColumn(
        "text", F.repeat(F.lit("ab "), 1 << 20)
    )
    scored = toxicity.score_toxicity(long_docs, SimpleNamespace(score=length_scorer()))
    assert values(scored, "score") == [3 << 20] * 2


def test_configured_batch_size_is_not_overridden(docs):
    docs.sparkSession.conf.set(MAX_BATCH_BYTES_SETTING, "8m")
    toxicity.score_toxicity(docs, SimpleNamespace(score=length_scorer()))
    assert docs.sparkSession.conf.get(MAX_BATCH_BYTES_SETTING) == "8m"
