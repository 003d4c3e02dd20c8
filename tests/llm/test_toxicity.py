import numpy as np
import pyarrow as pa
import pytest

from rowsteward.llm.gru import ForwardPass, init_weights
from rowsteward.llm.sampling import labelled_sample
from rowsteward.llm.toxicity import (
    Settings,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    train,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_labelled_texts,
    generate_text,
    append_invalid_utf8,
    add_conflicting_columns,
    replace_words,
)
from tests.support import create_dataframe, index_by_key, values

EXAMPLES = generate_labelled_texts(300)
TRAIN_SIZE = 200
SMALL_SETTINGS = Settings(window=32, stride=24, passes=8, texts_per_pass=96)


@pytest.fixture(scope="module")
def model(spark):
    texts = [text for text, _ in EXAMPLES[:TRAIN_SIZE]]
    labels = [
        *enumerate(label for _, label in EXAMPLES[: TRAIN_SIZE + 2]),
        (None, 1),
        (3, None),
    ]
    labels = create_dataframe(spark, "doc_id bigint, toxic int", labels * 2)
    return fit_toxicity(
        make_documents(spark, [*texts, None, ""]), labels, SMALL_SETTINGS
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(size=w.shape) for name, w in init_weights(rng, 3, 2).items()
    }
    inputs = rng.normal(size=(5, 3, 3))
    mask = np.arange(5)[:, None] < [5, 1, 3]
    d_logits = rng.normal(size=3)
    gradients, d_inputs = ForwardPass(weights, inputs, mask, keep_steps=True).gradients(
        d_logits
    )
    for array, gradient in [
        *((weights[name], gradients[name]) for name in weights),
        (inputs, d_inputs),
    ]:
        for index in np.ndindex(array.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                array[index] += delta
                losses.append(ForwardPass(weights, inputs, mask).logits @ d_logits)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_classifies_held_out_texts_accurately(spark, model):
    texts, labels = zip(*EXAMPLES[TRAIN_SIZE:])
    scores = index_by_key(
        score_toxicity(make_documents(spark, texts), model), "doc_id", "score"
    )
    assert sum(
        (scores[n] >= 0.5) == label for n, label in enumerate(labels)
    ) >= 0.98 * len(labels)


def test_detects_unseen_word_variant_anywhere_in_long_text(model):
    clean_text = generate_text(1, 30_001)
    toxic_texts = [
        replace_words(clean_text, {pos: "ZORBISH!"})
        for pos in (0, 23, 24, 31, 32, 15_000, 30_000)
    ]
    clean_score, *toxic_scores = model.score(
        pa.array([clean_text, *toxic_texts])
    ).to_pylist()
    assert clean_score < 0.5 <= min(toxic_scores)


def test_scores_are_independent_of_batching(model):
    texts = pa.array([*EDGE_CASE_TEXTS, *(text for text, _ in EXAMPLES[:8])])
    unbatched_scores = [
        model.score(texts[i : i + 1])[0].as_py() for i in range(len(texts))
    ]
    assert model.score(texts).to_pylist() == pytest.approx(unbatched_scores, abs=1e-5)
    assert unbatched_scores[:3] == [0, 0, 0] and all(
        0 <= score <= 1 for score in unbatched_scores
    )


def test_drop_toxic_preserves_nulls_empty_texts_duplicates_and_schema(spark, model):
    docs = add_conflicting_columns(
        make_documents(spark, [None, "", EXAMPLES[0][0], EXAMPLES[1][0]]), "score"
    )
    filtered_docs = drop_toxic(docs.union(docs), model)
    assert filtered_docs.dtypes == docs.dtypes
    assert values(filtered_docs, "doc_id") == [0, 0, 1, 1, 3, 3]


def test_detects_toxic_text_containing_invalid_utf8(spark, model):
    docs = append_invalid_utf8(
        make_documents(spark, [text for text, _ in EXAMPLES[:2]])
    )
    assert values(drop_toxic(docs, model), "doc_id") == [1]


def test_scores_zero_when_training_data_is_missing_a_class(spark):
    empty_docs = make_documents(spark, [])
    untrained = fit_toxicity(
        empty_docs, create_dataframe(spark, "doc_id bigint, toxic int", [])
    )
    assert score_toxicity(empty_docs, untrained).collect() == []
    for model in (untrained, train(pa.array(["a b", ""]), np.array([True, False]))):
        assert model.score(pa.array(["a b"])).to_pylist() == [0]


def test_training_sample_is_bounded_and_balanced(spark):
    docs = make_documents(spark, (f"{number:010}" for number in range(1000)))
    labels = docs.selectExpr("doc_id", "doc_id % 20 = 0 AS label")
    sample = labelled_sample(docs, labels, max_rows=80, max_bytes=605)
    assert len(sample) == 60 and 20 <= sum(sample["label"].to_pylist()) <= 40
