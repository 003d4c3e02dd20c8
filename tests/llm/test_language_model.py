from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path
from time import sleep

import pytest
from pyspark.sql import functions as F

from rowsteward.llm import language_model
from rowsteward.llm.automaton import Smoothing
from rowsteward.llm.language_model import score_documents
from rowsteward.sources.scratch import materialize
from tests.llm.brute_force import NgramModel
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_keyed_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import to_multiset, index_by_key

TEXTS = [
    *(generate_text(n, 3 * n, "ab") for n in range(30)),
    *EDGE_CASE_TEXTS * 2,
    generate_text(0, 20_000, "abc"),
]
METRIC_COLUMNS = "n_tokens", "n_known", "train_tokens", "base_score", "score"


@pytest.mark.parametrize(
    ("order", "layout"),
    [(1, {}), (2, {"block_bytes": 500}), (3, {"block_bytes": 3000}), (4, {})],
)
def test_scores_match_reference_regardless_of_block_size(spark, order, layout):
    docs = add_conflicting_columns(make_documents(spark, TEXTS), "score", "trains")
    smoothing = Smoothing(order)
    scored = score_documents(docs, F.col("doc_id") % 4 > 0, smoothing, **layout)
    model = NgramModel((text for n, text in enumerate(TEXTS) if n % 4), smoothing)
    expected = {
        n: pytest.approx(model.scores(text), rel=1e-9) for n, text in enumerate(TEXTS)
    }
    assert index_by_key(scored, "doc_id", *METRIC_COLUMNS) == expected


@pytest.mark.parametrize(("order", "pass_tokens"), [(2, 100), (3, 15_000)])
def test_multi_pass_scores_match_reference(spark, order, pass_tokens):
    docs = make_documents(spark, TEXTS)
    smoothing = Smoothing(order)
    scored = score_documents(docs, F.col("doc_id") % 4 > 0, smoothing, 500, pass_tokens)
    model = NgramModel((text for n, text in enumerate(TEXTS) if n % 4), smoothing)
    expected = {
        n: pytest.approx(model.scores(text), rel=1e-9) for n, text in enumerate(TEXTS)
    }
    assert index_by_key(scored, "doc_id", *METRIC_COLUMNS) == expected
    assert scored.count() == len(TEXTS)


def list_shuffle_files(spark) -> set[Path]:
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    return {
        file
        for local_dir in disk_manager.localDirsString()
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_passes_are_balanced_and_clean_up_shuffle_files(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(language_model, "materialize", materialize_spy)
    docs = make_documents(spark, [generate_text(n, 200) for n in range(40)])
    files_before = list_shuffle_files(spark)
    conf_before = spark.conf.getAll
    scored = score_documents(docs, F.lit(True), block_bytes=3000, pass_tokens=100)
    assert len(scored.collect()) == 40
    for _ in range(50):
        if not (remaining_files := list_shuffle_files(spark) - files_before):
            break
        sleep(0.1)
    assert not remaining_files and spark.conf.getAll == conf_before
    row_counts = [df.count() for df in materialized_dfs if "ngram" in df.columns]
    assert len(row_counts) == 3 and max(row_counts) < 0.4 * sum(row_counts)


def test_ngram_counts_are_aggregated_in_spark(spark):
    scored = score_documents(
        make_documents(spark, TEXTS[:10]), F.lit(True), block_bytes=100
    )
    with redirect_stdout(StringIO()) as plan:
        scored.explain()
    assert "Exchange hashpartitioning(ngram" in plan.getvalue()
    assert "sum(count" in plan.getvalue()


@pytest.mark.parametrize(
    "history", [(), (None,), ("aa",), (None, "word"), ("a", "a"), ("new",)]
)
def test_reference_probabilities_sum_to_one(history):
    model = NgramModel(TEXTS, Smoothing(order=3))
    tokens = [ngram[0] for ngram in model.counts if len(ngram) == 1]
    assert sum(
        model.chance((*history, token)) for token in [*tokens, "new"]
    ) == pytest.approx(1)


def test_word_order_seen_in_training_scores_higher(spark):
    docs = make_documents(spark, ["a b c d", "d b a c", "a b c d", "a b c d"])
    scores = index_by_key(
        score_documents(docs, F.col("doc_id") > 1), "doc_id", "score", "base_score"
    )
    assert scores[0][0] > scores[0][1] == pytest.approx(scores[1][1])
    assert scores[1][1] > scores[1][0]


def test_returns_all_rows_without_training_data(spark):
    docs = make_keyed_documents(spark, [(1, "a b"), (1, "a b"), (None, None)])
    scored = score_documents(docs, F.col("doc_id") > 1)
    assert to_multiset(scored) == {
        (1, False, 3, 0, 0, 0, 0): 2,
        (None, False, 1, 0, 0, 0, 0): 1,
    }
    assert score_documents(make_documents(spark, []), F.lit(True)).collect() == []
