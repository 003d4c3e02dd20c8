import re
from importlib.resources import files

import corpus_pipeline
from rowsteward.llm.tables import DOCUMENTS, LABELS, read_documents
from rowsteward.sources.scratch import materialize
from tests.llm.samples import (
    generate_labelled_texts,
    generate_text,
    add_conflicting_columns,
)
from tests.support import values, write_parquet


def write_corpus(corpus_dir, texts, labels):
    doc_rows = [{"doc_id": n, "text": text} for n, text in enumerate(texts)]
    write_parquet(corpus_dir / "documents.parquet", DOCUMENTS, doc_rows)
    label_rows = [{"doc_id": n, "toxic": label} for n, label in enumerate(labels)]
    write_parquet(corpus_dir / "labels.parquet", LABELS, label_rows)
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    texts, labels = zip(*generate_labelled_texts(200))
    low_quality = {200: None, 201: "", 202: "again " * 100}
    duplicates = {203: texts[1], 204: f"{texts[2]} more"}
    corpus_dir = write_corpus(
        tmp_path,
        [
            *texts,
            *low_quality.values(),
            *duplicates.values(),
            generate_text(999, 20_000),
        ],
        labels,
    )
    docs = add_conflicting_columns(
        read_documents(spark, corpus_dir), "score", "kept", "length"
    )
    docs = docs.union(docs.filter("doc_id = 3")).coalesce(2)

    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    remaining_ids = set(range(206))
    expected_dtypes = docs.dtypes
    toxic_ids = {n for n, label in enumerate(labels) if label}
    for (_, stage), removed in zip(
        filter_stages, [toxic_ids, low_quality, duplicates], strict=True
    ):
        docs = materialize(stage(spark, docs, corpus_dir))
        remaining_ids = remaining_ids - set(removed)
        assert (
            docs.dtypes == expected_dtypes
            and set(values(docs, "doc_id")) == remaining_ids
        )
    assert values(
        pack(spark, docs, corpus_dir).filter("piece = 0"), "doc_id"
    ) == sorted(remaining_ids)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).collect() == []


def test_readme_example_runs(spark, small_dir, tmp_path):
    readme = (files("rowsteward.llm") / "README.md").read_text()
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    exec(
        example.replace("/data/corpus", small_dir).replace("/data/runs", str(tmp_path)),
        {},
    )
    assert not spark.read.parquet(str(tmp_path / "sequences")).isEmpty()
