import duckdb
from pyspark.sql import functions as F

from rowsteward.llm import quality
from rowsteward.llm.quality import (
    Metric,
    Rule,
    drop_low_quality,
    evaluate_quality,
    order_rules,
)
from rowsteward.llm.queries import quality_verdicts
from rowsteward.llm.tables import DOCUMENTS
from rowsteward.plans.catalog import get_equivalent_sql
from tests.llm.brute_force import count_repeated_words
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import to_multiset, index_by_key, values, write_parquet

CLEAN_TEXT = generate_text(0, 50)
# Synthetic low-quality texts, each designed to fail exactly one rule.
FAILING_TEXT_BY_RULE = {
    "too_short": generate_text(0, 49),
    "repetitive": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "word_length": " ".join(word * 4 for word in CLEAN_TEXT.split()),
    "symbols": CLEAN_TEXT.replace(" ", "# ", 6),
    "duplicate_lines": f"{CLEAN_TEXT}\nmenu\nmenu\nmenu\nmenu",
    "shouting": CLEAN_TEXT.upper(),
    "numbers": " ".join(map(str, range(1000, 1050))),
}


def test_quality_verdicts_match_equivalent_sql(spark, tmp_path):
    small_vocab_texts = [generate_text(seed, seed, "ab") for seed in range(120)]
    texts = [
        *EDGE_CASE_TEXTS,
        *FAILING_TEXT_BY_RULE.values(),
        *small_vocab_texts,
        CLEAN_TEXT,
        generate_text(1, 50_000),
    ]
    path = tmp_path / "documents.parquet"
    write_parquet(
        path, DOCUMENTS, [{"doc_id": n, "text": text} for n, text in enumerate(texts)]
    )
    verdicts = quality_verdicts(spark, str(tmp_path)).collect()
    with duckdb.connect() as connection:
        connection.read_parquet(str(path)).create_view("documents")
        assert to_multiset(verdicts) == to_multiset(
            connection.sql(get_equivalent_sql(quality_verdicts)).fetchall()
        )
    assert all(
        row.n_repeat_words == count_repeated_words(texts[row.doc_id])
        for row in verdicts
    )


def test_evaluate_quality_reports_failed_rule(spark):
    docs = add_conflicting_columns(
        make_documents(spark, [*FAILING_TEXT_BY_RULE.values(), CLEAN_TEXT]),
        "failed_rule",
    )
    failures = index_by_key(evaluate_quality(docs), "doc_id", "failed_rule")
    assert failures == dict(enumerate([*FAILING_TEXT_BY_RULE, None]))


def test_orders_rules_by_marginal_rejections_per_cost(spark):
    def make_rule(name, rejected_texts, cost):
        metric = Metric(
            name, lambda text: text.raw.isin(*rejected_texts), lambda text: F.lit(cost)
        )
        return Rule(name, metric, lambda value, text: value > 0)

    rules = [
        make_rule("redundant", "ab", 10),
        make_rule("costly", "abcde", 1000),
        make_rule("narrow", "d", 10),
        make_rule("broad", "abc", 10),
    ]
    ordered_rules = order_rules(make_documents(spark, "abcdef"), rules)
    assert [rule.name for rule in ordered_rules] == [
        "broad",
        "narrow",
        "costly",
        "redundant",
    ]


def test_evaluation_short_circuits_after_first_failed_rule(spark):
    raising_metric = Metric("trap", lambda text: F.raise_error("the cascade went on"))
    rules = [
        quality.RULES[0],
        Rule("trap", raising_metric, lambda value, text: value > 0),
    ]
    result = evaluate_quality(make_documents(spark, ["short"]), rules, sample_rows=0)
    assert values(result, "failed_rule") == ["too_short"]


def test_drop_low_quality_preserves_duplicates_and_schema(spark):
    docs = add_conflicting_columns(
        make_documents(spark, [None, "", CLEAN_TEXT]), "failed_rule", "row"
    )
    filtered_docs = drop_low_quality(docs.union(docs))
    assert filtered_docs.dtypes == docs.dtypes and values(filtered_docs, "doc_id") == [
        2,
        2,
    ]
    assert drop_low_quality(make_documents(spark, [])).collect() == []
