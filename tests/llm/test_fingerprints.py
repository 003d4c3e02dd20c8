from collections import Counter
from contextlib import redirect_stdout
from io import StringIO
from itertools import combinations
from math import floor, log
from random import Random

import pytest
import regex
from pyspark.sql import functions as F

from rowsteward.llm.fingerprints import (
    LEVELS_PER_LOG_UNIT,
    IDF_BAND,
    MIN_TERMS,
    TERM_PATTERN,
    build_lexicon,
    fingerprint,
    signature_similarity,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_keyed_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import (
    to_multiset,
    collect_plan_metrics,
    create_dataframe,
    index_by_key,
)

FIRST, SECOND = (f"the {generate_text(seed, 300)}" for seed in (0, 1))
TEXTS = [
    FIRST,
    SECOND,
    ", ".join(reversed(FIRST.upper().split())) + " the the typo",
    f"{FIRST} {SECOND[:40]}",
    *(f"the {generate_text(seed, 300)}" for seed in range(2, 60)),
    *EDGE_CASE_TEXTS,
    generate_text(99, 50_000),
]


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(make_documents(spark, TEXTS))


@pytest.fixture(scope="module")
def prints(spark, lexicon):
    return index_by_key(
        fingerprint(make_documents(spark, TEXTS), lexicon), "doc_id", "fingerprint"
    )


def test_fingerprints_match_iff_lexicon_terms_match(lexicon, prints):
    term_sets = [
        set(regex.findall(TERM_PATTERN, (text or "").lower())) for text in TEXTS
    ]
    doc_freqs, (low, high) = (
        Counter(term for terms in term_sets for term in terms),
        IDF_BAND,
    )
    idf = {
        term: log(len(TEXTS) / count) for term, count in doc_freqs.items() if count > 1
    }
    lexicon_terms = {term for term in idf if low <= idf[term] <= high}
    assert lexicon.count() == len(lexicon_terms)
    keys = [
        terms & lexicon_terms if len(terms & lexicon_terms) >= MIN_TERMS else text or ""
        for terms, text in zip(term_sets, TEXTS)
    ]
    for i, j in combinations(range(len(TEXTS)), 2):
        assert (prints[i] == prints[j]) == (keys[i] == keys[j])


def test_similarity_decreases_with_edit_size(spark, prints):
    empty_id = TEXTS.index("")
    pairs = [
        (0, 2),
        (0, 3),
        (0, 1),
        (empty_id, TEXTS.index(None)),
        (empty_id, TEXTS.index("word")),
    ]
    pairs_df = create_dataframe(
        spark, "a string, b string", [(prints[a], prints[b]) for a, b in pairs]
    )
    reordered, extended, unrelated, both_empty, both_short = (
        row[0]
        for row in pairs_df.select(
            signature_similarity(F.col("a"), F.col("b"))
        ).collect()
    )
    assert reordered == both_empty == 1 > extended > unrelated == both_short == 0


def test_removing_term_changes_only_signature_for_its_level(spark):
    words = sorted(set(generate_text(0, 500).split()))
    hashed = make_documents(spark, words).withColumn("term", F.xxhash64("text"))
    levels = {
        word: floor(-LEVELS_PER_LOG_UNIT * log(((term >> 32) + 2**31 + 1) / 2**32))
        for word, term in index_by_key(hashed, "text", "term").items()
    }
    texts = [
        " ".join(word for word in words if word != removed)
        for removed in [None, *words]
    ]
    fingerprints_df = fingerprint(
        make_documents(spark, texts), hashed.select("term")
    ).orderBy("doc_id")
    baseline, *variants = (
        dict(
            entry.split("=")
            for entry in row.fingerprint.split(":")
            if entry[0].isdigit()
        )
        for row in fingerprints_df.collect()
    )
    assert set(map(int, baseline)) == set(levels.values())
    for removed, variant in zip(words, variants, strict=True):
        assert [
            int(level) for level in baseline if variant.get(level) != baseline[level]
        ] == [levels[removed]]


@pytest.mark.parametrize("length", [40, 400, 20_000])
def test_detects_half_replaced_text_regardless_of_length(spark, length):
    starts = [0, length // 2, length]
    docs = make_documents(
        spark,
        (" ".join(f"w{n}" for n in range(start, start + length)) for start in starts),
    )
    full_lexicon = spark.range(2 * length).select(
        F.expr("xxhash64('w' || id)").alias("term")
    )
    fingerprints = index_by_key(
        fingerprint(docs, full_lexicon), "doc_id", "fingerprint"
    )
    similarity_cols = (
        signature_similarity(F.lit(fingerprints[0]), F.lit(fingerprints[other]))
        for other in (1, 2)
    )
    half_replaced, unrelated = spark.range(1).select(*similarity_cols).first()
    assert half_replaced > unrelated == 0


@pytest.mark.parametrize("edited_words", [1, 20])
def test_detects_near_duplicates_making_up_one_third_of_corpus(spark, edited_words):
    # The texts and edits are synthetic.
    rng = Random(0)
    vocabulary = [f"w{n}" for n in range(5000)]
    original, *others = (rng.sample(vocabulary, 200) for _ in range(101))
    near_duplicates = [
        other[:edited_words] + original[edited_words:] for other in others[:50]
    ]
    half_replaced = original[:100] + others[-1][:100]
    texts = [original, half_replaced, *near_duplicates, *others]
    docs = make_documents(
        spark, [*(" ".join(["the", *words]) for words in texts), " ".join(original)]
    )
    fingerprints_df = fingerprint(docs, build_lexicon(docs))
    fingerprints = index_by_key(fingerprints_df, "doc_id", "fingerprint")
    similarity_df = fingerprints_df.withColumn(
        "near", signature_similarity(F.col("fingerprint"), F.lit(fingerprints[0]))
    )
    similarity = index_by_key(similarity_df, "doc_id", "near")
    assert (
        min(similarity[n] for n in range(2, 52))
        > similarity[1]
        > max(similarity[n] for n in range(52, 152))
    )
    assert fingerprints[len(texts)] == fingerprints[0]


def test_text_without_lexicon_terms_falls_back_to_all_terms(spark, lexicon):
    # The texts and edits are synthetic.
    text, unrelated = (
        " ".join(f"{stem}{n}" for n in range(100)) for stem in ("rare", "other")
    )
    docs = make_documents(
        spark, [text, text.upper(), text.replace("rare50", "edit"), unrelated]
    )
    fingerprints = index_by_key(fingerprint(docs, lexicon), "doc_id", "fingerprint")
    similarity_cols = (
        signature_similarity(F.lit(fingerprints[0]), F.lit(fingerprints[other]))
        for other in (1, 2, 3)
    )
    uppercased, edited, different = spark.range(1).select(*similarity_cols).first()
    assert uppercased == 1 > edited > 0.8 > different == 0


def test_shuffle_join_and_edge_case_rows_do_not_change_fingerprints(
    spark, lexicon, prints
):
    rows = [(0, FIRST), (0, FIRST), (0, SECOND), (None, SECOND)]
    docs = add_conflicting_columns(
        make_keyed_documents(spark, rows), "fingerprint", "term", "_row", "_exact"
    )
    fingerprints_df = fingerprint(docs, lexicon, max_broadcast_terms=0)
    expected = [
        (0, prints[0], "extra"),
        (0, prints[1], "extra"),
        (None, prints[1], "extra"),
    ]
    assert to_multiset(
        fingerprints_df.select("doc_id", "fingerprint", "_row")
    ) == to_multiset(expected)


def make_lexicon(spark, size):
    return spark.range(size).select(F.expr("xxhash64('w' || id)").alias("term"))


def test_lexicon_terms_are_not_aggregated_row_by_row(spark):
    text = " ".join([*(f"w{n}" for n in range(500)), "rare", "rarer"])
    plan_nodes = collect_plan_metrics(
        fingerprint(make_documents(spark, [text] * 10), make_lexicon(spark, 500))
    )
    agg_index = max(
        i for i, (name, _) in enumerate(plan_nodes) if name == "ObjectHashAggregate"
    )
    agg_input_metrics = next(
        metrics
        for _, metrics in plan_nodes[agg_index + 1 :]
        if "numOutputRows" in metrics
    )
    assert agg_input_metrics["numOutputRows"] == 10 * 3


def test_term_array_is_not_copied_to_each_exploded_row(spark):
    with redirect_stdout(StringIO()) as plan:
        fingerprint(make_documents(spark, [FIRST]), make_lexicon(spark, 10)).explain()
    assert "first(_terms" not in plan.getvalue()


@pytest.mark.parametrize("max_broadcast_terms", [0, 100])
def test_hashes_expected_terms_for_edge_case_and_duplicate_rows(
    spark, max_broadcast_terms
):
    five_terms = "w0 w1 w2 w3 w4"
    expected_terms = {
        five_terms: five_terms,
        f"rare {five_terms}": five_terms,
        f"{five_terms} rare W0 rare": five_terms,
        "w0 w1 w2 w3 rare": "w0 w1 w2 w3 rare",
        "a b c d e a": "a b c d e",
        **dict.fromkeys(["w0 w1 w2 w3", "w0", "rare", "?!", ""]),
    }

    def build_first_entry(text, terms):
        if terms is None:
            return F.concat(F.lit("text="), F.hex(F.xxhash64(F.lit(text or ""))))
        hashes = F.array(*(F.xxhash64(F.lit(term)) for term in terms.split()))
        return F.concat(F.lit("all="), F.hex(F.xxhash64(F.sort_array(hashes))))

    entries = (
        spark.range(1)
        .select(*(build_first_entry(*case) for case in expected_terms.items()))
        .first()
    )
    # Null text is treated as empty, so the two are deduplicated to one row.
    texts = [None, *expected_terms]
    docs = make_keyed_documents(
        spark, [(key, text) for key in (1, 1, None) for text in texts]
    )
    lexicon = make_lexicon(spark, 10)
    fingerprints_df = fingerprint(
        docs, lexicon, max_broadcast_terms=max_broadcast_terms
    )
    actual_df = fingerprints_df.select(
        "doc_id", F.substring_index("fingerprint", ":", 1)
    )
    assert to_multiset(actual_df) == to_multiset(
        (key, entry) for key in (1, None) for entry in entries
    )


def test_preserves_partitioning_by_key(spark, lexicon):
    fingerprints_df = fingerprint(
        make_documents(spark, TEXTS[:4]).repartition("doc_id"), lexicon
    )
    regrouped = fingerprints_df.groupBy("doc_id").agg(F.max("fingerprint"))
    with redirect_stdout(StringIO()) as plan:
        regrouped.explain()
    assert plan.getvalue().count("Exchange hashpartitioning") == 1


def test_empty_input_returns_no_fingerprints(spark):
    empty_docs = make_documents(spark, [])
    assert fingerprint(empty_docs, build_lexicon(empty_docs)).collect() == []
