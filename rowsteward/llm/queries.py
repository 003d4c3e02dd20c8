"""Queries that run each corpus operator on a directory's full tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsteward.llm import (
    byte_bpe,
    chat,
    fingerprints,
    language_id,
    language_model,
    near_duplicates,
    packing,
    quality,
    toxicity,
    url_filter,
)
from rowsteward.llm.chunk_memo import ID_BYTES
from rowsteward.llm.tables import (
    CONVERSATIONS,
    DOCUMENTS,
    LABELS,
    PAGES,
    in_fold,
    read_documents,
    get_tokenizer_path,
)
from rowsteward.sources.tables import read_table

PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
URL_RULES = {
    "com/": url_filter.ALLOW,
    "example.com/en/": url_filter.BLOCK,
    "www.example.com/en/": url_filter.ALLOW,
    "net/es/": url_filter.BLOCK,
    "net/fr/": url_filter.BLOCK,
}


def toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labels in ``sf_dir``, holding out 20% for testing."""
    labels = read_table(spark, sf_dir, LABELS).filter(~in_fold(0, 5))
    return toxicity.fit_toxicity(read_table(spark, sf_dir, DOCUMENTS), labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scored = toxicity.score_toxicity(
        read_documents(spark, sf_dir), toxicity_model(spark, sf_dir)
    )
    return scored.select(
        "doc_id",
        in_fold(0, 5).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each document piece a sequence and offset, replacing its token ids with a checksum."""
    pieces = packing.tokenize_and_split(
        docs, get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the best-fit plan for packing all documents into 2,048-token sequences."""
    return build_packing_plan(read_documents(spark, sf_dir), tokenizer_dir)


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's I-Match fingerprint using a lexicon built from the full corpus."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    return fingerprints.fingerprint(docs, fingerprints.build_lexicon(docs))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on 80% of the documents."""
    scored = language_model.score_documents(
        read_documents(spark, sf_dir), ~in_fold(1, 5)
    )
    return scored.withColumn("trained", ~F.col("trained")).withColumnRenamed(
        "trained", "held_out"
    )


def formatted_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format conversations as training texts, with the spans that contribute to the loss."""
    return chat.format_chats(
        chat.turns_to_events(read_table(spark, sf_dir, CONVERSATIONS))
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's base metrics, short-or-repetitive flag and overall pass flag."""
    evaluated = quality.evaluate_quality(
        read_documents(spark, sf_dir), report=quality.BASE_METRICS
    )
    n_words = F.col("n_words")
    is_repetitive = (
        100 * F.col("n_repeat_words") > quality.MAX_REPEATED_PERCENT * n_words
    )
    return evaluated.select(
        "doc_id",
        *(metric.name for metric in quality.BASE_METRICS),
        ((n_words < quality.MIN_WORDS) | is_repetitive).alias("base_failed"),
        F.col("failed_rule").isNull().alias("kept"),
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    held_out = in_fold(2, 4)
    train_docs = read_table(spark, sf_dir, DOCUMENTS).filter(~held_out)
    model = language_id.fit_language_identifier(train_docs)
    predicted = language_id.identify_language(read_documents(spark, sf_dir), model)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of documents linked by a shingle similarity of at least 0.85."""
    settings = near_duplicates.Settings(threshold=0.85)
    groups = near_duplicates.find_near_duplicate_groups(
        read_documents(spark, sf_dir), settings
    )
    return groups.drop("n_rows")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to the host link graph."""
    return url_filter.classify_urls(read_table(spark, sf_dir, PAGES), URL_RULES)


def byte_bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its ids and decoded text."""
    model = byte_bpe.serialise_model(
        byte_bpe.read_ranks(get_tokenizer_path(BYTE_RANKS, tokenizer_dir))
    )
    return byte_bpe.round_trip(read_documents(spark, sf_dir), model).select(
        "doc_id",
        F.expr(f"length(ids) div {ID_BYTES}").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
