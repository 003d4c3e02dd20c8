"""Corpus table schemas, with helpers to read documents, assign folds and locate tokenizer files."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsteward.errors import RowstewardError
from rowsteward.schema import Field, TableSpec
from rowsteward.sources import files
from rowsteward.sources.tables import Version

DOCUMENTS = TableSpec(
    "documents",
    [
        Field("doc_id", "bigint"),
        Field("text", "string"),
        Field("lang", "string"),
        Field("source", "string"),
        Field("n_chars", "bigint"),
    ],
)
LABELS = TableSpec(
    "labels",
    [Field("doc_id", "bigint"), Field("quality", "int"), Field("toxic", "int")],
)
PAGES = TableSpec(
    "pages",
    [Field("page_id", "bigint"), Field("url", "string"), Field("html", "string")],
)
CONVERSATIONS = TableSpec(
    "conversations",
    [
        Field("conv_id", "bigint"),
        Field("turn", "bigint"),
        Field("role", "string"),
        Field("text", "string"),
    ],
)

_ROW_GROUP_BYTES = 128 << 20


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents, repartitioning a single small file to use all cores rather than one."""
    corpus = Version.newest(spark, corpus_dir)
    docs = corpus.read(DOCUMENTS)
    path = corpus.locate(DOCUMENTS).folders[0]
    if (
        files.is_file(spark, path)
        and files.get_file_state(spark, path)[0] <= _ROW_GROUP_BYTES
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RowstewardError(
            f"name the folder that holds {name}, or set TOKENIZER_DIR"
        )
    return os.path.join(tokenizer_dir, name)
