"""Size-limited, class-balanced sampling of labelled texts for classifier training."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsteward.operators.joins import lookup_join
from rowsteward.sources.scratch import materialize

_DRAWS = 2**40


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect a sample of ``text`` and ``label``, capped at ``max_rows`` and ``max_bytes`` of text.

    ``labels`` must have ``doc_id`` and ``label`` columns. Classes are roughly balanced where they
    have enough rows. The sample depends on the ids and texts, not on the partitioning. Rows with a
    null id, label or text are dropped, and texts are deduplicated within each label.
    """
    labels = (
        labels.select("doc_id", "label")
        .dropna()
        .join(docs, "doc_id", "left_semi")
        .distinct()
    )
    # Approximate the row's rank within its label under a random ordering.
    approx_rank = F.pmod(F.xxhash64("doc_id"), F.lit(_DRAWS)) / _DRAWS * F.col("count")
    sampled_labels = (
        lookup_join(labels, labels.groupBy("label").count(), "label")
        .select("doc_id", "label", approx_rank.alias("place"))
        .orderBy("place", "doc_id", "label")
        .limit(max_rows)
    )
    examples = materialize(
        docs.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy(F.make_valid_utf8("text").alias("text"), "label")
        .agg(F.min("place").alias("place"))
        .withColumns(
            {"key": F.xxhash64("text", "label"), "size": F.octet_length("text")}
        )
    )
    selected_keys, remaining_bytes = [], max_bytes
    for key, size in (
        examples.orderBy("place", "key").select("key", "size").take(max_rows)
    ):
        if size <= remaining_bytes:
            selected_keys.append(key)
            remaining_bytes -= size
    keys = docs.sparkSession.createDataFrame(
        pa.table({"key": pa.array(selected_keys, pa.int64())})
    )
    sample = examples.join(F.broadcast(keys), "key", "left_semi").toArrow()
    return sample.sort_by("key").select(["text", "label"]).combine_chunks()
