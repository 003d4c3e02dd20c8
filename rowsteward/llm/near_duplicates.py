"""Group near-duplicate documents using circulant MinHash, LSH banding and exact Jaccard checks.

1. Documents with identical shingle sets are deduplicated up front, however many there are.
2. Sets that share a bucket in any band are candidates. Each bucket is assigned to its most connected
   member, the pivot, so that the many buckets of one cluster merge into one neighbourhood.
3. Each neighbourhood is split into blocks of bounded size, with the pivot replicated to each. A
   block compares full sets and emits one edge per member rather than all pairs.
4. With multiple blocks, members not yet connected to the pivot may still have matches in other
   blocks. Those with too many unique shingles provably have none and are pruned. The rest are
   compared with the other blocks, one block pair at a time.
5. The groups are the connected components of the resulting graph.

Bucket sizes are not capped and there are no false positives. With the default bands, two sets with
similarity 0.8 fail to become candidates with probability below ``MAX_FALSE_NEGATIVE_RATE``.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from math import comb

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsteward.errors import RowstewardError
from rowsteward.llm.batches import limit_arrow_batch_size, map_texts
from rowsteward.llm.shingles import (
    CirculantMinHash,
    to_list_array,
    shingle_sets,
    cluster_by_jaccard,
)
from rowsteward.operators.components import connected_components
from rowsteward.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    clear_output_partitioning,
    lookup_join,
    union_all,
)
from rowsteward.sources.scratch import materialize

MAX_FALSE_NEGATIVE_RATE = 1e-6


@dataclass(frozen=True)
class Settings:
    """Similarity criteria, LSH banding parameters and approximate block size limits."""

    threshold: float = 0.8
    shingle_size: int = 5
    bands: int = 48
    band_rows: int = 4
    block_sets: int = 512
    block_shingles: int = 1 << 20
    max_broadcast_ids: int = MAX_BROADCAST_ROWS

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    @property
    def least_shared_bands(self) -> int:
        """Minimum number of bands in which two sets at the threshold collide.

        The bound allows a failure probability of ``MAX_FALSE_NEGATIVE_RATE``.
        """
        bands = self.bands
        p_match = self.threshold**self.band_rows
        pmf = (
            comb(bands, n) * p_match**n * (1 - p_match) ** (bands - n)
            for n in range(bands)
        )
        return max(1, sum(cdf <= MAX_FALSE_NEGATIVE_RATE for cdf in accumulate(pmf)))


def find_near_duplicate_groups(
    docs: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id``, ``kept`` and ``n_rows``.

    Documents match if the Jaccard similarity of their full texts' shingles is greater than or equal
    to the threshold. ``component_id`` is the smallest id in the connected component, and that
    document is marked ``kept``. Null texts and texts without words match nothing.

    The ``n_rows`` rows that share an id count as one document, with the matches of all their texts
    and the largest shingle count. Rows with a null id are dropped, and other columns are not read.
    """
    if not 0 < settings.threshold <= 1:
        raise RowstewardError("the threshold must be above 0, and at most 1")
    limit_arrow_batch_size(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint"), "text").dropna(subset="doc_id")
    minhash_params = settings.shingle_size, settings.bands, settings.band_rows
    sketch = map_texts(
        lambda: CirculantMinHash(*minhash_params),
        "text",
        "n_shingles bigint, digest binary, buckets array<bigint>",
    )
    sketches = materialize(
        docs.select(
            "doc_id", F.xxhash64("text").alias("version"), sketch.alias("sketch")
        ).select(
            "doc_id",
            "version",
            "sketch.*",
            F.monotonically_increasing_id().alias("member"),
        )
    )
    canonical_ids = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("partner"), F.min("member").alias("member"))
    )
    exact_matches = lookup_join(
        sketches.select("doc_id", "digest"), canonical_ids, "digest", "inner"
    )
    deduped = sketches.join(
        broadcast_if_small(canonical_ids.select("member"), settings.max_broadcast_ids),
        "member",
    )
    edges = union_all(
        [
            exact_matches.select("doc_id", "partner"),
            _find_similarity_edges(docs, deduped, settings),
        ]
    )
    components = connected_components(edges, "doc_id", "partner")

    size_aggs = F.max("n_shingles").alias("n_shingles"), F.count("*").alias("n_rows")
    component = F.coalesce("component", "doc_id")
    return lookup_join(
        sketches.groupBy("doc_id").agg(*size_aggs), components, {"doc_id": "node"}
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, with its columns unchanged.

    If several rows share that id, keep one whose text sorts first. Rows with a null id are all kept.
    """
    groups = find_near_duplicate_groups(docs, settings)
    duplicates = materialize(
        groups.filter("NOT kept OR n_rows > 1").select("doc_id", "kept")
    )
    duplicate_ids = broadcast_if_small(
        duplicates.select("doc_id"), settings.max_broadcast_ids
    )
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    deduped = lookup_join(rows.drop("text"), duplicate_ids, "doc_id", "left_anti")
    if not (repeated_ids := duplicates.filter("kept")).isEmpty():
        first_row = F.min_by("row", F.struct("text")).alias("row")
        selected = (
            lookup_join(rows, repeated_ids, "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(first_row)
        )
        deduped = deduped.union(selected)
    return deduped.select("row.*")


def _find_similarity_edges(
    docs: DataFrame, sketches: DataFrame, settings: Settings
) -> DataFrame:
    """Return verified edges (``doc_id``, ``partner``) that span the similarity graph's components."""
    neighbours = materialize(
        _find_lsh_candidates(sketches, settings.least_shared_bands)
    )
    sets = materialize(
        _compute_candidate_shingles(
            docs, sketches.join(neighbours, "member", "left_semi"), settings
        )
    )
    load = F.greatest(
        F.col("n_shingles") / settings.block_shingles, F.lit(1 / settings.block_sets)
    )
    members = neighbours.join(
        sets.select("member", "n_shingles", load.alias("load")), "member"
    )
    pivots = materialize(
        members.groupBy("pivot").agg(F.ceil(F.sum("load")).alias("blocks"))
    )

    non_pivots = lookup_join(neighbours.filter("member != pivot"), pivots, "pivot")
    blocks = non_pivots.select(
        "pivot", "member", _assign_block(F.col("blocks")).alias("cell")
    ).union(
        pivots.select(
            "pivot", F.col("pivot").alias("member"), _explode_range(F.col("blocks"))
        )
    )
    edges = _compare_within_cells(blocks, sets, settings.ratio)
    if not (multi_block_pivots := pivots.filter("blocks > 1")).isEmpty():
        edges = materialize(edges)
        candidates = _filter_by_overlap(
            members, multi_block_pivots, sets, settings.ratio
        )
        connected = (
            edges.filter("reaches_pivot")
            .select("pivot", "member", "reaches_pivot")
            .distinct()
        )
        cells = _build_comparison_cells(
            materialize(candidates.join(connected, ["pivot", "member"], "left"))
        )
        edges = edges.union(_compare_within_cells(cells, sets, settings.ratio))
    return edges.select("doc_id", "partner")


def _find_lsh_candidates(sketches: DataFrame, min_shared_bands: int) -> DataFrame:
    """Pair each ``pivot`` with every ``member`` of its buckets, including itself.

    Sets that collide in too few bands only share a passage with others, and are excluded.
    """
    entries = sketches.select("member", F.explode("buckets").alias("bucket"))
    bucket_sizes = entries.groupBy("bucket").count().filter("count > 1")
    collisions = materialize(lookup_join(entries, bucket_sizes, "bucket", "inner"))
    collision_stats = collisions.groupBy("member").agg(
        F.sum("count").alias("company"), F.collect_list("bucket").alias("buckets")
    )
    entries = collision_stats.filter(F.size("buckets") >= min_shared_bands).select(
        "member", "company", F.explode("buckets").alias("bucket")
    )
    pivots = entries.groupBy("bucket").agg(
        F.max(F.struct("company", "member"))["member"].alias("pivot"),
        F.count("*").alias("count"),
    )
    joined = lookup_join(entries, pivots.filter("count > 1"), "bucket", "inner")
    return joined.select("pivot", "member").distinct()


def _compute_candidate_shingles(
    docs: DataFrame, candidates: DataFrame, settings: Settings
) -> DataFrame:
    """Recompute shingles for candidates only; those of all texts would exceed the corpus in size."""
    candidate_keys = materialize(
        candidates.select("doc_id", "version", "member", "n_shingles")
    )
    texts = lookup_join(
        docs.withColumn("version", F.xxhash64("text")),
        broadcast_if_small(candidate_keys, settings.max_broadcast_ids),
        ["doc_id", "version"],
        "inner",
    ).distinct()
    size = settings.shingle_size
    shingles = map_texts(
        lambda: lambda batch: to_list_array(shingle_sets(batch, size)),
        "text",
        "array<bigint>",
    )
    return texts.select("member", "doc_id", "n_shingles", shingles.alias("shingles"))


def _compare_within_cells(
    cells: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Emit an edge from each member of a pivot's ``cell`` to the smallest connected id in the cell."""

    def cluster_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("doc_id")
        groups = cluster_by_jaccard(cell["shingles"].combine_chunks(), threshold)
        pivot_group = groups[cell["member"].to_numpy() == cell["pivot"].to_numpy()]
        return (
            cell.select(["pivot", "member", "doc_id"])
            .append_column("partner", cell["doc_id"].take(groups))
            .append_column(
                "reaches_pivot", pa.array(groups == pivot_group.max(initial=-1))
            )
        )

    return (
        lookup_join(cells, sets.drop("n_shingles"), "member", "inner")
        .groupBy("pivot", "cell")
        .applyInArrow(
            cluster_cell,
            "pivot bigint, member bigint, doc_id bigint, partner bigint, reaches_pivot boolean",
        )
    )


def _filter_by_overlap(
    members: DataFrame, pivots: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the members of ``pivots`` that overlap their neighbours enough for a match to be possible.

    For threshold t, sets of sizes a and b match if they share t / (1 + t) * (a + b) shingles.
    Here b is at least t * a, and at least the size of the smallest remaining candidate.
    """
    pivot_sets = sets.select(
        F.col("member").alias("pivot"), F.col("shingles").alias("central")
    )
    members = clear_output_partitioning(
        lookup_join(members, pivots, "pivot", "left_semi")
    )
    with_sets = lookup_join(
        members, sets.select("member", "shingles"), "member", "inner"
    )
    with_sets = lookup_join(
        with_sets, pivot_sets.join(pivots, "pivot", "left_semi"), "pivot", "inner"
    )
    unique_counts = (
        clear_output_partitioning(with_sets)
        .select("pivot", "member", F.explode(F.array_except("shingles", "central")))
        .groupBy("pivot", "col")
        .agg(F.min("member").alias("member"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("pivot", "member")
        .agg(F.count("*").alias("unshared"))
    )
    size, (numer, denom) = F.col("n_shingles"), threshold.as_integer_ratio()
    max_overlap = size - F.zeroifnull("unshared")
    candidates = materialize(
        members.join(unique_counts, ["pivot", "member"], "left").filter(
            denom * max_overlap >= numer * size
        )
    )
    min_sizes = candidates.groupBy("pivot").agg(F.min(size).alias("smallest"))
    can_match = (numer + denom) * max_overlap >= numer * (size + F.col("smallest"))
    filtered = clear_output_partitioning(
        lookup_join(candidates, min_sizes, "pivot")
    ).filter(can_match)
    return filtered.select("pivot", "member", "load")


def _build_comparison_cells(members: DataFrame) -> DataFrame:
    """Assign cells so that each member not connected to the pivot is compared with every member.

    These unmatched members fill the first blocks and the matched members fill the rest. Each cell
    pairs a block of unmatched members with another block.
    """
    is_unmatched = F.col("reaches_pivot").isNull()
    unmatched_blocks = F.col("strays")
    matched_blocks = F.col("others")
    block_counts = members.groupBy("pivot").agg(
        F.ceil(F.sum(is_unmatched.cast("int") * F.col("load"))).alias("strays"),
        F.ceil(F.sum((~is_unmatched).cast("int") * F.col("load"))).alias("others"),
    )
    cell = F.least("block", "met") * (unmatched_blocks + matched_blocks) + F.greatest(
        "block", "met"
    )
    return (
        lookup_join(
            members, block_counts.filter(unmatched_blocks > 0), "pivot", "inner"
        )
        .withColumn(
            "block",
            F.when(is_unmatched, _assign_block(unmatched_blocks)).otherwise(
                unmatched_blocks + _assign_block(matched_blocks)
            ),
        )
        .withColumn(
            "met",
            _explode_range(
                F.when(is_unmatched, unmatched_blocks + matched_blocks).otherwise(
                    unmatched_blocks
                )
            ),
        )
        .select("pivot", "member", cell.alias("cell"))
    )


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("member"), n_blocks)


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), count - 1))
