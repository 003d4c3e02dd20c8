"""I-Match fingerprints with randomised lexicons, using only built-in Spark functions.

The lexicon holds the terms that are neither common nor rare in the corpus. A document's signature
is the hash of its sorted distinct lexicon terms, so it ignores word order, case, punctuation, stop
words and typos (Chowdhury et al., 2002). Changing one lexicon term changes the signature, so each
of several random subsets of the lexicon gets an additional one (Kolcz et al., 2004). The sparser
the subset, the larger the edit its signature tolerates.

A few independently sampled dense subsets handle small edits. The lexicon is also randomly
partitioned into levels of geometrically decreasing size. For any text length, some levels hold only
one or two of the text's terms, so both long and short texts still match after a large edit.
"""

from collections.abc import Sequence
from math import exp

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsteward.llm.expressions import let, empty_if_null, quoted
from rowsteward.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    lookup_join,
)
from rowsteward.sources.scratch import materialize

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Natural-log IDF bounds: terms that occur in between 1 in 5,000 and 1 in 5 documents.
IDF_BAND = (1.6, 8.5)
# Inverse sampling rate of each dense subset: n selects 1 in n lexicon terms.
SUBSETS = (2, 2, 4, 4)
# Number of levels over which the level size shrinks by a factor of e.
LEVELS_PER_LOG_UNIT = 16
MIN_TERMS = 5

_SEPARATOR, _EQUALS = ":", "="


def build_lexicon(
    docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND
) -> DataFrame:
    """Return the hash of each ``term`` whose inverse document frequency is within ``idf_band``.

    Frequencies are computed over all rows. Terms in only one row cannot match and are excluded.

    A large group of duplicates makes all of its terms too frequent for the band. A frequent term is
    therefore excluded only if it is also that frequent in rows made up mostly of other terms.
    """
    n_docs = docs.count()
    max_count, min_count = (n_docs / exp(idf) for idf in idf_band)
    terms = docs.select(F.explode(F.array_distinct(_terms())).alias("term"))
    frequencies = terms.groupBy(F.xxhash64("term").alias("term")).count()
    candidates = materialize(frequencies.filter(F.col("count") >= max(min_count, 2)))
    stop_words = _find_stop_words(
        docs, candidates.filter(F.col("count") > max_count), idf_band[0]
    )
    return materialize(
        candidates.join(broadcast_if_small(stop_words), "term", "anti").select("term")
    )


def fingerprint(
    docs: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    subsets: Sequence[int] = SUBSETS,
    max_broadcast_terms: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Replace the full ``text`` with a ``fingerprint`` of colon-separated ``subset=signature`` pairs.

    The first signature covers the full lexicon. A subset is omitted if the text has none of
    its terms. A text with fewer than ``MIN_TERMS`` lexicon terms falls back to all its distinct
    terms, using the same subsets. If there are still too few, as in a null or empty text, it is
    hashed verbatim and matches only exact duplicates.

    Rows are deduplicated on ``keys`` and text, with null keys treated as equal. Other columns are
    preserved, except for an existing ``fingerprint``. No shuffle is needed if the rows are already
    partitioned by a subset of the keys and the lexicon is small enough to broadcast.
    """
    col_names = docs.drop("text", "fingerprint").columns
    row_struct = F.struct(*map(quoted, col_names))
    hashed = docs.select(
        *keys,
        F.xxhash64(empty_if_null("text")).alias("_exact"),
        row_struct.alias("_row"),
        _term_hashes().alias("_terms"),
    )
    # Keep the document's term array and other columns only on its first exploded row.
    is_first = F.zeroifnull("_place") == 0
    exploded = hashed.select(
        "*", F.posexplode_outer("_terms").alias("_place", "_term")
    ).withColumns({name: F.when(is_first, F.col(name)) for name in ("_row", "_terms")})
    lookup = broadcast_if_small(lexicon, max_broadcast_terms).withColumn(
        "_known", F.col("term")
    )
    is_unmatched = F.isnull("_known")
    # Spark sorts every row that goes into collect_set. Most terms of a text are in the lexicon,
    # so collect only the unmatched terms and subtract them from the text's terms.
    aggregated = (
        lookup_join(exploded, lookup, {"_term": "term"})
        .filter(is_first | is_unmatched)
        .groupBy("_exact", *keys)
        .agg(
            F.first("_row", ignorenulls=True).alias("_row"),
            # F.first would copy the whole array again for every row of the text.
            F.flatten(F.collect_set("_terms")).alias("_terms"),
            F.collect_set(F.when(is_unmatched, F.col("_term"))).alias("_others"),
        )
    )
    all_terms = F.array_distinct("_terms")
    selected = let(
        F.array_except("_terms", "_others"),
        lambda matched: F.when(F.size(matched) >= MIN_TERMS, matched).otherwise(
            all_terms
        ),
    )
    signatures = let(
        F.sort_array(selected),
        lambda terms: _signatures(terms, F.col("_exact"), subsets),
    )
    # Spark preserves the partitioning only if the keys are selected from the grouping columns.
    columns = (
        quoted(name) if name in keys else F.col("_row")[name].alias(name)
        for name in col_names
    )
    return aggregated.select(*columns, signatures.alias("fingerprint"))


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction (0 to 1) of subsets in either fingerprint whose signatures match."""
    left_entries = F.split(left, _SEPARATOR)
    right_entries = F.split(right, _SEPARATOR)
    subset_ids = F.transform(
        F.concat(left_entries, right_entries),
        lambda x: F.substring_index(x, _EQUALS, 1),
    )
    return F.size(F.array_intersect(left_entries, right_entries)) / F.size(
        F.array_distinct(subset_ids)
    )


def _terms() -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(empty_if_null("text")), F.lit(TERM_PATTERN), 0)
    )


def _term_hashes() -> Column:
    return F.transform(_terms(), lambda term: F.xxhash64(term))


def _find_stop_words(
    docs: DataFrame, common_terms: DataFrame, min_idf: float
) -> DataFrame:
    """Return the ``common_terms`` that remain common after excluding rows made up mostly of them.

    Regardless of row count, the number of common terms is at most ``exp(min_idf)`` times the
    average number of terms per row, so they fit in a single array.
    """

    def get_terms_to_count(matched: Column) -> Column:
        # Append a null sentinel for the row, so that one pass counts both rows and terms.
        return F.when(
            2 * F.size(matched) <= F.size("terms"), F.array_append(matched, F.lit(None))
        )

    frequencies = materialize(
        docs.select(F.explode(F.array(_term_hashes())).alias("terms"))
        .withColumn(
            "own",
            F.array_intersect(
                "terms", common_terms.agg(F.collect_list("term")).scalar()
            ),
        )
        .select(F.explode(get_terms_to_count(F.col("own"))).alias("term"))
        .groupBy("term")
        .count()
    )
    n_docs = frequencies.filter(F.isnull("term")).agg(F.sum("count")).first()[0] or 0
    return (
        frequencies.filter(F.col("count") > n_docs / exp(min_idf))
        .select("term")
        .dropna()
    )


def _signatures(terms: Column, text_hash: Column, subsets: Sequence[int]) -> Column:
    def build_subset_entry(seed: int, modulus: int) -> Column:
        return let(
            F.filter(terms, lambda term: F.hash(term.bitwiseXOR(seed)) % modulus == 0),
            lambda subset: F.when(
                F.size(subset) > 0, _format_entry(F.lit(f"s{seed}"), F.xxhash64(subset))
            ),
        )

    entries = [
        _format_entry(F.lit("all"), F.xxhash64(terms)),
        *(build_subset_entry(seed, modulus) for seed, modulus in enumerate(subsets)),
        let(
            F.transform(terms, _term_level),
            lambda levels: _level_entries(terms, levels),
        ),
    ]
    exact_entry = _format_entry(F.lit("text"), text_hash)
    return F.when(F.size(terms) < MIN_TERMS, exact_entry).otherwise(
        F.concat_ws(_SEPARATOR, *entries)
    )


def _term_level(term: Column) -> Column:
    """Map a term hash to its level. The level is non-increasing in the hash."""
    uniform = (F.shiftright(term, 32) + 2**31 + 1) / 2**32
    return F.floor(-LEVELS_PER_LOG_UNIT * F.log(uniform))


def _level_entries(terms: Column, levels: Column) -> Column:
    """Build an entry per level in one pass. Terms are sorted, so each level is a contiguous run."""

    def hash_runs(ends: Column) -> Column:
        def hash_run(end: Column, index: Column) -> Column:
            start = F.coalesce(F.get(ends, index - 1), F.lit(0))
            digest = F.xxhash64(F.slice(terms, start + 1, end - start))
            return _format_entry(levels[start], F.shiftrightunsigned(digest, 32))

        return F.transform(ends, hash_run)

    positions = F.sequence(F.lit(1), F.size(terms))
    return let(
        F.filter(positions, lambda i: ~levels[i - 1].eqNullSafe(F.get(levels, i))),
        hash_runs,
    )


def _format_entry(subset: Column, signature: Column) -> Column:
    return F.concat(subset.cast("string"), F.lit(_EQUALS), F.hex(signature))
