"""Allow or block pages using explicit URL rules and trust scores from the host link graph.

Trust propagates along links from trusted hosts as personalised PageRank (Gyongyi et al., "Combating
Web Spam with TrustRank", 2004). Distrust propagates along reversed links from blocked hosts, so
linking to one is penalised but being linked from one is not (Krishnan and Raj, "Web Spam Detection
with Anti-Trust Rank", 2006). Mass is not normalised across seeds, so thresholds are independent of
graph size.
"""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsteward.errors import RowstewardError
from rowsteward.llm.expressions import empty_if_null
from rowsteward.operators.joins import lookup_join, union_all
from rowsteward.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
DAMPING = 0.85
TOLERANCE = 0.001
THRESHOLD = 0.5

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    seeds: DataFrame | None = None,
    threshold: float = THRESHOLD,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Classify each row of ``pages`` (``page_id``, ``url``, ``html``) as allowed or blocked.

    ``rules`` maps prefixes like ``example.com/en/`` to ``allow`` or ``block``. A rule matches by
    path prefix on its host and all subdomains. The longest match wins. An unmatched page is blocked
    if its host's distrust exceeds both ``threshold`` and its trust.

    Each host's trust and distrust are seeded with the fractions of its pages that the rules allow
    and block. ``seeds`` (``host``, ``verdict``) adds any number of seed hosts at full weight.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (or null), ``verdict``, ``trust`` and
    ``distrust`` for every row, including duplicates. A URL that is null or lacks ``://`` has an
    empty host and path, and is allowed. Null HTML has no links. Other columns are not read.
    """
    urls = pages.select(
        "page_id", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    urls = urls.withColumn("fit", _match_longest_rule(rules)).select(
        "page_id", "host", "path", "fit.*"
    )
    seed_masses = _seed_masses_from_rules(urls)
    if seeds is not None:
        seed_hosts = seeds.select(
            _lower(F.col("host")).alias("host"), "verdict"
        ).dropna()
        all_seeds = union_all([seed_masses, seed_hosts.withColumn("mass", F.lit(1.0))])
        seed_masses = all_seeds.groupBy("verdict", "host").agg(
            F.max("mass").alias("mass")
        )
    scores = propagate_trust(extract_host_links(pages), seed_masses, damping, tolerance)
    is_suspect = F.col("distrust") > F.greatest("trust", F.lit(threshold))
    return (
        lookup_join(urls, scores, "host")
        .fillna(0.0, ["trust", "distrust"])
        .withColumn(
            "verdict", F.coalesce("verdict", F.when(is_suspect, BLOCK).otherwise(ALLOW))
        )
    )


def extract_host(url_col: str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to any ``/``, ``?`` or ``#``."""
    return _lower(F.regexp_extract(empty_if_null(url_col), _HOST_AND_PATH_PATTERN, 1))


def extract_path(url_col: str) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return F.regexp_extract(empty_if_null(url_col), _HOST_AND_PATH_PATTERN, 2)


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct (``source``, ``target``) host links, excluding self-links.

    Deduplication gives a footer link repeated on many pages the same weight as any other link.
    """
    targets = F.array_distinct(
        F.regexp_extract_all("html", F.lit(_LINKED_HOST_PATTERN), 1)
    )
    return (
        pages.select(
            extract_host("url").alias("source"), F.explode(targets).alias("target")
        )
        .withColumn("target", _lower(F.col("target")))
        .filter("source != '' AND source != target")
        .distinct()
    )


def propagate_trust(
    links: DataFrame,
    seed_masses: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reachable from the seeds.

    ``seed_masses`` has one ``mass`` per ``verdict`` and ``host``. In each iteration, a host adds
    its incoming mass to its score and splits ``damping`` times that mass evenly among its
    neighbours. This sums the personalised PageRank power series until the residual mass is at most
    ``tolerance``, either in total or as a fraction of each seed. Small contributions are never
    pruned, since they may accumulate at a hub.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise RowstewardError(
            "damping must be from 0 to below 1, and the tolerance positive"
        )
    links = materialize(links)
    edges = links.select(F.lit(ALLOW), "source", "target")
    edges = edges.union(links.select(F.lit(BLOCK), "target", "source")).toDF(
        "verdict", "host", "to"
    )
    join_keys = ["verdict", "host"]
    edges = materialize(
        lookup_join(edges, edges.groupBy(*join_keys).count(), join_keys)
    )
    residuals = [materialize(seed_masses)]
    while (
        damping ** (len(residuals) - 1) > tolerance
        and _total_mass(residuals[-1]) > tolerance
    ):
        active_edges = lookup_join(edges, residuals[-1], join_keys, "inner")
        contribution = damping * F.col("mass") / F.col("count")
        by_target = active_edges.groupBy("verdict", F.col("to").alias("host"))
        residuals.append(materialize(by_target.agg(F.sum(contribution).alias("mass"))))
    totals = (
        F.sum(F.when(F.col("verdict") == verdict, F.col("mass")).otherwise(0.0)).alias(
            name
        )
        for name, verdict in (("trust", ALLOW), ("distrust", BLOCK))
    )
    return union_all(residuals).groupBy("host").agg(*totals)


def _total_mass(masses: DataFrame) -> float:
    return masses.agg(F.sum("mass")).first()[0] or 0.0


def _lower(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _match_longest_rule(rules: Mapping[str, str]) -> Column:
    """Return the longest matching ``rule`` and its ``verdict``. Block rules win ties."""
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise RowstewardError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    match_exprs = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != BLOCK, rule)
    ):
        host, slash, path = rule.partition("/")
        in_domain = F.concat(F.lit("."), "host").endswith(f".{host.lower()}")
        result = F.struct(
            F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict")
        )
        match_exprs.append(
            F.when(in_domain & F.col("path").startswith(slash + path), result)
        )
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _seed_masses_from_rules(urls: DataFrame) -> DataFrame:
    fractions = (
        F.avg(F.col("verdict").eqNullSafe(verdict).cast("double")).alias(verdict)
        for verdict in (ALLOW, BLOCK)
    )
    by_host = urls.groupBy("host").agg(*fractions)
    return by_host.unpivot("host", [ALLOW, BLOCK], "verdict", "mass").filter("mass > 0")
