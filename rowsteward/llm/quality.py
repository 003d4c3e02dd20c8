"""Heuristic quality rules, run as a cascade that short-circuits on a document's first failure.

Each rule's cost and rejections are profiled on a sample. Rules are then ordered greedily by
rejections per unit cost on the documents not yet rejected. The order affects the cost and which
failure is reported, but never which documents pass. The cascade is a single projection of built-in
functions, with no shuffle.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsteward.llm.expressions import let, empty_if_null, with_struct_fields

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SAMPLE_ROWS = 2000


@dataclass(frozen=True)
class Text:
    """A document's raw text and its words, which are split once and shared by all rules."""

    raw: Column
    words: Column

    @property
    def n_words(self) -> Column:
        return F.size(self.words).cast("bigint")

    @property
    def lines(self) -> Column:
        """The non-blank lines."""
        return F.filter(F.split(self.raw, "\n"), lambda line: line.rlike(WORD_PATTERN))


@dataclass(frozen=True)
class Metric:
    """A count computed from a text. ``work`` estimates its cost in bytes scanned or equivalent."""

    name: str
    value: Callable[[Text], Column]
    work: Callable[[Text], Column] = lambda text: F.octet_length(text.raw)


@dataclass(frozen=True)
class Rule:
    """A quality check that rejects a text if ``fails`` is true for its metric value."""

    name: str
    measure: Metric
    fails: Callable[[Column, Text], Column]


def _count_matches(pattern: str) -> Callable[[Text], Column]:
    return lambda text: F.regexp_count(text.raw, F.lit(pattern))


def _count_duplicate_lines(text: Text) -> Column:
    return let(
        text.lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _count_repeated_words(text: Text) -> Column:
    """Count the words covered by repeated trigrams. Sorting makes equal trigrams adjacent."""
    n_trigrams = F.size(text.words) - 2
    fields = ["first", "second", "third"]
    trigrams = F.arrays_zip(
        *(
            F.slice(text.words, i + 1, n_trigrams).alias(field)
            for i, field in enumerate(fields)
        ),
        F.sequence(F.lit(1), n_trigrams).alias("start"),
    )

    def count_covered_words(ordered: Column) -> Column:
        def equals_previous(index: Column) -> Column:
            first, second, third = (
                ordered[index][f] == ordered[index - 1][f] for f in fields
            )
            return third & second & first

        def get_word_positions(index: Column) -> Column:
            starts = ordered[index - 1]["start"], ordered[index]["start"]
            return F.array(*(start + offset for start in starts for offset in range(3)))

        repeated = F.filter(F.sequence(F.lit(1), n_trigrams - 1), equals_previous)
        return F.size(
            F.array_distinct(F.flatten(F.transform(repeated, get_word_positions)))
        )

    return F.when(
        n_trigrams > 1, let(F.sort_array(trigrams), count_covered_words)
    ).otherwise(0)


N_WORDS = Metric("n_words", lambda text: text.n_words, lambda text: F.lit(1))
WORD_CHARS = Metric(
    "word_chars",
    lambda text: F.length(F.array_join(text.words, "")),
    lambda text: text.n_words,
)
N_SYMBOLS = Metric("n_symbols", _count_matches("[#*$%&|<>]"))
N_DUP_LINES = Metric("n_dup_lines", _count_duplicate_lines)
N_REPEAT_WORDS = Metric(
    "n_repeat_words",
    _count_repeated_words,
    lambda text: 6 * text.n_words * F.log2(text.n_words + 1),
)
N_CAPITALS = Metric("n_capitals", _count_matches(r"\p{Lu}"))
N_DIGITS = Metric("n_digits", _count_matches("[0-9]"))

BASE_METRICS = (N_WORDS, WORD_CHARS, N_SYMBOLS, N_DUP_LINES, N_REPEAT_WORDS)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

RULES = (
    Rule("too_short", N_WORDS, lambda n, text: n < MIN_WORDS),
    Rule(
        "repetitive",
        N_REPEAT_WORDS,
        lambda n, text: 100 * n > MAX_REPEATED_PERCENT * text.n_words,
    ),
    Rule(
        "word_length",
        WORD_CHARS,
        lambda n, text: ~n.between(2 * text.n_words, 15 * text.n_words),
    ),
    Rule("symbols", N_SYMBOLS, lambda n, text: 10 * n > text.n_words),
    Rule(
        "duplicate_lines",
        N_DUP_LINES,
        lambda n, text: (n > 2) & (n > 0.4 * F.size(text.lines)),
    ),
    Rule("shouting", N_CAPITALS, lambda n, text: n > 2 * text.n_words),
    Rule("numbers", N_DIGITS, lambda n, text: n > 2 * text.n_words),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[Metric] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add ``failed_rule``, the first rule in the cascade that rejects the full ``text``, or null.

    Metrics in ``report`` are added as columns for every row; other metrics are computed only if the
    cascade reaches them. Null text is treated as empty, so it counts as too short. Rows are
    evaluated independently, including duplicates. Existing output columns are replaced.
    """
    cascade = order_rules(docs, rules, report, sample_rows)

    def evaluate_text(text: Text) -> Column:
        def build_result(values: Column) -> Column:
            precomputed = {metric: values[index] for index, metric in enumerate(report)}
            failures = (
                F.when(_fails_rule(rule, text, precomputed), rule.name)
                for rule in cascade
            )
            return F.struct(
                *(value.alias(metric.name) for metric, value in precomputed.items()),
                F.coalesce(*failures, F.lit(None).cast("string")).alias("failed_rule"),
            )

        return let(
            F.array(*(_compute_metric(metric, text) for metric in report)), build_result
        )

    return with_struct_fields(docs, _apply_to_text(evaluate_text))


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows that pass every rule, with their columns unchanged."""
    evaluated = evaluate_quality(docs.select("text", F.struct("*").alias("row")), rules)
    return evaluated.filter(F.col("failed_rule").isNull()).select("row.*")


def order_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    precomputed: Sequence[Metric] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[Rule]:
    """Order the rules by rejections per unit cost, using a sample of about ``sample_rows`` texts.

    Metrics in ``precomputed`` are computed anyway, so they add no cost. Ties go to the cheaper
    rule.
    """

    def profile_rules(text: Text) -> Column:
        costs = (
            F.lit(0) if rule.measure in precomputed else rule.measure.work(text)
            for rule in rules
        )
        return F.struct(
            F.array(*(_fails_rule(rule, text, {}) for rule in rules)).alias("fails"),
            F.array(*(cost.cast("double") + 1 for cost in costs)).alias("work"),
        )

    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    total_costs = F.array(*(F.sum(F.col("work")[index]) for index in range(len(rules))))
    # Collect one row per combination of rule failures in the sample.
    passing_groups = (
        with_struct_fields(sample, _apply_to_text(profile_rules))
        .groupBy("fails")
        .agg(F.count("*").alias("texts"), total_costs.alias("work"))
        .collect()
    )

    def score_rule(index: int) -> tuple[float, float]:
        cost = sum(group.work[index] for group in passing_groups) or 1
        return (
            sum(group.texts for group in passing_groups if group.fails[index]) / cost,
            -cost,
        )

    remaining, cascade = list(range(len(rules))), []
    while remaining:
        remaining.remove(best := max(remaining, key=score_rule))
        cascade.append(rules[best])
        passing_groups = [group for group in passing_groups if not group.fails[best]]
    return cascade


def _apply_to_text(func: Callable[[Text], Column]) -> Column:
    raw = empty_if_null("text")
    return let(
        F.regexp_extract_all(raw, F.lit(WORD_PATTERN), 0),
        lambda words: func(Text(raw, words)),
    )


def _compute_metric(metric: Metric, text: Text) -> Column:
    return metric.value(text).cast("bigint")


def _fails_rule(rule: Rule, text: Text, precomputed: Mapping[Metric, Column]) -> Column:
    if rule.measure in precomputed:
        return rule.fails(precomputed[rule.measure], text)
    return let(
        _compute_metric(rule.measure, text), lambda value: rule.fails(value, text)
    )
