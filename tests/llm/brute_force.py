"""Pure-Python reference implementations of the corpus operators, for small inputs."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from fractions import Fraction
from math import log10
from string import ascii_lowercase, ascii_uppercase

from rowsteward.llm.automaton import Smoothing

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(_LOWER))


def shingles_of(text: str | None) -> set[tuple[str, ...]]:
    words = split_lowercase_words(text)
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def find_duplicate_groups(
    texts: Mapping[int, str | None], threshold: str
) -> dict[int, tuple[int, int]]:
    """Return each document's shingle count and the smallest ID in its connected component."""
    shingles_by_doc = {doc_id: shingles_of(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    min_jaccard = Fraction(threshold)
    components = {doc_id: {doc_id} for doc_id in shingles_by_doc}
    for doc_id, shingles in shingles_by_doc.items():
        for other_id, overlap in Counter(
            o for shingle in shingles for o in inverted_index[shingle]
        ).items():
            union = len(shingles) + len(shingles_by_doc[other_id]) - overlap
            if (
                overlap * min_jaccard.denominator >= union * min_jaccard.numerator
                and other_id not in components[doc_id]
            ):
                merged = components[doc_id] | components[other_id]
                components.update(dict.fromkeys(merged, merged))
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return {
        doc_id: (len(shingles), min(components[doc_id]))
        for doc_id, shingles in shingles_by_doc.items()
    }


def count_repeated_words(text: str | None) -> int:
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    return len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )


class NgramModel:
    """Reference n-gram model with interpolated smoothing. ``None`` is the end token."""

    def __init__(self, texts: Iterable[str | None], smoothing: Smoothing):
        self.smoothing = smoothing
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.ngrams(text)
            for start in range(len(ngram))
        )
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.total = sum(unigram_counts)
        self.distinct = len(unigram_counts)

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = (None, *split_lowercase_words(text), None)
        order = self.smoothing.order
        return [tokens[max(0, end - order) : end] for end in range(2, len(tokens) + 1)]

    def chance(self, ngram: tuple) -> float:
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.5) / (self.total + 0.5 * (self.distinct + 1))
        lower_order_prob = self.chance(ngram[1:])
        prior = self.smoothing.prior
        backoff = self.smoothing.backoff
        ngram_prob = (self.counts[ngram] + prior * lower_order_prob) / (
            self.counts[ngram[:-1]] + prior
        )
        return (1 - backoff) * ngram_prob + backoff * lower_order_prob

    def scores(self, text: str | None) -> tuple[int, int, int, float, float]:
        ngrams = self.ngrams(text)
        return (
            len(ngrams),
            sum(ngram[-1:] in self.counts for ngram in ngrams),
            self.total,
            sum(log10(self.chance(ngram[-1:])) for ngram in ngrams),
            sum(log10(self.chance(ngram)) for ngram in ngrams),
        )
