"""Hierarchical language identification: predict the family, then the language within it.

Each stage is a vote among one-vs-one linear support vector machines (SVMs) over hashed byte
n-grams. A family's SVMs are trained only on that family's texts, so they learn what distinguishes
closely related languages rather than what they have in common.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsteward.llm.batches import bounded_slices, map_texts, unpack
from rowsteward.llm.expressions import with_struct_fields
from rowsteward.llm.sampling import labelled_sample

UNDETERMINED = "und"
# ISO 639-1 codes by family. An unlisted language is treated as its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indo-aryan": ("bn", "hi", "mr", "ne", "ur"),
    "malayic": ("id", "ms"),
}
MAX_TRAINING_ROWS = 2400
MAX_TRAINING_BYTES = 16 << 20

FEATURE_BITS = 12
NGRAM_SIZES = (2, 3, 4)
EXCERPT_WORDS = 8
L2_PENALTY = 0.05
DESCENT_STEPS = 150
# Maps a margin of 1, the training target, to a confidence of 0.98.
CONFIDENCE_SLOPE = 4

_ROW_BATCH_SIZE = 512
_LETTERS_ONLY = bytes(
    b if b >= 0x80 or chr(b).isalpha() else ord(" ") for b in range(256)
)


@dataclass(frozen=True)
class OneVsOneClassifier:
    """A linear SVM for each pair of ``classes``; the last row of ``weights`` is the bias."""

    classes: np.ndarray
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most votes and its lowest pairwise confidence, for each row."""
        margins = features @ self.weights[:-1] + self.weights[-1]
        votes = np.zeros((len(features), len(self.classes)))
        min_confidence = np.ones_like(votes)
        for pair_idx, pair in enumerate(combinations(range(len(self.classes)), 2)):
            probability = (1 + np.tanh(CONFIDENCE_SLOPE / 2 * margins[:, pair_idx])) / 2
            for class_idx, confidence in zip(pair, (probability, 1 - probability)):
                votes[:, class_idx] += confidence > 0.5
                min_confidence[:, class_idx] = np.minimum(
                    min_confidence[:, class_idx], confidence
                )
        best_idx = np.argmax(votes + min_confidence / 2, axis=1)
        return (
            self.classes[best_idx],
            min_confidence[np.arange(len(best_idx)), best_idx],
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A family classifier and a language classifier per family. Empty without training data."""

    families: OneVsOneClassifier | None
    languages: Mapping[str, OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> pa.Array:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        valid_rows = np.flatnonzero(has_letter) if self.families else []
        for start in range(0, len(valid_rows), _ROW_BATCH_SIZE):
            rows = valid_rows[start : start + _ROW_BATCH_SIZE]
            features = _extract_features(texts.take(rows))
            families, scores[rows] = self.families.decide(features)
            for family, classifier in self.languages.items():
                in_family = families == family
                languages[rows[in_family]], confidence = classifier.decide(
                    features[in_family]
                )
                scores[rows[in_family]] *= confidence
        columns = [pa.array(languages, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def fit_language_identifier(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> LanguageIdentifier:
    """Train on ``text`` and non-null ``lang``, sampling at most ``max_rows`` and ``max_bytes``.

    Each text is used both in full and as a short excerpt, so the model also handles short texts.
    """
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    sample = labelled_sample(docs, labels, max_rows, max_bytes)
    sample = sample.filter(pc.match_substring_regex(sample["text"], r"\pL"))
    if not len(sample):
        return LanguageIdentifier(None, {})
    texts = sample["text"].to_pylist()
    rng = np.random.default_rng(0)
    features = _extract_features(
        pa.array(texts + [_sample_excerpt(text, rng) for text in texts])
    )
    languages = np.array(sample["label"].to_pylist() * 2, object)
    family_by_lang = {
        language: name for name, members in families.items() for language in members
    }
    family_labels = np.array(
        [family_by_lang.get(language, language) for language in languages], object
    )
    classifiers = {
        f: _fit(features[family_labels == f], languages[family_labels == f])
        for f in np.unique(family_labels)
    }
    return LanguageIdentifier(_fit(features, family_labels), classifiers)


def identify_language(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred``, predicted from the full ``text``, and a confidence ``score`` from 0 to 1.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model had
    no training data. Ties are broken by the highest minimum pairwise confidence, then by name.
    Rows are classified independently. Existing columns with either name are overwritten.
    """
    text = F.make_valid_utf8("text")
    prediction = map_texts(
        lambda: model.predict, text, "lang_pred string, score double"
    )
    return with_struct_fields(docs, prediction)


def _sample_excerpt(text: str, rng: np.random.Generator) -> str:
    words = text.split()
    start = rng.integers(len(words))
    return " ".join(words[start : start + 1 + rng.integers(EXCERPT_WORDS)])


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: the square roots of its hashed n-grams' relative frequencies."""
    counts = np.zeros((len(texts), 1 << FEATURE_BITS), np.float32)
    for rows in bounded_slices(texts):
        data, offsets = unpack(pc.utf8_lower(texts[rows]))
        letters = data.tobytes().translate(_LETTERS_ONLY)
        for row, (start, end) in zip(counts[rows], pairwise(offsets.tolist())):
            padded = b" " + letters[start:end] + b"   "
            ngrams = np.ndarray(end - start + 1, "<u4", padded, strides=1).copy()
            for size in NGRAM_SIZES:
                hashes = (
                    ngrams & (1 << 8 * size) - 1
                ) * 0x9E3779B1 >> 32 - FEATURE_BITS
                row += np.bincount(hashes, minlength=len(row))
    counts /= counts.sum(axis=1, keepdims=True)
    return np.sqrt(counts, out=counts)


def _fit(features: np.ndarray, labels: np.ndarray) -> OneVsOneClassifier:
    """Minimise the squared hinge loss for all class pairs at once by accelerated gradient descent.

    Centres ``features`` in place, which allows a much larger step size.
    """
    classes = np.unique(labels)
    pairs = list(combinations(classes, 2))
    targets = np.zeros((len(labels), len(pairs)), np.float32)
    for pair_idx, (positive, negative) in enumerate(pairs):
        targets[labels == positive, pair_idx], targets[labels == negative, pair_idx] = (
            1,
            -1,
        )
    mean = features.mean(axis=0)
    features -= mean
    # Step sizes are the inverse curvature of the loss, along the weights and along the bias.
    step_sizes = np.full((features.shape[1] + 1, 1), 1 / len(labels), np.float32)
    step_sizes[:-1] = 1 / (1.1 * _largest_eigenvalue(features) + L2_PENALTY)
    weights = lookahead = np.zeros((len(step_sizes), len(pairs)), np.float32)
    for step in range(DESCENT_STEPS):
        residuals = targets * np.maximum(
            1 - targets * (features @ lookahead[:-1] + lookahead[-1]), 0
        )
        neg_grad = np.vstack(
            [
                features.T @ residuals - L2_PENALTY * lookahead[:-1],
                residuals.sum(axis=0),
            ]
        )
        weights, prev_weights = lookahead + step_sizes * neg_grad, weights
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    weights[-1] -= mean @ weights[:-1]
    return OneVsOneClassifier(classes, weights)


def _largest_eigenvalue(features: np.ndarray) -> float:
    """Estimate the largest eigenvalue of the features' scatter matrix by power iteration."""
    vector = np.random.default_rng(0).standard_normal(features.shape[1], np.float32)
    for _ in range(20):
        vector = features.T @ (features @ vector) / (np.linalg.norm(vector) or 1)
    return float(np.linalg.norm(vector))
