"""Multinomial logistic regression over sparse word n-grams to predict a paragraph's licence."""

from collections.abc import Mapping, Sequence
from itertools import product

import numpy as np

from galewatch.llm.arrays import Ragged, find, run_start_mask
from galewatch.llm.words import (
    LOWERCASE_NO_PUNCTUATION_TABLE,
    hash_strings,
    split_words,
)

UNKNOWN = 0
MAX_NGRAM_LENGTH = 3
TRAINING_STEPS = 120

Examples = Sequence[tuple[bytes, int]]


class LicenseClassifier:
    """Classify paragraphs by licence family. Class 0 is "unknown"; class `i` is `families[i]`.

    Features are the word n-grams of `notices` and `extra_texts`. They are binary presence
    indicators, so a notice is recognised regardless of how much text surrounds it.
    """

    def __init__(
        self, notices: Mapping[str, Sequence[str]], extra_texts: Sequence[bytes] = ()
    ):
        self.families = [None, *notices]
        templates = [notice.encode() for texts in notices.values() for notice in texts]
        corpus = [*templates, *extra_texts]
        self._words = np.sort(
            hash_strings(split_words(corpus, LOWERCASE_NO_PUNCTUATION_TABLE).distinct)
        )
        self._ngrams = np.unique(self._ngram_codes(corpus)[1])
        self._weights = np.zeros((len(self._ngrams), len(self.families)), np.float32)
        self._intercepts = np.zeros(len(self.families), np.float32)

        self._notices = features = self.features(templates)
        is_unigram_or_bigram = self._ngrams < (len(self._words) + 1) ** 2
        self._templates = features.where(is_unigram_or_bigram[features.values])
        template_counts = [0, *map(len, notices.values())]
        self._template_class = np.repeat(
            np.arange(len(template_counts)), template_counts
        )

    def features(self, paragraphs: list[bytes]) -> Ragged:
        """Return the feature ids of the in-vocabulary n-grams in each paragraph."""
        row_ids, codes = self._ngram_codes(paragraphs)
        feature_ids = find(self._ngrams, codes)
        n_features = len(self._ngrams)
        flat_indexes = np.sort((row_ids * n_features + feature_ids)[feature_ids >= 0])
        row_ids, feature_ids = np.divmod(
            flat_indexes[run_start_mask(flat_indexes)], n_features
        )
        return Ragged.of_sizes(
            feature_ids, np.bincount(row_ids, minlength=len(paragraphs))
        )

    def probabilities(self, features: Ragged) -> np.ndarray:
        """Return the class probabilities for each paragraph."""
        return _softmax(self._logits(features))

    def closest_template(
        self, features: np.ndarray, classes: np.ndarray
    ) -> tuple[int, float]:
        """Return the class and similarity of the best-matching template among `classes`.

        Similarity is the fraction of the template's unigrams and bigrams found in the paragraph.
        Ties go to the longer template because it is more specific.
        """
        return self._closest(features, np.isin(self._template_class, classes))

    def further_template(
        self, features: np.ndarray, matched_classes: list[int]
    ) -> tuple[int, float]:
        """Like `closest_template`, but skip templates already explained by `matched_classes`.

        Notices overlap heavily, so the paragraph must contain more than half of the template
        features not shared with those classes. The similarity is 0 if no template qualifies.
        """
        residual = self._templates.where(
            ~np.isin(self._templates.values, self._wording(matched_classes))
        )
        overlap = residual.where(np.isin(residual.values, features))
        return self._closest(features, 2 * overlap.sizes > residual.sizes)

    def without(self, features: np.ndarray, classes: list[int], but: int) -> Ragged:
        """Drop the features of `classes` from one paragraph, except those shared with class `but`."""
        remaining = np.setdiff1d(
            features, np.setdiff1d(self._wording(classes), self._wording([but]))
        )
        return Ragged.of_sizes(remaining, [len(remaining)])

    def fit(self, examples: Examples, penalty: float = 1e-5) -> None:
        """Minimise the log loss with an L2 penalty using full-batch Adam."""
        features, classes = self._prepare(examples)
        by_feature = Ragged.of_sizes(
            features.owners[np.argsort(features.values, kind="stable")],
            np.bincount(features.values, minlength=len(self._ngrams)),
        )
        targets = np.eye(len(self.families), dtype=np.float32)[classes]
        moment1 = moment2 = 0
        for step in range(1, TRAINING_STEPS + 1):
            errors = (self.probabilities(features) - targets) / len(classes)
            grad = (
                by_feature.holding(errors[by_feature.values]).sums()
                + penalty * self._weights
            )
            grad = np.vstack([grad, errors.sum(axis=0)])
            moment1 = 0.9 * moment1 + 0.1 * grad
            moment2 = 0.99 * moment2 + 0.01 * grad**2
            update = (
                0.2
                * moment1
                / (1 - 0.9**step)
                / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-4)
            )
            self._weights -= update[:-1]
            self._intercepts -= update[-1]

    def calibrate(self, held_out: Examples) -> None:
        """Grid-search the temperature and "unknown" bias to minimise the log loss on `held_out`."""
        features, classes = self._prepare(held_out)
        logits = self._logits(features)
        is_unknown = np.arange(len(self.families)) == UNKNOWN

        def loss(params: tuple[float, float]) -> float:
            temperature, bias = params
            probs = _softmax(logits / temperature + bias * is_unknown)
            true_class_probs = probs[np.arange(len(classes)), classes]
            return -np.log(true_class_probs + 1e-12).mean()

        temperature, bias = min(
            product(np.geomspace(0.5, 4, 7), np.linspace(-3, 3, 13)), key=loss
        )
        self._weights /= temperature
        self._intercepts[:] = self._intercepts / temperature + bias * is_unknown

    def _closest(self, features: np.ndarray, allowed: np.ndarray) -> tuple[int, float]:
        sizes = self._templates.sizes
        scores = (
            self._templates.where(np.isin(self._templates.values, features)).sizes
            / sizes
        )
        best = np.lexsort((sizes, scores, allowed))[-1]
        return self._template_class[best], scores[best] * allowed[best]

    def _wording(self, classes: list[int]) -> np.ndarray:
        return self._notices.take(
            np.flatnonzero(np.isin(self._template_class, classes))
        ).values

    def _prepare(self, examples: Examples) -> tuple[Ragged, np.ndarray]:
        paragraphs, classes = zip(*examples)
        return self.features(list(paragraphs)), np.array(classes)

    def _logits(self, features: Ragged) -> np.ndarray:
        return (
            features.holding(self._weights[features.values]).sums() + self._intercepts
        )

    def _ngram_codes(self, paragraphs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the paragraph index and integer code of every n-gram of in-vocabulary words.

        A code has one digit per word, in base `len(self._words) + 1`.
        """
        words = split_words(paragraphs, LOWERCASE_NO_PUNCTUATION_TABLE)
        word_ids = (find(self._words, hash_strings(words.distinct)) + 1)[
            words.indexes.values
        ]
        ends = np.flatnonzero(word_ids)
        row_ids = np.searchsorted(words.indexes.offsets, ends, side="right") - 1
        ngrams = [(row_ids, word_ids[ends])]
        for _ in range(1, MAX_NGRAM_LENGTH):
            row_ids, codes = ngrams[-1]
            next_word_ids = word_ids.take(ends + 1, mode="clip")
            can_extend = (next_word_ids > 0) & (
                ends + 1 < words.indexes.offsets[row_ids + 1]
            )
            ends = ends[can_extend] + 1
            extended = codes * (len(self._words) + 1) + next_word_ids
            ngrams.append((row_ids[can_extend], extended[can_extend]))
        return tuple(map(np.concatenate, zip(*ngrams)))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
