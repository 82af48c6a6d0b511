"""A small convolutional text classifier in NumPy, based on Kim (2014).

A word's vector is the sum of the hashed embeddings of the word and its prefixes, so inflected
forms share parameters. Filters of several widths are convolved over the vectors. Each keeps its
largest activations (k-max pooling, Kalchbrenner et al., 2014), which distinguishes an isolated word
from a recurring pattern at any text length. A logistic output layer combines the pooled values.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from galewatch.llm.arrays import (
    Ragged,
    slice_by_size,
    splitmix64,
    run_start_mask,
    prefix_sums,
)
from galewatch.llm.texts import SLICE_BYTES
from galewatch.llm.words import (
    LOWERCASE_NO_PUNCTUATION_TABLE,
    hash_strings,
    split_words,
)

HASH_BITS = 22
STEM_LENGTHS = (3, 4, 5, 6, 7)

# Number of words convolved at once, which bounds memory usage for very long texts.
STEP_WORDS = 2**15


@dataclass(frozen=True)
class TextCnnConfig:
    """Network architecture and training hyperparameters.

    Every hash bucket seen in training has a trainable embedding. Association with the positive
    class only affects initialisation: an embedding starts away from zero if its G statistic reaches
    `least_association` and its log odds ratio reaches `least_log_odds`. Each text contributes at
    most `forms_per_text` distinct words to a stem's count.

    Embeddings are updated by SGD at `embedding_rate` with an L2 penalty. Rare words therefore get
    small updates, which prevents the network from using them to memorise training texts.
    """

    least_association: float = 15.0
    least_log_odds: float = 2.5
    forms_per_text: int = 6
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 4
    maxima: int = 3
    steps: int = 400
    batch_size: int = 64
    learning_rate: float = 0.02
    weight_decay: float = 0.05
    embedding_rate: float = 0.5
    embedding_penalty: float = 1e-3
    seed: int = 0


@dataclass(frozen=True)
class Windows:
    """Texts encoded as word ids (`words`), with each word's embedding row indices (`rows`).

    A window starts at each word. Texts are left-padded so no window contains words from two texts.
    """

    words: Ragged
    rows: np.ndarray

    @classmethod
    def joined(cls, parts: list["Windows"]) -> "Windows":
        """Concatenate the texts of all parts, preserving order."""
        offsets = prefix_sums([len(part.rows) for part in parts]).tolist()
        words = Ragged.of_sizes(
            np.concatenate(
                [part.words.values + offset for part, offset in zip(parts, offsets)]
            ),
            np.concatenate([part.words.sizes for part in parts]),
        )
        return cls(words, np.concatenate([part.rows for part in parts]))

    def take(self, text_indices: np.ndarray) -> "Windows":
        """Select texts by index, dropping unused words."""
        words = self.words.take(text_indices)
        used_ids, remapped_ids = np.unique(words.values, return_inverse=True)
        return Windows(words.holding(remapped_ids), self.rows[used_ids])

    def at(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return word ids for the windows at `starts`, wrapping into the first text's padding."""
        return self.words.values.take(starts[:, None] + np.arange(width), mode="wrap")


def hash_words(texts: list[bytes]) -> tuple[Ragged, np.ndarray]:
    """Return each text's word ids and a table of hash buckets for each word and its stems."""
    lowered = pc.utf8_lower(pa.array(texts, pa.binary()).view(pa.string()))
    cleaned = pc.replace_substring_regex(lowered, r"[^\pL\pM\pN\x00-\x7f]", " ")
    words = split_words(
        cleaned.view(pa.binary()).to_pylist(), LOWERCASE_NO_PUNCTUATION_TABLE
    )
    vocabulary = words.distinct.view(pa.string())
    hashes = [splitmix64(hash_strings(vocabulary))]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(vocabulary, 0, length).dictionary_encode()
        hashes.append(
            splitmix64(hash_strings(stems.dictionary) + np.uint64(length))[
                stems.indices
            ]
        )
    return words.indexes, (np.column_stack(hashes) >> np.uint64(64 - HASH_BITS)).astype(
        np.int32
    )


class TextCnn:
    """A text CNN with one embedding per entry of `buckets`, initialised from `log_odds`.

    Buckets not seen in training cannot be learned, so they all share a zero embedding.
    """

    def __init__(
        self,
        buckets: np.ndarray,
        log_odds: np.ndarray,
        config: TextCnnConfig = TextCnnConfig(),
    ):
        self.buckets, self.settings = buckets, config
        self._row_of_bucket = np.zeros(2**HASH_BITS, np.min_scalar_type(len(buckets)))
        self._row_of_bucket[buckets] = np.arange(1, len(buckets) + 1)
        self._reach = max(config.widths)
        widths = np.repeat(config.widths, config.filters)
        # All filters share one tensor; narrower filters are masked to zero beyond their width.
        self._in_width = (np.arange(self._reach)[:, None, None] < widths).astype(
            np.float32
        )

        normal = np.random.default_rng(config.seed).normal
        embeddings = normal(0, 0.02, (len(buckets) + 1, config.dimensions))
        embeddings[0], embeddings[1:, 0] = 0, log_odds
        kernels = normal(0, 0.1, (self._reach, config.dimensions, len(widths)))
        kernels[:, 0] += 0.5
        weights = {
            "embeddings": embeddings,
            "kernels": kernels * self._in_width,
            "biases": -np.tile(np.linspace(0, 1, config.filters), len(config.widths)),
            "output": np.full((config.maxima, len(widths)), 0.1),
            "intercept": np.array([-3.0]),
        }
        self.weights = {
            name: value.astype(np.float32) for name, value in weights.items()
        }

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Return the positive-class probability of each text."""
        return self._forward(self.windows(texts))[0]

    def windows(self, texts: list[bytes]) -> Windows:
        """Encode and pad texts into convolution windows."""
        words, buckets = hash_words(texts)
        rows = np.vstack(
            [self._row_of_bucket[buckets], np.zeros(buckets.shape[1], np.uint8)]
        )
        pad_size = self._reach - 1
        padded = np.insert(
            words.values, np.repeat(words.offsets[:-1], pad_size), len(buckets)
        )
        return Windows(Ragged.of_sizes(padded, words.sizes + pad_size), rows)

    def fit(
        self, windows: Windows, labels: np.ndarray, sample_weights: np.ndarray
    ) -> None:
        """Minimise the weighted log loss on class-balanced mini-batches.

        Embeddings are optimised with plain SGD, and all other weights with AdamW.
        """
        config = self.settings
        rng = np.random.default_rng(self.settings.seed)
        sampling_probs = 1 / np.bincount(labels)[labels]
        sampling_probs /= sampling_probs.sum()
        loss_weights = (
            sample_weights / sample_weights.sum() / sampling_probs / config.batch_size
        )
        dense_weights = {
            name: value for name, value in self.weights.items() if name != "embeddings"
        }
        embeddings = self.weights["embeddings"]
        first_moments = {
            name: np.zeros_like(value) for name, value in dense_weights.items()
        }
        second_moments = {
            name: np.zeros_like(value) for name, value in dense_weights.items()
        }
        for step in range(1, config.steps + 1):
            batch = rng.choice(len(labels), config.batch_size, p=sampling_probs)
            grads = self.gradients(
                windows.take(batch), labels[batch], loss_weights[batch]
            )
            lr_scale = 1 - (step - 1) / config.steps
            embeddings *= (
                1 - lr_scale * config.embedding_rate * config.embedding_penalty
            )
            embeddings -= lr_scale * config.embedding_rate * grads["embeddings"]
            lr = config.learning_rate * lr_scale
            for name, weight in dense_weights.items():
                first_moments[name] += 0.1 * (grads[name] - first_moments[name])
                second_moments[name] += 0.01 * (grads[name] ** 2 - second_moments[name])
                denominator = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-4
                update = first_moments[name] / (1 - 0.9**step) / denominator
                weight -= lr * (update + config.weight_decay * weight)

    def gradients(
        self, windows: Windows, labels: np.ndarray, sample_weights: np.ndarray
    ) -> dict:
        """Return the gradients of the weighted log loss. Only pooled windows contribute."""
        weights = self.weights
        probs, pooled, window_indices = self._forward(windows)
        logit_grads = (probs - labels) * sample_weights
        text_idx, rank, filter_idx = np.nonzero(pooled)
        activation_grads = np.zeros((len(text_idx), pooled.shape[2]), np.float32)
        activation_grads[np.arange(len(text_idx)), filter_idx] = (
            logit_grads[text_idx] * weights["output"][rank, filter_idx]
        )
        rows = windows.rows[
            windows.at(window_indices[text_idx, rank, filter_idx], self._reach)
        ]
        vector_grads = np.tensordot(activation_grads, weights["kernels"], (1, 2))
        embedding_grads = np.zeros_like(weights["embeddings"])
        np.add.at(embedding_grads, rows, vector_grads[:, :, None])
        embedding_grads[0] = 0
        return {
            "embeddings": embedding_grads,
            "kernels": np.tensordot(self._vectors(rows), activation_grads, (0, 0))
            * self._in_width,
            "biases": activation_grads.sum(axis=0) * (weights["biases"] <= 0),
            "output": np.tensordot(logit_grads, pooled, 1),
            "intercept": logit_grads.sum(keepdims=True),
        }

    def _vectors(self, rows: np.ndarray) -> np.ndarray:
        embeddings = self.weights["embeddings"]
        return sum(
            embeddings.take(rows[..., feature], axis=0)
            for feature in range(rows.shape[-1])
        )

    def _forward(self, windows: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's probability, pooled activations and their window indices."""
        weights = self.weights
        num_windows = len(windows.words.values)
        word_vectors = self._vectors(windows.rows)
        activations = np.empty((len(weights["biases"]), num_windows), np.float32)
        for chunk in slice_by_size(np.ones(num_windows, np.int8), STEP_WORDS):
            words = windows.at(np.arange(chunk.start, chunk.stop), self._reach)
            vectors = word_vectors.take(words, axis=0)
            activations[:, chunk] = np.tensordot(
                weights["kernels"], vectors, ((0, 1), (1, 2))
            )
        # Biases are clipped to at most 0, so a window of zero vectors never activates a filter.
        activations += weights["biases"].clip(max=0)[:, None]
        pooled, window_indices = _k_max_pool(
            activations, windows.words, self.settings.maxima
        )
        logits = np.tensordot(pooled, weights["output"], 2) + weights["intercept"]
        return np.exp(-np.logaddexp(0, -logits)), pooled, window_indices


def train(
    texts: list[bytes],
    labels: np.ndarray,
    sample_weights: np.ndarray,
    config: TextCnnConfig = TextCnnConfig(),
) -> TextCnn:
    """Train a model on texts labelled 0 or 1. If a class is missing, all texts score the same."""
    chunks = slice_by_size(np.array([len(text) for text in texts]), SLICE_BYTES)
    counts = np.zeros((2, 2**HASH_BITS), np.int32)
    for chunk in chunks:
        text_idx, buckets = _find_bucket_occurrences(
            texts[chunk], config.forms_per_text
        )
        np.add.at(
            counts.ravel(),
            (labels[chunk][text_idx] << HASH_BITS) + buckets,
            np.int32(1),
        )
    model = TextCnn(*_compute_bucket_log_odds(counts, config), config)
    if texts:
        windows = Windows.joined([model.windows(texts[chunk]) for chunk in chunks])
        model.fit(windows, labels, sample_weights)
    return model


def _find_bucket_occurrences(
    texts: list[bytes], max_forms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (text index, bucket) pairs, once per distinct word and at most `max_forms` times."""
    words, buckets = hash_words(texts)
    stride = len(buckets) + 1
    occurrences = np.sort(words.owners * stride + words.values)
    text_idx, word_idx = np.divmod(occurrences[run_start_mask(occurrences)], stride)
    pairs = np.sort((text_idx << HASH_BITS)[:, None] + buckets[word_idx], axis=None)
    excess_indices = np.flatnonzero(pairs[max_forms:] == pairs[:-max_forms]) + max_forms
    return np.divmod(np.delete(pairs, excess_indices), 2**HASH_BITS)


def _compute_bucket_log_odds(
    counts: np.ndarray, config: TextCnnConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return observed buckets, with log odds ratio / 4 for strongly positive ones and 0 otherwise."""
    prior = (counts[1].sum() + 1) / (counts.sum() + 2)
    buckets = np.flatnonzero(counts.any(axis=0))
    negative, positive = counts[:, buckets]
    total = negative + positive
    g_statistic = 2 * positive * np.log(positive.clip(min=1) / (total * prior))
    g_statistic += 2 * negative * np.log(negative.clip(min=1) / (total * (1 - prior)))
    log_odds = np.log((positive / prior + 1) / (negative / (1 - prior) + 1))
    is_significant = (log_odds >= config.least_log_odds) & (
        g_statistic >= config.least_association
    )
    return buckets, np.where(is_significant & (positive > 1), log_odds / 4, 0)


def _k_max_pool(
    activations: np.ndarray, windows: Ragged, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` positive activations and their window indices, by text, rank and filter."""
    pooled = np.zeros((len(windows), k, len(activations)))
    window_indices = np.zeros(pooled.shape, np.int64)
    non_empty = np.flatnonzero(windows.sizes)
    for filter_idx, activation in enumerate(activations):
        # Non-negative floats sort like their bit patterns, so the low 32 bits can hold the index.
        packed = activation.clip(min=0).view(np.int32).astype(np.int64) << 32
        packed |= np.arange(len(activation))
        for rank in range(k):
            maxima = np.maximum.reduceat(packed, windows.offsets[non_empty])
            window_indices[non_empty, rank, filter_idx] = argmax = maxima & 0xFFFFFFFF
            pooled[non_empty, rank, filter_idx] = (
                (maxima >> 32).astype(np.int32).view(np.float32)
            )
            packed[argmax] = argmax
    return pooled, window_indices
