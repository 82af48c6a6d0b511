"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

One n-gram model is trained on the target documents and a background model on all documents. Both
use the same order, smoothing and vocabulary, and background counts are scaled to the size of the
target, so the difference in loss reflects style rather than the amount of training data.

Every n-gram of every document is counted. The models are never collected on a single node; each
block of documents fetches only the counts it needs.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galewatch.llm.arrays import Ragged, splitmix64
from galewatch.llm.tally import (
    BLOCK_BYTES,
    MESSAGE_SCHEMA,
    DistributedCounter,
    assign_blocks,
)
from galewatch.llm.texts import encode_utf8
from galewatch.llm.words import (
    LOWERCASE_TABLE,
    EncodedWords,
    hash_strings,
    ngram_hashes,
    split_words,
)

# Sentinel hashes for an out-of-vocabulary word, a document boundary, and the empty n-gram.
_UNKNOWN, _EDGE, _ANY = splitmix64(np.arange(1, 4))

_SCORES_SCHEMA = (
    "doc_id long, in_target boolean, n_tokens long, n_unknown long, target_bits double, "
    "background_bits double, score double"
)


def cross_entropy_difference(
    documents: DataFrame,
    target_ids: DataFrame,
    order: int = 2,
    min_count: int = 2,
    prior_weight: float = 100.0,
    per_token: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each document. A lower `score` means it is more similar to those in `target_ids`.

    Text is split on whitespace, A-Z is lowercased, and an end-of-text token is appended. The
    vocabulary contains words that occur at least `min_count` times in the target; `n_unknown`
    counts out-of-vocabulary words. Each order is smoothed toward the next lower one by a Dirichlet
    prior with `prior_weight` pseudo-counts, and the lowest toward the corpus word frequencies.
    Scoring is leave-one-out: a document's own n-grams are excluded from the counts, so target
    documents have no advantage.

    `target_bits` and `background_bits` are the mean losses per token, and `score` is their
    difference. If `per_token` is set, `token_scores` lists that difference for every token.

    Null or empty text yields only the end-of-text token. Every input row, including duplicates, is
    counted and produces one output row. A null `doc_id` is never in the target, and target IDs are
    deduplicated. If the target is empty, every score is 0. Empty input gives empty output.
    """
    if order < 1 or prior_weight <= 0:
        raise ValueError("The order and the prior's weight must be positive")
    doc_id = F.col("doc_id").cast("long")
    # Union in the target IDs as marker rows with null text to avoid joining the document texts.
    markers = (
        target_ids.select(doc_id).dropna().distinct().withColumn("text", F.lit(None))
    )
    rows = documents.select(doc_id, encode_utf8("text").alias("text")).union(markers)
    blocks, num_blocks = assign_blocks(rows, block_bytes)
    counter = DistributedCounter(num_blocks, key_bits=44, counters=2)
    scorer = _CrossEntropyScorer(counter, order, min_count, prior_weight, per_token)

    by_block = blocks.groupBy("block")
    word_counts = counter.answer(
        by_block.applyInArrow(lambda block: scorer.count_words(block), MESSAGE_SCHEMA)
    )
    ngram_counts = counter.answer(
        by_block.cogroup(word_counts.groupBy("block")).applyInArrow(
            lambda block, counts: scorer.count_ngrams(block, counts), MESSAGE_SCHEMA
        )
    )
    all_counts = word_counts.withColumn("of_words", F.lit(True)).union(
        ngram_counts.select("*", F.lit(False))
    )
    return by_block.cogroup(all_counts.groupBy("block")).applyInArrow(
        lambda block, counts: scorer.score(block, counts),
        _SCORES_SCHEMA + (", token_scores array<float>" if per_token else ""),
    )


@dataclass(frozen=True)
class _CrossEntropyScorer:
    """Implements the three passes over a block. Counter 0 is the background, 1 is the target."""

    tally: DistributedCounter
    order: int
    min_count: int
    prior_weight: float
    per_token: bool

    def count_words(self, block: pa.Table) -> pa.Table:
        _, in_target, words = _parse_block(block)
        hashes = words.hashes()
        return self.tally.report(block, hashes.values, in_target[hashes.owners])

    def count_ngrams(self, block: pa.Table, word_counts: pa.Table) -> pa.Table:
        _, in_target, words = _parse_block(block)
        tokens = self._tokens(words, word_counts)
        target_mask = np.tile(in_target[tokens.owners], self.order + 1)
        return self.tally.report(block, self._ngrams(tokens), target_mask)

    def score(self, block: pa.Table, counts: pa.Table) -> pa.Table:
        doc_ids, in_target, words = _parse_block(block)
        tokens = self._tokens(words, counts.filter(pc.field("of_words")))
        totals = self.tally.totals(counts.filter(~pc.field("of_words")))
        background_loss, target_loss = self._losses(tokens, in_target, totals)
        target_bits = tokens.holding(target_loss).sums() / tokens.sizes
        background_bits = tokens.holding(background_loss).sums() / tokens.sizes
        columns = {
            "doc_id": doc_ids,
            "in_target": in_target,
            "n_tokens": tokens.sizes,
            "n_unknown": tokens.where(tokens.values == _UNKNOWN).sizes,
            "target_bits": target_bits,
            "background_bits": background_bits,
            "score": target_bits - background_bits,
        }
        if self.per_token:
            columns["token_scores"] = tokens.holding(
                np.float32(target_loss - background_loss)
            ).to_lists()
        return pa.table(columns)

    def _tokens(self, words: EncodedWords, word_counts: pa.Table) -> Ragged:
        hashes = hash_strings(words.distinct)
        target_counts = self.tally.totals(word_counts)[self.tally.cells(hashes)[1], 1]
        token_hashes = np.where(target_counts >= self.min_count, hashes, _UNKNOWN)
        word_indices = words.indexes
        with_eos = np.insert(
            token_hashes[word_indices.values], word_indices.offsets[1:], _EDGE
        )
        return Ragged.of_sizes(with_eos, word_indices.sizes + 1)

    def _ngrams(self, tokens: Ragged) -> np.ndarray:
        """Hash the n-gram ending at each token, for every n from 0 through `order`."""
        ngrams = [np.full(len(tokens.values), _ANY)]
        for context_size in range(self.order):
            padded = np.insert(
                tokens.values, np.repeat(tokens.offsets[:-1], context_size), _EDGE
            )
            padded_rows = Ragged.of_sizes(padded, tokens.sizes + context_size)
            ngrams.append(ngram_hashes(padded_rows, context_size + 1).values)
        return np.concatenate(ngrams)

    def _losses(
        self, tokens: Ragged, in_target: np.ndarray, totals: np.ndarray
    ) -> np.ndarray:
        """Compute the per-token loss in bits under the background and target models."""
        cells_by_order = self.tally.cells(self._ngrams(tokens))[1].reshape(
            self.order + 1, -1
        )
        doc_indices = tokens.owners
        in_model = np.stack([np.ones(len(doc_indices), bool), in_target[doc_indices]])

        def get_leave_one_out_counts(cells: np.ndarray) -> np.ndarray:
            keys = doc_indices * len(totals) + cells
            _, inverse, in_doc_counts = np.unique(
                keys, return_inverse=True, return_counts=True
            )
            return totals[cells].T - in_doc_counts[inverse] * in_model

        context_counts = get_leave_one_out_counts(cells_by_order[0])
        scale = context_counts[1] / context_counts.clip(min=1)
        probability = totals[cells_by_order[1], 0] / totals[cells_by_order[0], 0]
        eos_counts = None
        for cells in cells_by_order[1:]:
            counts = get_leave_one_out_counts(cells)
            probability = (scale * counts + self.prior_weight * probability) / (
                scale * context_counts + self.prior_weight
            )
            # Each n-gram is the next token's context. Start-of-text counts equal end-of-text counts.
            if eos_counts is None:
                eos_counts = counts[:, tokens.offsets[1:] - 1]
            context_counts = np.roll(counts, 1, axis=1)
            context_counts[:, tokens.offsets[:-1]] = eos_counts
        return -np.log2(probability)


def _parse_block(block: pa.Table) -> tuple[pa.ChunkedArray, np.ndarray, EncodedWords]:
    """Return a block's document IDs, target membership mask, and encoded words."""
    is_marker = pc.field("text").is_null()
    documents = block.filter(~is_marker)
    target_ids = block.filter(is_marker)["doc_id"]
    in_target = pc.is_in(documents["doc_id"], target_ids).to_numpy().astype(bool)
    return (
        documents["doc_id"],
        in_target,
        split_words(documents["text"].to_pylist(), LOWERCASE_TABLE),
    )
