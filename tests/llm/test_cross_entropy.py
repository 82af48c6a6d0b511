from collections import Counter
from math import log2
from statistics import median

import pytest

from galewatch.llm import queries
from galewatch.llm.cross_entropy import cross_entropy_difference
from tests.llm.corpus import documents, edge_case_rows, generate_text


def reference_token_scores(texts, in_target, order, prior_weight=100):
    """Compute per-token scores with pure-Python target and background n-gram models."""
    doc_words = [(text or "").encode().lower().split() for text in texts]
    target_word_counts = Counter(
        word
        for words, is_target in zip(doc_words, in_target)
        if is_target
        for word in words
    )

    def extract_ngrams(words):
        normalized = [
            word if target_word_counts[word] > 1 else "unknown" for word in words
        ]
        tokens = ["edge"] * order + normalized + ["edge"]
        ends = range(order + 1, len(tokens) + 1)
        return [
            [tuple(tokens[end - n : end]) for n in range(order + 1)] for end in ends
        ]

    doc_ngrams = list(map(extract_ngrams, doc_words))
    doc_counts = [
        Counter(ngram for token in tokens for ngram in token) for tokens in doc_ngrams
    ]
    background, target = Counter(), Counter()
    for counts, is_target in zip(doc_counts, in_target):
        background.update(counts)
        target.update(counts if is_target else {})

    def compute_surprisal(token, doc_idx, model, in_model, n_texts):
        def count(ngram):
            return model[ngram] - in_model * doc_counts[doc_idx][ngram]

        scale = (target[()] - in_target[doc_idx] * doc_counts[doc_idx][()]) / max(
            count(()), 1
        )
        probability = background[token[1]] / background[()]
        for ngram in token[1:]:
            context_count = (
                n_texts - in_model if ngram[-2:-1] == ("edge",) else count(ngram[:-1])
            )
            probability = (scale * count(ngram) + prior_weight * probability) / (
                scale * context_count + prior_weight
            )
        return -log2(probability)

    return [
        [
            compute_surprisal(
                token, doc_idx, target, in_target[doc_idx], sum(in_target)
            )
            - compute_surprisal(token, doc_idx, background, True, len(texts))
            for token in tokens
        ]
        for doc_idx, tokens in enumerate(doc_ngrams)
    ]


@pytest.mark.parametrize("order", [1, 3])
def test_token_scores_match_reference(spark, order):
    texts, ids = edge_case_rows()
    texts, ids = texts + [generate_text(n, 50, 9 + n) for n in range(30)], [
        *ids,
        *range(100, 130),
    ]
    target_ids = [1, 4, 99, 99, None, 777, *range(100, 112)]
    target_df = documents(spark, [None] * len(target_ids), target_ids)
    scored = cross_entropy_difference(
        documents(spark, texts, ids),
        target_df,
        order,
        per_token=True,
        block_bytes=50_000,
    ).collect()

    in_target = [doc_id is not None and doc_id in target_ids for doc_id in ids]
    expected = dict(zip(ids, reference_token_scores(texts, in_target, order)))
    assert Counter((row.doc_id, row.in_target) for row in scored) == Counter(
        zip(ids, in_target)
    )
    for row in scored:
        assert row.token_scores[:500] == pytest.approx(
            expected[row.doc_id][:500], abs=1e-4
        )
        assert row.score == pytest.approx(sum(expected[row.doc_id]) / row.n_tokens)


def test_empty_target_scores_zero_and_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, ["a b", None])
    empty_df = documents(spark, [])
    assert [
        row.score for row in cross_entropy_difference(docs_df, empty_df).collect()
    ] == [0, 0]
    assert cross_entropy_difference(empty_df, docs_df).collect() == []


def test_high_quality_sample_documents_score_lower_than_low_quality(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    scored = (
        queries.target_similarity_scores(spark, sample_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    high_quality, low_quality = (
        [row.score for row in scored if row.quality == label] for label in (1, 0)
    )
    assert median(high_quality) < median(low_quality)
