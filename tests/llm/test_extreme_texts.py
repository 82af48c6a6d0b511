"""Test every text operator on synthetic corpora with no words or very long character runs."""

from collections import Counter
from math import isfinite

import pytest

from galewatch.llm import queries
from galewatch.llm.byte_bpe import Vocabulary, encode_documents, read_ranks
from galewatch.llm.cross_entropy import cross_entropy_difference
from galewatch.llm.jaccard_join import find_near_duplicate_groups
from galewatch.llm.licenses import scan_licenses, train_classifier
from galewatch.llm.texts import resolve_vocabulary_path
from galewatch.llm.toxicity import flag_toxic
from tests.llm.corpus import documents
from tests.llm.test_jaccard_join import brute_force_jaccard_join
from tests.llm.test_packing import reference_token_ids
from tests.llm.test_toxicity import labels

# Exceeds the one-million-step limit of backtracking regex engines.
RUN_LENGTH = 1_100_000

EDGE_CASE_CORPORA = {
    "null": [None, None],
    "wordless": [None, "", " \t\r\n"],
    "unbroken": [
        "a" + "\n" * RUN_LENGTH + "b",
        "\t " * (RUN_LENGTH // 2),
        "x" * RUN_LENGTH,
        "漢字" * 50_000,
        "a b",
    ],
}


@pytest.fixture(scope="module", params=EDGE_CASE_CORPORA)
def texts(request):
    return EDGE_CASE_CORPORA[request.param]


@pytest.fixture(scope="module")
def corpus(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("extreme") / "documents.parquet")
    documents(spark, texts).write.parquet(path)
    return spark.read.parquet(path)


def collect_column(df, column_name):
    return [value for _, value in sorted(df.select("doc_id", column_name).collect())]


def word_counts(texts):
    return [len((text or "").encode().split()) for text in texts]


def test_quality_rules_count_every_word(corpus, texts):
    assert collect_column(queries.evaluate_quality(corpus), "n_words") == word_counts(
        texts
    )


def test_packing_preserves_token_counts(corpus, texts):
    counts_df = (
        queries.build_packed_pieces(corpus)
        .groupBy("doc_id")
        .sum("length")
        .toDF("doc_id", "tokens")
    )
    assert collect_column(counts_df, "tokens") == list(
        map(len, reference_token_ids(texts))
    )


def test_byte_bpe_round_trips(corpus, texts):
    vocabulary = Vocabulary(read_ranks(resolve_vocabulary_path(queries.BYTE_RANKS)))
    decoded = collect_column(
        encode_documents(corpus, vocabulary, round_trip=True), "decoded"
    )
    assert decoded == [(text or "").encode() for text in texts]


def test_toxicity_model_trains_and_scores_every_document(spark, corpus, texts):
    scores = collect_column(
        flag_toxic(corpus, labels(spark, [(0, 1), (1, 0), (2, 0)])), "score"
    )
    assert len(scores) == len(texts) and all(0 <= score <= 1 for score in scores)


def test_language_model_scores_are_finite(corpus, texts):
    scored = sorted(
        cross_entropy_difference(corpus, corpus.where("doc_id = 0")).collect()
    )
    assert [row.n_tokens - 1 for row in scored] == word_counts(texts)
    assert all(isfinite(row.score) for row in scored)


def test_no_licenses_are_detected(corpus, texts):
    assert collect_column(
        scan_licenses(corpus, train_classifier(corpus)), "licenses"
    ) == [[]] * len(texts)


def test_duplicate_groups_match_brute_force(corpus, texts):
    actual = Counter(map(tuple, find_near_duplicate_groups(corpus).collect()))
    assert actual == brute_force_jaccard_join(texts, range(len(texts)))
