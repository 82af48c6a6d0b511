"""Tests for the token fertility quality filter. The low-quality texts are synthetic."""

import re
from array import array
from collections import Counter
from math import log2

import pytest
import sentencepiece
from hypothesis import given, settings, strategies

from galewatch.llm import fertility, queries
from galewatch.llm.byte_bpe import Vocabulary, read_ranks
from galewatch.llm.texts import resolve_vocabulary_path
from tests.llm.corpus import documents, edge_case_rows, generate_text, tricky_texts
from tests.llm.test_byte_bpe import make_tiktoken_encoder


@pytest.fixture(scope="module")
def tools():
    sp_model = sentencepiece.SentencePieceProcessor(
        model_file=resolve_vocabulary_path(queries.PIECE_MODEL)
    )
    ranks = read_ranks(resolve_vocabulary_path(queries.BYTE_RANKS))
    compute_metrics = fertility._build_metrics_fn(
        sp_model.serialized_model_proto(), ranks
    )
    return compute_metrics, sp_model, make_tiktoken_encoder(ranks)


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0d]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        base_failed,
    )


@settings(deadline=None, max_examples=200)
@given(
    texts=strategies.lists(
        tricky_texts | strategies.text("a# \n"), min_size=1, max_size=3
    )
)
def test_metrics_match_whole_text_reference(tools, texts):
    compute_metrics, sp_model, tiktoken_encode = tools
    for text, actual in zip(
        texts, zip(*compute_metrics([text.encode() for text in texts]))
    ):
        tokens = sp_model.encode(text, out_type=str)
        n = max(len(tokens), 1)
        n_fallback = sum(
            bool(re.fullmatch("<0x(?!09|0A|0D)..>", token)) for token in tokens
        )
        entropy = -sum(
            count / n * log2(count / n) for count in Counter(tokens).values()
        )
        rates = (
            len(text) / n,
            len(text) / len(tiktoken_encode(" " + text)),
            n_fallback / n,
            entropy,
        )
        assert actual[:-1] == pytest.approx(
            (*reference_counts(text)[:-1], len(tokens), *rates)
        )


def test_pre_splitting_preserves_token_counts(tools, monkeypatch):
    monkeypatch.setattr(fertility, "LONGEST_SPLIT_BY_TIKTOKEN", 0)
    count_tokens = fertility._build_byte_token_counter(
        read_ranks(resolve_vocabulary_path(queries.BYTE_RANKS))
    )
    *_, tiktoken_encode = tools

    @settings(deadline=None, max_examples=300)
    @given(tricky_texts)
    def check_token_count(text):
        assert count_tokens(text) == len(tiktoken_encode(text))

    check_token_count()


def test_run_of_over_a_million_spaces_is_not_truncated(spark):
    padded = generate_text(1, 60) + " " * 1_100_000 + generate_text(2, 60)
    [row] = queries.evaluate_quality(documents(spark, [padded])).collect()
    assert row.n_words == 120 and not row.base_failed
    [ids] = Vocabulary(read_ranks(resolve_vocabulary_path(queries.BYTE_RANKS))).encode(
        [f" {padded}".encode()]
    )
    assert row.chars_per_byte_token == len(padded) / len(array("i", ids))


def test_bands_are_per_language_with_script_fallback(spark):
    def generate_high_fertility_text(seed):
        return " ".join(
            generate_text(seed, 60, 10**6)
            .translate(str.maketrans("tnrsl", "qxzjk"))
            .split()
        )

    uppercase_text = "!! ".join(generate_text(0, 200).upper().split())
    cases = [
        *((generate_text(n, 200), "plain", True) for n in range(60)),
        *((generate_high_fertility_text(n), "dense", True) for n in range(30)),
        (generate_high_fertility_text(99), "plain", False),
        (uppercase_text, "plain", False),
        (generate_text(98, 200).replace("a", ""), "plain", False),
        (uppercase_text.replace("E", ""), None, False),
        (generate_text(97, 200), "rare", True),
        (
            generate_text(96, 200).translate(str.maketrans("tnrslaeio", "τνρσλαειο")),
            None,
            True,
        ),
    ]
    texts, langs, expected_kept = map(list, zip(*cases))
    results = sorted(
        queries.evaluate_quality(documents(spark, texts, langs=langs)).collect()
    )
    assert [row.kept for row in results] == expected_kept
    assert "fallback_share" in results[-4].out_of_band and results[-1].script == "GREEK"


def test_menus_are_rejected_at_every_length_and_prose_is_kept(spark):
    lengths = (100, 400, 2000)
    clean = [
        generate_text(n_words + n, n_words) for n_words in lengths for n in range(40)
    ]
    clean += [generate_text(1, 50), generate_text(2, 20_000)]
    menus = [
        " | ".join(generate_text(3, n_words * 2 // 3).split()) for n_words in lengths
    ]
    results = sorted(
        queries.evaluate_quality(documents(spark, menus + clean)).collect()
    )
    assert all("token_entropy" in row.out_of_band for row in results[: len(menus)])
    assert [row.kept for row in results] == [False] * len(menus) + [True] * len(clean)


def test_duplicates_do_not_skew_entropy_band_for_their_length(spark):
    clean = [generate_text(n, int(100 * 2 ** (n / 150))) for n in range(450)]
    duplicates = [" | ".join(generate_text(0, 200).split())] * 100
    results = sorted(
        queries.evaluate_quality(documents(spark, duplicates + clean)).collect()
    )
    entropy_flags = ["token_entropy" in row.out_of_band for row in results]
    assert entropy_flags == [True] * len(duplicates) + [False] * len(clean)


def test_edge_case_rows_are_evaluated_and_empty_input_returns_no_rows(spark):
    texts, ids = edge_case_rows()
    results = (
        queries.evaluate_quality(documents(spark, texts, ids))
        .select("doc_id", "kept")
        .collect()
    )
    has_min_words = [len((text or "").split()) >= 50 for text in texts]
    assert Counter(map(tuple, results)) == Counter(zip(ids, has_min_words))
    assert queries.evaluate_quality(documents(spark, [])).collect() == []


def test_keeps_high_quality_and_rejects_most_low_quality_sample_documents(
    spark, sample_dir
):
    texts = dict(
        queries.read_table(spark, sample_dir, "documents")["doc_id", "text"].collect()
    )
    quality = dict(
        queries.read_table(spark, sample_dir, "labels")["doc_id", "quality"].collect()
    )
    results = queries.quality_verdicts(spark, sample_dir).collect()
    assert {row[0]: row[1:7] for row in results} == {
        doc_id: reference_counts(text) for doc_id, text in texts.items()
    }
    outcomes = Counter(
        (quality.get(row.doc_id), row.kept) for row in results if not row.base_failed
    )
    assert outcomes[1, False] <= 0.01 * outcomes[1, True]
    assert outcomes[0, False] > outcomes[0, True]
    menu_kept_flags = [
        row.kept
        for row in results
        if not row.base_failed and 5 * texts[row.doc_id].count(" | ") > row.n_words
    ]
    assert menu_kept_flags and sum(menu_kept_flags) <= 0.05 * len(menu_kept_flags)
