import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer, normalizers

from galewatch.llm import packing, queries
from galewatch.llm.texts import resolve_vocabulary_path
from tests.llm.corpus import documents, edge_case_rows, tricky_texts

lengths = strategies.lists(strategies.integers(1, 12), max_size=9)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer(request):
    return Tokenizer.from_file(resolve_vocabulary_path(request.param))


def reference_token_ids(texts):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(queries.PACKING_TOKENIZER))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids + [2] for encoding in encodings]


@settings(deadline=None)
@given(lengths, strategies.integers(0, 40))
def test_closest_fill_finds_optimal_subset_sum(sizes, capacity):
    counts = packing.find_closest_fill(
        {size: range(n) for size, n in Counter(sizes).items()}, capacity
    )
    sums = {
        sum(subset) for n in range(len(sizes) + 1) for subset in combinations(sizes, n)
    }
    assert sum(size * n for size, n in counts.items()) == max(
        s for s in sums if s <= capacity
    )
    assert Counter(counts) <= Counter(sizes)


@settings(deadline=None)
@given(lengths)
def test_packs_each_item_once_within_bin_capacity(sizes):
    bins = packing.pack_minimum_slack(sizes, 12)
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))
    assert all(sum(sizes[item] for item in items) <= 12 for items in bins)


def test_minimum_slack_uses_fewer_bins_than_first_fit_decreasing():
    assert len(packing.pack_minimum_slack([5, 4, 3, 3, 3, 2], 10)) == 2


@settings(deadline=None, max_examples=300)
@given(texts=strategies.lists(tricky_texts, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(tokenizer, texts):
    token_ids = packing._build_word_tokenizer(tokenizer)(
        [text.encode() for text in texts]
    )
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert token_ids.to_lists().to_pylist() == expected


def test_rejects_tokenizer_that_requires_full_text(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path("byte_bpe_50k.json"))
    tokenizer.normalizer = normalizers.Prepend("_")
    tokenizer.save(str(tmp_path / "prefixed.json"))
    with pytest.raises(ValueError, match="each word by itself"):
        packing.pack_sequences(documents(spark, []), str(tmp_path / "prefixed.json"))


def test_packs_all_edge_case_rows_into_padded_sequences(spark):
    texts, doc_ids = edge_case_rows()
    tokenizer_path = resolve_vocabulary_path(queries.PACKING_TOKENIZER)
    sequences = packing.pack_sequences(
        documents(spark, texts, doc_ids), tokenizer_path, 100, pad_id=7
    ).collect()
    actual = Counter()
    for sequence in sequences:
        tokens = np.frombuffer(sequence.ids, "<u4").tolist()
        assert tokens[sequence.n_tokens :] == [7] * (100 - sequence.n_tokens)
        for doc_id, start, length, doc_tokens, offset in sequence.pieces:
            actual[doc_id, start, doc_tokens, *tokens[offset : offset + length]] += 1
    assert actual == Counter(
        (doc_id, start, len(tokens), *tokens[start : start + 100])
        for doc_id, tokens in zip(doc_ids, reference_token_ids(texts))
        for start in range(0, len(tokens), 100)
    )


def test_empty_input_returns_no_sequences(spark):
    assert queries.build_packed_pieces(documents(spark, [])).collect() == []


def test_packs_sample_corpus_into_fewest_sequences_without_gaps(spark, sample_dir):
    corpus_df = queries.read_table(spark, sample_dir, "documents")
    doc_ids, texts = zip(*corpus_df.select("doc_id", "text").collect())
    tokens_by_doc = dict(zip(doc_ids, reference_token_ids(texts)))
    sequences = defaultdict(list)
    for piece in queries.packed_pieces(spark, sample_dir).collect():
        expected_tokens = tokens_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(np.array(expected_tokens, "<u4"))
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    token_counts = []
    for pieces in sequences.values():
        offsets, sizes = zip(*sorted(pieces))
        assert [*offsets, sum(sizes)] == list(accumulate(sizes, initial=0))
        token_counts.append(sum(sizes))
    assert sum(token_counts) == sum(map(len, tokens_by_doc.values()))
    assert max(token_counts) == 4096 and len(token_counts) == -(
        -sum(token_counts) // 4096
    )
