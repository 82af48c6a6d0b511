import hashlib
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings, strategies

from galewatch.llm import byte_bpe, queries
from galewatch.llm.arrays import Ragged
from galewatch.llm.perfect_hash import PerfectHashIndex
from galewatch.llm.texts import resolve_vocabulary_path
from galewatch.llm.words import CachedTokenizer, hash_strings
from tests.llm.corpus import documents, edge_case_rows, tricky_texts

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoder(ranks):
    pattern = byte_bpe.SPLIT_PATTERN
    return tiktoken.Encoding(
        "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(resolve_vocabulary_path(queries.BYTE_RANKS))


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return byte_bpe.Vocabulary(ranks)


@pytest.fixture(scope="module")
def expected(ranks):
    return make_tiktoken_encoder(ranks)


def test_perfect_hash_is_minimal_and_rejects_unknown_keys(ranks):
    keys = pa.array(list(ranks), pa.binary())
    index = PerfectHashIndex(keys)
    assert sorted(index.slots(hash_strings(keys))) == list(range(len(keys)))
    assert index.find(keys).tolist() == list(range(len(keys)))
    assert set(index.find(pa.array([b"", *(key + b"\xff\xfe" for key in ranks)]))) == {
        -1
    }


@settings(deadline=None, max_examples=200)
@given(
    texts=strategies.lists(
        tricky_texts | strategies.text("aeht", max_size=150), max_size=4
    )
)
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, expected, texts):
    ids = CachedTokenizer(vocabulary.encode, capacity=2)(
        [text.encode() for text in texts]
    )
    assert ids.to_lists().to_pylist() == list(map(expected, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_recent_unicode_characters_match_tiktoken(vocabulary, expected):
    text = "".join(
        f" {chr(code)}'s" for code in (*range(0x500, 0xD00), *range(0x11DB0, 0x11DF0))
    )
    assert CachedTokenizer(vocabulary.encode)(
        [text.encode()]
    ).values.tolist() == expected(text)


def test_ties_merge_leftmost_first_and_whole_tokens_skip_merging():
    ranks = BYTE_RANKS | {b"aa": 256, b"xyz": 300}
    texts = ["aaa", "a" * 99, "xyz", "xyzz"]
    ids = CachedTokenizer(byte_bpe.Vocabulary(ranks).encode)(
        [text.encode() for text in texts]
    )
    assert ids.to_lists().to_pylist() == [
        [256, 97],
        [256] * 49 + [97],
        [300],
        list(b"xyzz"),
    ]


@pytest.mark.parametrize("ids", [[-1], [10**6], [1, None]])
def test_decode_rejects_unknown_token_ids(vocabulary, ids):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        vocabulary.decode(Ragged.of_lists(pa.array([ids])))


def test_edge_case_rows_round_trip_through_encode_and_decode(
    spark, vocabulary, expected
):
    texts, ids = edge_case_rows()
    encoded_df = byte_bpe.encode_documents(documents(spark, texts, ids), vocabulary)
    actual = Counter((row.doc_id, *row.ids) for row in encoded_df.collect())
    assert actual == Counter(
        (doc_id, *expected(text or "")) for doc_id, text in zip(ids, texts)
    )
    decoded = byte_bpe.decode_documents(encoded_df, vocabulary).collect()
    assert Counter(map(tuple, decoded)) == Counter(
        zip(ids, ((t or "").encode() for t in texts))
    )


def test_empty_input_returns_no_rows_and_null_ids_decode_to_empty_bytes(
    spark, vocabulary
):
    assert byte_bpe.encode_documents(documents(spark, []), vocabulary).collect() == []
    null_ids_df = spark.sql("SELECT 1 AS doc_id, CAST(NULL AS array<int>) AS ids")
    assert byte_bpe.decode_documents(null_ids_df, vocabulary).first().decoded == b""


def test_sample_corpus_digests_match_tiktoken(spark, sample_dir, expected):
    def summarize(doc_id, text):
        ids = expected(text)
        parts = ",".join(map(str, ids)), text
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(part.encode()).hexdigest() for part in parts),
        )

    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = sorted(map(tuple, queries.token_round_trip(spark, sample_dir).collect()))
    assert actual == sorted(summarize(*row) for row in rows)
