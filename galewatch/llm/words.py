"""Word tokenisation and word and n-gram hashing for batches of UTF-8 texts."""

from collections.abc import Callable
from dataclasses import dataclass
from string import (
    ascii_letters,
    ascii_lowercase,
    ascii_uppercase,
    punctuation,
    whitespace,
)

import numpy as np
import pyarrow as pa
import xxhash

from galewatch.llm.arrays import Ragged, splitmix64, prefix_sums

SPACE = ord(" ")


def _build_translation_table(separators: str, fold_case: bool) -> bytes:
    upper, lower = (ascii_uppercase, ascii_lowercase) if fold_case else ("", "")
    return bytes.maketrans(
        (separators + upper).encode(), (" " * len(separators) + lower).encode()
    )


# Byte translation tables that map every separator to a space and optionally lowercase A-Z.
PRESERVE_CASE_TABLE = _build_translation_table(whitespace, fold_case=False)
LOWERCASE_TABLE = _build_translation_table(whitespace, fold_case=True)
LOWERCASE_NO_PUNCTUATION_TABLE = _build_translation_table(
    whitespace + punctuation, fold_case=True
)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words, stored as indexes into the batch's `distinct` vocabulary."""

    distinct: pa.Array
    indexes: Ragged

    def hashes(self) -> Ragged:
        """Return each text's words as 64-bit hashes, which are consistent across batches."""
        return self.indexes.holding(hash_strings(self.distinct)[self.indexes.values])


def split_words(
    texts: list[bytes], translation_table: bytes = PRESERVE_CASE_TABLE
) -> EncodedWords:
    """Apply `translation_table` to each text and split the result into words on runs of spaces."""
    joined = b" ".join([b"", *texts, b""]).translate(translation_table)
    is_word_byte = np.frombuffer(joined, np.uint8) != SPACE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    word_bytes = np.frombuffer(joined.translate(None, b" "), np.uint8)
    text_starts = prefix_sums([len(text) + 1 for text in texts])
    return _dictionary_encode_words(
        Ragged.of_sizes(word_bytes, ends - starts), np.searchsorted(starts, text_starts)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit hash of each string or byte string."""
    items = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64, len(items))


def ngram_hashes(word_hashes: Ragged, ngram_size: int) -> Ragged:
    """Hash every sliding window of `ngram_size` consecutive words in each row."""
    count = max(len(word_hashes.values) - ngram_size + 1, 0)
    hashes = np.zeros(len(word_hashes.values), np.uint64)
    for shift in range(ngram_size):
        hashes[:count] = (
            splitmix64(hashes[:count]) ^ word_hashes.values[shift : shift + count]
        )
    is_valid_start = np.ones(len(hashes), bool)
    for offset_from_end in range(1, ngram_size):
        is_valid_start[
            word_hashes.offsets[1:][word_hashes.sizes >= offset_from_end]
            - offset_from_end
        ] = False
    return Ragged.of_sizes(
        hashes[is_valid_start], (word_hashes.sizes - ngram_size + 1).clip(min=0)
    )


class CachedTokenizer:
    """A tokeniser that encodes each distinct word once and caches its token ids.

    Texts are split before a single space, so a word keeps its leading space; between an ASCII
    letter and punctuation or a line break; and between a single line break and an ASCII letter.
    The result is exact for tokenisers whose tokens never span these boundaries. `encode` returns
    one buffer of int32 token ids per word. At most `capacity` short words are cached across calls;
    other words are re-encoded when they recur.
    """

    LONGEST_REMEMBERED = 48

    def __init__(
        self, encode: Callable[[list[bytes]], list[bytes]], capacity: int = 500_000
    ):
        self._encode = encode
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def __call__(self, texts: list[bytes]) -> Ragged:
        """Return the token ids of each text."""
        words = _pretokenize(texts)
        vocabulary = words.distinct.to_numpy(zero_copy_only=False).tolist()
        token_ids = list(map(self._known.get, vocabulary))
        cache_misses = [i for i, cached in enumerate(token_ids) if cached is None]
        for i, encoded in zip(
            cache_misses, self._encode([vocabulary[i] for i in cache_misses])
        ):
            token_ids[i] = encoded
        for i in cache_misses[: self._capacity - len(self._known)]:
            if len(vocabulary[i]) <= self.LONGEST_REMEMBERED:
                self._known[vocabulary[i]] = token_ids[i]
        return words.indexes.expand(Ragged.of_bytes(token_ids, np.int32))


# Byte classes. Control characters and the UTF-8 lead bytes of Unicode spaces may be whitespace.
_OTHER, _LETTER, _PUNCTUATION, _LINE_BREAK, _SPACE, _MAYBE_SPACE = range(6)
_BYTE_CLASSES = {
    **dict.fromkeys([*range(SPACE), 0xC2, 0xE1, 0xE2, 0xE3], _MAYBE_SPACE),
    **dict.fromkeys(ascii_letters.encode(), _LETTER),
    **dict.fromkeys(punctuation.encode(), _PUNCTUATION),
    ord("\n"): _LINE_BREAK,
    SPACE: _SPACE,
}
_BYTE_CLASS_TABLE = bytes(_BYTE_CLASSES.get(byte, _OTHER) for byte in range(256))


def _pretokenize(texts: list[bytes]) -> EncodedWords:
    joined = b"".join(texts)
    text_starts = prefix_sums(list(map(len, texts)))
    byte_classes = np.frombuffer(joined.translate(_BYTE_CLASS_TABLE), np.uint8)
    prev_class = byte_classes[:-2]
    curr_class = byte_classes[1:-1]
    next_class = byte_classes[2:]
    is_boundary = np.zeros(len(byte_classes) + 1, bool)
    is_boundary[1:-2] = (
        (curr_class == _SPACE)
        & (prev_class <= _PUNCTUATION)
        & (next_class <= _PUNCTUATION)
    )
    is_boundary[1:-2] |= (prev_class == _LETTER) & (
        (curr_class == _PUNCTUATION) | (curr_class == _LINE_BREAK)
    )
    prev_is_visible = (prev_class == _LETTER) | (prev_class == _PUNCTUATION)
    is_boundary[2:-1] |= (
        prev_is_visible & (curr_class == _LINE_BREAK) & (next_class == _LETTER)
    )
    is_boundary[text_starts] = True
    offsets = np.flatnonzero(is_boundary)
    words = Ragged(np.frombuffer(joined, np.uint8), offsets)
    return _dictionary_encode_words(words, np.searchsorted(offsets, text_starts))


def _dictionary_encode_words(words: Ragged, text_offsets: np.ndarray) -> EncodedWords:
    encoded = words.to_binary().dictionary_encode()
    return EncodedWords(
        encoded.dictionary, Ragged(encoded.indices.to_numpy(), text_offsets)
    )
