"""Text quality rules based on repetition counts and the fertility of public tokenizers.

Prose in a given language tokenizes at a stable rate. Symbol-heavy text, all-caps text, menus and
broken encodings need more tokens, trigger byte fallback, or repeat a few tokens. Each metric has a
tolerance band around its median for the document's language, and documents outside any band are
rejected. Entropy grows with text length, so its band is computed from documents of similar length.
"""

import unicodedata
from array import array
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galewatch.llm.arrays import Ragged
from galewatch.llm.byte_bpe import SPLIT_PATTERN, build_pre_tokenizer, read_ranks
from galewatch.llm.texts import TextBatchFn, map_texts
from galewatch.llm.words import CachedTokenizer, ngram_hashes, split_words
from galewatch.operators.joins import skew_join
from galewatch.plans.checkpoints import checkpoint, measure, materialize_to_parquet

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

# Number of log-scale length bins per doubling of the token count.
LENGTH_BINS_PER_DOUBLING = 4

# Sampling noise in the entropy of n tokens is about ENTROPY_NOISE / sqrt(n) bits.
ENTROPY_NOISE = 1.5

# tiktoken's own splitting overflows its stack on a run of about a million whitespace characters.
LONGEST_SPLIT_BY_TIKTOKEN = 100_000

# ASCII whitespace and UTF-8 continuation bytes.
_NON_WORD_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_tokens",
)


@dataclass(frozen=True)
class ToleranceBand:
    """A metric's allowed distance from its median in robust standard deviations; None is unbounded.

    `least_spread` is a floor that prevents a zero-width band when nearly all documents have the
    same value. `by_length` is intended for entropy in bits: the median and spread are computed
    from documents with a similar token count.
    """

    measure: str
    below: float | None
    above: float | None
    least_spread: float
    by_length: bool = False


@dataclass(frozen=True)
class QualityRules:
    """Base thresholds and tolerance bands.

    A band requires at least `least_documents` documents that pass the base thresholds.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    least_documents: int = 30
    bands: tuple[ToleranceBand, ...] = (
        ToleranceBand("chars_per_token", below=5, above=10, least_spread=0.05),
        ToleranceBand("chars_per_byte_token", below=5, above=10, least_spread=0.05),
        ToleranceBand("fallback_share", below=None, above=6, least_spread=0.01),
        ToleranceBand(
            "token_entropy", below=3.5, above=None, least_spread=0.05, by_length=True
        ),
    )


def compute_text_metrics(
    documents: DataFrame, piece_model: str, ranks_path: str
) -> DataFrame:
    """Return each row's `doc_id`, `lang` and `script` with quality metrics for its full `text`.

    Words are delimited by ASCII whitespace. `n_words` and `word_chars` count words and their
    characters, and `n_symbols` counts characters in `SYMBOLS`. `n_dup_lines` counts non-blank lines
    that duplicate an earlier line, and `n_repeat_words` counts words covered by a repeated trigram.

    The SentencePiece model file `piece_model` is used for `n_tokens`, `chars_per_token`,
    `token_entropy` (in bits) and `fallback_share` (the fraction of tokens that are raw bytes other
    than line breaks and tabs). The rank file at `ranks_path` is used for `chars_per_byte_token`.
    `script` is the most common script among the letters.

    Null or empty text has 0 for every metric, and text without letters has the script "NONE".
    Words and whitespace runs are measured in full regardless of length.
    """
    tokenizer_data = (Path(piece_model).read_bytes(), read_ranks(ranks_path))
    broadcast = documents.sparkSession.sparkContext.broadcast(tokenizer_data)
    schema = ", ".join(f"{name} long" for name in _COUNT_COLUMNS) + (
        ", chars_per_token double, chars_per_byte_token double, fallback_share double"
        ", token_entropy double, script string"
    )
    return map_texts(
        documents,
        lambda: _build_metrics_fn(*broadcast.value),
        schema,
        ["doc_id", "lang"],
    )


def apply_quality_rules(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add `base_failed`, `out_of_band` (metric names) and `kept` to `compute_text_metrics` output.

    Bands are computed from all documents that pass the base thresholds. A null or rare language
    falls back to the bands of its script, and a rare script has no bands. Bands without
    `by_length` are widened for texts shorter than the median, whose metrics are noisier. Band
    bounds are inclusive. Null and empty texts fail the base thresholds. Every input row is counted
    and produces one output row, even if `doc_id` is null or duplicated. Empty input gives empty
    output.
    """
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | is_repetitive
    flagged = materialize_to_parquet(
        metrics.withColumn("base_failed", base_failed), "measures"
    )
    columns = flagged.columns
    band_stats = measure(compute_band_stats(flagged.where("NOT base_failed"), rules))
    for kind in ("lang", "script"):
        keyed = flagged.withColumn("peers", _peer_group_key(kind))
        lookup = band_stats.renamed("peers", f"{kind}_norm")
        flagged = skew_join(keyed, lookup, ["peers"], "left", spread_by=["doc_id"])

    peer_stats = F.coalesce("lang_norm", "script_norm")
    violations = [
        F.when(_is_out_of_band(band, peer_stats), band.measure) for band in rules.bands
    ]
    flagged = flagged.select(
        *columns, F.array_compact(F.array(*violations)).alias("out_of_band")
    )
    return flagged.withColumn(
        "kept", ~F.col("base_failed") & (F.size("out_of_band") == 0)
    )


def compute_band_stats(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute each metric's median and spread for every language and script with enough documents.

    Values are rounded first so that exact percentiles need only a small histogram. The spread uses
    the quartile nearer the median, because low-quality documents skew the other one. Bands with
    `by_length` get a map of these statistics, with one entry per observed length bin.
    """
    peer_metrics = metrics.withColumn(
        "peers", F.explode(F.array(_peer_group_key("lang"), _peer_group_key("script")))
    )
    unbinned_bands = [band for band in rules.bands if not band.by_length]
    summary = peer_metrics.groupBy("peers").agg(
        F.count("peers").alias("documents"),
        _quartiles(F.log1p("n_tokens"))[1].alias("log_tokens"),
        *(
            _norm(band, _quartiles(band.measure)).alias(band.measure)
            for band in unbinned_bands
        ),
    )
    eligible = summary.where(F.col("documents") >= rules.least_documents)
    for band in rules.bands:
        if band.by_length:
            eligible = eligible.join(
                _compute_stats_by_length(peer_metrics, band, rules.least_documents),
                "peers",
            )
    stats = F.struct(
        F.expm1("log_tokens").alias("n_tokens"), *(b.measure for b in rules.bands)
    )
    return eligible.select("peers", stats.alias("norm"))


def _compute_stats_by_length(
    peer_metrics: DataFrame, band: ToleranceBand, min_documents: int
) -> DataFrame:
    """Build a map from length bin to the metric's median and spread for each `peers` group.

    A bin with fewer than `min_documents` is pooled with the nearest bins until it has enough.
    """
    value = F.round(band.measure, 3).alias("value")
    histogram = checkpoint(
        peer_metrics.groupBy("peers", _length_bin().alias("length"), value).count()
    )
    bin_sizes = histogram.groupBy("peers", "length").agg(F.sum("count").alias("size"))
    bin_pairs = bin_sizes.select("peers", F.col("length").alias("centre")).join(
        bin_sizes, "peers"
    )
    distance_window = Window.partitionBy("peers", "centre").orderBy(
        F.expr("abs(length - centre)")
    )
    n_closer = F.sum("size").over(
        distance_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    pools = bin_pairs.withColumn(
        "wanted", F.zeroifnull(n_closer) < min_documents
    ).where("wanted")
    pooled = pools.join(histogram, ["peers", "length"]).groupBy("peers", "centre")
    stats = pooled.agg(
        _norm(band, _quartiles("value", F.col("count"))).alias("norm"),
        F.percentile("length", 0.5, F.col("count")).alias("length"),
    )

    def rolling_median(stat: Column) -> Column:
        """Take the median over five bins so that duplicates cannot dominate one bin's band."""
        bin_window = Window.partitionBy("peers").orderBy("centre")
        neighbors = [
            F.coalesce(F.lag(stat, offset).over(bin_window), stat)
            for offset in (-2, -1, 1, 2)
        ]
        return F.sort_array(F.array(stat, *neighbors))[2]

    # When a text is compared with longer ones, lower the median by the entropy they gain from the
    # extra length, capped at one bit per doubling.
    stats = stats.join(
        peer_metrics.groupBy("peers").agg(_length_slope(band).alias("growth")), "peers"
    )
    center_bin = F.col("centre")
    median_bin = F.col("length")
    gain = F.col("growth") * (
        _inverse_sqrt_length(center_bin) - _inverse_sqrt_length(median_bin)
    )
    correction = F.greatest(
        F.least(gain, (median_bin - center_bin) / LENGTH_BINS_PER_DOUBLING), F.lit(0)
    )
    median = rolling_median(F.col("norm.median") - correction)
    spread = F.greatest(
        rolling_median(F.col("norm.spread")),
        ENTROPY_NOISE * _inverse_sqrt_length(center_bin),
    )
    entry = F.struct("centre", F.struct(median.alias("median"), spread.alias("spread")))
    entries = stats.select("peers", entry.alias("entry")).groupBy("peers")
    return entries.agg(F.map_from_entries(F.collect_list("entry")).alias(band.measure))


def _length_slope(band: ToleranceBand) -> Column:
    """Return a metric's negated regression slope on 1 / sqrt(length), plus two standard errors."""
    inv_sqrt = _inverse_sqrt_length(_length_bin())
    std_error = F.try_divide(
        F.stddev(band.measure), F.sqrt(F.regr_sxx(band.measure, inv_sqrt))
    )
    return 2 * std_error - F.regr_slope(band.measure, inv_sqrt)


def _quartiles(value: Column | str, frequency: Column | int = 1) -> Column:
    return F.percentile(F.round(value, 3), [0.25, 0.5, 0.75], frequency)


def _norm(band: ToleranceBand, quartiles: Column) -> Column:
    q1, median, q3 = (quartiles[index] for index in range(3))
    # The quartiles of a normal distribution lie 0.6745 standard deviations from its median.
    spread = F.greatest(
        F.least(median - q1, q3 - median) / 0.6745, F.lit(band.least_spread)
    )
    return F.struct(median.alias("median"), spread.alias("spread"))


def _peer_group_key(kind: str) -> Column:
    return F.concat(F.lit(f"{kind}="), kind)


def _length_bin() -> Column:
    return F.floor(LENGTH_BINS_PER_DOUBLING * F.log2(F.col("n_tokens") + 1))


def _inverse_sqrt_length(length: Column) -> Column:
    """Return 1 / sqrt(token count) at the midpoint of the given length bin."""
    return F.pow(2.0, -(length + 0.5) / LENGTH_BINS_PER_DOUBLING / 2)


def _is_out_of_band(band: ToleranceBand, peer_stats: Column) -> Column:
    if band.by_length:
        stats = F.try_element_at(peer_stats[band.measure], _length_bin())
        length_ratio = F.lit(1)
    else:
        stats = peer_stats[band.measure]
        length_ratio = F.greatest(
            F.try_divide(peer_stats["n_tokens"], F.col("n_tokens")), F.lit(1)
        )
    z_score = (
        (F.col(band.measure) - stats["median"]) / stats["spread"] / F.sqrt(length_ratio)
    )
    return (z_score < -F.lit(band.below)) | (z_score > F.lit(band.above))


def _build_metrics_fn(piece_model: bytes, ranks: dict[bytes, int]) -> TextBatchFn:
    processor = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    # SentencePiece prepends a space to its input. A sentinel control character absorbs it, so each
    # word keeps only its own leading space. The space before the full text is added below.
    sentinel = "\x01"
    prefix_len = len(processor.encode(sentinel))
    is_fallback = np.array(
        [processor.is_byte(piece) for piece in range(processor.vocab_size())]
    )
    if not is_fallback.any():
        raise ValueError("The SentencePiece model must have byte fallback")
    is_fallback[[processor.piece_to_id(f"<0x{code:02X}>") for code in b"\t\n\r"]] = (
        False
    )
    count_byte_tokens = _build_byte_token_counter(ranks)

    def encode(words: list[bytes]) -> list[bytes]:
        """Encode each word as its piece IDs followed by its negated byte-level token count."""
        decoded_words = [word.decode() for word in words]
        encoded = processor.encode(
            [sentinel + word for word in decoded_words], num_threads=1
        )
        counts = map(count_byte_tokens, decoded_words)
        return [
            array("i", [*ids[prefix_len:], -n]).tobytes()
            for ids, n in zip(encoded, counts)
        ]

    tokenize = CachedTokenizer(encode)

    def compute_batch_metrics(texts: list[bytes]) -> list:
        encoded = tokenize([text and b" " + text for text in texts])
        tokens = encoded.where(encoded.values >= 0)
        n_byte_tokens = -encoded.where(encoded.values < 0).sums()
        n_chars = np.array([len(text.decode()) for text in texts])
        words = split_words(texts).hashes()
        ngrams = ngram_hashes(words, REPEAT_WINDOW)
        return [
            words.sizes,
            [len(text.translate(None, _NON_WORD_BYTES)) for text in texts],
            [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
            [_count_duplicate_lines(text) for text in texts],
            [_count_repeated_words(ngrams[row]) for row in range(len(texts))],
            tokens.sizes,
            n_chars / tokens.sizes.clip(min=1),
            n_chars / n_byte_tokens.clip(min=1),
            tokens.where(is_fallback[tokens.values]).sizes / tokens.sizes.clip(min=1),
            _compute_entropies(tokens, len(is_fallback)),
            [_detect_script(text) for text in texts],
        ]

    return compute_batch_metrics


def _build_byte_token_counter(ranks: dict[bytes, int]) -> Callable[[str], int]:
    """Build a byte-level token counter. Long texts are pre-split, which does not affect counts."""
    pre_tokenize = build_pre_tokenizer()

    @cache
    def get_encoder(pattern: str) -> Callable[[str], list[int]]:
        return tiktoken.Encoding(
            "byte_level", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    def count_tokens(text: str) -> int:
        if len(text) <= LONGEST_SPLIT_BY_TIKTOKEN:
            return len(get_encoder(SPLIT_PATTERN)(text))
        return sum(map(len, map(get_encoder("(?s).+"), pre_tokenize(text))))

    return count_tokens


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(ngrams: np.ndarray) -> int:
    sorted_ngrams = np.sort(ngrams)
    repeated = sorted_ngrams[1:][sorted_ngrams[1:] == sorted_ngrams[:-1]]
    if not len(repeated):
        return 0
    starts = np.flatnonzero(
        repeated.take(repeated.searchsorted(ngrams), mode="clip") == ngrams
    )
    return int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum()) + REPEAT_WINDOW


def _compute_entropies(tokens: Ragged, vocabulary_size: int) -> np.ndarray:
    keys, counts = np.unique(
        tokens.owners * vocabulary_size + tokens.values, return_counts=True
    )
    doc_indices = keys // vocabulary_size
    probabilities = counts / tokens.sizes[doc_indices]
    return np.bincount(
        doc_indices, -probabilities * np.log2(probabilities), len(tokens)
    )


def _detect_script(text: bytes) -> str:
    """Return the most common script among the letters, such as LATIN, GREEK or CJK.

    A letter's script is taken from the first word of its Unicode name.
    """
    n_ascii_letters = len(text) - len(
        text.lower().translate(None, b"abcdefghijklmnopqrstuvwxyz")
    )
    if 2 * n_ascii_letters > len(text):
        return "LATIN"
    script_counts = Counter()
    for character, count in Counter(text.decode()).items():
        if character.isalpha():
            script_counts[unicodedata.name(character, "OTHER").split()[0]] += count
    return max(sorted(script_counts), key=script_counts.get, default="NONE")
