"""Licence detection: a classifier flags candidate paragraphs and template matching confirms them."""

import random
import re
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galewatch.llm.license_classifier import UNKNOWN, Examples, LicenseClassifier
from galewatch.llm.license_templates import HARD_NEGATIVES, NOTICES
from galewatch.llm.texts import map_texts, encode_utf8

VARIANTS_PER_NOTICE = 30

# Number of other seeds (notices or hard negatives) appended to each additional variant of a notice.
OTHER_SEEDS = (1, 1, 1, 2, 2, 4, 8)

# Longer texts are excluded from the training sample to bound its size.
MAX_EXAMPLE_BYTES = 8192

# A line break after a sentence or before a blank line; other line breaks are treated as wrapping.
_PARAGRAPH_END = re.compile(rb"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)\s*")

_SPDX_TAG = re.compile(rb"(SPDX-License-Identifier:).*", re.IGNORECASE)
_SPDX_OPERATOR = re.compile(rb"(?<=[\s)])(?:AND|OR)(?=[\s(])", re.IGNORECASE)

_FINDINGS_SCHEMA = (
    "findings array<struct<start: long, end: long, family: string, probability: double, "
    "similarity: double, confirmed: boolean>>"
)


def train_classifier(
    documents: DataFrame,
    labelled: DataFrame | None = None,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    sample_rows: int = 300,
) -> LicenseClassifier:
    """Train a classifier on augmented `notices`, using corpus paragraphs as negative examples.

    Negatives come from at most `sample_rows` documents. `labelled` can add up to `sample_rows`
    custom examples with `text` and `family` columns; a null or unlisted family is "unknown". 20%
    of all examples are held out for calibration. Both DataFrames may be empty.
    """
    class_ids = {family: class_id for class_id, family in enumerate(notices, 1)}
    user_examples = (
        [] if labelled is None else _sample_texts(labelled, sample_rows, "family")
    )
    user_examples = [
        (text, class_ids.get(family, UNKNOWN)) for text, family in user_examples
    ]
    hard_negatives = [text.encode() for text in HARD_NEGATIVES]
    classifier = LicenseClassifier(
        notices, [*hard_negatives, *(text for text, _ in user_examples)]
    )

    sample = _sample_texts(documents, sample_rows)
    paragraphs = [
        text[start:end]
        for [text] in sample
        for start, end in _find_paragraph_spans(text)
    ]
    features = classifier.features(paragraphs)
    all_classes = np.array(list(class_ids.values()))
    negatives = [
        paragraph
        for row, paragraph in enumerate(paragraphs)
        if classifier.closest_template(features[row], all_classes)[1] < 0.5
    ]
    seeds = [
        (text.encode(), class_ids[family])
        for family in notices
        for text in notices[family]
    ]
    seeds += [(text, UNKNOWN) for text in [b"", *hard_negatives]]
    rng = random.Random(0)
    examples = [
        *_augment_examples(seeds, negatives, rng),
        *user_examples,
        *((text, UNKNOWN) for text in negatives),
    ]
    rng.shuffle(examples)
    n_held_out = len(examples) // 5
    classifier.fit(examples[n_held_out:])
    classifier.calibrate(examples[:n_held_out])
    return classifier


def scan_licenses(
    documents: DataFrame,
    classifier: LicenseClassifier,
    max_unknown: float = 0.5,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Return each row's `doc_id`, `n_paragraphs`, `findings` and sorted confirmed `licenses`.

    A paragraph whose "unknown" probability is below `max_unknown` is compared with the templates of
    all families. It produces one `confirmed` finding per family matched with at least
    `min_similarity`, best first, or else one unconfirmed finding for the closest family. Each
    `probability` is computed without the features of the paragraph's other families. `start` and
    `end` are the paragraph's zero-based character offsets.

    Null or empty text has no paragraphs. Every input row produces one output row, even if its
    `doc_id` is null or duplicated. Empty input produces empty output.
    """

    def scan_batch(texts: list[bytes]) -> list:
        spans = [
            (row, *span)
            for row, text in enumerate(texts)
            for span in _find_paragraph_spans(text)
        ]
        features = classifier.features(
            [_split_spdx_expressions(texts[row][a:b]) for row, a, b in spans]
        )
        probabilities = classifier.probabilities(features)
        findings, last_offsets = [[] for _ in texts], {}
        for paragraph_idx in np.flatnonzero(probabilities[:, UNKNOWN] < max_unknown):
            row, start, end = spans[paragraph_idx]
            byte_offset, char_offset = last_offsets.get(row, (0, 0))
            char_start = char_offset + len(texts[row][byte_offset:start].decode())
            char_end = char_start + len(texts[row][start:end].decode())
            last_offsets[row] = end, char_end
            for prediction in _classify_paragraph(
                classifier, features[paragraph_idx], min_similarity
            ):
                findings[row].append((char_start, char_end, *prediction))
        row_ids = np.array([row for row, _, _ in spans], np.int64)
        return [np.bincount(row_ids, minlength=len(texts)), findings]

    scanned = map_texts(
        documents, lambda: scan_batch, f"n_paragraphs long, {_FINDINGS_SCHEMA}"
    )
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])["family"]
    return scanned.withColumn("licenses", F.sort_array(F.array_distinct(confirmed)))


def _classify_paragraph(
    classifier: LicenseClassifier, features: np.ndarray, min_similarity: float
) -> list[tuple]:
    """Return (family, probability, similarity, confirmed) for each family found in a paragraph."""
    all_classes = np.arange(1, len(classifier.families))
    family, similarity = classifier.closest_template(features, all_classes)
    matches = {family: similarity}
    while similarity >= min_similarity and similarity > 0:
        matches[family] = similarity
        family, similarity = classifier.further_template(features, list(matches))
    predictions = []
    for family, similarity in matches.items():
        [probs] = classifier.probabilities(
            classifier.without(features, list(matches), but=family)
        )
        name = classifier.families[family]
        predictions.append(
            (name, float(probs[family]), similarity, similarity >= min_similarity)
        )
    return predictions


def _split_spdx_expressions(paragraph: bytes) -> bytes:
    """Rewrite compound SPDX expressions such as "MIT OR ISC" to use one tag per licence."""
    return _SPDX_TAG.sub(lambda tag: _SPDX_OPERATOR.sub(tag[1], tag[0]), paragraph)


def _find_paragraph_spans(text: bytes) -> list[tuple[int, int]]:
    """Return the start and end byte offsets of each paragraph."""
    bounds = [
        0,
        *(offset for match in _PARAGRAPH_END.finditer(text) for offset in match.span()),
    ]
    return [(a, b) for a, b in zip(bounds[::2], [*bounds[1::2], len(text)]) if a < b]


def _sample_texts(df: DataFrame, max_rows: int, *extra_columns: str) -> list[tuple]:
    """Sample up to `max_rows` distinct short texts by hash.

    Downsampling first limits how much data the tasks send.
    """
    texts = df.select(encode_utf8("text").alias("text"), *extra_columns).withColumn(
        "draw", F.xxhash64("text")
    )
    short_texts = texts.where(F.octet_length("text").between(1, MAX_EXAMPLE_BYTES))
    stride = max(df.count() // (2 * max_rows + 1), 1)
    sample = (
        short_texts.where(F.col("draw") % stride == 0)
        .distinct()
        .orderBy("draw")
        .take(max_rows)
    )
    return [(bytes(text), *rest) for text, *rest, _ in sample]


def _augment_examples(
    seeds: Examples, negatives: list[bytes], rng: random.Random
) -> Examples:
    """Generate variants of each seed with random word dropout and optional surrounding text.

    Individual words are added as "unknown" examples, since a name alone does not declare a licence.
    Each notice is also combined with other seeds, whose features would otherwise lower its score.
    """
    variants = []
    for text, family in seeds:
        words = text.split()
        for _ in range(VARIANTS_PER_NOTICE):
            dropped_indexes = rng.sample(
                range(len(words)), rng.randint(0, len(words) // 8)
            )
            retained_words = [
                word for i, word in enumerate(words) if i not in dropped_indexes
            ]
            context = rng.choices(negatives or [b""], k=2)
            prefix, suffix = (rng.choice([b"", paragraph]) for paragraph in context)
            variants.append((b" ".join([prefix, *retained_words, suffix]), family))
        variants += [(word, UNKNOWN) for word in words]
    notices = [(text, family) for text, family in seeds if family != UNKNOWN]
    for text, family in notices:
        for count in OTHER_SEEDS:
            other_texts = [seed_text for seed_text, _ in rng.choices(seeds, k=count)]
            variants.append((b" ".join([text, *other_texts]), family))
    return variants
