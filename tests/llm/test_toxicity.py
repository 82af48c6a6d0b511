"""Tests for the toxicity classifier. All "toxic" words are synthetic."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from galewatch.llm import queries, text_cnn, toxicity
from tests.llm.corpus import documents, edge_case_rows, generate_text

INSULTS = ["grumblo", "snarfik", "Blörkish", "vexwump"]


def make_toxic_text(seed, num_words):
    rng = random.Random(seed)
    words = generate_text(seed, num_words).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_gradients_match_finite_differences():
    texts = [b"aaa bbb ccc aaa eee", b"ddd bbb", b""]
    targets = np.array([1, 0, 0])
    buckets = np.unique(text_cnn.hash_words(texts)[1])
    model = text_cnn.TextCnn(buckets, np.linspace(0.05, 0.4, len(buckets)))
    model.weights["biases"] -= 0.05
    gradients = model.gradients(model.windows(texts), targets, np.ones(3))

    def compute_loss():
        return -np.log(np.abs(1 - targets - model.predict(texts))).sum()

    for name, weight in model.weights.items():
        index = np.unravel_index(np.abs(gradients[name]).argmax(), weight.shape)
        base_loss = compute_loss()
        weight[index] += 1e-3
        assert (compute_loss() - base_loss) / 1e-3 == pytest.approx(
            gradients[name][index], rel=0.05
        )
        weight[index] -= 1e-3


def test_learns_toxic_phrase_made_of_benign_words():
    def make_example(seed):
        """Generate text containing the phrase for odd seeds, or its separated words for even seeds."""
        rng = random.Random(seed)
        words = generate_text(seed, 30, 300).split()
        separated_words = zip(
            ["go", "boil", "yourself"], sorted(rng.sample(range(0, 30, 4), 3))
        )
        for word, position in (
            [("go boil yourself", rng.randrange(30))] if seed % 2 else separated_words
        ):
            words.insert(position, word)
        return " ".join(words).encode()

    texts = [make_example(seed) for seed in range(1200)]
    targets = np.arange(1200) % 2
    model = text_cnn.train(texts[:1000], targets[:1000], np.ones(1000))
    flagged = model.predict(texts[1000:]) >= toxicity.DEFAULT_THRESHOLD
    assert (flagged == targets[1000:]).mean() >= 0.95


def test_learns_large_toxic_vocabulary():
    toxic_words = [f"{zlib.crc32(b'%d' % n):08x}" for n in range(3000)]
    toxic_texts = [" ".join(toxic_words[n : n + 5]).encode() for n in range(0, 3000, 5)]
    texts = toxic_texts * 12 + [generate_text(n, 20).encode() for n in range(7200)]
    model = text_cnn.train(texts, np.repeat([1, 0], 7200), np.ones(len(texts)))
    assert (model.predict(toxic_texts) > max(model.predict([b""])[0], 0.5)).all()


def test_flags_toxic_texts_but_not_edge_case_rows(spark):
    labeled_texts = [
        make_toxic_text(n, 60) if n % 4 == 0 else generate_text(n, 60)
        for n in range(1000, 1400)
    ]
    label_rows = [(n, int(n % 4 == 0)) for n in range(1000, 1400)] + [
        (None, 1),
        (1, None),
        (1000, 0),
    ]
    unlabeled_toxic_texts = [
        generate_text(1, 60_000) + " «GRUMBLO» snarfiks, BLÖRKISH!",
        make_toxic_text(2, 20),
    ]
    edge_case_texts, edge_case_ids = edge_case_rows()
    doc_ids = [*range(1000, 1400), 500, 501, *edge_case_ids]
    limits = toxicity.SampleLimits(documents_per_class=200, text_bytes=100_000)
    corpus_df = documents(
        spark, labeled_texts + unlabeled_toxic_texts + edge_case_texts, doc_ids
    )
    predictions = toxicity.flag_toxic(
        corpus_df, labels(spark, label_rows), bound=limits
    ).collect()
    assert Counter(row.doc_id for row in predictions if 0 <= row.score <= 1) == Counter(
        doc_ids
    )
    assert {row.doc_id for row in predictions if row.flagged} == {
        500,
        501,
        *range(1000, 1400, 4),
    }


def test_calibration_picks_nearest_separating_threshold_per_language(spark):
    scores = {
        "high": (0.55, 0.9),
        "low": (0.02, 0.125),
        "clear": (0.0, 1.0),
        None: (0.6, 0.7),
    }
    rows = [
        (lang, score, bool(n))
        for lang in scores
        for n, score in enumerate(scores[lang])
    ] * 20
    rows.append(("rare", 0.9, True))
    scored_df = spark.createDataFrame(rows, "lang string, score double, toxic boolean")
    thresholds = dict(toxicity.calibrate_language_thresholds(scored_df).collect())
    assert thresholds == {"high": 0.56, "low": 0.12, "clear": 0.3}


def test_flags_nothing_when_labels_or_corpus_are_empty(spark):
    predictions_df = toxicity.flag_toxic(
        documents(spark, [make_toxic_text(0, 9), None]), labels(spark, [])
    )
    assert [row.flagged for row in predictions_df.collect()] == [False, False]
    assert (
        toxicity.flag_toxic(documents(spark, []), labels(spark, [(1, 1)])).collect()
        == []
    )


def test_held_out_sample_meets_recall_and_false_positive_targets(spark, sample_dir):
    data_dir = os.path.join(os.path.dirname(sample_dir), "sf0.1")
    true_labels = dict(
        queries.read_table(spark, data_dir, "labels")["doc_id", "toxic"].collect()
    )
    predictions = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    confusion_matrix = Counter(
        (true_labels.get(row.doc_id), row.predicted)
        for row in predictions
        if row.held_out
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]
