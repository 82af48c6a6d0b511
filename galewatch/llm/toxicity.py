"""Toxicity scoring with a convolutional network and per-language threshold calibration."""

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galewatch.llm.text_cnn import TextCnnConfig, TextCnn, train
from galewatch.llm.texts import map_batches, map_texts, encode_utf8
from galewatch.operators.joins import skew_join
from galewatch.plans.checkpoints import checkpoint

DEFAULT_THRESHOLD = 0.3

# Number of equal steps from 0 to 1 in the threshold search grid.
THRESHOLD_STEPS = 100

# One in this many labelled documents is held out of training to leave data for calibration.
CALIBRATION_FOLDS = 8


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for the training sample. Documents are sampled by the hash of their id."""

    documents_per_class: int = 3000
    text_bytes: int = 24 * 2**20


def flag_toxic(
    documents: DataFrame,
    labels: DataFrame,
    training_documents: DataFrame | None = None,
    bound: SampleLimits = SampleLimits(),
    config: TextCnnConfig = TextCnnConfig(),
) -> DataFrame:
    """Return `doc_id`, `lang`, `score`, the language's `threshold` and `flagged` for each row.

    `labels` has `doc_id` and `toxic`. The model is trained on a bounded sample of the labelled
    `training_documents` (default: `documents`), with text as its only feature. All other labelled
    documents are used to calibrate the thresholds. Scores at or above the threshold are flagged.

    A null or empty text scores the same as one with no informative words. Null labels are ignored,
    and conflicting labels resolve to toxic. Without labels, nothing is flagged. Each input row
    produces one output row, even with a null or duplicate `doc_id`; empty input gives empty output.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = checkpoint(
        doc_labels.agg(F.max(F.col("toxic").cast("int") != 0).alias("toxic"))
    )
    sample = _sample(
        documents if training_documents is None else training_documents,
        doc_labels,
        bound,
    )
    scores = checkpoint(score_texts(documents, _fit(sample, doc_labels, config)))
    holdout_labels = doc_labels.join(
        F.broadcast(sample.select("doc_id")), "doc_id", "anti"
    )
    thresholds = calibrate_language_thresholds(scores.join(holdout_labels, "doc_id"))
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    return skew_join(scores, thresholds, ["lang"], "left", spread_by=["doc_id"]).select(
        "doc_id",
        "lang",
        "score",
        threshold.alias("threshold"),
        (F.col("score") >= threshold).alias("flagged"),
    )


def score_texts(documents: DataFrame, model: TextCnn) -> DataFrame:
    """Return each row's `doc_id`, `lang` and a `score` from 0 to 1 for its full `text`."""

    def predict_batch(texts: list[bytes]) -> list[np.ndarray]:
        return [model.predict(texts)]

    return map_texts(
        documents, lambda: predict_batch, "score double", keep=["doc_id", "lang"]
    )


def calibrate_language_thresholds(
    scored: DataFrame, min_per_class: int = 20
) -> DataFrame:
    """Find the `threshold` that minimises error cost per `lang`, given `score` and `toxic`.

    Costs are implied by the default threshold: 0.7 per false negative and 0.3 per false positive.
    Ties go to the threshold closest to the default. Null languages and languages with fewer than
    `min_per_class` examples of either class are omitted.
    """
    default_step = round(DEFAULT_THRESHOLD * THRESHOLD_STEPS)
    step = F.floor(F.col("score") * THRESHOLD_STEPS).alias("step")
    histogram = scored.dropna(subset="lang").groupBy("lang", "toxic", step).count()
    candidates = histogram.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.lit(THRESHOLD_STEPS - 1)))
    )
    toxic, count = F.col("toxic"), F.col("count")
    misclassified = (toxic != (F.col("step") >= F.col("cut"))).cast("int")
    error_cost = F.when(toxic, THRESHOLD_STEPS - default_step).otherwise(default_step)
    costs = candidates.groupBy("lang", "cut").agg(
        F.sum(misclassified * error_cost * count).alias("cost"),
        F.sum(F.when(toxic, count)).alias("positive"),
        F.sum(F.when(~toxic, count)).alias("negative"),
    )
    has_min_support = (F.col("positive") >= min_per_class) & (
        F.col("negative") >= min_per_class
    )
    best_step = F.min_by(
        "cut", F.struct("cost", F.abs(F.col("cut") - default_step), "cut")
    )
    return (
        costs.where(has_min_support)
        .groupBy("lang")
        .agg((best_step / THRESHOLD_STEPS).alias("threshold"))
    )


def _sample(
    documents: DataFrame, doc_labels: DataFrame, bound: SampleLimits
) -> DataFrame:
    hashed_labels = doc_labels.withColumn("draw", F.xxhash64("doc_id"))
    train_labels = hashed_labels.where(
        F.pmod("draw", F.lit(CALIBRATION_FOLDS)) != 0
    ).orderBy("draw")
    toxic, non_toxic = (
        train_labels.where(cond).limit(bound.documents_per_class)
        for cond in ("toxic", "NOT toxic")
    )
    texts = documents.select("doc_id", encode_utf8("text").alias("text"))
    candidates = texts.join(F.broadcast(toxic.union(non_toxic)), "doc_id")
    candidates = checkpoint(
        candidates.groupBy("doc_id", "toxic", "draw").agg(F.max("text").alias("text"))
    )

    # Interleave the classes so that both are represented if the byte limit is reached first.
    sizes = candidates.select(
        "doc_id", "toxic", "draw", F.octet_length("text").alias("size")
    )
    rank_in_class = F.row_number().over(Window.partitionBy("toxic").orderBy("draw"))
    ranked = sizes.where(F.col("size") <= bound.text_bytes).withColumn(
        "turn", rank_in_class
    )
    running_totals = ranked.withColumn(
        "bytes", F.sum("size").over(Window.orderBy("turn", "toxic"))
    )
    within_limit = running_totals.where(F.col("bytes") <= bound.text_bytes)
    return candidates.join(F.broadcast(within_limit), "doc_id", "semi")


def _fit(sample: DataFrame, doc_labels: DataFrame, config: TextCnnConfig) -> TextCnn:
    """Train in a single task (safe because the sample is bounded) and collect only the model."""
    label_counts = dict(doc_labels.groupBy("toxic").count().collect())
    class_sizes = np.array([label_counts.get(False, 0), label_counts.get(True, 0)])

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        labels = np.array([row["toxic"] for row in rows], np.int64)
        # Reweight to the class priors of the full label set so scores are calibrated to it.
        sample_weights = class_sizes[labels] / np.bincount(labels)[labels]
        model = train([row["text"] for row in rows], labels, sample_weights, config)
        yield pa.record_batch({"state": [pickle.dumps((model.buckets, model.weights))]})

    sorted_sample = sample.coalesce(1).sortWithinPartitions("draw")
    state_rows = map_batches(sorted_sample, train_partition, "state binary").collect()
    buckets, weights = (
        pickle.loads(state_rows[0].state) if state_rows else (np.empty(0, np.int64), {})
    )
    model = TextCnn(buckets, np.zeros(len(buckets)), config)
    model.weights |= weights
    return model
