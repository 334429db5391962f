"""Toxicity scores from logistic regression trained with FTRL-proximal.

Features are hashed: words, their stems, pairs of neighbouring words and pairs
with one word between (skip-grams).  Every feature has a learning rate of its own,
and the L1 penalty leaves few weights above zero, so that the model is small
enough to send to every executor whatever the corpus holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm import words
from saleslake.llm.training import held_out, sample_per_value

FEATURE_BITS = 22
STEM_BYTES = (4, 5, 6)
SAMPLE_PER_LABEL = 12_000  # most rows of each label that the model is fitted on
TOXIC_FROM = 0.7


@dataclass(frozen=True)
class Settings:
    """FTRL-proximal parameters: rate ``alpha`` / (``beta`` + root of squared gradients), penalties and passes."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.1
    passes: int = 2


def _feature_table(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hashed feature of every word, stem, pair and skip-gram of a slice."""
    starts, ends, first = words.word_spans(data, offsets, words.LETTERS)
    hashes = words.span_hashes(data, starts, ends)
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(first))
    found, owners = [hashes], [text]
    for size in STEM_BYTES:
        long = np.flatnonzero(ends - starts > size)
        found.append(words.span_hashes(data, starts[long], starts[long] + size) + np.uint64(size))
        owners.append(text[long])
    for gap in (1, 2):
        if len(hashes) > gap:
            inside = text[gap:] == text[:-gap]
            found.append(words.mix(hashes[:-gap] * np.uint64(2 * gap + 1) + hashes[gap:])[inside])
            owners.append(text[gap:][inside])
    return np.concatenate(owners), (np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


def text_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct features."""
    for _, data, offsets in words.byte_slices(texts):
        owners, features = _feature_table(data, offsets)
        keys = words.distinct(owners.astype(np.int64) << FEATURE_BITS | features)
        bounds = np.searchsorted(keys, np.arange(len(offsets)) << FEATURE_BITS)
        features = (keys & (1 << FEATURE_BITS) - 1).astype(np.int32)
        yield from (features[a:b] for a, b in zip(bounds[:-1], bounds[1:]))


def fit(features: list[np.ndarray], labels: np.ndarray, settings: Settings = Settings()) -> tuple[np.ndarray, np.ndarray]:
    """Features with a weight, and the weights; feature -1 is the constant."""
    size = (1 << FEATURE_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(at: np.ndarray) -> np.ndarray:
        shrunk = np.maximum(np.abs(z[at]) - np.where(at == size - 1, 0, settings.l1), 0)
        return -np.sign(z[at]) * shrunk / ((settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2)

    order = np.random.Generator(np.random.PCG64(1))
    for _ in range(settings.passes):
        for row in order.permutation(len(features)):
            at = np.append(features[row], size - 1)
            now = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(now.sum(), -35, 35))) - labels[row]
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / settings.alpha * now
            n[at] += gradient**2
    every = weights(np.arange(size))
    used = np.flatnonzero(every)
    return np.where(used == size - 1, -1, used).astype(np.int32), every[used].astype(np.float32)


def score_texts(texts: pa.Array, weights: np.ndarray, constant: float) -> np.ndarray:
    """Probability of the toxic label for each text, given a weight for every feature."""
    scores = []
    for _, data, offsets in words.byte_slices(texts):
        owners, features = _feature_table(data, offsets)
        used = np.flatnonzero(weights[features])
        keys = words.distinct(owners[used].astype(np.int64) << FEATURE_BITS | features[used])
        sums = np.bincount(keys >> FEATURE_BITS, weights[keys & (1 << FEATURE_BITS) - 1], len(offsets) - 1)
        scores.append(1 / (1 + np.exp(-np.clip(sums + constant, -35, 35))))
    return np.concatenate([*scores, np.empty(0)])


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample_per_label: int = SAMPLE_PER_LABEL) -> pa.Table:
    """Fit the classifier on at most ``sample_per_label`` labelled documents of each label.

    ``labels`` has ``doc_id`` and the label (0 or 1); rows with a null label or without
    a document take no part.  The sample depends on the ids alone.  It is small by
    its bound, so one task fits the model.  Returns ``feature`` and ``weight``, an
    empty table if there is nothing to learn from.
    """
    sample = sample_per_value(labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("label")), "label", sample_per_label)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, targets, features = [], [], []
        for batch in batches:
            ids.extend(batch.column(0).to_pylist())
            targets.extend(batch.column(1).to_pylist())
            features.extend(f.copy() for f in text_features(batch.column(2)))
        if len(set(targets)) == 2:
            order = np.argsort(np.array(ids), kind="stable")
            used, weights = fit([features[i] for i in order], np.array(targets, float)[order])
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights)], ["feature", "weight"])

    texts = docs.join(F.broadcast(sample), "doc_id").select(F.xxhash64("doc_id", "text"), "label", F.col("text").cast("string"))
    return texts.repartition(1).mapInArrow(run, "feature int, weight float").toArrow()


def toxicity_score(text: Column, model: pa.Table) -> Column:
    """Probability from 0 to 1 that a text is toxic; a null text scores like an empty one."""
    used, weights = model.column("feature").to_numpy(), model.column("weight").to_numpy()

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = np.zeros(1 << FEATURE_BITS, np.float32)
        table[used[used >= 0]] = weights[used >= 0]
        for texts in batches:
            yield pa.array(score_texts(texts, table, float(weights[used < 0].sum())))

    return score(text.cast("string"))


def drop_toxic(docs: DataFrame, labelled_docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the documents that score below ``TOXIC_FROM``, with all their columns."""
    return docs.where(toxicity_score(docs["text"], train(labelled_docs, labels)) < TOXIC_FROM)


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels of the documents that models may learn from."""
    return spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out(F.col("doc_id")))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels of those that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    score = toxicity_score(docs["text"], train(docs, training_labels(spark, tables_dir)))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
