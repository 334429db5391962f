"""Language identification by nearest centroids.

A text is a normalised TF-IDF vector of its hashed three-byte n-grams.  Each
language has several centroids, one per cluster of its training texts, and a text
gets the language of the centroid with the largest cosine.  A text that is further
from that centroid than nearly all of its training texts is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm import words
from saleslake.llm.staging import stage
from saleslake.llm.training import held_out, sample_per_value

DIMENSIONS = 4096
CLUSTERS = 4
SAMPLE_PER_LANGUAGE = 1000  # most texts of each language that the model is fitted on
UNDETERMINED = "und"


def ngram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Counts of hashed n-grams, one row per text: every letter with the bytes beside it, others taken as blanks."""
    for _, data, offsets in words.byte_slices(pc.utf8_lower(texts.cast(pa.large_string())), most_rows=512):
        letter = words.LETTERS[data]
        padded = np.zeros(len(data) + 2, np.uint32)
        padded[1:-1] = np.where(letter, data, 0)
        before, after = padded[:-2].copy(), padded[2:].copy()
        edges = offsets[:-1][np.diff(offsets) > 0]
        before[edges] = 0
        after[edges[1:] - 1] = 0
        gram = (before << np.uint32(16)) | (padded[1:-1] << np.uint32(8)) | after
        place = (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - DIMENSIONS.bit_length() + 1)
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        cells = (row * DIMENSIONS + place)[letter]
        yield np.bincount(cells, minlength=(len(offsets) - 1) * DIMENSIONS).reshape(-1, DIMENSIONS)


def tf_idf(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Normalised vectors; a text without letters is the zero vector."""
    vectors = np.log1p(counts, dtype=np.float32) * rarity
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def centroids(vectors: np.ndarray, clusters: int) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of the clusters, by k-means on the sphere, and for each the cosine that 99 % of its texts exceed."""
    middles = vectors[:1]
    while len(middles) < min(clusters, len(vectors)):  # start from the texts furthest from all centroids so far
        middles = np.vstack([middles, vectors[[np.argmin((vectors @ middles.T).max(axis=1))]]])
    for _ in range(12):
        nearest = (vectors @ middles.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == k].sum(axis=0) for k in range(len(middles))])
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        middles = np.where(lengths > 0, sums / np.maximum(lengths, 1e-9), middles).astype(np.float32)
    cosines = vectors @ middles.T
    nearest = cosines.argmax(axis=1)
    radius = [np.quantile(cosines[nearest == k, k], 0.01) if (nearest == k).any() else 1.0 for k in range(len(middles))]
    return middles, np.array(radius, np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """``languages[k]`` is the language of ``middles[k]``; texts below ``radius[k]`` are outliers of it."""

    languages: list[str]
    middles: np.ndarray
    radius: np.ndarray
    rarity: np.ndarray


def train(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE, clusters: int = CLUSTERS) -> LanguageModel:
    """Fit centroids on at most ``sample_per_language`` texts of each ``lang``.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; rows with a null text or language
    take no part.  The sample depends on the ids alone.  Each language's sample is
    small by its bound and is clustered in one task.
    """
    labelled = labelled.where("text is not null and lang is not null and doc_id is not null")
    chosen = stage(sample_per_value(labelled.select("doc_id", "lang"), "lang", sample_per_language), "sample")
    sample = stage(labelled.drop("lang").join(chosen, "doc_id").select("doc_id", "text", "lang"), "sample_texts")

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(DIMENSIONS, np.int64), 0
        for batch in batches:
            for counts in ngram_counts(batch.column(0)):
                total += (counts > 0).sum(axis=0)
                rows += len(counts)
        yield pa.RecordBatch.from_arrays([pa.array(range(DIMENSIONS + 1)), pa.array([*total, rows])], ["gram", "texts"])

    counted = sample.select("text").mapInArrow(holders, "gram long, texts long").groupBy("gram").agg(F.sum("texts").alias("texts"))
    counted = dict(zip(*(c.to_pylist() for c in counted.toArrow().columns)))
    holding = np.array([counted.get(k, 0) for k in range(DIMENSIONS + 1)])
    rarity = np.log((1 + holding[-1]) / (1 + holding[:-1])).astype(np.float32) + 0.1

    def cluster(texts: pa.Table) -> pa.Table:
        texts = texts.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
        vectors = np.vstack([tf_idf(c, rarity) for chunk in texts.column("text").chunks for c in ngram_counts(chunk)])
        middles, radius = centroids(vectors, clusters)
        return pa.table({"lang": texts.column("lang")[: 1].to_pylist() * len(middles), "middle": list(middles), "radius": radius})

    found = sample.groupBy("lang").applyInArrow(cluster, "lang string, middle array<float>, radius float").toArrow().sort_by("lang")
    middles = np.array(found.column("middle").to_pylist(), np.float32).reshape(-1, DIMENSIONS)
    return LanguageModel(found.column("lang").to_pylist(), middles, found.column("radius").to_numpy(), rarity)


def identify(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang``, ``score`` (cosine from 0 to 1) and ``rejected`` for each text.

    A text that is null or has no letter is ``und`` with score 0 and is rejected, as is
    every text if the model has no language.
    """

    @F.arrow_udf("lang string, score double, rejected boolean")
    def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = pa.array([*model.languages, UNDETERMINED], pa.string())
        for texts in batches:
            best, score = [np.empty(0, np.int64)], [np.empty(0, np.float32)]
            for counts in ngram_counts(texts) if model.languages else ():
                cosines = tf_idf(counts, model.rarity) @ model.middles.T
                best.append(cosines.argmax(axis=1))
                score.append(cosines.max(axis=1))
            best, score = (np.concatenate(x) for x in (best, score)) if model.languages else (np.full(len(texts), -1), np.zeros(len(texts)))
            rejected = score < np.append(model.radius, 2)[best]
            yield pa.StructArray.from_arrays(
                [names.take(pa.array(best % len(names))), pa.array(np.clip(score, 0, 1).astype(float)), pa.array(rejected)],
                ["lang", "score", "rejected"],
            )

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), nearest(text.cast("string"))).otherwise(nothing)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from the documents that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = train(docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text", "lang"))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), identify(docs["text"], model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")
