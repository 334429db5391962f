"""Fingerprints of documents from their improbable byte windows.

Every 12-byte window of a text is ranked by its entropy: in running text, windows
with many different bytes are rare.  The rarest window of each neighbourhood is a
feature, and features go into a chain of Bloom filters, 160 to a filter.  Texts that
share passages share features, and the overlap of their filters beyond what chance
gives is their likeness.  Windows and neighbourhoods are short, so that half of a text
of 40 characters still has features of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm import words

WINDOW = 12
REACH = 6  # windows to either side that a feature is compared with
FILTER_BITS = 2048
FILTER_FEATURES = 160
BITS_PER_FEATURE = 5

_COUNTS = np.arange(WINDOW + 1)
_TERMS = np.rint(_COUNTS * np.log2(np.maximum(_COUNTS, 1)) * 1024).astype(np.int64)
_STEPS = np.diff(_TERMS)  # what one more of the same byte adds to a window's sum of n log n


def _regularity(data: np.ndarray) -> np.ndarray:
    """For each full window the sum of n log n over its byte counts n: the smaller, the higher its entropy."""
    later, earlier = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for gap in range(1, WINDOW):
        same = (data[gap:] == data[:-gap]).view(np.uint8)
        later[:-gap] += same  # equal bytes in the rest of the window that starts here
        earlier[gap:] += same  # equal bytes in the window that ends here
    first = _TERMS[np.bincount(data[:WINDOW])].sum()
    return np.append(0, np.cumsum(_STEPS[earlier[WINDOW:]] - _STEPS[later[: len(data) - WINDOW]])) + first


def _slice_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of the features of a slice, in text order."""
    sizes = np.diff(offsets)
    short = np.flatnonzero((sizes > 0) & (sizes < WINDOW))
    owners, found = short, words.span_hashes(data, offsets[short], offsets[short + 1], ignore_case=False)
    if (sizes >= WINDOW).any():
        starts = np.arange(len(data) - WINDOW + 1)
        hashes = words.span_hashes(data, starts, starts + WINDOW, ignore_case=False)
        owner = np.repeat(np.arange(len(sizes)), sizes)[: len(starts)]
        key = (_regularity(data).astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24))
        key[starts + WINDOW > offsets[owner + 1]] = np.uint64(2**64 - 1)  # the window runs into the next text
        least = np.concatenate([np.full(REACH, 2**64 - 1, np.uint64), key, np.full(REACH, 2**64 - 1, np.uint64)])
        span = 1
        while span < 2 * REACH + 1:  # minimum over 2, 4, 8 ... windows, then over the whole neighbourhood
            step = min(span, 2 * REACH + 1 - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        chosen = np.flatnonzero((key == least) & (key != np.uint64(2**64 - 1)))
        repeated = np.append(False, (hashes[chosen[1:]] == hashes[chosen[:-1]]) & (owner[chosen[1:]] == owner[chosen[:-1]]))
        chosen = chosen[~repeated]
        owners, found = np.append(owners, owner[chosen]), np.append(found, hashes[chosen])
        order = np.argsort(owners, kind="stable")
        owners, found = owners[order], found[order]
    return owners, found


def fingerprints(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's Bloom filters, one row of bytes per filter; an empty or null text has none."""
    for _, data, offsets in words.byte_slices(texts):
        owners, features = _slice_features(data, offsets)
        first = np.searchsorted(owners, np.arange(len(offsets)))
        filters = -(-np.diff(first) // FILTER_FEATURES)
        before = np.append(0, np.cumsum(filters))
        number = before[owners] + (np.arange(len(owners)) - first[owners]) // FILTER_FEATURES
        bits = np.zeros((before[-1], FILTER_BITS), bool)
        for k in range(BITS_PER_FEATURE):
            bits[number, (features >> np.uint64(11 * k)) % np.uint64(FILTER_BITS)] = True
        packed = np.packbits(bits, axis=1)
        yield from (packed[a:b] for a, b in zip(before[:-1], before[1:]))


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Overlap of two fingerprints from 0 to 1: that of each filter of the shorter with its best match, on average.

    Filters count by their set bits, as the last one of a text may hold few features.
    The overlap that filters so full have by chance counts as 0.  Two empty
    fingerprints are alike, an empty one and another are not.
    """
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    if len(one) > len(other):
        one, other = other, one
    one, other = one.view(np.uint64), other.view(np.uint64)
    full, others = np.bitwise_count(one).sum(axis=1, dtype=float), np.bitwise_count(other).sum(axis=1, dtype=float)
    total = 0.0
    for row, count in zip(one, full):
        shared = np.bitwise_count(row & other).sum(axis=1, dtype=float)
        chance = count * others / FILTER_BITS
        total += count * np.clip((shared - chance) / np.maximum(count - chance, 1e-9), 0, 1).max()
    return min(total / full.sum(), 1.0)


def with_next(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Documents in ranges of ascending ``doc_id``, sorted within each partition, to be read with their successors.

    Returns ``part``, ``guest``, ``doc_id`` and ``text``.  Each range ends with a guest,
    the first document of the next range (after the last range: of the first), so
    that every document is followed by its successor.  Texts are shuffled once.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    ranges = ranges or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(docs.approxQuantile("doc_id", [k / ranges for k in range(1, ranges)], 0.2 / ranges)))
    bounds = F.array(*[F.lit(int(b)) for b in bounds]).cast("array<long>")
    placed = docs.withColumn("part", F.size(F.filter(bounds, lambda b: b <= F.col("doc_id"))))
    firsts = sorted((r.part, r.first) for r in placed.groupBy("part").agg(F.min("doc_id").alias("first")).collect())
    before = [(first, firsts[k - 1][0]) for k, (_, first) in enumerate(firsts)]
    guests = placed.drop("part").join(F.broadcast(spark.createDataFrame(before, "doc_id long, part int")), "doc_id")
    both = placed.withColumn("guest", F.lit(False)).unionByName(guests.withColumn("guest", F.lit(True)))
    return both.repartition(ranges, "part").sortWithinPartitions("part", "guest", "doc_id", "text").select("part", "guest", "doc_id", "text")


def edited_text(text: str, following: str) -> str:
    """A text whose last half (rounded down) is replaced by as many first characters of another text, or all of it."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document and its edited text, and compare them and the next document.

    ``docs`` has ``doc_id`` and ``text``; a null text is empty, rows without an id are left
    out, and rows that repeat an id follow each other in the order of their texts.
    """

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Results for all rows of a batch but the last, which only follows."""
        own = [t or "" for t in batch.column(3).to_pylist()]
        edited = [edited_text(a, b) for a, b in zip(own, own[1:])]
        prints = list(fingerprints(pa.array(own, pa.large_string())))
        changed = list(fingerprints(pa.array(edited, pa.large_string())))
        kept = [k for k, guest in enumerate(batch.column(1).to_pylist()[:-1]) if not guest]
        values = {
            "doc_id": batch.column(2).take(pa.array(kept, pa.int64())),
            "n_chars": pa.array([len(own[k]) for k in kept], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(edited[k].encode()).hexdigest() for k in kept], pa.string()),
            "fingerprint": pa.array([prints[k].tobytes().hex() for k in kept], pa.string()),
            "edited_fingerprint": pa.array([changed[k].tobytes().hex() for k in kept], pa.string()),
            "near_edited": pa.array([likeness(prints[k], changed[k]) for k in kept], pa.float64()),
            "near_next": pa.array([likeness(prints[k], prints[k + 1]) for k in kept], pa.float64()),
        }
        return pa.RecordBatch.from_pydict(values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for begin in range(0, len(batch), 1000):
                part = batch.slice(begin, 1000)
                part = pa.concat_batches([last, part]) if last is not None else part
                last = part.slice(len(part) - 1)
                if len(part) > 1:
                    yield rows(part)

    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    return with_next(docs).mapInArrow(run, schema)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited text and to the next document."""
    return compare_with_edits(spark.read.parquet(f"{tables_dir}/documents.parquet"))
