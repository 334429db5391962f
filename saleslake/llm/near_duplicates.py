"""Near-duplicate documents by bottom-k sketches of word shingles.

One hash function orders all shingles; a document's sketch is its smallest
values.  Inverted lists of sketch values bring similar documents together, an
estimate from the values that two sketches share discards documents that are far
apart, and the exact Jaccard similarity of the full shingle sets decides.

Two documents above the similarity threshold share at least half of their
sketches (with 64 values and a threshold of 0.75 they share 48 on average, and
fewer than 32 about once in 100,000 such pairs).  It is therefore enough to list
each document under the rarer half of its values: two such documents still meet,
while passages that many unrelated documents quote bring nobody together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm import words
from saleslake.llm.components import connected_components
from saleslake.llm.staging import stage

SKETCH_SIZE = 64
LEAST_PERCENT = 70  # below it, similar documents often share less than half of their sketches and would be missed
FREQUENT_VALUES = 100_000  # most frequent sketch values whose counts are sent to the executors (1.6 MB)
BLOCK_ROWS = 256  # documents of one bucket that meet as a block
COLUMNS_AT_ONCE = 8192
BITMAP_BITS = 1 << 26  # of the filter on documents that need comparing (8 MB)


def _shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    for _, data, offsets in words.byte_slices(texts):
        starts, ends, first = words.word_spans(data, offsets, words.NOT_SPACE)
        yield from words.shingle_hashes(words.span_hashes(data, starts, ends), first, shingle_words)


def sketches(docs: DataFrame, shingle_words: int = 5, size: int = SKETCH_SIZE) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``set_digest`` of its shingle set and its bottom-k ``sketch``.

    Words are maximal runs without white space, with A-Z taken as a-z.  A document
    of fewer than ``shingle_words`` words has one shingle; one without words, or
    with a null text, has none and an empty sketch.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, lows = [], [], []
            for shingles in _shingle_sets(batch.column(1), shingle_words):
                counts.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                lows.append(shingles[:size].view(np.int64))
            ends = np.cumsum([0, *map(len, lows)]).astype(np.int32)
            sketch = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*lows, np.empty(0, np.int64)])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), sketch],
                ["doc_id", "n_shingles", "set_digest", "sketch"],
            )

    schema = "doc_id long, n_shingles long, set_digest binary, sketch array<long>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def _bitmap(values: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A test of fixed size on the hashes of ids or values: true for every row of a one-column table, and for few others."""
    hashed = F.xxhash64(*values.columns)
    packed = (
        values.select(
            (F.pmod(hashed, F.lit(BITMAP_BITS)) / 64).cast("int").alias("place"),
            F.pmod(hashed, F.lit(64)).cast("int").alias("bit"),
        )
        .groupBy("place").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow()
    )
    table = np.zeros(BITMAP_BITS // 64, np.int64)
    table[packed.column("place").to_numpy()] = packed.column("bits").to_numpy()
    shared = values.sparkSession.sparkContext.broadcast(table)
    return lambda hashes: (shared.value[hashes % BITMAP_BITS // 64] >> (hashes % 64)) & 1 > 0


def _listed_values(distinct: DataFrame) -> DataFrame:
    """Values in the rarer half of each sketch that other sketches hold too: ``value`` and ``node``."""
    spark = distinct.sparkSession
    repeated = stage(
        distinct.select(F.explode("sketch").alias("value")).groupBy("value").count().where("count > 1"), "repeated_values"
    )
    is_repeated = _bitmap(repeated.select("value"))
    frequent = repeated.where("count > 2").orderBy(F.desc("count"), "value").limit(FREQUENT_VALUES).toArrow()
    values, counts = frequent.column("value").to_numpy(), frequent.column("count").to_numpy()
    order = np.argsort(values)
    shared = spark.sparkContext.broadcast((values[order], counts[order]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, known_counts = shared.value
        for batch in batches:
            sketch, hashes = (batch.column(k).flatten().to_numpy() for k in (1, 2))
            lengths = np.diff(batch.column(1).offsets.to_numpy())
            rarity = np.zeros(len(sketch), np.int64)
            if len(known):
                at = np.minimum(np.searchsorted(known, sketch), len(known) - 1)
                rarity = np.where(known[at] == sketch, known_counts[at], 0)
            owner = np.repeat(np.arange(len(lengths)), lengths)
            order = np.lexsort((sketch, rarity, owner))
            place = np.arange(len(sketch)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            kept = order[place < (lengths // 2 + 1)[owner]]
            kept = kept[is_repeated(hashes[kept])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(sketch[kept]), batch.column(0).take(pa.array(owner[kept]))], ["value", "node"]
            )

    hashes = F.transform("sketch", lambda value: F.xxhash64(value))
    return distinct.select("node", "sketch", hashes).mapInArrow(run, "value long, node long")


def _buckets(listed: DataFrame) -> DataFrame:
    """Documents to compare: ``bucket`` (the smallest document of an inverted list) and ``node``.

    Lists of near copies mostly have the same smallest document, so that copies
    meet in one bucket and not once for every value they share.
    """
    lists = listed.groupBy("value").agg(F.min("node").alias("bucket"), F.max("node").alias("last"))
    met = listed.join(lists.where("last > bucket").select("value", "bucket"), "value")
    return met.select("bucket", "node").distinct()


def _blocks(buckets: DataFrame) -> DataFrame:
    """Deal each bucket into blocks and name the pairs of blocks that meet: ``bucket``, ``meeting``, ``node``.

    Any two documents of a bucket share a meeting, and no meeting holds more than
    about twice ``BLOCK_ROWS`` documents, however large the bucket is.
    """
    sizes = buckets.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    meetings = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least(other, F.col("block")).alias("one"), F.greatest(other, F.col("block")).alias("other")),
    )
    return buckets.join(sizes, "bucket").withColumn("block", block).select(
        "bucket", "node", F.explode(meetings).alias("meeting")
    )


def pack(shingles: np.ndarray) -> bytes:
    """A shingle set as the upper 40 bits of its hashes, which still tell the shingles of two documents apart."""
    return (shingles >> np.uint64(24)).view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def unpack(packed: bytes) -> np.ndarray:
    """The set that ``pack`` wrote, in the same order."""
    shingles = np.zeros((len(packed) // 5, 8), np.uint8)
    shingles[:, :5] = np.frombuffer(packed, np.uint8).reshape(-1, 5)
    return shingles.view(np.uint64).ravel()


def _shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, from products of membership matrices."""
    values, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    several = holders > 1
    number = np.cumsum(several) - 1
    row, column = row[several[column]], number[column[several[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    width = min(COLUMNS_AT_ONCE, int(several.sum()))
    for begin in range(0, int(several.sum()), COLUMNS_AT_ONCE):
        low, high = np.searchsorted(column, [begin, begin + COLUMNS_AT_ONCE])
        members = np.zeros((len(sets), width), np.float32)
        members[row[low:high], column[low:high] - begin] = 1
        shared += members @ members.T
    return shared.astype(np.int64)


def _worth_comparing(sets: list[np.ndarray]) -> np.ndarray:
    """Numbers of the sets whose sketch leaves a link with another set possible.

    The values that two sketches share estimate the similarity of the sets; below
    half of the longer sketch it is far under any useful threshold.
    """
    sketch = [s[:SKETCH_SIZE] for s in sets]
    lengths = np.array([len(s) for s in sketch])
    possible = 2 * _shared_counts(sketch) >= np.maximum(lengths[:, None], lengths[None, :])
    np.fill_diagonal(possible, False)
    return np.flatnonzero(possible.any(axis=0))


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set that it is linked with, directly or through others (itself if none is earlier)."""
    first = np.arange(len(sets))
    rows = _worth_comparing(sets)
    if len(rows) < 2:
        return first
    sets = [sets[i] for i in rows]
    sizes = np.array([len(s) for s in sets])
    shared = _shared_counts(sets)
    links = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    seen = np.zeros(len(sets), bool)
    for start in range(len(sets)):
        if not seen[start]:
            seen[start], frontier = True, np.array([start])
            while len(frontier):
                frontier = np.flatnonzero(links[frontier].any(axis=0) & ~seen)
                seen[frontier] = True
                first[rows[frontier]] = rows[start]
    return first


def _links(docs: DataFrame, meetings: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Verified links between documents, at most one less than a meeting has documents."""
    places = "array<struct<bucket:long,one:int,other:int>>"
    by_node = stage(
        meetings.groupBy("node").agg(
            F.collect_list(F.struct("bucket", "meeting.one", "meeting.other")).cast(places).alias("meetings")
        ),
        "meetings",
    )
    has_meeting = _bitmap(by_node.select("node"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(has_meeting(batch.column(2).to_numpy())))
            shingles = pa.array([pack(s) for s in _shingle_sets(batch.column(1), shingle_words)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), shingles], ["node", "shingles"])

    def compare(meeting: pa.Table) -> pa.Table:
        meeting = meeting.sort_by("node")
        nodes = meeting.column("node").to_numpy()
        first = linked([unpack(s.as_py()) for s in meeting.column("shingles")], percent)
        moved = first < np.arange(len(nodes))
        return pa.table({"node": nodes[moved], "near": nodes[first[moved]]})

    texts = docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string")).where("node is not null")
    return (
        texts.withColumn("hash", F.xxhash64("node"))
        .mapInArrow(sets, "node long, shingles binary")
        .join(by_node, "node")
        .select("node", "shingles", F.explode("meetings").alias("meeting"))
        .groupBy("meeting").applyInArrow(compare, "node long, near long")
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 75) -> DataFrame:
    """Group documents that are linked by similar shingle sets, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Two documents
    are linked if their sets' Jaccard similarity is at least ``percent`` per cent.
    Returns a row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest ``doc_id`` of the group) and ``kept`` (whether it is that document).

    A text that is null or has no words is linked with nothing.  Rows that repeat an
    id belong to the same document.  A row without an id has no component and is
    kept.  An empty table gives an empty result.  A ``percent`` below ``LEAST_PERCENT``
    is refused.
    """
    if percent < LEAST_PERCENT:
        raise ValueError(f"percent must be at least {LEAST_PERCENT}, not {percent}")
    all_docs = stage(sketches(docs, shingle_words), "sketches")
    distinct = stage(
        all_docs.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_digest").agg(F.min("doc_id").alias("node"), F.any_value("sketch").alias("sketch")),
        "distinct_sets",
    )
    buckets = stage(_buckets(_listed_values(distinct)), "buckets")
    links = _links(docs, _blocks(buckets), shingle_words, percent)
    copies = all_docs.where("n_shingles > 0").join(distinct.select("set_digest", "node"), "set_digest")
    links = links.unionByName(copies.where("doc_id > node").select(F.col("doc_id").alias("node"), F.col("node").alias("near")))
    groups = connected_components(links).select(F.col("node").alias("doc_id"), "component")
    component = F.coalesce("component", "doc_id")
    return all_docs.join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 75) -> DataFrame:
    """Keep one document of each near-duplicate group, with all its columns."""
    dropped = near_duplicate_groups(docs, shingle_words, percent).where("not kept").select("doc_id").distinct()
    return docs.join(stage(dropped, "near_duplicates"), "doc_id", "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
