"""Byte-level BPE encoding and decoding with a given vocabulary.

The distinct words of a batch are merged together.  An index holds every pair of
neighbouring symbols with all its positions; the pairs present are applied in the
order of their ranks, each at all its positions at once, and only the lists of the
pairs beside a merge change.  A word costs the same however often it occurs.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleslake.llm.words import byte_slices, distinct, take_runs

# How byte-level vocabularies cut a text into words before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
KNOWN_WORDS = 100_000  # distinct words kept from one part of a partition to the next
PART_BYTES = 2 << 20  # bytes of text whose new words are merged together


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


@dataclass(frozen=True)
class Vocabulary:
    """Merge rules as arrays, ready to be sent to executors.

    ``pairs`` are sorted keys of two symbols; ``ranks`` belong to them.  ``left``,
    ``right`` and ``merged`` are the symbols of each rank.  ``token_bytes`` holds the
    bytes of all ids one after the other, id ``i`` from ``token_starts[i]`` on.
    """

    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    left: np.ndarray
    right: np.ndarray
    merged: np.ndarray
    token_bytes: np.ndarray
    token_starts: np.ndarray
    special: dict[str, int]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a tokenizer file with a byte-level BPE model."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    ids, letters = content["model"]["vocab"], _byte_letters()
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
    left, right, merged = (np.array(x, np.int64) for x in zip(*((ids[a], ids[b], ids[a + b]) for a, b in merges)))
    pairs = left << 32 | right
    order = np.argsort(pairs)
    of_letter = {letter: byte for byte, letter in enumerate(letters)}
    spelled = {i: bytes(of_letter[x] for x in token) for token, i in ids.items()} | {i: t.encode() for t, i in special.items()}
    tokens = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
    return Vocabulary(
        np.array([ids[x] for x in letters], np.int32), pairs[order], order, left, right, merged,
        np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)]), special,
    )


def merge_words(found: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words one after the other, and where each word's ids start."""
    v, lengths = vocabulary, np.array([len(w) for w in found], np.int64)
    symbol = v.byte_ids[np.frombuffer(b"".join(found), np.uint8)]
    after, before = np.arange(1, len(symbol) + 1, dtype=np.int32), np.arange(-1, len(symbol) - 1, dtype=np.int32)
    ends = np.cumsum(lengths)
    after[ends - 1], before[ends - lengths] = -1, -1
    alive = np.ones(len(symbol), bool)
    positions: dict[int, list[np.ndarray]] = {}
    waiting: list[int] = []

    def list_pairs(at: np.ndarray) -> None:
        """Add the pairs that start at these positions to the lists of their ranks."""
        keys = symbol[at].astype(np.int64) << 32 | symbol[after[at]]
        place = np.minimum(np.searchsorted(v.pairs, keys), len(v.pairs) - 1)
        known = v.pairs[place] == keys
        at, ranks = at[known], v.ranks[place[known]]
        order = np.argsort(ranks, kind="stable")
        at, ranks = at[order], ranks[order]
        cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
        for begin, end in zip(cuts[:-1], cuts[1:]):
            if end > begin:
                rank = int(ranks[begin])
                if rank not in positions:
                    positions[rank] = []
                    heapq.heappush(waiting, rank)
                positions[rank].append(at[begin:end])

    list_pairs(np.flatnonzero(after >= 0).astype(np.int32))
    while waiting:
        rank = heapq.heappop(waiting)
        at = distinct(np.concatenate(positions.pop(rank)))
        at = at[alive[at] & (after[at] >= 0)]
        at = at[(symbol[at] == v.left[rank]) & (symbol[after[at]] == v.right[rank])]
        if v.left[rank] == v.right[rank] and len(at) > 1:  # in a row of equal symbols, every second pair
            number = np.arange(len(at))
            starts = np.append(True, at[1:] != after[at[:-1]])
            at = at[(number - np.maximum.accumulate(np.where(starts, number, 0))) % 2 == 0]
        if len(at):
            gone = after[at]
            symbol[at], alive[gone] = v.merged[rank], False
            after[at] = after[gone]
            followed = at[after[at] >= 0]
            before[after[followed]] = followed
            list_pairs(np.concatenate([before[at][before[at] >= 0], followed]))
    starts = np.append(0, np.cumsum(alive))[ends - lengths]
    return symbol[alive], starts


class _Numbers(dict):
    """Gives each new word the next number."""

    def __missing__(self, word: str | tuple[str]) -> int:
        self[word] = number = len(self)
        return number


class Encoder:
    """Encodes batches of texts and remembers the words it has met."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None
        self._forget()

    def _forget(self) -> None:
        self.numbers = _Numbers()
        self.ids, self.starts, self.lengths = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def _words(self, text: str) -> list[str | tuple[str]]:
        """The text's words; a special token in the text is a tuple."""
        if self.special is None or not self.special.search(text):
            return SPLIT.findall(text)
        parts = self.special.split(text)
        return [w for i, part in enumerate(parts) for w in ([(part,)] if i % 2 else SPLIT.findall(part))]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text; a null is an empty text."""
        if len(self.numbers) > KNOWN_WORDS:
            self._forget()
        known, number, rows = len(self.numbers), self.numbers.__getitem__, []
        for text in texts:
            found = self._words(text.as_py() or "")
            rows.append(np.fromiter(map(number, found), np.int32, len(found)))
        new = list(self.numbers)[known:]
        if new:
            ids, starts = merge_words([w.encode() if isinstance(w, str) else b"\0" for w in new], self.vocabulary)
            for i, word in enumerate(new):
                if isinstance(word, tuple):
                    ids[starts[i]] = self.vocabulary.special[word[0]]
            self.starts = np.append(self.starts, starts + len(self.ids))
            self.lengths = np.append(self.lengths, np.diff(np.append(starts, len(ids))))
            self.ids = np.append(self.ids, ids)
        everything = np.concatenate([*rows, np.empty(0, np.int32)])
        sizes = np.append(0, np.cumsum(self.lengths[everything])) if len(everything) else np.zeros(1, np.int64)
        ends = sizes[np.cumsum([0, *map(len, rows)])]
        ids = take_runs(self.ids, self.starts[everything], self.lengths[everything]) if len(everything) else self.ids[:0]
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))


def decode_ids(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """The text of each list of ids; bytes that are not UTF-8 become replacement characters."""
    tokens, bounds = ids.flatten().to_numpy(), ids.offsets.to_numpy() - ids.offsets[0].as_py()
    starts = vocabulary.token_starts[tokens]
    lengths = vocabulary.token_starts[tokens + 1] - starts
    data = take_runs(vocabulary.token_bytes, starts, lengths)
    ends = np.append(0, np.cumsum(lengths))[bounds]
    texts = pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data))
    try:
        texts.validate(full=True)
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])], pa.string())


def with_tokens(docs: DataFrame, vocabulary: Vocabulary, decoded: bool = False) -> DataFrame:
    """The documents with the token ids of their texts in a column ``ids``, an array of int.

    With ``decoded`` there is also a column ``decoded`` with the text that the ids stand
    for.  Other columns of these names are replaced.  A null text has no ids.  Tasks
    pass on their rows in small parts, so that their memory does not depend on the
    size of a partition.
    """
    names = ["ids", *["decoded"] * decoded]
    docs = docs.drop(*names)
    columns = [*docs.columns, *names]
    place = columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for row, _, offsets in byte_slices(batch.column(place), PART_BYTES):
                part = batch.slice(row, len(offsets) - 1)
                ids = encoder.encode(part.column(place))
                for begin in range(0, len(part), 256):
                    some = ids.slice(begin, 256)
                    added = [some, decode_ids(some, vocabulary)] if decoded else [some]
                    yield pa.RecordBatch.from_arrays([*part.slice(begin, 256).columns, *added], columns)
        del encoder
        pa.default_memory_pool().release_unused()  # the worker stays and waits for its next task

    added = [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())]
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *added[: len(names)]]))


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text of an array of token ids; a null array is an empty text."""

    @F.arrow_udf("string")
    def run(lists: pa.Array) -> pa.Array:
        parts = [decode_ids(lists.slice(k, 256), vocabulary) for k in range(0, len(lists), 256)]
        return pa.concat_arrays([*parts, pa.array([], pa.string())])

    return run(F.coalesce(ids, F.array().cast("array<int>")))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text decoded from them.

    The vocabulary is ``byte_bpe_50k.json`` in ``tokenizer_dir`` (default: the folder
    that the environment variable TOKENIZER_DIR names).
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return token_digests(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def token_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per document: ``doc_id``, ``n_tokens``, and SHA-256 digests of its ids and of its decoded text."""
    encoded = with_tokens(docs.select("doc_id", F.col("text").cast("string")), read_vocabulary(tokenizer_file), decoded=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
