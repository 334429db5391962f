"""Token ids and decoded texts against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random

import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from saleslake.llm import bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts() -> list[str | None]:
    rng = random.Random(4)
    letters = [chr(c) for c in range(0x3000) if not 0xD800 <= c < 0xE000] + [" ", "\n", "'", "a", "e", "1"] * 900 + ["😀", "﻿", "　"]
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 300))) for _ in range(400)]
    fixed = ["", " ", "a", "aaaaaaaaaaaaaaa", "I'll they're 'S don't", "x  y   z \n\n q ", "<|endoftext|>", "a <|endoftext|><|endoftext|> b"]
    return [None, *fixed, *texts, "ha" * 40_000, " " * 5_000]


def test_ids_and_texts_equal_the_library(monkeypatch):
    library, vocabulary = Tokenizer.from_file(FILE), bpe.read_vocabulary(FILE)
    encoder, texts = bpe.Encoder(vocabulary), odd_texts()
    monkeypatch.setattr(bpe, "KNOWN_WORDS", 500)
    for begin in range(0, len(texts), 100):
        part = texts[begin : begin + 100]
        ids = encoder.encode(pa.array(part, pa.string()))
        decoded = bpe.decode_ids(ids, vocabulary).to_pylist()
        for text, found, again in zip(part, ids.to_pylist(), decoded):
            expected = library.encode(text or "", add_special_tokens=False).ids
            assert found == expected, repr(text)[:200]
            assert again == library.decode(expected, skip_special_tokens=False) == (text or "")


def test_broken_characters_are_replaced():
    library, vocabulary = Tokenizer.from_file(FILE), bpe.read_vocabulary(FILE)
    ids = library.encode("é😀", add_special_tokens=False).ids
    lists = [ids[:-1], ids[1:], ids[1:-1], []]
    assert bpe.decode_ids(pa.array(lists, pa.list_(pa.int32())), vocabulary).to_pylist() == [library.decode(x) for x in lists]


def test_digests_of_a_table(spark):
    rows = [(1, "Hello there", "x"), (2, None, "y"), (2, "", None), (None, "z", None)]
    found = bpe.token_digests(spark.createDataFrame(rows, "doc_id long, text string, ids string"), FILE).collect()
    library = Tokenizer.from_file(FILE)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    expected = []
    for i, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((i, len(ids), sha(",".join(map(str, ids))), sha(text or "")))
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    empty = spark.createDataFrame([], "doc_id long, text string, ids string")
    vocabulary = bpe.read_vocabulary(FILE)
    encoded = bpe.with_tokens(empty, vocabulary)
    assert encoded.columns == ["doc_id", "text", "ids"] and encoded.count() == 0
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    texts = bpe.with_tokens(docs, vocabulary).select("text", bpe.decode(F.col("ids"), vocabulary).alias("again")).collect()
    assert len(texts) == 4 and all(r.again == (r.text or "") for r in texts)
