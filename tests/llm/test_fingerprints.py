"""Fingerprints against slow counts, and results that follow the documents' order."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from saleslake.llm import fingerprints as fp

SCHEMA = "doc_id long, text string, part string, guest int"


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("etaoinshrdlué") for _ in range(rng.randrange(1, 9))) for _ in range(words))


def test_entropy_of_all_windows():
    data = np.frombuffer(prose(random.Random(1), 80).encode() + b"a" * 90, np.uint8)
    windows = [data[i : i + fp.WINDOW] for i in range(len(data) - fp.WINDOW + 1)]
    expected = [sum(n * math.log2(n) for n in Counter(w.tolist()).values()) for w in windows]
    assert np.allclose(fp._regularity(data) / 1024, expected, atol=0.05)


def test_fingerprints_depend_on_the_text_alone():
    rng = random.Random(2)
    texts = [None, "", "short", "x" * 5000, *(prose(rng, rng.randrange(1, 900)) for _ in range(60)), prose(rng, 60_000)]
    together = [x.tobytes() for x in fp.fingerprints(pa.array(texts))]
    alone = [next(fp.fingerprints(pa.array([t], pa.string()))).tobytes() for t in texts]
    assert together == alone and together[0] == together[1] == b""
    assert all(fp.likeness(x, x) == 1 for x in fp.fingerprints(pa.array(texts)))


def test_short_texts_are_nearer_to_their_edits_than_to_other_texts():
    rng = random.Random(4)
    texts = [prose(rng, 40)[: rng.randrange(40, 129)] for _ in range(400)]
    edited = [fp.edited_text(a, b) for a, b in zip(texts, texts[1:])]
    prints = list(fp.fingerprints(pa.array(texts)))
    to_edited = [fp.likeness(a, b) for a, b in zip(prints, fp.fingerprints(pa.array(edited)))]
    to_next = [fp.likeness(a, b) for a, b in zip(prints, prints[1:])]
    assert np.mean(to_edited) > 0.35 and np.mean(to_next) < 0.1
    assert np.mean([a > b for a, b in zip(to_edited, to_next)]) > 0.95


def test_results_follow_the_ids(spark):
    rng = random.Random(3)
    rows = [(i * 7 - 100, prose(rng, rng.randrange(0, 500)), "p", 0) for i in range(200)] + [(5000, None, "p", 0), (-500, "é", None, None)]
    rng.shuffle(rows)
    found = {r.doc_id: r for r in fp.compare_with_edits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    ordered = sorted((i, t or "") for i, t, *_ in rows)
    for (i, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    long = [r for r in found.values() if r.n_chars > 800]
    assert all(r.near_edited > 0.25 and r.near_next < 0.2 for r in long)


def test_few_rows(spark):
    docs = spark.createDataFrame([(3, "only one", "p", 0), (None, "x", "p", 0)], SCHEMA)
    assert [r.near_next for r in fp.compare_with_edits(docs).collect()] == [1.0]
    assert fp.compare_with_edits(docs.limit(0)).collect() == []
    twice = fp.compare_with_edits(spark.createDataFrame([(3, "a", "p", 0), (3, "a", "p", 0)], SCHEMA))
    assert [r.doc_id for r in twice.collect()] == [3, 3]
