"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from saleslake.llm import near_duplicates
from saleslake.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups

SCHEMA = "doc_id long, text string, node string, component_id int"


def shingles(text: str | None) -> frozenset[tuple[str, ...]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def brute_force(rows: list[tuple]) -> dict[int, int]:
    """Smallest id that each id can reach over links of all pairs."""
    sets = {i: shingles(t) for i, t, *_ in rows}
    lowest = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    lowest[i] = min(lowest[i], lowest[j])
    return lowest


def made_up_documents() -> list[tuple]:
    """Invented texts: edits of a few originals, quotes shared by unrelated texts, copies and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    quote = [word() for _ in range(40)]
    texts = []
    for _ in range(6):
        original = [word() for _ in range(rng.choice([12, 80, 300]))]
        texts.append(original)
        for edits in (0, 1, 1, 2, 3, 5, 8, 20):
            copy = list(original)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = word()
            texts.append(copy)
    texts += [[word() for _ in range(30)] + quote + [word() for _ in range(30)] for _ in range(20)]
    texts = [" ".join(t) for t in texts]
    odd = [None, "", " \n\t", "One two", "one\ttwo", "one two three", "ONE TWO THREE FOUR", "é É é", "É é É", "x " * 50_000]
    rows = [(i * 3 + 7, t, "n", 1) for i, t in enumerate(rng.sample(texts, len(texts)) + odd)]
    return rows + [rows[0], rows[-6]]


def check(spark, rows: list[tuple]) -> None:
    expected = brute_force(rows)
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    sets = {r[0]: shingles(r[1]) for r in rows}
    for r in found:
        assert (r.component_id, r.n_shingles) == (expected[r.doc_id], len(sets[r.doc_id])), r
        assert r.kept == (r.doc_id == r.component_id)


def test_groups_equal_brute_force(spark):
    check(spark, made_up_documents())


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 3)
    monkeypatch.setattr(near_duplicates, "COLUMNS_AT_ONCE", 50)
    check(spark, made_up_documents())


def test_dropping_keeps_one_document_and_all_columns(spark):
    rows = [(1, "a b c d e f", "x", 5), (2, "a b c d e f", None, 6), (3, None, "y", 7), (None, "a b c d e f", "z", 8)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "node", "component_id"]
    assert sorted(r.component_id for r in kept.collect()) == [5, 7, 8]


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_low_similarities_are_refused():
    with pytest.raises(ValueError, match="at least 70"):
        near_duplicates.near_duplicate_groups(None, percent=50)
