"""Repair of conversations against a search through all edits.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from saleslake.llm import conversations

SCHEMA = "conv_id long, turn int, role string, text string, audit string, place int"


def tried(turns: str) -> tuple[int, str]:
    """The cheapest edits of a short conversation, from trying all with up to two inserted turns at each place."""
    best = {("", ""): 0}  # roles so far and letters -> cost
    inserts = [(), ("u",), ("a",), ("u", "a"), ("a", "u")]
    for turn in [*turns, None]:
        after = {}
        for (roles, letters), cost in best.items():
            for added in inserts:
                start = roles + "".join(added), letters + "I" * len(added), cost + 5 * len(added)
                options = [("", "", 0)] if turn is None else [("", "D", 2)]
                if turn is not None and turn not in "0123":
                    cut = 5 * turn.isupper()
                    options += [(turn.lower(), "K", cut), ("u", "R", cut + 1), ("a", "R", cut + 1)]
                for role, letter, more in options:
                    key = start[0] + role, start[1] + letter
                    if re.match("s?(ua)*u?$", key[0]):
                        after[key] = min(after.get(key, 99), start[2] + more)
        best = after
    return min((cost, letters) for (roles, letters), cost in best.items() if re.fullmatch("(s?(ua)+)?", roles))


def test_cheapest_edits_of_short_conversations():
    for length in range(4):
        for turns in itertools.product("suaoSUA0", repeat=length):
            cost, letters = tried("".join(turns))
            assert conversations.cheapest_edits("".join(turns)) == (letters, cost), turns
    rng = random.Random(2)
    for _ in range(60):
        turns = "".join(rng.choices("suaoUA1", k=4))
        cost, letters = tried(turns)
        assert conversations.cheapest_edits(turns) == (letters, cost), turns


def test_long_conversation():
    assert conversations.cheapest_edits("s" + "ua" * 50_000) == ("K" * 100_001, 0)
    letters, cost = conversations.cheapest_edits("ua" * 5_000 + "u")
    assert cost == 2 and letters.count("D") == 1


def test_faults_and_repaired_turns(spark, monkeypatch):
    monkeypatch.setattr(conversations, "BLOCK_BITS", 2)
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 3, "assistant", "Hi."), (1, 4, "user", " \t\n"),
        (1, 6, "user", "Hello?"), (1, 7, "user", "And now"), (1, 8, "user", "Well?"),
        (2, None, "user", "First."), (2, 5, None, "Second."), (2, 5, None, "Second."),
        (3, None, None, None),
        *[(4, k, "ua"[k % 2], f"{k}.") for k in range(40)],
    ]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(7)
    judged = conversations.judge_conversations(turns)
    found = {r.conv_id: tuple(r)[1:] for r in judged.collect()}
    assert found[1] == (2, 1, 1, 1, 3, 8, "KKKDDDD")
    assert found[2] == (0, 0, 1, 0, 2, 3, "KRD")
    assert found[3] == (0, 1, 0, 0, 0, 2, "D")
    assert found[4] == (0, 0, 0, 0, 0, 0, "K" * 40)

    repaired = [tuple(r) for r in conversations.repair_turns(turns, judged).orderBy("conv_id", "place").collect()]
    assert repaired[:5] == [
        (1, 0, "K", "system", "Be brief."), (1, 1, "K", "user", "Hello?"), (1, 2, "K", "assistant", "Hi."),
        (2, 0, "K", "user", "First."), (2, 1, "R", "assistant", "Second."),
    ]
    assert [r[4] for r in repaired[5:]] == [f"{k}." for k in range(40)]
    longer = spark.createDataFrame([(1, "KKIIKDDDKI"), (2, "IIKRD")], "conv_id long, audit string")
    repaired = conversations.repair_turns(turns.where("conv_id < 3"), longer).orderBy("conv_id", "place").collect()
    assert [(r.edit, r.role, r.text) for r in repaired if r.conv_id == 1] == [
        ("K", "system", "Be brief."), ("K", "user", "Hello?"), ("I", "assistant", ""), ("I", "user", ""),
        ("K", "assistant", "Hi."), ("K", "user", "Well?"), ("I", "assistant", ""),
    ]

    ids = spark.createDataFrame([(k,) for k in (1, 2, 3, 4, 5, 5)], "conv_id long")
    report = {r.conv_id: r for r in conversations.repair_report(turns, ids).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert report[2].repaired_sha256 == digest("user:First.\nassistant:Second.")
    assert report[3].repaired_sha256 == report[5].repaired_sha256 == digest("")
    assert tuple(report[5])[1:8] == (0, 0, 0, 0, 0, 0, "")
    assert len(report) == 5
    assert conversations.repair_report(turns.limit(0), ids.limit(0)).collect() == []
