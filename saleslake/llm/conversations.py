"""Repair of the structure of conversations.

A well-formed conversation is empty, or has user and assistant turns in alternation,
user first and assistant last, perhaps after one system turn.  The cheapest edits
that make a conversation well-formed come from a dynamic program over its turns: the
costs of all that follows are computed backwards and kept only at checkpoints, about
as many as the square root of the number of turns; the walk forward computes them
again for one stretch at a time and picks the edits.

The program runs on one letter for each turn.  Texts stay in Spark: they are shuffled
once, and one task passes over a conversation's turns in order without holding them.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm.staging import stage

DELETE, INSERT, KEEP, REROLE = "DIKR"
INSERT_COST, DELETE_COST, REROLE_COST, TRUNCATED_COST = 5, 2, 1, 5
VISIBLE = r"[^\x20\x09-\x0D]"
BLOCK_BITS = 12  # turns are joined to letters in blocks of 2^12, then blocks to conversations

# What has been said so far decides what may follow: nothing yet, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
SPEAKS_NEXT = (USER, USER, ASSISTANT, USER)
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NAMES = {USER: "user", ASSISTANT: "assistant"}
# A turn is a letter for its role, upper-case if its text is cut off, or a digit if it must go.
LETTERS, MUST_GO = "suao", "0123"

Costs = tuple[float, ...]


def _options(state: int, turn: str, after: Costs) -> Iterator[tuple[str, float, int]]:
    """Edits of one turn in the order of their letters, with the cost from there on and the next state."""
    yield DELETE, DELETE_COST + after[state], state
    if turn in MUST_GO:
        return
    cut_off = TRUNCATED_COST * turn.isupper()
    speaker = INITIALS.get(turn.lower())
    if speaker == SPEAKS_NEXT[state] or (state, speaker) == (START, SYSTEM):
        yield KEEP, cut_off + after[speaker], speaker
    yield REROLE, REROLE_COST + cut_off + after[SPEAKS_NEXT[state]], SPEAKS_NEXT[state]


def _with_inserts(costs: list[float]) -> Costs:
    """Costs when turns may be inserted first; more than two in a row lead back to where one led."""
    for _ in range(2):
        costs = [min(own, INSERT_COST + costs[SPEAKS_NEXT[state]]) for state, own in enumerate(costs)]
    return tuple(costs)


END = _with_inserts([0, math.inf, math.inf, 0])


@lru_cache(maxsize=None)
def _before(turn: str, after: Costs) -> Costs:
    """Costs of each state before a turn, less the smallest, so that only few different ones exist."""
    costs = _with_inserts([min(cost for _, cost, _ in _options(state, turn, after)) for state in range(4)])
    return tuple(cost - min(costs) for cost in costs)


@lru_cache(maxsize=None)
def _edits(state: int, turn: str, after: Costs) -> tuple[str, int, float]:
    """The letters of the cheapest inserts before a turn and of its own edit, the next state, and their cost."""
    costs = _with_inserts([min(cost for _, cost, _ in _options(s, turn, after)) for s in range(4)])
    letters = ""
    while True:
        inserted = (INSERT, INSERT_COST + costs[SPEAKS_NEXT[state]], SPEAKS_NEXT[state])
        letter, cost, follows = min([*_options(state, turn, after), inserted], key=lambda option: (option[1], option[0]))
        letters += letter
        if letter != INSERT:
            spent = INSERT_COST * (len(letters) - 1) + cost - after[follows]
            return letters, follows, spent
        state = follows


def cheapest_edits(turns: str) -> tuple[str, int]:
    """The letters of the cheapest edits of a conversation, the first in ASCII order of equally cheap ones, and their cost."""
    step = max(1, math.isqrt(len(turns)))
    checkpoints, costs = [END], END
    for place in range(len(turns) - 1, -1, -1):
        costs = _before(turns[place], costs)
        if place % step == 0:
            checkpoints.append(costs)
    checkpoints.pop()  # nothing lies before the first stretch
    letters, state, total = [], START, 0
    for start in range(0, len(turns), step):
        stretch = turns[start : start + step]
        follows = [checkpoints.pop()]
        for turn in reversed(stretch[1:]):
            follows.append(_before(turn, follows[-1]))
        for turn in stretch:
            found, state, cost = _edits(state, turn, follows.pop())
            letters.append(found)
            total += cost
    missing = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}[state]
    return "".join(letters) + INSERT * missing, int(total) + INSERT_COST * missing


def _in_order(turns: DataFrame) -> tuple[DataFrame, list]:
    """Turns with nulls as one space, and the columns that order them within a conversation."""
    known = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" "))
    turns = turns.select("conv_id", F.col("turn").cast("long"), known("role").alias("role"), known("text").alias("text"))
    turns = turns.withColumns({"head": F.substring("text", 1, 32), "digest": F.unhex(F.md5("text"))})
    return turns, [F.asc_nulls_first("turn"), "role", "head", "digest"]


def judge_conversations(turns: DataFrame) -> DataFrame:
    """Faults of each conversation and the cheapest edits that repair its structure.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  A null
    role or text counts as one space.  Turns with equal numbers are ordered by role and text,
    those without a number come first.  Returns for each ``conv_id``:

    * ``gaps``: turn numbers missing between the smallest and the largest one;
    * ``blank``, ``duplicate``, ``truncated``: turns without visible characters, turns whose role and
      text came before, and turns that do not end in ``.``, ``!`` or ``?``; each turn counts once, in this order;
    * ``illegal``: neighbouring turns whose roles may not follow each other;
    * ``cost`` and ``audit``: the cost of the edits and their letters, D (delete, 2), I (insert an
      empty turn, 5), K (keep) and R (change the role, 1).  Blank and duplicate turns must go; a
      truncated turn that stays costs 5 more.
    """
    turns, order = _in_order(turns)
    last = F.regexp_extract("text", f"({VISIBLE})[\\x20\\x09-\\x0D]*\\z", 1)
    initial = F.substring("role", 1, 1)
    narrow = turns.select(
        "conv_id", "turn", "role", "head", "digest",
        F.when(initial.isin(*INITIALS), initial).otherwise("o").alias("letter"),
        (last == "").alias("blank"), (~last.isin("", ".", "!", "?")).alias("cut_off"),
    )
    sorted_rows = narrow.repartitionByRange("conv_id", *order).sortWithinPartitions("conv_id", *order)
    placed = stage(sorted_rows.withColumn("place", F.monotonically_increasing_id()).drop("head"), "turns")
    said = placed.where("not blank").groupBy("conv_id", "role", "digest").agg(F.min("place").alias("first"), F.count("*").alias("times"))
    repeated = said.where("times > 1").drop("times")
    letter = F.when(F.col("blank") | F.col("duplicate"), F.translate("letter", LETTERS, MUST_GO)).otherwise(
        F.when(F.col("cut_off"), F.upper("letter")).otherwise(F.col("letter"))
    )
    coded = placed.join(repeated, ["conv_id", "role", "digest"], "left").withColumn(
        "duplicate", ~F.col("blank") & F.coalesce(F.col("place") > F.col("first"), F.lit(False))
    ).withColumn("letter", letter)
    in_place = lambda key: F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(key, "letter"))), lambda x: x["letter"]), "")
    blocks = coded.groupBy("conv_id", F.shiftright("place", BLOCK_BITS).alias("block")).agg(
        in_place("place").alias("letter"),
        F.count_if("blank").alias("blank"),
        F.count_if("duplicate").alias("duplicate"),
        F.count_if(F.col("cut_off") & ~F.col("duplicate")).alias("truncated"),
    )
    whole = blocks.groupBy("conv_id").agg(
        in_place("block").alias("turns"), *[F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated")]
    )
    numbers = placed.groupBy("conv_id", "turn").agg(F.lit(1)).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps")
    )

    @F.arrow_udf("illegal long, cost long, audit string")
    def repair(conversations: pa.Array) -> pa.Array:
        found = []
        for turns in conversations.to_pylist():
            audit, cost = cheapest_edits(turns)
            speakers = turns.lower().translate(str.maketrans(MUST_GO, LETTERS))
            illegal = len(turns) - 1 - len(re.findall("(?=su|ua|au)", speakers))
            found.append({"illegal": illegal, "cost": cost, "audit": audit})
        return pa.array(found, pa.struct([("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())]))

    judged = whole.join(numbers, "conv_id").withColumn("repair", repair("turns"))
    return judged.select("conv_id", "gaps", "blank", "duplicate", "truncated", "repair.*")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str, str | None, str | None]]:
    """Turns after the edits as (conv_id, edit, role, text), from rows with each conversation's audit before its turns."""
    state, edits, conv_id = START, iter(()), None

    def inserted(letter: str | None) -> Iterator[tuple[int, str, str, str]]:
        nonlocal state
        while letter == INSERT:
            state = SPEAKS_NEXT[state]
            yield conv_id, INSERT, NAMES[state], ""
            letter = next(edits, None)
        return letter

    for batch in batches:
        for row in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "audit", "role", "text"))):
            if row[1] is not None:
                yield from inserted(next(edits, None))
                conv_id, state, edits = row[0], START, iter(row[1])
                continue
            letter = yield from inserted(next(edits))
            if letter == DELETE:
                continue
            state = INITIALS[row[2][0]] if letter == KEEP else SPEAKS_NEXT[state]
            yield conv_id, letter, row[2] if letter == KEEP else NAMES[state], row[3]
    yield from inserted(next(edits, None))


def _sorted_with_audits(turns: DataFrame, judged: DataFrame) -> DataFrame:
    turns, order = _in_order(turns)
    both = judged.select("conv_id", "audit").unionByName(turns, allowMissingColumns=True)
    both = both.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_last("audit"), *order)
    return both.select("conv_id", "audit", "role", "text")


def repair_turns(turns: DataFrame, judged: DataFrame) -> DataFrame:
    """The turns of repaired conversations: ``conv_id``, ``place`` from 0, ``edit``, ``role`` and ``text``.

    ``judged`` is what :func:`judge_conversations` returned for the same turns.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, place, last = [], 0, 0, None
        for conv_id, *turn in _apply(batches):
            place, last = place + 1 if conv_id == last else 0, conv_id
            rows.append((conv_id, place, *turn))
            size += len(turn[-1])
            if size > 4_000_000 or len(rows) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return _sorted_with_audits(turns, judged).mapInArrow(run, "conv_id long, place long, edit string, role string, text string")


def repaired_digests(turns: DataFrame, judged: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation's turns as ``role:text``, joined by line feeds, in ``repaired_sha256``.

    Conversations that end up empty have no row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, digests, digest = [], [], None
        for conv_id, _, role, text in _apply(batches):
            if ids and ids[-1] == conv_id:
                digest.update(b"\n")
            else:
                digests += [digest.hexdigest()] if ids else []
                ids.append(conv_id)
                digest = hashlib.sha256()
            digest.update(f"{role}:{text}".encode())
        digests += [digest.hexdigest()] if ids else []
        yield pa.RecordBatch.from_pydict({"conv_id": pa.array(ids, pa.int64()), "repaired_sha256": pa.array(digests, pa.string())})

    return _sorted_with_audits(turns, judged).mapInArrow(run, "conv_id long, repaired_sha256 string")


def repair_report(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Faults, edits and digest of the repaired turns for every conversation in ``conv_ids``, also those without turns."""
    judged = stage(judge_conversations(turns), "judged")
    found = conv_ids.select("conv_id").distinct().join(judged, "conv_id", "left").join(repaired_digests(turns, judged), "conv_id", "left")
    return found.na.fill(0, ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]).na.fill(
        {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    )
