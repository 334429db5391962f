"""Near copies among vectors, found by searching graphs of neighbours.

Vectors are dealt to overlapping shards, each to the shards of its nearest centres.
Every shard links its vectors to a few diverse neighbours; the lists that a vector has
in several shards are united.  Each vector is then searched for from the shard's medoids
and from its own neighbours; where the search meets vectors within the range, it goes
on through all their neighbours.  What it meets is verified in double precision, and a
sample compared with all vectors tells which share of the links was found; if too few
were, the search is repeated with more overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm.components import connected_components
from saleslake.llm.staging import stage
from saleslake.llm.vectors import is_finite, unit_rows

SHARD_ROWS = 4_096  # vectors of a shard, on average
BLOCK_ROWS = 8_192  # larger shards are dealt to blocks of about this many, each searched from every other
MOST_CENTRES = 65_536  # held by every task
OVERLAPS = (3, 6, 12)  # shards of each vector, until enough links are found
AUDITED = 2_000  # vectors compared with all others
RECALL = 0.98

DEGREE = 24  # neighbours of a vector in one shard
BEAM = 32  # best vectors that a search keeps
DIVERSITY = 1.2  # a neighbour is left out if another one is this much nearer to it than the vector is
STARTS = 32  # medoids from which a search starts
INSERTED = 512  # vectors linked at a time
NOWHERE = -2.0  # below any cosine


def pruned(ids: np.ndarray, cosines: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` near and diverse neighbours for each row of candidates; missing ones are -1."""
    order = np.argsort(-cosines, axis=1, kind="stable")
    ids, cosines = np.take_along_axis(ids, order, 1), np.take_along_axis(cosines, order, 1).copy()
    near = vectors[ids]
    between = near @ near.transpose(0, 2, 1)
    rows, chosen = np.arange(len(ids)), np.full((len(ids), DEGREE), -1)
    own = 1 - cosines  # half the squared distance
    for place in range(DEGREE):
        best = cosines.argmax(axis=1)
        left = cosines[rows, best] > NOWHERE
        if not left.any():
            break
        chosen[left, place] = ids[left, best[left]]
        cosines[DIVERSITY**2 * (1 - between[rows, best]) <= own] = NOWHERE
        cosines[rows, best] = NOWHERE
    return chosen


def _without_repeats(ids: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    """Cosines with those of missing and repeated candidates of a row set to nowhere."""
    order = np.argsort(ids, axis=1, kind="stable")
    ranked = np.take_along_axis(ids, order, 1)
    repeats = np.zeros_like(ids, bool)
    np.put_along_axis(repeats, order[:, 1:], ranked[:, 1:] == ranked[:, :-1], 1)
    return np.where(repeats | (ids < 0), NOWHERE, cosines)


def walk(
    vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, cosine: float = 2.0
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Greedy search for each query from its row of entries (-1: none).

    Returns the ids and cosines of the best vectors met, and two matrices: which vectors
    were met, and which of them have at least the given cosine.
    """
    met = np.zeros((len(queries), len(vectors)), bool)
    within = np.zeros_like(met)
    ids = np.full((len(queries), BEAM), -1)
    cosines, done = np.full(ids.shape, NOWHERE, vectors.dtype), np.ones(ids.shape, bool)
    active, near = np.arange(len(queries)), entries
    while len(active):
        row = active[:, None]
        fresh = (near >= 0) & ~met[row, near]
        met[np.broadcast_to(row, near.shape)[fresh], near[fresh]] = True
        found = np.where(fresh, np.einsum("qnd,qd->qn", vectors[near], queries[active]), NOWHERE)
        close = found >= cosine
        within[np.broadcast_to(row, near.shape)[close], near[close]] = True
        all_ids, all_cosines = np.hstack([ids[active], near]), np.hstack([cosines[active], found])
        all_done = np.hstack([done[active], ~fresh])
        best = np.argpartition(-all_cosines, BEAM - 1, axis=1)[:, :BEAM]
        ids[active], cosines[active], done[active] = (np.take_along_axis(x, best, 1) for x in (all_ids, all_cosines, all_done))
        open_cosines = np.where(done[active], NOWHERE, cosines[active])
        place = open_cosines.argmax(axis=1)
        going = open_cosines[np.arange(len(active)), place] > NOWHERE
        active, place = active[going], place[going]
        done[active, place] = True
        near = links[ids[active, place]]
    return ids, cosines, met, within


def medoids(vectors: np.ndarray) -> np.ndarray:
    """The vectors nearest to the middles of some groups, so that one dense group does not hold every start."""
    seeds = vectors[np.linspace(0, len(vectors) - 1, min(STARTS, len(vectors))).astype(int)]
    group = (vectors @ seeds.T).argmax(axis=1)
    middles = np.stack([vectors[group == g].mean(axis=0) for g in np.unique(group)])
    return np.unique((vectors @ middles.T).argmax(axis=0))


def linked(vectors: np.ndarray) -> np.ndarray:
    """A graph of near and diverse neighbours: for each vector a row of ``DEGREE`` ids, -1 where there are fewer."""
    links = np.full((len(vectors), DEGREE), -1)
    first = medoids(vectors)
    order = np.append(first, np.delete(np.arange(len(vectors)), first))
    size, start = 2 * STARTS, 0
    while start < len(order):
        new = order[start : start + size]
        start, size = start + len(new), min(2 * size, INSERTED)
        ids, cosines, *_ = walk(vectors, links, vectors[new], np.tile(first, (len(new), 1)))
        among = vectors[new] @ vectors[new].T  # vectors linked at the same time do not meet in the graph
        np.fill_diagonal(among, NOWHERE)
        mates = np.argsort(-among, axis=1)[:, :DEGREE]
        ids = np.hstack([ids, new[mates]])
        cosines = _without_repeats(ids, np.hstack([cosines, np.take_along_axis(among, mates, 1)]))
        links[new] = pruned(ids, np.where(ids == new[:, None], NOWHERE, cosines), vectors)

        back, there = np.repeat(new, DEGREE), links[new].ravel()
        back, there = back[there >= 0], there[there >= 0]
        nearness = np.einsum("nd,nd->n", vectors[back], vectors[there])
        by_end = np.lexsort((-nearness, there))
        back, there, nearness = back[by_end], there[by_end], nearness[by_end]
        ends, starts = np.unique(there, return_index=True)
        rank = np.arange(len(there)) - np.repeat(starts, np.diff(np.append(starts, len(there))))
        added = np.full((len(ends), DEGREE), -1)
        some = rank < DEGREE
        added[np.searchsorted(ends, there[some]), rank[some]] = back[some]
        both = np.hstack([links[ends], added])
        links[ends] = pruned(both, _without_repeats(both, np.einsum("qnd,qd->qn", vectors[both], vectors[ends])), vectors)
    return links


def within_range(
    vectors: np.ndarray, exact: np.ndarray, links: np.ndarray, starts: np.ndarray, queries: np.ndarray, entries: np.ndarray, cosine: float
) -> np.ndarray:
    """Which vectors each query (in double precision) has within the range, as far as the graph leads to them."""
    narrow = queries.astype(vectors.dtype)
    rough = cosine - 1e-5
    _, _, met, within = walk(vectors, links, narrow, np.hstack([np.tile(starts, (len(queries), 1)), entries]), rough)
    found = np.zeros((len(queries), len(vectors)), bool)
    row, node = np.nonzero(within)
    while len(row):
        found[row, node] = np.einsum("nd,nd->n", exact[node], queries[row]) >= cosine
        after = links[node].ravel()
        row = np.repeat(row, links.shape[1])
        fresh = (after >= 0) & ~met[row, after]
        keys = np.unique(row[fresh] * len(vectors) + after[fresh])
        row, node = np.divmod(keys, len(vectors))
        met[row, node] = True
        near = np.einsum("nd,nd->n", vectors[node], narrow[row]) >= rough
        row, node = row[near], node[near]
    return found


def _parts(found: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the smallest row that links lead to."""
    lowest = np.arange(len(found))
    open_rows = found.any(axis=1)
    for start in np.flatnonzero(open_rows):
        reached = np.array([start]) if open_rows[start] else np.empty(0, int)
        while len(reached):
            open_rows[reached] = False
            lowest[reached] = start
            reached = np.flatnonzero(found[reached].any(axis=0) & open_rows)
    return lowest


def _counted(found: np.ndarray, shards: list[np.ndarray], shard: int) -> np.ndarray:
    """The links that count here: those whose vectors share no shard with a smaller number."""
    counted = found.copy()
    rows, others = np.nonzero(found)
    for begin in range(0, len(rows), 1_000_000):
        row, other = rows[begin : begin + 1_000_000], others[begin : begin + 1_000_000]
        mine, theirs = shards[0][row], shards[1][other]
        smaller = ((mine[:, :, None] == theirs[:, None, :]) & (mine[:, :, None] < shard)).any(axis=(1, 2))
        counted[row[smaller], other[smaller]] = False
    return counted


def _centres(distinct: DataFrame, width: int, most: int) -> np.ndarray:
    """Vectors from a sample as centres: they are as dense as all vectors are."""
    total = distinct.count()
    share = min(1.0, 2 * most / total) * 2**62
    sample = distinct.where((F.size("vector") == width) & (F.shiftrightunsigned(F.xxhash64("node"), 2) <= int(share)))
    rows = sample.orderBy(F.xxhash64("node"), "node").limit(most).select("vector").toArrow()
    return unit_rows(rows.column("vector")).astype(np.float32)


def _with_shards(distinct: DataFrame, overlap: int) -> DataFrame:
    """Add the numbers of the shards of each vector; vectors of an unusual length have one of their own."""
    widths = distinct.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").take(1)
    width, rows = widths[0] if widths else (0, 0)
    count = 1 if rows <= BLOCK_ROWS else min(MOST_CENTRES, -(-rows * overlap // SHARD_ROWS))
    if count <= overlap:
        return distinct.withColumn("shards", F.array(F.when(F.size("vector") == width, 0).otherwise(-F.size("vector"))))
    centres = distinct.sparkSession.sparkContext.broadcast(_centres(distinct, width, count))

    @F.arrow_udf("array<int>")
    def nearest(vectors: pa.Array) -> pa.Array:
        found = []
        for begin in range(0, len(vectors), 1_024):
            cosines = unit_rows(vectors.slice(begin, 1_024)).astype(np.float32) @ centres.value.T
            found.append(np.sort(np.argpartition(-cosines, overlap - 1, axis=1)[:, :overlap], axis=1))
        places = np.concatenate([*found, np.empty((0, overlap), int)]).astype(np.int32)
        return pa.ListArray.from_arrays(np.arange(0, places.size + 1, overlap, dtype=np.int32), places.ravel())

    usual, others = distinct.where(F.size("vector") == width), distinct.where(F.size("vector") != width)
    return usual.withColumn("shards", nearest("vector")).unionByName(others.withColumn("shards", F.array(-F.size("vector"))))


def _dealt(distinct: DataFrame) -> DataFrame:
    """A row for each shard of a vector, with ``block``, its part of the shard, and ``blocks``, the number of parts."""
    rows = distinct.withColumn("shard", F.explode("shards"))
    sizes = stage(rows.groupBy("shard").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")), "shard_sizes")
    rows = rows.join(F.broadcast(sizes), "shard")  # at most as many rows as there are centres and lengths
    return rows.withColumn("block", F.pmod(F.xxhash64("node", F.lit(1)), "blocks").cast("int"))


def _neighbour_lists(dealt: DataFrame) -> DataFrame:
    """The neighbours of each vector, united over its shards."""

    def link(shard: pa.Table) -> pa.Table:
        vectors = unit_rows(shard.column("vector")).astype(np.float32)
        nodes, links = shard.column("node").to_numpy(), linked(vectors)
        ends = np.append(0, np.cumsum((links >= 0).sum(axis=1)))
        near = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), nodes[links[links >= 0]])
        return pa.table({"node": nodes, "near": near})

    lists = dealt.select("shard", "block", "node", "vector").groupBy("shard", "block").applyInArrow(link, "node long, near array<long>")
    return lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))


def _own_neighbours(rows: pa.Table, nodes: np.ndarray, most: int) -> np.ndarray:
    """United neighbour lists as places among ``nodes``, without those that are elsewhere."""
    lists = rows.column("near").combine_chunks()
    near, sorter = lists.flatten().to_numpy(), np.argsort(nodes)
    place = np.searchsorted(nodes, near, sorter=sorter)
    place = sorter[np.minimum(place, len(nodes) - 1)]
    row = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy())
    here = nodes[place] == near
    row, place = row[here], place[here]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    links = np.full((len(lists), max(most, rank.max(initial=-1) + 1)), -1)
    links[row, rank] = place
    return links


def _search(dealt: DataFrame, lists: DataFrame, cosine: float) -> DataFrame:
    """Links of each vector that count in a shard, and the smallest id that links lead to there."""

    def search(key: tuple, rows: pa.Table) -> pa.Table:
        shard, low, high = (k.as_py() for k in key)
        blocks = rows.column("block").to_numpy()
        sides = [rows.take(np.flatnonzero(blocks == b)) for b in dict.fromkeys((low, high))]
        if not all(map(len, sides)):
            return pa.table({"node": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "low": pa.array([], pa.int64())})
        exact = [unit_rows(side.column("vector")) for side in sides]
        shards = [np.stack(side.column("shards").combine_chunks().to_numpy(zero_copy_only=False)) for side in sides]
        copies, ids = ([side.column(name).to_numpy() for side in sides] for name in ("copies", "id"))
        nodes, vectors = sides[-1].column("node").to_numpy(), exact[-1].astype(np.float32)
        links, starts = _own_neighbours(sides[-1], nodes, 1), medoids(vectors)
        own = links if len(sides) == 1 else np.empty((len(exact[0]), 0), int)
        found = np.concatenate([
            within_range(vectors, exact[-1], links, starts, exact[0][k : k + INSERTED], own[k : k + INSERTED], cosine)
            for k in range(0, len(exact[0]), INSERTED)
        ])
        if len(sides) == 1:
            np.fill_diagonal(found, False)
            found |= found.T
            counts, lowest = [_counted(found, shards * 2, shard) @ copies[0]], _parts(found)
        else:
            counted = _counted(found, shards, shard)
            counts = [counted @ copies[1], counted.T @ copies[0]]
            across = np.zeros((sum(found.shape),) * 2, bool)
            across[: len(found), len(found) :], across[len(found) :, : len(found)] = found, found.T
            lowest = _parts(across)
        ids = np.concatenate(ids)
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, lowest, ids)
        out = {"node": np.concatenate([s.column("node").to_numpy() for s in sides]), "links": np.concatenate(counts), "id": ids, "low": least[lowest]}
        linked_rows = np.flatnonzero((out["links"] > 0) | (out["low"] != ids))
        return pa.table({name: pa.array(column[linked_rows], pa.int64()) for name, column in out.items()})

    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least("block", other).alias("first"), F.greatest("block", other).alias("second")))
    rows = dealt.join(lists, "node").withColumn("pair", F.explode(pairs)).select(
        "shard", "pair.first", "pair.second", "block", "node", "id", "copies", "shards", "vector", "near"
    )
    return rows.groupBy("shard", "first", "second").applyInArrow(search, "node long, links long, id long, low long")


def _recall(distinct: DataFrame, links: DataFrame, cosine: float) -> float:
    """Share of the links of sampled vectors that were found, from comparing the sample with all vectors."""
    sample = distinct.orderBy(F.xxhash64("node", F.lit(2)), "node").limit(AUDITED).select("node", "vector").toArrow()
    lengths = sample.column("vector").combine_chunks().value_lengths().to_numpy()
    groups = {w: sample.take(np.flatnonzero(lengths == w)) for w in np.unique(lengths)}
    asked = {w: (rows.column("node").to_numpy(), unit_rows(rows.column("vector"))) for w, rows in groups.items()}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {w: np.zeros(len(nodes), np.int64) for w, (nodes, _) in asked.items()}
        for batch in batches:
            widths = batch.column("vector").value_lengths().to_numpy()
            for w in set(np.unique(widths)) & set(asked):
                rows = batch.take(np.flatnonzero(widths == w))
                for part in (rows.slice(k, 1_024) for k in range(0, len(rows), 1_024)):
                    near = unit_rows(part.column("vector")) @ asked[w][1].T >= cosine
                    near &= part.column("node").to_numpy()[:, None] != asked[w][0]
                    totals[w] += part.column("copies").to_numpy() @ near
        for w, total in totals.items():
            yield pa.RecordBatch.from_pydict({"node": asked[w][0][total > 0], "true_links": total[total > 0]})

    true = distinct.select("node", "copies", "vector").mapInArrow(compare, "node long, true_links long")
    true = true.groupBy("node").agg(F.sum("true_links").alias("true_links"))
    found = F.least("true_links", F.coalesce("links", F.lit(0)))
    total, hits = true.join(links, "node", "left").agg(F.sum("true_links"), F.sum(found)).first()
    return hits / total if total else 1.0


def link_similar_vectors(vectors: DataFrame, cosine: float = 0.95, vector: str = "embedding") -> DataFrame:
    """Count the near copies of each vector and name the group that they form.

    ``vectors`` has ``vec_id`` and the vector; other columns are ignored.  Two vectors are linked if
    their cosine is at least ``cosine`` in double precision.  Returns ``vec_id``, ``n_links`` (other vectors
    linked with it), ``component_id`` (the smallest ``vec_id`` that links lead to, its own included), ``kept``
    (whether that is its own) and ``recall``, the share of links found for a sample.  Vectors that are null, zero
    or hold null or non-finite components, and those of another length, are linked with nothing.  Rows equal
    in both columns count once; two vectors with the same id belong to one group.  Equal vectors are
    searched for once.
    """
    values = F.col(vector).cast("array<double>")
    usable = is_finite(values) & F.exists(values, lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(usable, F.col(vector)).alias("vector")).distinct()
    rows = stage(rows.withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector"))), "vectors")
    same = rows.where("vector is not null").groupBy("node", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = stage(same, "distinct_vectors")
    for overlap in OVERLAPS:
        dealt = _dealt(stage(_with_shards(distinct, overlap), "with_shards"))
        found = stage(_search(dealt, stage(_neighbour_lists(dealt), "neighbours"), cosine), "links")
        links = found.groupBy("node").agg(F.sum("links").alias("links"))
        recall = _recall(distinct, links, cosine)
        if recall >= RECALL:
            break
    groups = connected_components(found.select("id", "low"))
    per_vector = distinct.select("node", "id", "copies").join(links, "node", "left").join(groups, F.col("id") == groups["node"], "left")
    per_vector = per_vector.select(
        distinct["node"], (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    result = rows.select("vec_id", "node").join(per_vector, "node", "left")
    return result.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"), F.lit(recall).alias("recall"),
    )


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among all embeddings: those with a cosine of 0.95 or more."""
    return link_similar_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
