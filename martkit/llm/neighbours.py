"""Approximate nearest neighbours by cosine over sharded, robustly pruned graphs.

Rows are dealt at random into shards of bounded size. In each shard a directed graph grows from a regular one:
greedy searches from the centre and a few random rows propose neighbours for every vector, and a relaxed distance rule keeps those that
lead in different directions. A query walks each shard's graph with a beam; the shards' best are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.storage import saved

#: Vectors in a shard on average, edges from each, and how much nearer a kept neighbour must be to stand for another one.
SHARD_ROWS, DEGREE, RELAXED = 4000, 32, 1.2
#: Beam width while building and for queries, and the number of rows where each search begins.
BEAM, QUERY_BEAM, ENTRIES = 64, 160, 16
#: Vectors searched together.
BLOCK = 512


def beam_search(x: np.ndarray, graph: np.ndarray, entries: np.ndarray, queries: np.ndarray, width: int) -> np.ndarray:
    """The `width` nearest rows of `x` met on the way to each query, nearest first; -1 where fewer were met."""
    n, each = len(queries), np.arange(len(queries))[:, None]
    ids, far = np.full((n, width), -1), np.full((n, width), np.inf, np.float32)
    ids[:, :len(entries)], far[:, :len(entries)] = entries, 1 - queries @ x[entries].T
    seen = np.zeros((n, len(x) + 1), bool)  # the last place is that of no row, -1
    seen[:, entries] = True
    done = ids < 0
    while not done.all():
        at = (~done).argmax(1)[:, None]
        node = np.where(done[each, at], -1, ids[each, at])[:, 0]
        done[each, at] = True
        new = np.where(node[:, None] >= 0, graph[node], -1)
        new = np.where(seen[each, new], -1, new)
        seen[each, new] = True
        away = np.where(new >= 0, 1 - np.einsum("bd,brd->br", queries, x[new]), np.inf).astype(np.float32)
        ids, far = np.concatenate([ids, new], 1), np.concatenate([far, away], 1)
        done = np.concatenate([done, new < 0], 1)
        order = far.argsort(1, kind="stable")[:, :width]
        ids, far, done = ids[each, order], far[each, order], done[each, order]
        ids[np.isinf(far)] = -1
        done |= ids < 0
    return ids


def pruned(x: np.ndarray, of: np.ndarray, candidates: np.ndarray, degree: int, relaxed: float) -> np.ndarray:
    """Up to `degree` diverse neighbours for each row in `of`: a candidate goes once a kept one is `relaxed` times nearer to it."""
    candidates = np.sort(np.where(candidates == of[:, None], -1, candidates), 1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    each, vectors = np.arange(len(of))[:, None], x[candidates]
    distance = lambda cosines: np.sqrt(np.maximum(2 - 2 * cosines, 0))
    far = np.where(candidates >= 0, distance(np.einsum("bd,bcd->bc", x[of], vectors)), np.inf)
    order = far.argsort(1)
    candidates, far, vectors = candidates[each, order], far[each, order], vectors[each, order]
    alive, out = candidates >= 0, np.full((len(of), degree), -1)
    for k in range(degree):
        best = alive.argmax(1)[:, None]
        any_left = alive[each, best][:, 0]
        if not any_left.any():
            break
        out[:, k] = np.where(any_left, candidates[each, best][:, 0], -1)
        between = distance(np.einsum("bd,bcd->bc", vectors[each, best][:, 0], vectors))
        alive &= relaxed * between > far
        alive[each, best] = False
    return out


def build(x: np.ndarray, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Neighbours of each unit vector (-1: none), and the entries: the vector nearest to their mean, and random ones."""
    n, draw = len(x), np.random.default_rng(seed)
    steps = draw.permutation(np.arange(1, n))[:DEGREE]
    graph = np.full((n, DEGREE), -1)
    graph[:, :len(steps)] = (np.arange(n)[:, None] + steps) % n
    entries = np.unique(np.append(draw.permutation(n)[:ENTRIES - 1], (x @ x.mean(0)).argmax()))
    for relaxed in (1.0, RELAXED):
        order = draw.permutation(n)
        for at in range(0, n, BLOCK):
            rows = order[at:at + BLOCK]
            met = beam_search(x, graph, entries, x[rows], BEAM)
            graph[rows] = pruned(x, rows, np.concatenate([met, graph[rows]], 1), DEGREE, relaxed)
            # each new neighbour may link back, nearest first where many do
            to, back = graph[rows].ravel(), np.repeat(rows, DEGREE)
            back, to = back[to >= 0], to[to >= 0]
            order_to = np.lexsort((-np.einsum("ed,ed->e", x[to], x[back]), to))
            to, back = to[order_to], back[order_to]
            targets, first, counts = np.unique(to, return_index=True, return_counts=True)
            place = np.arange(len(to)) - np.repeat(first, counts)
            linked = np.full((len(targets), DEGREE), -1)
            near = place < DEGREE
            linked[np.repeat(np.arange(len(targets)), counts)[near], place[near]] = back[near]
            for k in range(0, len(targets), BLOCK):
                some = targets[k:k + BLOCK]
                graph[some] = pruned(x, some, np.concatenate([graph[some], linked[k:k + BLOCK]], 1), DEGREE, relaxed)
    return graph, entries


def unit(x: np.ndarray) -> np.ndarray:
    scaled = x / np.abs(x).max(1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def scaled(x: np.ndarray) -> np.ndarray:
    """Vectors brought near length 1 by powers of two, which keeps their cosines to the last bit and never overflows."""
    return np.ldexp(x, -np.frexp(np.abs(x).max(1, keepdims=True))[1])


def nearest(vectors: DataFrame, queries: Column, k: int = 5, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k nearest other rows, by cosine, of each row that `queries` selects.

    One row per query and rank: query_id, rank (from 1), the neighbour's id and score (the cosine in double precision);
    ties go to the smaller id. Equal vectors are indexed once, and every index entry knows the smallest k + 1 ids of
    its vector, so copies cost nothing and none that belongs in a result is missed. Rows whose id or vector is null,
    or whose vector is empty, zero or holds null or non-finite components, take no part; of repeated ids, each distinct
    vector counts. Vectors of different length are never compared. A table without usable rows gives no rows.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    rows = vectors.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                          F.coalesce(queries, F.lit(False)).alias("query"))
    rows = rows.where(F.col("id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)).distinct()
    smallest = Window.partitionBy("vector").orderBy("id")
    kept = rows.select("id", "vector").distinct().withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= k + 1)
    kept = saved(kept.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "vectors")
    shards = max(1, round(kept.count() / SHARD_ROWS))

    def index(group: pd.DataFrame) -> pd.DataFrame:
        x = np.array(group["vector"].tolist(), np.float64)
        graph, entries = build(unit(x))
        return pd.DataFrame({"size": [x.shape[1]], "shard": [group["shard"].iloc[0]], "vectors": [x.tobytes()],
                             "graph": [graph.astype(np.int32).tobytes()], "entries": [entries.tolist()], "ids": [group["ids"].tolist()]})

    graphs = saved(kept.withColumn("size", F.size("vector")).withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)))
                   .groupBy("size", "shard").applyInPandas(
                       index, "size int, shard long, vectors binary, graph binary, entries array<long>, ids array<array<long>>"), "graphs")

    asked = rows.where("query").select("id", "vector", F.size("vector").alias("size"))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(max(1, round(asked.count() / BLOCK)))))
    blocks = asked.groupBy("size", "block").agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
    blocks = blocks.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                if row["queries"] is None:
                    shard = Shard(row)
                elif shard and shard.key == (row["size"], row["shard"]):
                    yield shard.found(row["queries"], k)

    # Each graph is sent once and comes before the queries for it. A join could send every copy of the queries to all tasks,
    # as the planner knows only their size before they are repeated for each shard.
    both = graphs.unionByName(blocks, allowMissingColumns=True).repartition(shards, "size", "shard")
    near = (both.sortWithinPartitions("size", "shard", F.col("block").asc_nulls_first())
            .mapInArrow(search, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("vec_id").alias(id), "score"))


class Shard:
    """One shard's vectors and graph, ready for searches."""

    def __init__(self, row: dict):
        self.key, self.ids, self.entries = (row["size"], row["shard"]), row["ids"], np.array(row["entries"])
        x = np.frombuffer(row["vectors"], np.float64).reshape(-1, row["size"])
        self.graph = np.frombuffer(row["graph"], np.int32).reshape(len(x), -1)
        self.unit, self.scaled = unit(x), scaled(x)
        self.norms = np.linalg.norm(self.scaled, axis=1)

    def found(self, asked: list[dict], k: int) -> pa.RecordBatch:
        """The best of this shard for one block of queries."""
        queries = np.array([q["vector"] for q in asked], np.float64)
        met = beam_search(self.unit, self.graph, self.entries, unit(queries), QUERY_BEAM)
        out = []
        for q, vector, ids in zip(asked, scaled(queries), met, strict=True):
            ids = ids[ids >= 0]
            scores = np.array([vector @ self.scaled[i] for i in ids]) / (np.linalg.norm(vector) * self.norms[ids])
            own = sorted(((-s, i) for s, at in zip(scores.tolist(), ids, strict=True) for i in self.ids[at] if i != q["id"]))
            out += [(q["id"], i, -s) for s, i in own[:k]]
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.RecordBatch.from_arrays([pa.array([r[c] for r in out], kind) for c, kind in enumerate(kinds)],
                                          names=["query_id", "vec_id", "score"])
