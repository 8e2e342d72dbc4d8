"""Short codes for vectors: each part of a vector is named by the nearest entry of that part's codebook.

Codebooks are learned by whole-number k-means: Spark tasks assign every part to its nearest entry and send
sums per entry only. The nearest entry is found in a tree over the codebook. A node's split points know how near and
how far the entries below each child lie from them, so a few distances rule out whole subtrees.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Split points of a node; a node of fewer entries has no children.
SPLITS = 6

#: Distances are widened by this share before they rule anything out; rounding errs by far less.
MARGIN = 2.0**-40

#: Vectors that are looked up together.
BLOCK = 4096


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between all rows of two whole-number arrays."""
    return ((a[:, None] - b[None]) ** 2).sum(2)


@dataclass
class Node:
    """Entries by number: the split points, and for each the child that holds those nearest to it."""

    splits: np.ndarray
    children: list[tuple[Node, np.ndarray, np.ndarray]]  # with the least and the largest distance from every split point

    @classmethod
    def over(cls, entries: np.ndarray, members: np.ndarray) -> Node:
        if len(members) <= SPLITS:
            return cls(members, [])
        chosen = [0]  # each next one lies farthest from those before it
        for _ in range(SPLITS - 1):
            nearest = squared(entries[members], entries[members[chosen]]).min(1)
            nearest[chosen] = -1
            chosen.append(int(nearest.argmax()))
        splits, rest = members[chosen], np.delete(members, chosen)
        far = squared(entries[rest], entries[splits])
        owner, children = far.argmin(1), []
        for k in np.unique(owner):
            own = np.sqrt(far[owner == k])
            children.append((cls.over(entries, rest[owner == k]), own.min(0) * (1 - MARGIN), own.max(0) * (1 + MARGIN)))
        return cls(splits, children)

    def search(self, entries: np.ndarray, x: np.ndarray, rows: np.ndarray, best: np.ndarray, error: np.ndarray) -> None:
        """Lower `error` and set `best` where an entry below is nearer to x[rows], or as near with a smaller number."""
        if not len(rows):
            return
        far = squared(x[rows], entries[self.splits])
        for k, number in enumerate(self.splits):
            nearer = (far[:, k] < error[rows]) | ((far[:, k] == error[rows]) & (number < best[rows]))
            best[rows[nearer]], error[rows[nearer]] = number, far[nearer, k]
        away = np.sqrt(far)
        for child, least, most in self.children:
            # by the triangle inequality no entry below is nearer than this; equal ones may still have a smaller number
            bound = np.maximum(away * (1 - MARGIN) - most, least - away * (1 + MARGIN)).max(1)
            child.search(entries, x, rows[bound <= np.sqrt(error[rows]) * (1 + MARGIN)], best, error)


def nearest_entries(x: np.ndarray, codebooks: np.ndarray, trees: list[Node]) -> tuple[np.ndarray, np.ndarray]:
    """For each vector and part the number of the nearest entry (the smallest of equals), and its squared distance."""
    parts, _, width = codebooks.shape
    best, error = np.zeros((len(x), parts), np.int64), np.full((len(x), parts), np.iinfo(np.int64).max)
    for part, tree in enumerate(trees):
        own = x[:, part * width:(part + 1) * width]
        tree.search(codebooks[part], own, np.arange(len(x)), best[:, part], error[:, part])
    return best, error


@dataclass
class VectorCoder:
    """Codebooks for vectors of one length: an array of parts x entries x components."""

    codebooks: np.ndarray
    scale: int = 256

    @property
    def length(self) -> int:
        return self.codebooks.shape[0] * self.codebooks.shape[2]

    def assigned(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Whole-number vectors with their nearest entries and errors, in blocks; and where each block begins."""
        trees = [Node.over(entries, np.arange(len(entries))) for entries in self.codebooks]
        for at in range(0, len(column), BLOCK):
            x = whole(column.slice(at, BLOCK).flatten().to_numpy(zero_copy_only=False).reshape(-1, self.length), self.scale)
            yield at, x, *nearest_entries(x, self.codebooks, trees)


def whole(x: np.ndarray, scale: int) -> np.ndarray:
    """Components times `scale`, rounded down; huge ones are held where squared distances still fit in 64 bits."""
    most = 2.0 ** ((60 - int(x.shape[1]).bit_length()) // 2)
    return np.clip(np.floor(x * scale), -most, most).astype(np.int64)


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector is not null and has no null or non-finite component."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return vectors.where(F.coalesce(F.forall(F.col(vector).cast("array<double>"), finite), F.lit(False)))


def learned(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256, id: str = "vec_id",
            vector: str = "embedding") -> VectorCoder | None:
    """Codebooks learned from all usable vectors, or None if there are none.

    A codebook starts as its part of the vectors with the smallest ids (equal ids by their vectors, null ids last). In
    each round every part goes to its nearest entry, and each entry that got any becomes their mean, rounded down. The
    first of those vectors whose length is a multiple of `parts` sets the length; vectors of another one take no part.
    """
    rows = usable(vectors, vector).select(F.col(id).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.where((F.size("vector") > 0) & (F.size("vector") % parts == 0))
    order = [F.col("id").asc_nulls_last(), "vector"]
    first = rows.orderBy(*order).select(F.size("vector")).first()
    if first is None:
        return None
    rows = rows.where(F.size("vector") == first[0])
    start = whole(np.array([r["vector"] for r in rows.orderBy(*order).limit(entries).collect()]), scale)
    coder = VectorCoder(start.reshape(len(start), parts, -1).swapaxes(0, 1).copy(), scale)
    for _ in range(rounds):
        coder = VectorCoder(means(rows, coder), scale)
    return coder


def means(rows: DataFrame, coder: VectorCoder) -> np.ndarray:
    """The codebooks after one round: each entry is the mean of the parts nearest to it, or as before without any."""
    parts, entries, width = coder.codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for _, x, best, _ in coder.assigned(batch.column("vector")):
                for part in range(parts):
                    count[part] += np.bincount(best[:, part], minlength=entries)
                    order = np.argsort(best[:, part], kind="stable")
                    used, first = np.unique(best[order, part], return_index=True)
                    total[part, used] += np.add.reduceat(x[order, part * width:(part + 1) * width], first)
        part, entry = np.nonzero(count)
        place = np.tile(np.arange(width), len(part))
        part, entry = np.repeat(part, width), np.repeat(entry, width)
        yield pa.RecordBatch.from_arrays([*map(pa.array, (part, entry, place, total[part, entry, place], count[part, entry]))],
                                         names=["part", "entry", "place", "total", "n"])

    found = rows.select("vector").mapInArrow(sums, "part long, entry long, place long, total long, n long")
    found = found.groupBy("part", "entry", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
    out = coder.codebooks.copy()
    for r in found.collect():  # at most one row per component of the codebooks
        out[r["part"], r["entry"], r["place"]] = int(r["total"]) // r["n"]
    return out


def encoded(vectors: DataFrame, coder: VectorCoder, keep: dict[str, Column] | None = None, id: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """Each usable vector's id, `code` (one byte per part: its nearest entry) and `error` (squared distance in all).

    `keep` adds named columns of the row. Repeated rows are coded each and a null id stays null. Vectors that are null,
    hold null or non-finite components, or have another length than the codebooks are left out.
    """
    columns = {"id": F.col(id)} | {f"kept_{k}": c for k, c in (keep or {}).items()}
    rows = usable(vectors, vector).where(F.size(vector) == coder.length)
    rows = rows.select(*[c.alias(name) for name, c in columns.items()], F.col(vector).cast("array<double>").alias("vector"))
    names = list(columns)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, x, best, error in coder.assigned(batch.column("vector")):
                own = batch.slice(at, len(x))
                codes = pa.array([row.tobytes() for row in best.astype(np.uint8)], pa.binary())
                yield pa.RecordBatch.from_arrays([*(own.column(c) for c in names), codes, pa.array(error.sum(1))],
                                                 names=[*names, "code", "error"])

    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in names)
    out = rows.mapInArrow(code, f"{kinds}, code binary, error long")
    return out.withColumnsRenamed({"id": id} | {f"kept_{k}": k for k in keep or {}})
