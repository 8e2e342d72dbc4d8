"""Draws documents that resemble a target collection, by importance resampling over hashed word runs.

Runs of words are hashed into a fixed number of buckets. A bucket's gain is the logarithm of how much more
often the target has it than the documents do; an array of all gains scores each document. Adding Gumbel noise
to the weights and taking the highest scores draws documents in proportion to their weights, without repeats.

The lowest score drawn is found by selection instead of sorting all documents: each partition names the
median of its remaining scores, and the weighted median of those discards a fixed share of all that remain.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.storage import saved
from martkit.llm.words import ALPHANUMERIC, Words, chunks, words
from martkit.operators.changes import assign_keys

#: What one byte does to a CRC-32 (polynomial 0xEDB88320).
STEP = np.arange(256, dtype=np.uint32)
for _ in range(8):
    STEP = np.where(STEP & 1, np.uint32(0xEDB88320) ^ (STEP >> 1), STEP >> 1).astype(np.uint32)

#: Runs longer than this are hashed one by one.
LONG_RUN = 64

#: Columns that put documents in the order in which they are drawn: score from the highest, then id, then row.
ORDER = ["down", "id_order", "number"]


def crc32(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The CRC-32 of each stretch of `data`."""
    length = end - start
    order = np.argsort(-np.minimum(length, LONG_RUN + 1), kind="stable")
    start, length, crc = start[order], length[order], np.full(len(order), 0xFFFFFFFF, np.uint32)
    long = int((length > LONG_RUN).sum())
    going = np.cumsum(np.bincount(length[long:], minlength=1)[::-1])[::-1]  # going[n]: stretches of n bytes or more
    for place in range(len(going) - 1):
        some = slice(long, long + going[place + 1])
        crc[some] = STEP[(crc[some] ^ data[start[some] + place]) & 0xFF] ^ (crc[some] >> 8)
    crc = ~crc
    for k in range(long):
        crc[k] = zlib.crc32(data[start[k]:start[k] + length[k]])
    out = np.empty_like(crc)
    out[order] = crc
    return out


def spaced(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words with one space after each, and where each begins and ends."""
    length = found.end - found.start + 1
    end = np.cumsum(length)
    data = found.data[np.minimum(np.arange(length.sum()) + np.repeat(found.start - end + length, length), len(found.data) - 1)]
    data[end - 1] = 0x20
    return data, end - length, end - 1


def buckets(texts: pa.Array, longest: int, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2 .. `longest` words: the text that each is in, and its bucket."""
    found = words(texts, ALPHANUMERIC, lower=True)
    data, start, end = (found.data, found.start, found.end) if longest == 1 else spaced(found)
    for n in range(1, longest + 1):
        first = np.flatnonzero(found.row[:len(start) - n + 1] == found.row[n - 1:]) if len(start) >= n else np.zeros(0, int)
        yield found.row[first], crc32(data, start[first], end[first + n - 1]) % size


def bucket_counts(df: DataFrame, text: str, longest: int, size: int) -> np.ndarray:
    """Runs of words in each bucket, over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in chunks(batches, "text"):
            for _, found in buckets(batch.column("text"), longest, size):
                total += np.bincount(found, minlength=size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    counts, out = df.select(F.col(text).alias("text")).mapInArrow(count, "bucket long, n long"), np.zeros(size)
    for bucket, n in counts.groupBy("bucket").agg(F.sum("n")).collect():  # at most `size` rows
        out[bucket] = n
    return out


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more often the target has each bucket; every bucket has one run more."""
    size = len(documents)
    ratio = (target + 1) * (documents.sum() + size) / ((documents + 1) * (target.sum() + size))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio])


def weighed(docs: DataFrame, gain: np.ndarray, longest: int) -> DataFrame:
    """Each document's id, n_words, n_features (runs of words) and weight, which is the sum of their gains."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            n_words = features = weight = None
            for row, found in buckets(batch.column("text"), longest, len(gain)):
                n = np.bincount(row, minlength=batch.num_rows)
                total = np.bincount(row, gain[found], batch.num_rows).astype(np.int64)
                n_words, features, weight = (n, n, total) if n_words is None else (n_words, features + n, weight + total)
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, (n_words, features, weight))],
                                             names=["id", "n_words", "n_features", "weight"])

    return docs.mapInArrow(weigh, "id long, n_words long, n_features long, weight long")


def key(values: tuple[int, ...]) -> Column:
    """Values of the columns ORDER, to compare rows with."""
    return F.struct(*[F.lit(v).cast("long") for v in values])


def last_drawn(rows: DataFrame, n: int) -> tuple[int, ...]:
    """The n-th of `rows` by the columns ORDER (n from 1), found without sorting or moving them all.

    Each partition splits what is left of it at the pivot, and names the size and median of both sides. The side that
    holds the n-th row goes on. Its next pivot is the median of the medians, weighted by size, which leaves at least a
    quarter of that side's rows before it and as many after it.
    """
    pivot = None
    while True:
        def sides(batches: Iterator[pa.RecordBatch], pivot: tuple | None = pivot) -> Iterator[pa.RecordBatch]:
            keys = [np.column_stack([batch.column(c).to_numpy() for c in ORDER]) for batch in batches]
            keys = np.concatenate(keys) if keys else np.zeros((0, len(ORDER)), np.int64)
            keys = keys[np.lexsort(keys.T[::-1])]
            at = 0 if pivot is None else bisect_left(keys, pivot, key=lambda k: tuple(k.tolist()))
            found = at < len(keys) and tuple(keys[at].tolist()) == pivot
            for after, side in enumerate((keys[:at], keys[at + found:])):
                if len(side):
                    yield pa.RecordBatch.from_pylist(
                        [{"after": bool(after), "size": len(side), "median": side[len(side) // 2].tolist()}])

        found = rows.select(*ORDER).mapInArrow(sides, "after boolean, size long, median array<long>").collect()
        if pivot is not None:
            before = sum(r["size"] for r in found if not r["after"])
            if n == before + 1:
                return pivot
            after = n > before
            rows = rows.where(F.struct(*ORDER) > key(pivot) if after else F.struct(*ORDER) < key(pivot))
            found = [r for r in found if r["after"] == after]
            n -= before + 1 if after else 0
        medians = sorted((tuple(r["median"]), r["size"]) for r in found)
        sizes = np.cumsum([size for _, size in medians])
        pivot = medians[int(np.searchsorted(sizes, sizes[-1] / 2))][0]


def resampled(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
              size: int = 10_000, seed: int = 2024, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw `percent` of the documents of `least_words` words or more, more likely the more they resemble `target`.

    One row per row of `docs`: its id (a whole number), n_features (runs of 1 to `longest` words, repeats counted),
    weight, score, and rank: 1, 2, 3 .. from the highest score for those drawn, null for the others. Words are runs of
    ASCII letters and digits and of all other letters than ASCII, in lower case. The noise in a score depends on `seed`
    and the id alone, so a document keeps it from run to run. Ties go to the smaller id, then to a null one; of repeated
    rows each counts, and those with equal keys are ranked in any order. A null or empty text has no words and weighs 0.
    An empty target is like one that has every bucket equally often. An empty table gives no rows. Other columns of
    both tables are ignored.
    """
    gain = gains(bucket_counts(docs, text, longest, size), bucket_counts(target, text, longest, size))
    rows = weighed(docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")), gain, longest)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    rows = rows.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    rows = rows.withColumns({"down": -F.col("score"), "id_order": F.coalesce("id", F.lit(2**63 - 1)),
                             "number": F.monotonically_increasing_id()})
    rows = saved(rows, "weights")
    enough = rows.where(F.col("n_words") >= least_words)
    n, out = enough.count() * percent // 100, ["id", "n_features", "weight", "score"]
    if not n:
        return rows.select(*out, F.lit(None).cast("long").alias("rank")).withColumnRenamed("id", id)
    drawn = (F.col("n_words") >= least_words) & (F.struct(*ORDER) <= key(last_drawn(enough, n)))
    ranked = assign_keys(rows.where(drawn), ORDER, name="rank").select(*out, "rank")
    return ranked.unionByName(rows.where(~drawn).select(*out), allowMissingColumns=True).withColumnRenamed("id", id)
