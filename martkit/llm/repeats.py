"""Removal of long passages that occur in earlier documents, found by recompression.

Every text is shrunk in rounds: runs of an equal symbol, then pairs of neighbouring symbols, become one symbol each. A
new symbol's name is a hash of its parts, and a hash of each name decides which pairs join. So the rounds of every
task name equal parts alike without exchanging a dictionary, and equal passages get equal symbols inside, except near
their ends. For each symbol the words are known that its making depended on; if they lie within a window of words, every
occurrence of the window has that symbol. Spark groups the highest such symbols of all windows by name. Only windows
whose symbols also occur in another text are then compared word by word, as 128-bit names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.storage import saved, text_md5
from martkit.llm.words import chunks, grams, mixed, words

#: Rounds of recompression; symbols of later ones seldom depend on fewer words than a window has.
ROUNDS = 8


def symbols(name: np.ndarray, row: np.ndarray, window: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each round: its symbols that `window` words can settle, and the words (from, to) that each depends on.

    `row` numbers the text of each word. What lies beyond a text's end counts as one more word that no window holds.
    """
    n, levels = len(name), []
    start, symbol = np.arange(n), name
    end = start + 1
    low, high = start, end
    last = np.append(row[:-1] != row[1:], True) if n else np.zeros(0, bool)  # the last word of its text
    for level in range(ROUNDS):
        if len(symbol) == 0:
            break
        # runs: a symbol stands apart if the next word before and after it shows that its neighbours differ
        opens = np.append(True, (symbol[1:] != symbol[:-1]) | last[end[:-1] - 1])
        head = np.flatnonzero(opens)
        tail = np.append(head[1:], len(symbol)) - 1
        count = tail - head + 1
        before, after = np.maximum(head - 1, 0), np.minimum(tail + 1, len(symbol) - 1)
        left, right = start[head] - 1, end[tail] + 1
        edge = (left < 0) | last[np.maximum(left, 0)]
        unclear = ~edge & (name[np.maximum(left, 0)] == name[end[head] - 1])
        left = np.where(unclear, np.minimum(left, low[before]), left)
        edge = last[end[tail] - 1]
        unclear = ~edge & (name[np.minimum(end[tail], n - 1)] == name[start[tail]])
        right = np.where(unclear, np.maximum(right, high[after]), right)
        low, high = np.minimum(left, low[head]), np.maximum(right, high[tail])
        start, end = start[head], end[tail]
        symbol = np.where(count > 1, mixed(symbol[head] + count.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), symbol[head])
        # pairs: a symbol whose name says left joins a following one whose name says right
        rights = (mixed(symbol + np.uint64(level + 1)) & np.uint64(1)).astype(bool)
        closed = last[end - 1]
        joins = np.append(~rights[:-1] & rights[1:] & ~closed[:-1], False)
        joined = np.append(False, joins[:-1])
        follow, prior = np.minimum(np.arange(len(symbol)) + 1, len(symbol) - 1), np.maximum(np.arange(len(symbol)) - 1, 0)
        other = np.where(rights, prior, follow)  # the neighbour that settles whether a symbol joins
        outside = np.where(rights, np.append(True, closed[:-1]), closed)
        wide_low = np.where(outside, np.where(rights, start - 1, low), np.minimum(low, low[other]))
        wide_high = np.where(outside, np.where(rights, high, end + 1), np.maximum(high, high[other]))
        low, high = np.minimum(low, wide_low), np.maximum(high, wide_high)
        pair = mixed(mixed(symbol + np.uint64(3)) + symbol[follow] * np.uint64(5) + np.uint64(level))
        symbol, end = np.where(joins, pair, symbol), np.where(joins, end[follow], end)
        keep = ~joined
        symbol, start, end, low, high = symbol[keep], start[keep], end[keep], low[keep], high[keep]
        fits = high - low <= window
        levels.append((mixed(symbol[fits] + np.uint64(level << 8)), low[fits], high[fits]))
    return levels


def marks(name: np.ndarray, row: np.ndarray, window: int, shared: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Symbols by which windows are looked for, with a word of each; and where windows may be repeated.

    A window is looked for by the symbols of the last round that has any for it. It may be repeated if all of them are in
    `shared` (sorted names), or if it has none at all.
    """
    n = len(name)
    left, found, at, possible = np.ones(n, bool), [], [], np.zeros(n, bool)
    for symbol, low, high in reversed(symbols(name, row, window)):
        first, past = np.maximum(high - window, 0), low + 1  # the windows' starts that hold all it depends on
        waiting = np.append(0, np.cumsum(left))
        used = waiting[past] > waiting[first]
        symbol, low, first, past = symbol[used], low[used], first[used], past[used]
        found.append(symbol)
        at.append(low)
        covers = lambda some: np.cumsum(np.bincount(first[some], minlength=n + 1) - np.bincount(past[some], minlength=n + 1))[:n] > 0
        covered = covers(slice(None)) & left
        if shared is not None:
            place = np.minimum(np.searchsorted(shared, symbol), max(len(shared) - 1, 0))
            alone = shared[place] != symbol if len(shared) else np.ones(len(symbol), bool)
            possible |= covered & ~covers(alone)
        left &= ~covered
    return np.concatenate([*found, np.zeros(0, np.uint64)]), np.concatenate([*at, np.zeros(0, np.int64)]), possible | left


def digest(kept: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(kept)).hexdigest()


def signatures(rows: DataFrame, window: int) -> DataFrame:
    """Per row of id, place, md5 and text: n_words, kept_sha256 as if nothing went, its symbols, and whether it has windows without any."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            found = words(batch.column("text"))
            symbol, at, bare = marks(found.name, found.row, window)
            bare[max(len(bare) - window + 1, 0):] = False
            if len(bare) >= window:
                bare[:len(bare) - window + 1] &= found.row[:len(bare) - window + 1] == found.row[window - 1:]
            row = found.row[at] if len(at) else at
            order = np.argsort(row, kind="stable")
            ends = np.searchsorted(row[order], np.arange(batch.num_rows + 1))
            n = np.diff(found.first)
            has_bare = np.diff(np.append(0, np.cumsum(bare))[found.first]) > 0
            kept = [digest((t or "").encode().split()) for t in batch.column("text").to_pylist()]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(symbol[order].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("place"), batch.column("md5"), pa.array(n, pa.int64()), pa.array(kept), lists,
                 pa.array(has_bare)], names=["id", "place", "md5", "n_words", "kept_sha256", "symbols", "bare"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(sign, f"id {kind}, place long, md5 string, n_words long, kept_sha256 string, symbols array<long>, bare boolean")


def possible_windows(suspects: DataFrame, window: int) -> DataFrame:
    """Two names, place, md5 and first word of each window that may be repeated."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            found = words(batch.column("text"))
            n = len(found.name) - window + 1
            if n > 0:  # a symbol is shared or not, whichever text it is in
                shared = batch.column("shared").flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
                possible = marks(found.name, found.row, window, np.unique(shared))[2][:n]
                at = np.flatnonzero(possible & (found.row[:n] == found.row[window - 1:]))
                row = found.row[at]
                names = (pa.array(grams(found.name, window, seed)[at].view(np.int64)) for seed in (1, 2))
                yield pa.RecordBatch.from_arrays(
                    [*names, *(batch.column(c).take(pa.array(row)) for c in ("place", "text_id")),
                     pa.array(at - found.first[row], pa.int32())], names=["one", "two", "place", "text_id", "at"])

    return suspects.mapInArrow(name, "one long, two long, place long, text_id long, at int")


def without(suspects: DataFrame, window: int) -> DataFrame:
    """Rows of md5, place, text and starts (of repeated windows) get the removed word ranges and the digest of the rest."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            removed, kept = [], []
            for text, starts in zip(batch.column("text"), batch.column("starts"), strict=True):
                own = text.as_py().encode().split()
                step = np.zeros(len(own) + 1, np.int64)
                starts = np.unique(np.array(starts.as_py(), np.int64))
                step[starts] += 1
                step[starts + window] -= 1
                gone = np.diff(np.concatenate([[0], np.cumsum(step)[:-1] > 0, [0]]).astype(int))
                ranges = list(zip(np.flatnonzero(gone > 0).tolist(), np.flatnonzero(gone < 0).tolist(), strict=True))
                rest, at = [], 0
                for a, b in ranges:
                    rest += own[at:a]
                    at = b
                removed.append([{"from": a, "to": b} for a, b in ranges])
                kept.append(digest(rest + own[at:]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("md5"), batch.column("place"), pa.array(removed, pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))),
                 pa.array(kept)], names=["md5", "place", "removed", "rest_sha256"])

    return suspects.mapInArrow(cut, "md5 string, place long, removed array<struct<from: long, to: long>>, rest_sha256 string")


def repeated_passages(docs: DataFrame, window: int = 50, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The words of each document that lie in a window of `window` words which also starts in one with a smaller id.

    Words are runs of anything but ASCII white space, and windows are judged on the texts as given. Per row of `docs`:
    its id, n_words, n_removed, removed (word ranges, from 0, end exclusive) and kept_sha256 (of the other words in UTF-8,
    joined by single spaces). Null and empty texts have no words. A null id counts as larger than any other; rows of equal
    id never remove from each other; other columns are ignored.
    """
    place = F.coalesce(F.col(id).cast("long"), F.lit(2**63 - 1))
    rows = docs.select(F.col(id).alias("id"), place.alias("place"), text_md5(F.col(text)).alias("md5"), F.col(text).alias("text"))
    signed = saved(signatures(rows, window), "signatures")
    text_id = F.xxhash64("md5")

    # copies of a text are settled as a whole, and the first one stands for all
    firsts = signed.groupBy("md5").agg(F.min("place").alias("first"), F.first("bare").alias("bare"))
    each = signed.select(text_id.alias("text_id"), F.explode("symbols").alias("symbol"))
    shared = each.groupBy("symbol").agg(F.min("text_id").alias("a"), F.max("text_id").alias("b")).where("a != b").select("symbol")
    shared = each.join(shared, "symbol").groupBy("text_id").agg(F.collect_set("symbol").alias("shared"))
    looked_at = saved(firsts.withColumn("text_id", text_id).join(shared, "text_id", "left").where("bare or shared is not null")
                      .select(F.col("md5").alias("of"), F.col("first"), "text_id", "shared"), "looked-at")
    texts = rows.select("place", "md5", "text", text_id.alias("text_id"))
    suspects = texts.join(looked_at.drop("text_id"), (F.col("md5") == F.col("of")) & (F.col("place") == F.col("first")))

    windows = saved(possible_windows(suspects, window), "windows")
    least = windows.groupBy("one", "two").agg(F.min("place").alias("least"), F.max("place").alias("most")).where("least < most")
    repeats = saved(windows.join(least.drop("most"), ["one", "two"]).where("place > least")
                    .groupBy("text_id", "place").agg(F.collect_set("at").alias("starts")), "repeats")
    cut = without(texts.join(repeats, ["text_id", "place"]).select("md5", "place", "text", "starts"), window)
    cut = cut.dropDuplicates(["md5", "place"])

    copy = (F.col("place") > F.col("first")) & (F.col("n_words") >= window)
    whole = F.array(F.struct(F.lit(0).cast("long").alias("from"), F.col("n_words").alias("to")))
    removed = F.when(copy, whole).otherwise(F.coalesce("removed", F.array().cast("array<struct<from: long, to: long>>")))
    return (signed.drop("symbols", "bare").join(firsts.drop("bare"), "md5").join(cut, ["md5", "place"], "left")
            .select("id", "n_words", removed.alias("removed"),
                    F.when(copy, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("rest_sha256", "kept_sha256")).alias("kept_sha256"))
            .select(F.col("id").alias(id), "n_words",
                    F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["to"] - r["from"]).alias("n_removed"),
                    "removed", "kept_sha256"))
