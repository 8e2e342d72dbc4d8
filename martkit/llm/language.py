"""Language of whole texts by prediction by partial matching over bytes.

For each language, counts of the bytes that follow each context of up to three bytes form a variable-order
tree. A byte's cost is its code length in the longest context seen in training; a byte new to that context costs
an escape (as likely as the context has distinct bytes) plus its cost in the next shorter one. The statistics are
frozen after training, so a text's exact code length under a language is a sum of table look-ups. The language
with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.words import chunks, text_bytes

UNDETERMINED = "und"
ORDER = 3
#: Training texts for each language at most; they are drawn evenly from all of its texts.
TEXTS_PER_LANGUAGE = 300
#: Classes of hashes in which a language's texts are ranked before all together.
HASH_CLASSES = 64
#: Contexts seen less often than this are left to the shorter ones.
LEAST_SEEN = 4

IS_LETTER = np.zeros(256, bool)
IS_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


@dataclass
class ContextTrees:
    """Code lengths under each language.

    symbol: the class of each byte, 0 for bytes not seen in training. context[l][c]: the node of the longest known
    suffix of the three classes coded in c. cost[l][node, symbol]: bits.
    """

    languages: list[str]
    symbol: np.ndarray
    context: list[np.ndarray]
    cost: list[np.ndarray]

    def code_lengths(self, column: pa.Array) -> np.ndarray:
        """Bits for each text under each language."""
        data, offsets = text_bytes(column)
        n = len(offsets) - 1
        lengths = np.diff(offsets)
        padded = np.full(len(data) + ORDER * (n + 1), self.symbol[0x0A], np.int64)
        start = offsets[:-1] + ORDER * np.arange(1, n + 1)
        padded[np.arange(len(data)) + np.repeat(start - offsets[:-1], lengths)] = self.symbol[data]
        size = int(self.symbol.max()) + 1
        code = np.zeros(len(padded), np.int64)
        for k in range(ORDER, 0, -1):
            code[ORDER:] = code[ORDER:] * size + padded[ORDER - k:len(padded) - k]
        bits = np.zeros((len(self.languages), n))
        edges = np.stack([start, start + lengths], 1).ravel()
        for language, (context, cost) in enumerate(zip(self.context, self.cost, strict=True)):
            each = cost.ravel()[context[code].astype(np.int64) * size + padded]
            bits[language] = np.add.reduceat(np.append(each, 0), edges, dtype=np.float64)[::2]
        return np.where(lengths > 0, bits, 0)


def train(texts: list[tuple[str, str]]) -> ContextTrees:
    """Trees from (language, text) pairs."""
    languages = sorted({language for language, _ in texts})
    pad = b"\n" * ORDER
    joined = {x: np.frombuffer(pad + pad.join(t.encode() for language, t in texts if language == x), np.uint8)
              for x in languages}
    seen = np.zeros(256, bool)
    seen[0x0A] = True
    for data in joined.values():
        seen[data] = True
    symbol = np.where(seen, np.cumsum(seen), 0)
    size = int(symbol.max()) + 1
    trees = [tree(symbol[data], size) for data in joined.values()]
    return ContextTrees(languages, symbol, [t[0] for t in trees], [t[1] for t in trees])


def tree(data: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Node of each coded context, and each node's code lengths; node 0 is the empty context."""
    node = np.zeros(1, np.int32)  # of each context of the order so far, by its code
    costs = [coded(np.bincount(data, minlength=size)[None, :], np.full((1, size), 8.0))]
    total = 1
    for order in range(1, ORDER + 1):
        code = np.zeros(len(data) - order, np.int64)
        for k in range(order):
            code = code * size + data[k:k + len(code)]
        known = np.flatnonzero(np.bincount(code, minlength=size ** order) >= LEAST_SEEN)
        shorter = node[np.arange(size ** order) % size ** (order - 1)]
        place = np.full(size ** order, -1, np.int32)
        place[known] = np.arange(len(known))
        at = place[code]
        counts = np.bincount(at[at >= 0].astype(np.int64) * size + data[order:][at >= 0], minlength=len(known) * size)
        costs.append(coded(counts.reshape(len(known), size), np.concatenate(costs)[shorter[known]]))
        node = shorter
        node[known] = total + np.arange(len(known), dtype=np.int32)
        total += len(known)
    return node, np.concatenate(costs).astype(np.float32)


def coded(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Code lengths in contexts with these counts: -log2 of count / (all + distinct), or an escape and the shorter cost."""
    distinct = (counts > 0).sum(1, keepdims=True)
    total = np.maximum(counts.sum(1, keepdims=True) + distinct, 1)
    escape = np.log2(total) - np.log2(np.maximum(distinct, 1))
    return np.where(counts > 0, np.log2(total) - np.log2(np.maximum(counts, 1)), escape + shorter)


def learn(docs: DataFrame, text: str = "text", lang: str = "lang", most: int = TEXTS_PER_LANGUAGE) -> ContextTrees:
    """Trees from at most `most` different texts of each language, those with the smallest hashes; null texts and labels don't count."""
    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null and length(text) > 0")
    known = known.withColumn("hash", F.xxhash64("text"))
    chosen = known.select("lang", "hash").distinct()  # copies of a text take one place
    for group in (["lang", F.pmod("hash", F.lit(HASH_CLASSES))], ["lang"]):  # by hash first, so that no task ranks a whole language
        order = Window.partitionBy(*group).orderBy("hash")
        chosen = chosen.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("lang", "hash")
    rows = known.join(F.broadcast(chosen), ["lang", "hash"]).dropDuplicates(["lang", "hash"]).select("lang", "text")
    return train([tuple(r) for r in rows.sort("lang", "hash").collect()])


def identify(docs: DataFrame, trees: ContextTrees, id: str = "doc_id", text: str = "text",
             keep: dict[str, Column] | None = None) -> DataFrame:
    """Per row of `docs`: its id, the columns of `keep`, lang_pred, score and bits_per_byte.

    score is the likelihood of lang_pred if all languages were as likely before, from 0 to 1. A text that is null or
    has no letter is `und` with score 0, and so is every text if nothing was learned. Ties go to the first language by
    name. Repeated rows are each judged alike; a null id stays null; other columns of `docs` are ignored.
    """
    keep = keep or {}

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in chunks(batches, "text", 1_000_000):
            column = batch.column("text")
            data, offsets = text_bytes(column)
            letters = np.diff(np.concatenate([[0], np.cumsum(IS_LETTER[data])])[offsets]) > 0
            for k in np.flatnonzero(~letters):
                letters[k] = any(map(str.isalpha, column[int(k)].as_py() or ""))
            names, score, rate = np.full(len(column), UNDETERMINED, object), np.zeros(len(column)), np.zeros(len(column))
            if model.languages:
                bits = model.code_lengths(column)
                best = bits.argmin(0)
                least = bits.min(0)
                names = np.where(letters, np.array(model.languages, object)[best], UNDETERMINED)
                score = np.where(letters, 1 / np.exp2(np.maximum(least - bits, -1000)).sum(0), 0.0)
                rate = least / np.maximum(np.diff(offsets), 1)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in batch.schema.names if c != "text"), pa.array(names, pa.string()),
                 pa.array(score), pa.array(rate)], names=[*(c for c in batch.schema.names if c != "text"), *added])

    added = ["lang_pred", "score", "bits_per_byte"]
    shared = docs.sparkSession.sparkContext.broadcast(trees)
    rows = docs.select(F.col(id).alias("id"), *(c.alias(f"keep_{k}") for k, c in enumerate(keep.values())),
                       F.col(text).alias("text"))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    judged = rows.mapInArrow(judge, f"{kinds}, lang_pred string, score double, bits_per_byte double")
    return judged.select(F.col("id").alias(id), *(F.col(f"keep_{k}").alias(name) for k, name in enumerate(keep)), *added)
