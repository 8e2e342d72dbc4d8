"""How much a document reads like a target collection: the cross-entropy difference of two language models.

A target and a background model of the same form, with the same vocabulary and smoothing, are counted over all
documents. Each word, and the end of the text, costs bits under both; the mean difference is the document's score. A
document's own words are first taken out of the counts of both models, so that its score doesn't say whether it was in the
target.

Every word and every pair of neighbouring words has a count of its own, so the models grow with the corpus and no task
holds them whole. Documents lie in blocks. A block asks for the counts of its distinct words and pairs, each of which one
task sums over all blocks, and gets them back in the order in which it asked. Blocks are stored by their number, so that
only keys and counts are shuffled, never the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.storage import drop_finished_shuffles, saved, saved_by
from martkit.llm.words import chunks, mixed, words

#: Words of a block, about; a longer text has its own. In larger blocks fewer counts are asked for twice, but a task
#: holds a whole block.
BLOCK_WORDS = 1_000_000
#: Counts that one task sums at once, about.
SUMMED_COUNTS = 2_000_000
#: Share of probability spread evenly over all words, so that a word new to both models costs the same under both.
EVEN_SHARE = 0.05
#: The estimate for a word alone counts as much as this many sightings of the word before it.
ALONE_WEIGHT = 50


def packed(values: np.ndarray) -> bytes:
    """Whole numbers, compressed by place of their bytes, so that high bytes, mostly zero, lie together."""
    data = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    plain = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd")
    return np.ascontiguousarray(np.frombuffer(plain, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def blocks(texts: DataFrame) -> DataFrame:
    """Rows of id and text as blocks: ids, words of each text, names of the distinct words, and each word's place in these.

    The first name, 0, is no word but stands at both ends of each text.
    """

    def block(number: int, own: list[tuple[pa.Array, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        ids, sizes, found = zip(*own, strict=True)
        names, places, n = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
        order = np.argsort(-n)  # frequent words get small places, which compress well
        rank = np.empty(len(n), np.uint32)
        rank[order] = np.arange(1, len(n) + 1)
        names = np.append(np.uint64(0), names[order]).view(np.int64)
        lists = [pa.ListArray.from_arrays([0, len(x)], x) for x in (pa.concat_arrays(ids), pa.array(np.concatenate(sizes)), pa.array(names))]
        return pa.RecordBatch.from_arrays([pa.array([number]), *lists, pa.array([packed(rank[places])], pa.binary())],
                                          names=["block", "ids", "sizes", "names", "places"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, own, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in chunks(batches, "text"):
            found = words(batch.column("text"))
            own.append((batch.column("id"), np.diff(found.first), found.name))
            size += len(found.name)
            if size >= BLOCK_WORDS:
                yield block(number, own)
                number, own, size = number + 1, [], 0
        if own:
            yield block(number, own)

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(gather, f"block long, ids array<{kind}>, sizes array<long>, names array<long>, places binary")


class Block:
    """A block's words and pairs.

    sizes: words of each text. steps: the same and its end, if it has words. word, before, pair: for each step, where its own
    count, that of the step before it and that of both together are among the counts. order: the counts' places by name.
    keys: the names in that order.
    """

    def __init__(self, row: pa.Table):
        column = {name: row.column(name).combine_chunks() for name in ("sizes", "names", "places")}
        names = column["names"].flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        self.sizes = column["sizes"].flatten().to_numpy(zero_copy_only=False)
        self.steps = self.sizes + (self.sizes > 0)
        places = unpacked(column["places"][0].as_py(), np.uint32).astype(np.int64)
        self.word = np.insert(places, np.cumsum(self.sizes)[self.sizes > 0], 0)
        self.before = np.append(0, self.word[:-1])[:len(self.word)]
        pairs, at = np.unique(self.before << 32 | self.word, return_inverse=True)
        self.pair = np.add(at, len(names), out=at)
        keys = np.append(names, mixed(mixed(names[pairs >> 32]) + names[pairs & 0xFFFFFFFF]))
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def counts(self, some: np.ndarray) -> np.ndarray:
        """How often the texts that `some` marks have each key."""
        own = np.repeat(some, self.steps)
        found = np.bincount(self.word[own], minlength=len(self.keys)) + np.bincount(self.pair[own], minlength=len(self.keys))
        return found[self.order]

    def within_text(self, place: np.ndarray) -> np.ndarray:
        """How often each step's text has what the step has at `place`."""
        text = np.repeat(np.arange(len(self.steps)), self.steps)
        _, at, n = np.unique(text * len(self.keys) + place, return_inverse=True, return_counts=True)
        return n[at]


def summed_counts(stored: DataFrame, wanted: DataFrame, tasks: int) -> DataFrame:
    """For each block and part of its keys: their counts over the texts in `wanted` (home: the block, place) and over all texts.

    A block has a row only for parts in which it has keys, so there are never more rows than keys.
    """

    def ask(own: pa.Table, wanted: pa.Table) -> pa.Table:
        if not own.num_rows:
            return pa.table({name: pa.array([], kind) for name, kind in asked.items()})
        block = Block(own)
        target = np.zeros(len(block.sizes), bool)
        target[wanted.column("place").to_numpy()] = True
        part = ((block.keys >> np.uint64(32)) * np.uint64(tasks) >> np.uint64(32)).astype(np.int64)
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        ends = np.append(starts, len(part))
        values = np.diff(block.keys, prepend=np.uint64(0)), block.counts(target), block.counts(np.ones_like(target))
        first = block.keys[starts].view(np.int64)
        parts = [[packed(v[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)] for v in values]
        return pa.table([pa.array(part[starts]), pa.array(np.repeat(own.column("block").to_numpy(), len(starts))), pa.array(first),
                         *(pa.array(p, pa.binary()) for p in parts)], names=list(asked))

    def add(rows: pa.Table) -> pa.Table:
        keys = []
        for first, steps in zip(rows.column("first").to_pylist(), rows.column("steps").to_pylist(), strict=True):
            step = unpacked(steps, np.uint64).copy()
            step[:1] = np.int64(first).view(np.uint64)
            keys.append(np.cumsum(step, dtype=np.uint64))
        _, at = np.unique(np.concatenate(keys), return_inverse=True)
        ends = np.cumsum([0, *map(len, keys)])
        out = [rows.column("block"), rows.column("part")]
        for name in ("target", "background"):
            each = np.concatenate([unpacked(x, np.int64) for x in rows.column(name).to_pylist()])
            total = np.bincount(at, each).astype(np.int64)[at]
            out.append(pa.array([packed(total[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary()))
        return pa.table(out, names=["block", "part", "target", "background"])

    asked = {"part": pa.int64(), "block": pa.int64(), "first": pa.int64(), "steps": pa.binary(), "target": pa.binary(), "background": pa.binary()}
    rows = stored.groupBy("block").cogroup(wanted.groupBy("home")).applyInArrow(
        ask, "part long, block long, first long, steps binary, target binary, background binary")
    return rows.groupBy("part").applyInArrow(add, "block long, part long, target binary, background binary")


def domain_scores(docs: DataFrame, target_ids: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of `docs`: its id, n_words, target_bits and background_bits (a word), and score, their difference.

    Rows whose id is in the first column of `target_ids` are the target. A positive score means that the document reads
    more like the target than like the background. A text that is null or has no word has nulls instead. Repeated rows
    score alike; a null id stays null; other columns are ignored.
    """
    stored = saved_by(blocks(docs.select(F.col(id).alias("id"), F.col(text).alias("text"))), "word_blocks", "block")
    members = stored.select(F.col("block").alias("home"), F.posexplode(F.arrays_zip("ids", "sizes")).alias("place", "text"))
    targets = target_ids.select(F.col(target_ids.columns[0]).alias("wanted")).distinct()
    wanted = saved(members.join(targets, F.col("text.ids") == F.col("wanted")).select("home", F.col("place").cast("long"), "text.sizes"), "targets")
    steps = F.coalesce(F.sum(F.col("sizes") + F.when(F.col("sizes") > 0, 1).otherwise(0)), F.lit(0))
    in_all, in_target = (df.agg(steps).first()[0] for df in (members.select("text.sizes"), wanted))
    distinct = stored.select(F.explode("names").alias("name")).distinct().count()
    drop_finished_shuffles(docs.sparkSession)
    counts = summed_counts(stored, wanted, 1 + in_all // SUMMED_COUNTS)
    answers = counts.unionByName(wanted.select(F.col("home").alias("block"), "place"), allowMissingColumns=True)

    def judge(own: pa.Table, answers: pa.Table) -> pa.Table:
        block, counts = Block(own), answers.filter(pc.is_valid(answers.column("part"))).sort_by("part")
        n, steps, bits = block.sizes, block.steps, []
        text = np.repeat(np.arange(len(n)), steps)
        in_text = [block.within_text(block.word), block.within_text(block.pair)]
        in_text.append(np.append(1, in_text[0][:-1])[:len(text)])  # of the step before; before a first word, the text's one end
        target = np.zeros(len(n), np.int64)
        target[answers.column("place").drop_null().to_numpy()] = 1
        for name, running, counted in (("target", in_target, target), ("background", in_all, np.ones_like(target))):
            count = np.empty(len(block.keys))
            count[block.order] = np.concatenate([unpacked(x, np.int64) for x in counts.column(name).to_pylist()])
            own_part = counted[text]
            word, pair, before = (count[at] - own_part * m for at, m in zip((block.word, block.pair, block.before), in_text, strict=True))
            others = running - (counted * steps)[text]
            alone = np.where(others > 0, (1 - EVEN_SHARE) * word / np.maximum(others, 1) + EVEN_SHARE / distinct, 1 / distinct)
            each = -np.log2((pair + ALONE_WEIGHT * alone) / (before + ALONE_WEIGHT))
            bits.append(pa.array(np.bincount(text, each, len(n)) / np.maximum(steps, 1), mask=n == 0))
        return pa.table([own.column("ids").combine_chunks().flatten(), pa.array(n), *bits],
                        names=["id", "n_words", "target_bits", "background_bits"])

    kind = docs.schema[id].dataType.simpleString()
    judged = stored.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        judge, f"id {kind}, n_words long, target_bits double, background_bits double")
    return judged.select(F.col("id").alias(id), "n_words", "target_bits", "background_bits",
                         (F.col("background_bits") - F.col("target_bits")).alias("score"))
