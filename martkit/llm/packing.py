"""Packing documents into token sequences of one length by first-fit decreasing.

Each document becomes token ids and an end id. Its full-length pieces are sequences of their own; the
remainders are dealt at random into groups, and each group is packed on its own: longest first, each into
the first sequence with room. A tournament tree over the free room of the sequences finds that one in
logarithmic time.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from unicodedata import is_normalized

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martkit.llm.storage import saved
from martkit.llm.token_counts import LETTERS
from martkit.llm.words import chunks

#: Pieces in a group on average: enough that each group wastes little, few enough for one task.
GROUP_PIECES = 8192

#: Encoded words that a worker remembers in each of two generations.
REMEMBERED = 250_000

#: Characters that Python takes for white space and the tokenizer doesn't.
NOT_SPACE = "\x1c\x1d\x1e\x1f"


class WordIds(dict):
    """Token ids (little-endian 32-bit) of each word between white space; new words go through the tokenizer.

    White space separates words for good in these tokenizers, so the ids of a text are those of its words.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.older: dict[str, bytes] = {}

    def encoded(self, text: str) -> bytes:
        if text.isalpha() and text == text.lower() and is_normalized("NFC", text):  # one pre-token, only to be merged
            ids = [t.id for t in self.tokenizer.model.tokenize(text.encode().decode("latin-1").translate(LETTERS))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None and word.isascii() and word.isalpha() and word.islower():
            ids = [t.id for t in self.tokenizer.model.tokenize(word)]
            ids = struct.pack(f"<{len(ids)}I", *ids)
        if ids is None:
            if len(word) > 1 and word[-1] in ".," and word[-2].isascii() and word[-2].isalpha():
                ids = self[word[:-1]] + self[word[-1]]  # a letter and a mark are never joined
            elif word.isalpha() and not word.islower() and "\u03a3" not in word:  # a final sigma lowers by its place
                ids = self[word.lower()] if word.lower() != word else self.encoded(word)
            else:
                ids = self.encoded(word)
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        if any(c in text for c in NOT_SPACE):
            return self.encoded(text)
        if text.isascii() and "<|" not in text:  # the tokenizer lowers letters too, but not those of special strings
            text = text.lower()
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    """The worker's encoded words, kept from task to task."""
    return WordIds(definition)


class Room:
    """Free room of sequences opened in order; a tournament tree finds the first with enough of it."""

    def __init__(self, size: int, most: int):
        self.leaves = 1 << max(most - 1, 0).bit_length()
        self.tree = [size] * (2 * self.leaves)

    def place(self, length: int) -> tuple[int, int]:
        """Take `length` from the first sequence that has it; its number and the room it had."""
        tree, at = self.tree, 1
        while at < self.leaves:
            at *= 2
            if tree[at] < length:
                at += 1
        had = tree[at]
        tree[at] = had - length
        found = at - self.leaves
        while at > 1:
            at //= 2
            tree[at] = max(tree[2 * at], tree[2 * at + 1])
        return found, had


def first_fit_decreasing(lengths: list[int], size: int) -> list[tuple[int, int]]:
    """For each length, in the given order: its sequence and its offset there."""
    room, out = Room(size, len(lengths)), [(0, 0)] * len(lengths)
    for k in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        sequence, had = room.place(lengths[k])
        out[k] = sequence, size - had
    return out


def pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int, id: str, text: str) -> DataFrame:
    """One row per piece of at most `size` ids of each document."""
    definition = Path(tokenizer).read_text(encoding="utf-8")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end = word_ids(definition).ids, end_id.to_bytes(4, "little")
        for batch in chunks(batches, "text"):
            row, start, length, crc, total = [], [], [], [], []
            for k, t in enumerate(batch.column("text").to_pylist()):
                ids = memoryview((ids_of(t) if t else b"") + end)
                n = len(ids) // 4
                for at in range(0, n, size):
                    part = ids[4 * at:4 * (at + size)]
                    row.append(k)
                    start.append(at)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
                    total.append(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row, pa.int64())), *(pa.array(x, pa.int64()) for x in (start, length, crc, total))],
                names=["id", "start", "length", "ids_crc32", "doc_tokens"])

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def pack(docs: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 2, id: str = "doc_id",
         text: str = "text") -> DataFrame:
    """Every token of every document in exactly one place of one sequence of at most `size` tokens.

    One row per piece: the document's id, start (its ids before the piece), length, ids_crc32 (of the piece's
    ids as little-endian 32-bit numbers), doc_tokens (with the end id), sequence_id and offset. Pieces of a
    sequence follow one another from 0 without gaps. A null or empty text is its end id alone; repeated rows are
    packed each; a null id stays null; an empty table gives no rows; other columns of `docs` are ignored.

    `tokenizer` is the path of a JSON tokenizer file that drops white space between words.
    """
    cut = saved(pieces(docs, tokenizer, size, end_id, id, text), "pieces")
    part = cut.where(F.col("length") < size)
    groups = max(1, round(part.count() / GROUP_PIECES))
    number = F.monotonically_increasing_id()

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "number"], ascending=[False, True])
        placed = first_fit_decreasing(group["length"].tolist(), size)
        first = int(group["bin"].iloc[0]) << 24
        return group.assign(sequence_id=[first + s for s, _ in placed], offset=[o for _, o in placed])[columns]

    columns = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    kind = cut.schema["id"].dataType.simpleString()
    shared = (part.withColumn("number", number).withColumn("bin", F.pmod(F.xxhash64("number"), F.lit(groups)))
              .groupBy("bin").applyInPandas(packed, f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, "
                                                    "sequence_id long, offset long"))
    full = cut.where(F.col("length") == size).select(
        "*", (-1 - number).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return full.unionByName(shared).withColumnRenamed("id", id)
