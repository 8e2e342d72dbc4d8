"""Byte-pair encoding of whole texts and decoding of token ids, with merges found by a segment tree.

A text is normalised and cut into pre-tokens as the tokenizer's definition says. The symbols of a pre-token
are then merged: the leaves of a segment tree hold the rank of each pair of neighbours, its root names the
leftmost pair of the lowest rank, and a merge changes a few leaves, each in logarithmic time. The new
pre-tokens of many texts are merged together, each in its own tree.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martkit.llm.token_counts import LETTERS
from martkit.llm.words import chunks

#: Encoded words that a worker remembers before it starts anew.
REMEMBERED = 400_000

#: Characters that Python takes for white space and the tokenizer doesn't.
NOT_SPACE = re.compile("[\x1c-\x1f]")

#: Texts of these letters (Latin, Greek, Cyrillic) have the same classes and lower case in every release of Unicode in use.
FAMILIAR = re.compile("[\0-\u052f]*")

#: Pre-tokens of more letters are merged each alone.
LONG = 500

#: Ids decoded at once; those of a longer text are decoded together.
DECODED = 1_000_000

#: More than any leaf: this pair can't be merged.
NONE = 1 << 62


class Merges:
    """The mergeable pairs of symbols, each with its rank and the symbol that replaces it."""

    def __init__(self, model: dict):
        ids_of, merges = model["vocab"], model["merges"]
        pairs = np.array([ids_of[a] << 32 | ids_of[b] for a, b in merges])
        self.rank = np.argsort(pairs)
        self.pairs, self.into = pairs[self.rank], np.array([ids_of[a + b] for a, b in merges])
        self.places = dict(zip(pairs.tolist(), range(len(pairs))))

    def leaf(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """What the tree holds for each pair: its rank and then its place, or NONE. Symbol -1 is in no pair."""
        pair = left << 32 | right
        found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[found] == pair, self.rank[found] << 32 | place, NONE)

    def apply(self, symbols: np.ndarray) -> np.ndarray:
        """Each row's symbols after merging its leftmost pair of the lowest rank until none is left; -1 is no symbol.

        Every row has a segment tree of its own, and all rows take a step together. The last column must hold -1.
        """
        rows, n = symbols.shape
        leaves = 1 << (n - 1).bit_length()
        tree, places = np.full((rows, 2 * leaves), NONE), np.arange(n)
        tree[:, leaves:leaves + n - 1] = self.leaf(symbols[:, :-1], symbols[:, 1:], places[:-1])
        half = leaves // 2
        while half:
            tree[:, half:2 * half] = np.minimum(tree[:, 2 * half:4 * half:2], tree[:, 2 * half + 1:4 * half:2])
            half //= 2
        before, after = np.tile(places - 1, rows), np.tile(np.minimum(places + 1, n - 1), rows)
        symbols, tree, row = symbols.ravel().copy(), tree.ravel(), np.arange(rows)
        while len(row := row[tree[row * 2 * leaves + 1] < NONE]):
            root, own = row * 2 * leaves, row * n
            best = tree[root + 1]
            at = best & 0xFFFFFFFF
            gone = after[own + at]
            following, previous = after[own + gone], before[own + at] % n  # before the first place: the last, which is empty
            symbols[own + at], symbols[own + gone] = self.into[best >> 32], -1
            after[own + at], before[own + following] = following, at
            middle = symbols[own + at]
            for place, value in ((gone, NONE), (at, self.leaf(middle, symbols[own + following], at)),
                                 (previous, self.leaf(symbols[own + previous], middle, previous))):
                node = leaves + place
                tree[root + node] = value
                for _ in range(leaves.bit_length() - 1):
                    node = node >> 1
                    tree[root + node] = np.minimum(tree[root + 2 * node], tree[root + 2 * node + 1])
        return symbols.reshape(rows, n)


    def apply_alone(self, symbols: list[int]) -> list[int]:
        """The same for one long row, step by step."""
        n, get, into = len(symbols), self.places.get, self.into.tolist()
        symbols, before, after = [*symbols, -1], list(range(-1, n)), list(range(1, n + 2))
        leaves = 1 << n.bit_length()
        tree = [NONE] * (2 * leaves)

        def leaf(at: int) -> int:
            rank = get(symbols[at] << 32 | symbols[after[at]]) if 0 <= at < n else None
            return NONE if rank is None else rank << 32 | at

        tree[leaves:leaves + n] = map(leaf, range(n))
        for node in range(leaves - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < NONE:
            rank, at = divmod(tree[1], 1 << 32)
            gone = after[at]
            symbols[at], symbols[gone] = into[rank], -1
            after[at] = after[gone]
            before[after[at]] = at
            for place, value in ((gone, NONE), (at, leaf(at)), (before[at], leaf(before[at]))):
                node = leaves + place if place >= 0 else 1  # nothing comes before the first symbol
                while node > 1:
                    tree[node], node = value, node >> 1
                    value = min(tree[2 * node], tree[2 * node + 1])
                tree[1] = min(tree[2], tree[3])
        return [s for s in symbols if s >= 0]


class BytePairs:
    """Encodes texts; remembers the ids of words between white space and of pre-tokens, as native 32-bit numbers."""

    def __init__(self, definition: str):
        rules, self.tokenizer = json.loads(definition), Tokenizer.from_str(definition)
        self.merges, self.ids_of, self.ending = Merges(rules["model"]), rules["model"]["vocab"], rules["model"]["end_of_word_suffix"]
        self.pattern = regex.compile(rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {t["content"]: np.int32(t["id"]).tobytes() for t in rules["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.words: dict[str, bytes] = {}
        self.merged: dict[str, bytes] = {}

    def pre_tokens(self, text: str) -> list[str]:
        """The pre-tokens of a text without special strings, in letters that stand for bytes."""
        if FAMILIAR.fullmatch(text):
            lower = normalize("NFC", text).replace("\u03a3", "\u03c3").lower()  # a final sigma isn't told apart
            return [t if t.isascii() and t.isalpha() else t.encode().decode("latin-1").translate(LETTERS)
                    for t in self.pattern.findall(lower)]
        return [t for t, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text))]

    def merge(self, pre_tokens: list[str]) -> None:
        """Remember the ids of these pre-tokens; those of similar length are merged together."""
        pre_tokens = sorted(pre_tokens, key=len)
        while pre_tokens and len(pre_tokens[-1]) > LONG:
            letters = pre_tokens.pop()
            ids = self.merges.apply_alone([self.ids_of[s] for s in (*letters[:-1], letters[-1] + self.ending)])
            self.merged[letters] = np.array(ids, np.int32).tobytes()
        while pre_tokens:
            longest = 2 * len(pre_tokens[0]) + 6
            n = min(bisect_right(pre_tokens, longest, key=len), max(1, 2**20 // longest))
            some, pre_tokens = pre_tokens[:n], pre_tokens[n:]
            lengths = np.array([len(t) for t in some])
            inside = np.arange(lengths.max() + 1) < lengths[:, None]
            symbols = np.full(inside.shape, -1)
            symbols[inside] = [self.ids_of[s] for t in some for s in (*t[:-1], t[-1] + self.ending)]
            symbols = self.merges.apply(symbols)
            ids, ends = symbols[symbols >= 0].astype(np.int32).tobytes(), 4 * (symbols >= 0).sum(1).cumsum()
            self.merged.update(zip(some, (ids[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist()))))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        if len(self.words) > REMEMBERED:
            self.words = {}
        if len(self.merged) > REMEMBERED:
            self.merged = {}
        split = []  # for each text its words, or its special strings and the words between them
        for text in texts:
            parts = self.cut.split(text) if "<" in text else [text]
            split.append([w for k, part in enumerate(parts)
                          for w in ([part] if k % 2 or NOT_SPACE.search(part) else part.split())])
        new = {w: self.pre_tokens(w) for w in set().union(*split) - self.words.keys() - self.special.keys()}
        self.merge(set().union(*new.values()) - self.merged.keys())
        self.words.update(self.special)
        self.words.update((w, b"".join([self.merged[t] for t in pre_tokens])) for w, pre_tokens in new.items())
        return [b"".join([self.words[w] for w in words]) for words in split]


def checked(definition: str) -> dict:
    """The parsed definition of a tokenizer, if it is of the kind that this module reads."""
    rules = json.loads(definition)
    steps = [s["type"] for s in (rules["normalizer"] or {}).get("normalizers", [])]
    if steps != ["NFC", "Replace", "Lowercase"] or not rules["model"]["end_of_word_suffix"] or rules["decoder"]:
        raise ValueError("only tokenizers of lower-case words with marked ends, which drop white space, are read")
    return rules


@lru_cache(maxsize=1)
def byte_pairs(definition: str) -> BytePairs:
    """The worker's encoder, kept from task to task."""
    return BytePairs(definition)


def encode(docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of `docs`: its id and `ids`, the token ids of its whole text.

    `tokenizer` is the path of a JSON tokenizer file of lower-case words with marked ends, which drops white space; it is
    read where the job is planned. Special strings inside a text are their own tokens; no others are added.
    A null or empty text has no ids. Repeated rows are encoded each, a null id stays null, an empty table gives no rows,
    and other columns of `docs` are ignored.
    """
    definition = Path(tokenizer).read_text(encoding="utf-8")
    checked(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_pairs(definition)
        for batch in chunks(batches, "text"):
            found = encoder.encode([t or "" for t in batch.column("text").to_pylist()])
            offsets = np.cumsum([0, *(len(f) // 4 for f in found)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(found), np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("id"), ids], names=["id", "ids"])

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id)


def decode(encoded: DataFrame, tokenizer: str, id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """The rows of `encoded` with `decoded`, the text that their ids stand for, special tokens included.

    These tokenizers have no decoder of their own, so that is their vocabulary strings, joined by one space.
    Null or no ids give an empty text; ids that the tokenizer doesn't have, and null ones, are left out.
    """
    rules = checked(Path(tokenizer).read_text(encoding="utf-8"))
    names = {i: s for s, i in rules["model"]["vocab"].items()} | {t["id"]: t["content"] for t in rules["added_tokens"]}
    most = max(names) + 1
    strings = [names.get(i) for i in range(most)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pa.array(strings)
        for batch in batches:
            ends = np.cumsum([0, *pc.list_value_length(batch.column("ids")).to_pylist()])
            at = 0
            while at < batch.num_rows:
                to = max(at + 1, int(np.searchsorted(ends, ends[at] + DECODED, "right")) - 1)
                some, offsets = batch.slice(at, to - at), (ends[at:to + 1] - ends[at]).astype(np.int32)
                texts = pc.binary_join(pa.ListArray.from_arrays(offsets, vocabulary.take(some.column("ids").flatten())), " ")
                yield pa.RecordBatch.from_arrays([some.column("id"), some.column("ids"), texts], names=["id", "ids", "decoded"])
                at = to

    known = F.filter(F.col(ids), lambda i: (i >= 0) & (i < most))
    rows = encoded.select(F.col(id).alias("id"), F.coalesce(known, F.array().cast("array<int>")).alias("ids"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, ids array<int>, decoded string").withColumnsRenamed({"id": id, "ids": ids})
