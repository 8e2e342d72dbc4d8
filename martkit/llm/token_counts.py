"""Token counts of whole texts under a byte-level BPE tokenizer, mostly without running its merges.

A byte-level BPE tokenizer first cuts a text into pre-tokens and then merges the bytes of each one. Many
vocabulary strings are pre-tokens that always encode alone as one token. `whole_tokens` proves which, once
per tokenizer, by encoding every vocabulary string. A text's pre-tokens that are among them count one each;
only the others are merged, once per distinct string while it stays in the worker's memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martkit.llm.words import chunks

#: The pre-token pattern of byte-level BPE tokenizers.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Merged pre-tokens that a worker remembers before it starts anew.
REMEMBERED = 400_000

#: Texts longer than this are read piece by piece instead of as one list of pre-tokens.
LONG_TEXT = 1_000_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary strings: printable bytes stand for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


LETTERS = {b: letter for letter, b in byte_letters().items()}


def whole_tokens(tokenizer: Tokenizer) -> set[str]:
    """Vocabulary strings that are one pre-token and encode alone as one token."""
    letters, found = byte_letters(), []
    for entry in tokenizer.get_vocab(with_added_tokens=False):
        try:
            text = bytes(letters[c] for c in entry).decode()
        except (KeyError, UnicodeDecodeError):  # part of a character: never a whole pre-token
            continue
        if PRE_TOKEN.fullmatch(text):
            found.append(text)
    encoded = tokenizer.encode_batch(found, add_special_tokens=False)
    return {text for text, e in zip(found, encoded, strict=True) if len(e.ids) == 1}


class TokenCounter(dict):
    """Tokens of each pre-token; those not met before are merged by the tokenizer."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.whole = dict.fromkeys(whole_tokens(self.tokenizer), 1)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        super().__init__(self.whole)

    def __missing__(self, pre_token: str) -> int:
        if len(self) > len(self.whole) + REMEMBERED:
            self.clear()
            self.update(self.whole)
        n = self[pre_token] = len(self.model.tokenize(pre_token.encode().decode("latin-1").translate(LETTERS)))
        return n

    def count(self, text: str) -> int:
        if any(s in text for s in self.special):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(text) > LONG_TEXT:
            return sum(self[m.group()] for m in PRE_TOKEN.finditer(text))
        return sum(map(self.__getitem__, PRE_TOKEN.findall(text)))


@lru_cache(maxsize=1)
def counter(definition: str) -> TokenCounter:
    """The worker's counter, kept from task to task."""
    return TokenCounter(definition)


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 512, id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Per row of `docs`: its id, n_bytes (UTF-8), n_tokens, and over_limit (more than `limit` tokens).

    `tokenizer` is the path of a byte-level BPE tokenizer file in JSON, read where the job is planned.
    Counts equal the library's own without begin, end, truncation or padding; special strings inside a text
    count as the library takes them, which is as one token. A null text counts as empty: 0 tokens. Repeated
    rows are counted each; a null id stays null; other columns of `docs` are ignored.
    """
    definition = Path(tokenizer).read_text(encoding="utf-8")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_one = counter(definition).count
        for batch in chunks(batches, "text"):
            n = [count_one(t) if t else 0 for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n_bytes"), pa.array(n, pa.int64())],
                                             names=["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"),
                       F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    kind = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
