"""Byte pairs, vector codes and target resampling against plain versions. All rows here are made up for the tests."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from martkit.llm import byte_pairs, jobs, target_resampling, vector_codes

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = ["a", "the", "ing", "Ünder", "é", "Σ", "İ", "ß", " ", "\n", "\x1c", "\xa0", "　", "1", "٣", "'s", "'LL", "_",
          "<|endoftext|>", "<|", "!", "...", "\U0001f600", "ก", "\x00", "한글", "ֈ", "\xb2"]


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    texts = ["".join(draw.choice(PIECES) for _ in range(draw.randint(0, 60))) for _ in range(300)]
    texts += ["", None, "x" * 499 + " " + "thing" * 150, "many words " * 30_000, "copied text " * 12, "copied text " * 12]
    rows = [(k, t, 5, "clash") for k, t in enumerate(texts)]
    return [*rows, rows[7], rows[7], (None, "no id " * 20, None, None), (8, "another text of a repeated id", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, score long, ids string").repartition(3)


def same(found, expected):
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, map(tuple, expected)))


def test_texts_encode_and_decode_as_the_tokenizer_does(docs, rows):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids = [tokenizer.encode(r[1] or "", add_special_tokens=False).ids for r in rows]
    found = byte_pairs.decode(byte_pairs.encode(docs, TOKENIZER), TOKENIZER)
    same(found.collect(), [(r[0], i, tokenizer.decode(i, skip_special_tokens=False)) for r, i in zip(rows, ids)])
    assert byte_pairs.encode(docs.where("false"), TOKENIZER).count() == 0


def test_ids_that_no_token_has_are_left_out(spark):
    odd = spark.createDataFrame([(1, [320, None, -1, 10**6, 49407]), (2, None), (3, [])], "doc_id long, ids array<int>")
    same(byte_pairs.decode(odd, TOKENIZER).select("doc_id", "decoded").collect(), [(1, "a</w> <|endoftext|>"), (2, ""), (3, "")])


def test_encoding_job(spark, scratch, docs, rows):
    docs.write.parquet(f"{scratch}/documents.parquet")
    tokenizer, expected = Tokenizer.from_file(TOKENIZER), []
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in rows:
        ids = tokenizer.encode(r[1] or "", add_special_tokens=False).ids
        expected.append((r[0], len(ids), sha(" ".join(map(str, ids))), sha(tokenizer.decode(ids, skip_special_tokens=False))))
    same(jobs.encoded_documents(spark, scratch).collect(), expected)


def test_nearest_entries_equal_a_full_comparison():
    draw = np.random.default_rng(3)
    for spread in (2, 60, 10**7):  # small numbers have many ties
        books = draw.integers(-spread, spread, (2, 64, 3))
        books[:, 40:50] = books[:, 5:15]
        x = np.concatenate([draw.integers(-spread, spread, (500, 6)), books[:, ::7].swapaxes(0, 1).reshape(-1, 6)])
        trees = [vector_codes.Node.over(b, np.arange(64)) for b in books]
        best, error = vector_codes.nearest_entries(x, books, trees)
        for part in range(2):
            far = vector_codes.squared(x[:, 3 * part:3 * part + 3], books[part])
            assert (best[:, part] == far.argmin(1)).all() and (error[:, part] == far.min(1)).all()


def test_vector_codes(spark, scratch):
    draw = np.random.default_rng(8)
    rows = [(int(k), draw.normal(size=32).round(3).tolist(), int(k % 3) or None) for k in draw.permutation(400)]
    rows += [(1000 + k, rows[0][1], 1) for k in range(30)] + [rows[4]]
    expected = codes_of(rows)
    odd = [(2, None, 1), (3, [None] * 32, 1), (4, [float("nan")] * 32, 2), (5, [float("inf")] * 32, 2), (-1, [], 1), (9999, [1.0] * 16, 2)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    table.repartition(3).write.parquet(f"{scratch}/embeddings.parquet")
    same(jobs.coded_vectors(spark, scratch).collect(), expected)
    huge = spark.createDataFrame([(1, [1e200, -1e200]), (2, [0.0, 1.0])], "vec_id long, embedding array<double>")
    coder = vector_codes.learned(huge, parts=2)
    assert [r.error for r in vector_codes.encoded(huge, coder).collect()] == [0, 0]
    table.where("false").write.parquet(f"{scratch}/none/embeddings.parquet")
    assert jobs.coded_vectors(spark, f"{scratch}/none").count() == 0


def codes_of(rows):
    """The same by comparing every part with every entry."""
    x = np.array([[math.floor(256 * c) for c in r[1]] for r in rows])
    first = sorted(range(len(rows)), key=lambda k: rows[k][0])[:64]
    books = [x[first, 2 * p:2 * p + 2] for p in range(16)]
    far = lambda p: ((x[:, None, 2 * p:2 * p + 2] - books[p][None]) ** 2).sum(2)
    for _ in range(2):
        for p in range(16):
            best = far(p).argmin(1)
            books[p] = np.array([x[best == k, 2 * p:2 * p + 2].sum(0) // max((best == k).sum(), 1) if (best == k).any() else old
                                 for k, old in enumerate(books[p])])
    codes, errors = np.array([far(p).argmin(1) for p in range(16)]).T, sum(far(p).min(1) for p in range(16))
    of_label = Counter()
    for r, error in zip(rows, errors.tolist()):
        of_label[r[2]] += error
    digest = hashlib.sha256(",".join(str(c) for b in books for c in b.ravel().tolist()).encode()).hexdigest()
    return [(r[0], code.astype(np.uint8).tobytes().hex(), error, of_label[r[2]], digest)
            for r, code, error in zip(rows, codes, errors.tolist())]


def test_crc32_of_stretches():
    data = np.random.default_rng(1).integers(0, 256, 5000).astype(np.uint8)
    start = np.arange(0, 4000, 7)
    end = start + np.arange(len(start)) % 90
    assert target_resampling.crc32(data, start, end).tolist() == [zlib.crc32(data[a:b]) for a, b in zip(start, end)]


@pytest.mark.parametrize("longest", [1, 3])
def test_drawn_documents(spark, docs, rows, longest):
    target = [("The thing and the other thing", 1), (None, 2), ("a copied text", 3)]
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

    def features(text):
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
        runs = [" ".join(words[k:k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % 500 for r in runs]

    found = [(r[0], *features(r[1])) for r in rows]
    s, t = Counter(b for _, _, f in found for b in f), Counter(b for text, _ in target for b in features(text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 500) / ((s[b] + 1) * (t.total() + 500)))) for b in range(500)]
    scored = []
    for id, n_words, f in found:
        h = int(hashlib.sha256(f"2024:{'' if id is None else id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        scored.append((id, n_words, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    enough = sorted((r for r in scored if r[1] >= 5), key=lambda r: (-r[4], math.inf if r[0] is None else r[0]))
    n = 30 * len(enough) // 100
    ranks = Counter((r[0], *r[2:], k + 1) for k, r in enumerate(enough[:n]))
    got = target_resampling.resampled(docs, spark.createDataFrame(target, "text string, doc_id long"), percent=30, least_words=5,
                                      longest=longest, size=500).collect()
    assert Counter(tuple(r) for r in got if r["rank"]) == ranks and n > 20
    assert Counter(tuple(r)[:4] for r in got) == Counter((r[0], *r[2:]) for r in scored)


def test_every_row_can_be_the_last_one_drawn(spark):
    draw = random.Random(2)
    keys = [(draw.randrange(4), draw.randrange(4), k) for k in range(60)]
    table = spark.createDataFrame(keys, "down long, id_order long, number long").repartition(5).cache()
    assert [target_resampling.last_drawn(table, n) for n in (1, 2, 17, 30, 59, 60)] == [sorted(keys)[n - 1] for n in (1, 2, 17, 30, 59, 60)]


def test_nothing_to_draw(spark, docs):
    target = spark.createDataFrame([], "text string")
    assert target_resampling.resampled(docs.where("false"), target).count() == 0
    few = target_resampling.resampled(docs.where("doc_id < 9"), target, least_words=10**6).collect()
    assert few and all(r["rank"] is None for r in few)
