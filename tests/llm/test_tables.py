"""Operators on vectors, pages and labelled documents. All rows here are made up for the tests."""

import base64
import hashlib
import random
from collections import Counter
from math import log2

import numpy as np
import pytest
from pyspark.sql import functions as F

from martkit.llm import domain_scores, neighbours, warc


def test_nearest_finds_nine_in_ten(spark):
    x = np.random.default_rng(2).normal(size=(3000, 16))
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    rows += [(3000 + k, x[0].tolist()) for k in range(40)]  # copies
    odd = [(None, x[1].tolist()), (5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, []), rows[7]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 50 == 0).collect()
    every = np.array([v for _, v in rows])
    unit = every / np.linalg.norm(every, axis=1, keepdims=True)
    hits = total = 0
    for q in range(0, len(rows), 50):
        cosine = np.round(unit @ unit[q], 12)
        best = [i for i in np.lexsort((np.arange(len(rows)), -cosine)) if i != q][:5]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert all(abs(r.score - unit[q] @ unit[r.vec_id]) < 1e-12 for r in own)
        hits, total = hits + len(set(best) & {r.vec_id for r in own}), total + 5
        if q in (0, 3000):
            assert [r.vec_id for r in own] == best  # among equal ones, the smallest ids
    assert hits >= 0.9 * total
    assert neighbours.nearest(table.where("false"), F.lit(True)).count() == 0


def test_queries_for_many_shards_are_not_broadcast(spark, monkeypatch, capsys):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 20)
    x = np.random.default_rng(4).normal(size=(400, 8))
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 50 == 0)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    expected = {(q, r, int(i)) for q in range(0, 400, 50) for r, i in enumerate(np.argsort(-(unit @ unit[q]))[1:6], 1)}
    assert {(r["query_id"], r["rank"], r["vec_id"]) for r in found.collect()} == expected
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_huge_and_tiny_components_have_cosines(spark):
    rows = [(0, [1e200, 1e200]), (1, [1e200, 0.0]), (2, [3e-200, 3e-200]), (3, [0.0, -2.0])]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0).collect()
    assert [(r["rank"], r["vec_id"]) for r in sorted(found, key=lambda r: r["rank"])] == [(1, 2), (2, 1), (3, 3)]
    assert sorted(r["score"] for r in found) == pytest.approx([-0.5**0.5, 0.5**0.5, 1])


@pytest.mark.parametrize("most", [10_000, 7])
def test_archives_return_every_page(spark, scratch, monkeypatch, most):
    monkeypatch.setattr(warc, "ARCHIVE_RECORDS", most)
    pages = [(k, f"http://a.example/{k} é", "<p>" + "text " * (k % 7) + "</p>") for k in range(60)]
    pages += [(100, None, None), (101, "u", ""), (None, "u", "<p></p>"), pages[3]]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), f"{scratch}/a")
    expected = []
    for id, _, html in pages:
        payload = (html or "").encode()
        first = min(p[0] for p in pages if p[0] is not None and (p[2] or "") == (html or ""))
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((None if id is None else str(id), len(payload), digest, *(("response", None) if id == first else ("revisit", str(first)))))
    found = warc.read_archives(spark, f"{scratch}/a").drop("url").collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_malformed_records_are_refused():
    good = warc.record("1", "u", b"page", "digest", None, False)
    assert warc.parsed(good)[1].endswith(b"page")
    for bad in (good[:-1], good.replace(b"WARC/1.1", b"WARC/x"), good.replace(b"page", b"longer page")):
        with pytest.raises(ValueError):
            warc.parsed(bad)


def test_scores_tell_target_texts_apart(spark):
    draw = random.Random(4)
    text = lambda words: " ".join(draw.choice(words) for _ in range(40))
    good, other = ["clear", "calm", "plain", "and"], ["loud", "buy", "now", "and"]
    docs = [(k, text(good if k % 2 else other)) for k in range(200)] + [(900, None), (901, ""), (None, "calm"), (1, "calm and plain")]
    labels = spark.createDataFrame([(k,) for k in range(1, 100, 2)] + [(None,), (1,)], "doc_id long")
    found = domain_scores.domain_scores(spark.createDataFrame(docs, "doc_id long, text string"), labels).collect()
    assert len(found) == len(docs)
    held_out = [r for r in found if r.doc_id is not None and 100 <= r.doc_id < 200]
    assert min(r.score for r in held_out if r.doc_id % 2) > max(r.score for r in held_out if not r.doc_id % 2)
    assert all(r.score is None for r in found if r.doc_id in (900, 901))


def test_scores_do_not_tell_who_was_in_the_target(spark):
    draw = random.Random(5)
    docs = [(k, " ".join(f"w{int(draw.paretovariate(0.5)) % 5000}" for _ in range(80))) for k in range(400)]
    labels = spark.createDataFrame([(k,) for k in range(0, 400, 2)], "doc_id long")
    found = domain_scores.domain_scores(spark.createDataFrame(docs, "doc_id long, text string"), labels).collect()
    mean = [sum(r.score for r in found if r.doc_id % 2 == k) / 200 for k in (0, 1)]
    assert abs(mean[0] - mean[1]) < 0.1


def test_scores_of_no_documents(spark):
    docs, labels = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "doc_id long")
    assert domain_scores.domain_scores(docs, labels).count() == 0
    some = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert {r.doc_id: r.score is None for r in domain_scores.domain_scores(some, labels).collect()} == {1: False, 2: True}


def test_scores_count_every_word_and_pair(spark, monkeypatch):
    monkeypatch.setattr(domain_scores, "BLOCK_WORDS", 9_000)
    monkeypatch.setattr(domain_scores, "SUMMED_COUNTS", 20_000)
    draw = random.Random(6)
    word = lambda: f"w{draw.randrange(draw.choice([30, 40_000]))}"
    texts = [" ".join(word() for _ in range(300)) for _ in range(300)] + ["", None, "w1", "w1"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = domain_scores.domain_scores(docs, spark.createDataFrame([(k,) for k in range(0, 300, 3)], "doc_id long"))
    split = [(t or "").split() for t in texts]
    steps = [[*words, None] if words else [] for words in split]  # None: the end of a text, and what is before it
    pairs = [list(zip([None, *own], own)) for own in steps]
    distinct = len({w for own in steps for w in own})
    assert distinct > 16_384
    bits = []
    for some in (range(0, 300, 3), range(len(texts))):
        all_words, all_pairs = Counter(w for k in some for w in steps[k]), Counter(p for k in some for p in pairs[k])
        bits.append([])
        for k, own in enumerate(pairs):
            minus = k in some
            words, both = Counter(steps[k] * minus), Counter(own * minus)
            size, total = all_words.total() - words.total(), 0
            for b, a in own:
                alone = 0.95 * (all_words[a] - words[a]) / size + 0.05 / distinct
                total -= log2((all_pairs[b, a] - both[b, a] + 50 * alone) / (all_words[b] - words[b] + 50))
            bits[-1].append(total / max(len(own), 1))
    rows = found.collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        assert r.n_words == len(split[r.doc_id])
        if r.n_words:
            assert (r.target_bits, r.background_bits) == pytest.approx((bits[0][r.doc_id], bits[1][r.doc_id]))
