"""Operators on texts against plain Python versions. All texts here are made up for the tests."""

import hashlib
import os
import random
import re

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from martkit.llm import decontamination, language, packing, personal_data, repeats, similar, token_counts

SCHEMA = "doc_id long, text string, n_words string, id string, text_id int"


def made_up(seed: int = 1) -> list[tuple]:
    """Words of a small vocabulary with shared passages, copies, edits, and odd rows."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 6)))
    vocabulary = [word() for _ in range(400)]
    some = lambda n: [draw.choice(vocabulary) for _ in range(n)]
    passage, texts = some(70), []
    for k in range(40):
        words = some(draw.randint(0, 160))
        if k % 5 == 0:
            words[20:20] = passage
        texts.append(" ".join(words))
    base = some(200)
    for _ in range(8):  # near copies
        copy = list(base)
        copy[draw.randrange(200)] = "edited"
        texts.append("\n".join(copy))
    texts += [texts[0], texts[0], "", None, "spam " * 300, "spam " * 280, "x", " \t ", "Ab, ab! AB? " * 40]
    rows = [(k, t, "clash", "clash", 7) for k, t in enumerate(texts)]
    return rows + [rows[3], rows[3], (None, texts[1], None, None, None), (5, texts[9], None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def same(found, expected):
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_repeated_passages(docs, rows):
    last = 2**63
    texts = [(last if r[0] is None else r[0], r[0], (r[1] or "").encode().split()) for r in rows]
    first = {}
    for place, _, words in texts:
        for i in range(len(words) - 49):
            window = tuple(words[i:i + 50])
            first[window] = min(first.get(window, place), place)
    expected = []
    for place, id, words in texts:
        gone = {j for i in range(len(words) - 49) if first[tuple(words[i:i + 50])] < place for j in range(i, i + 50)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        expected.append((id, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    found = repeats.repeated_passages(docs)
    same(found.select("doc_id", "n_words", "n_removed", "kept_sha256").collect(), expected)
    assert sum(e[2] for e in expected) > 0


def test_similar_groups(docs, rows):
    sets = []
    for r in rows:
        words = (r[1] or "").encode().lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    found = similar.similar_groups(docs).collect()
    same(found, [(r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group)])


def test_contamination(spark, docs, rows):
    items = [(1, " ".join(rows[0][1].split()[25:50]).upper()), (2, "spam spam"), (3, None), (4, ""), (None, rows[2][1]), (1, "x")]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m.group().lower(), t or ""))
    windows = {}
    for item, text in items:
        words = split(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(item)
    expected = []
    for r in rows:
        words, hit, names = split(r[1]), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    names |= windows[tuple(words[i:i + size])]
        expected.append((r[0], len(words), len(hit), sorted(str(n) for n in names if n), bool(hit)))
    same(decontamination.contamination(docs, spark.createDataFrame(items, "item_id int, text string")).collect(), expected)


def test_a_short_benchmark_item_takes_no_clean_document(spark, scratch):
    passage = "one two three four five six seven eight nine ten eleven"
    items = [(1, "Water"), (2, passage)]
    spark.createDataFrame(items, "item_id int, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = ["clean water runs down the hill", "water", f"they count {passage} and more", "nothing of it"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.without_benchmark(spark, docs, scratch).collect()} == {0, 3}


TEXTS = ["It's 12 cats, don't... <|endoftext|>  \n\n é É x\x1cy", "", None, "word " * 3000, "ΟΔΟΣ Σ İx don't,. á", "ab. cd"]


def test_token_counts_equal_the_tokenizers(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    full = Tokenizer.from_file(path)
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    n = [len(full.encode(t or "", add_special_tokens=False).ids) for t in TEXTS]
    same(token_counts.token_counts(rows, path).collect(), [(k, len((t or "").encode()), n[k], n[k] > 512) for k, t in enumerate(TEXTS)])
    assert token_counts.token_counts(rows.where("false"), path).count() == 0


def test_packing_holds_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    full = Tokenizer.from_file(path)
    rows = spark.createDataFrame([*enumerate(TEXTS * 3), (None, "x"), (0, "x")], "doc_id long, text string")
    placed = packing.pack(rows, path, size=64).collect()
    n = sum(len(full.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in rows.collect())
    assert sum(r.length for r in placed) == n
    sequences = {}
    for r in placed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= n / 64 + 2


def test_first_fit_decreasing():
    assert packing.first_fit_decreasing([4, 8, 1, 4, 2, 1], 10) == [(1, 0), (0, 0), (1, 8), (1, 4), (0, 8), (1, 9)]


def test_languages_of_held_out_texts(spark):
    words = {"a": ["the", "other", "thing", "with", "north"], "b": ["ouvert", "jeune", "quai", "eau", "sueur"]}
    draw = random.Random(3)
    text = lambda x: " ".join(draw.choice(words[x]) for _ in range(30))
    known = spark.createDataFrame([(text(x), x) for x in "ab" * 20] + [(None, "a"), ("x", None)], "text string, lang string")
    new = [(k, text(x)) for k, x in enumerate("abab")] + [(8, None), (9, "12 !?"), (None, text("b"))]
    found = language.identify(spark.createDataFrame(new, "doc_id long, text string"), language.learn(known)).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {0: "a", 1: "b", 2: "a", 3: "b", 8: "und", 9: "und", None: "b"}
    assert all(0 <= r.score <= 1 for r in found)
    untrained = language.identify(spark.createDataFrame(new, "doc_id long, text string"), language.learn(known.where("false")))
    assert {r.lang_pred for r in untrained.collect()} == {"und"}


def test_copies_take_one_place_in_training(spark, monkeypatch):
    monkeypatch.setattr(language, "train", lambda texts: texts)
    copies = spark.createDataFrame([(text, "a") for text in ("one", "two", "three") for _ in range(5)], "text string, lang string")
    assert len(set(language.learn(copies, most=2))) == 2


def made_up_text(draw, form):
    """A made-up text with a number and an address, written as `form` says, and what in it is personal data."""
    digits = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    name = draw.choice(["jane", "ali.r", "kim_7", "o.berg"])
    phone, order = form["phone"].format(digits(3), digits(3), digits(4)), f"{digits(3)}-{digits(3)}-{digits(4)}-{digits(2)}"
    email = form["email"].format(name, draw.choice(["mail.example.org", "example.net"]))
    text = f"On {draw.randrange(2000, 2030)}-0{draw.randrange(1, 10)}-1{digits(1)} order {order} left. Call {phone} or write to {email} before noon."
    return text, {phone, email}


def test_personal_data_in_forms_not_learned_from():
    draw = random.Random(8)
    regular = {"phone": "+1 ({}) {}-{}", "email": "{}@{}"}
    field = personal_data.SpanField().learn([made_up_text(draw, regular)[0] for _ in range(200)])
    found = right = wanted = 0
    for phone, email in [("{}.{}.{}", "{} [at] {}"), ("({}) {} {}", "{}(at){}"), ("{} {} {}", "{} (AT) {}")] * 60:
        text, expected = made_up_text(draw, {"phone": phone, "email": email})
        spans = {text[a:b] for _, a, b, _ in personal_data.all_spans(text, field)}
        found, right, wanted = found + len(spans), right + len(spans & expected), wanted + len(expected)
    assert right / found > 0.95  # precision
    assert right / wanted > 0.8  # recall


def test_personal_data(spark):
    # addresses and numbers made up for the test
    text = "é write to a.b@c.example.org, or 10.0.0.1 (not 300.1.1.1); card 4539 1488 0343 6467, call +1 (555) 010-9999."
    assert [(k, text[a:b]) for k, a, b in personal_data.pattern_spans(text)] == [
        ("email", "a.b@c.example.org"), ("ip", "10.0.0.1"), ("card", "4539 1488 0343 6467"), ("phone", "+1 (555) 010-9999")]
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "@" * 9000 + "1" * 9000)], "doc_id long, text string")
    field = personal_data.train(docs)
    assert {r.doc_id: len(r.spans) for r in personal_data.personal_data(docs, field).collect()} == {1: 4, 2: 0, 3: 0, 4: 0}
    clean = {r.doc_id: r.text for r in personal_data.redacted(docs, field).collect()}
    assert clean[1] == "é write to [EMAIL], or [IP] (not 300.1.1.1); card [CARD], call [PHONE]."
    assert clean[2] is None


def test_span_field_finds_numbers_like_those_it_learned():
    # numbers made up for the test
    draw = random.Random(5)
    number = lambda: f"{draw.randint(200, 999)}-{draw.randint(200, 999)}-{draw.randint(1000, 9999)}"
    field = personal_data.SpanField().learn([f"phone +1-{number()} and order {draw.randint(10, 99)} {draw.randint(10, 99)}" for _ in range(60)])
    text = "phone +1-555-010-9999"
    spans = field.spans(text, next(personal_data.runs(text)))
    assert field.likelihoods(spans)[0, 4, "phone"] > 0.9


def test_span_field_adds_forms_that_the_patterns_miss():
    # addresses and numbers made up for the test
    draw = random.Random(7)
    n = lambda size: "".join(draw.choice("0123456789") for _ in range(size))
    card = lambda: next(c for c in iter(lambda: n(16), "") if personal_data.luhn(c))
    ip = lambda: ".".join(str(draw.randrange(256)) for _ in range(4))
    name = lambda: "".join(draw.choice("abcdefgh") for _ in range(5))
    texts = [f"see {name()} +1 ({n(3)}) {n(3)}-{n(4)} or {name()} {card()} and {name()} {ip()} by {name()}.{name()}@{name()}.example.org "
             f"{name()} order {n(8)} of {n(4)}-{n(2)}-{n(2)} {n(2)}" for _ in range(150)]
    field = personal_data.SpanField().learn(texts)
    text = ("ask (017) 555-7713 now, pay 4539.1488.0343.6467 here, host 198[.]51[.]100[.]23 is up, mail ann.lee[at]mail.example.org today, "
            "order 83920174 of 2024-05-17 12")
    assert personal_data.pattern_spans(text) == []
    assert {(k, text[a:b]) for k, a, b, _ in personal_data.all_spans(text, field)} == {
        ("phone", "(017) 555-7713"), ("card", "4539.1488.0343.6467"), ("ip", "198[.]51[.]100[.]23"), ("email", "ann.lee[at]mail.example.org")}
