"""Made-up documents followed through all stages of the corpus pipeline."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
CLASHING = "score double, lang_pred string, bits_per_byte double, row_name string, id string, items string, component_id long, spans string"


def made_up(draw: random.Random, lang: str, n: int) -> str:
    words = {"en": "the river runs past old houses and people walk there every morning with their small dogs".split(),
             "de": "der alte Mann geht jeden Morgen über die Brücke und kauft frisches Brot für seine Familie".split()}[lang]
    return " ".join(draw.choice(words) + draw.choice(["", "", "s", "n"]) for _ in range(n))


def test_planted_documents_meet_their_fate(spark, scratch):
    draw = random.Random(1)
    texts = {k: made_up(draw, "en" if k % 2 else "de", 80) for k in range(100, 160)}
    item = made_up(draw, "en", 30)
    texts |= {1: texts[101] + " end", 2: f"{texts[103][:200]} {made_up(draw, 'en', 40)} {item}", 3: None, 4: "12 34 !!", 5: "",
              6: made_up(draw, "en", 60) + " write to jane@mail.example.org"}
    rows = [(k, t, "de" if k >= 100 and k % 2 == 0 else "en", "web", len(t or "")) for k, t in texts.items()]
    odd = (0.5, "x", 1.0, "r", "i", "j", 7, "s")
    docs = spark.createDataFrame([(*r, *odd) for r in [*rows, rows[3]]], f"{COLUMNS}, {CLASHING}")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == docs.columns, name
    found = {r["doc_id"]: r for r in kept.collect()}
    assert found.keys() == texts.keys() - {101, 2, 3, 4, 5}  # a copy's later twin, a leak, and three texts in no language
    assert "jane@" not in found[6]["text"] and found[6]["n_chars"] == len(found[6]["text"])
    assert all(tuple(r)[5:] == odd for r in found.values())
    assert found[110]["text"] == texts[110]
    packed = corpus_pipeline.run(spark, scratch)
    assert {r["doc_id"] for r in packed.collect()} == found.keys()
