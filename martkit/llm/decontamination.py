"""Passages of a benchmark inside documents, found by winnowing.

A fingerprint is the smallest hash of five consecutive words among six successive ones, which span ten words. Two
texts that share ten consecutive words choose the same fingerprint there, so documents without a benchmark
fingerprint hold no window of it. Only the other documents' windows are compared with the benchmark's. All of it is
column expressions and joins; Spark broadcasts the benchmark's side only while its stored size is under the
session's threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.storage import saved, text_md5

#: Words in a hash, successive hashes of which one is kept, and words in a window: 6 + 5 - 1.
GRAM, SUCCESSIVE = 5, 6
WINDOW = SUCCESSIVE + GRAM - 1

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of other characters outside ASCII, with A to Z in lower case."""
    ascii_only = F.length(text) == F.octet_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.coalesce(F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), ""), F.array().cast("array<string>"))


def grams(words: Column, n: int, seed: int = 0) -> Column:
    """Hashes of each n consecutive words; an empty array if there are fewer."""
    hashed = F.transform(F.sequence(F.lit(0), F.size(words) - n),
                         lambda i: F.xxhash64(F.lit(seed), *(F.get(words, i + k) for k in range(n))))
    return F.when(F.size(words) >= n, hashed).otherwise(F.array().cast("array<bigint>"))


def winnowed(hashes: Column) -> Column:
    """The distinct smallest hashes among each SUCCESSIVE ones."""
    least = F.transform(F.sequence(F.lit(0), F.size(hashes) - SUCCESSIVE),
                        lambda i: F.least(*(F.get(hashes, i + k) for k in range(SUCCESSIVE))))
    return F.when(F.size(hashes) >= SUCCESSIVE, F.array_distinct(least)).otherwise(F.array().cast("array<bigint>"))


def fingerprints(rows: DataFrame, short: list[int]) -> DataFrame:
    """`rows` with `words` gets `marks`: winnowed fingerprints, and every hash of as many words as a short item has."""
    rows = rows.withColumn("hashes", grams(F.col("words"), GRAM))
    return rows.withColumn("marks", F.concat(winnowed(F.col("hashes")), *(grams(F.col("words"), n, n) for n in short)))


def windows(words: Column, lengths: list[int]) -> Column:
    """Start, length and two hashes of every window of these lengths."""
    each = [F.zip_with(F.transform(grams(words, n, 101), lambda h, i: F.struct(i.alias("start"), h.alias("one"))),
                       grams(words, n, 102),
                       lambda a, b: F.struct(a["start"].alias("start"), F.lit(n).alias("length"), a["one"].alias("one"), b.alias("two")))
            for n in lengths]
    return F.concat(*each)


def contamination(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Which words of each document lie in a window of a benchmark item.

    A window is WINDOW consecutive words of an item; an item of fewer words, but not none, is one window. Per row of
    `docs`: its id, n_words, n_hit (words inside an occurrence of any window), items (ids, as strings in order, of the
    items whose windows occur) and contaminated. Null and empty texts have no words; items with a null id count for
    n_hit alone; repeated rows are judged alike; a null id stays null; other columns are ignored.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), words(F.col(item_text)).alias("words"))
    items = saved(items.where(F.size("words") > 0).distinct(), "benchmark-words")
    short = sorted(r[0] for r in items.select(F.size("words")).where(F.size("words") < WINDOW).distinct().collect())
    lengths = [WINDOW, *short]
    own = F.when(F.size("words") >= WINDOW, windows(F.col("words"), [WINDOW]))
    for n in short:
        own = own.when(F.size("words") == n, windows(F.col("words"), [n]))
    marks = fingerprints(items, []).where(F.size("words") >= WINDOW).select(F.explode(winnowed(F.col("hashes"))).alias("mark"))
    for n in short:
        marks = marks.union(items.where(F.size("words") == n).select(F.explode(grams(F.col("words"), n, n))))
    known = saved(marks.distinct(), "benchmark-fingerprints")
    passages = saved(items.select("item", F.explode(own).alias("w")).groupBy("w.length", "w.one", "w.two")
                     .agg(F.collect_set("item").alias("items")), "benchmark-windows")

    rows = docs.select(F.col(id).alias("id"), text_md5(F.col(text)).alias("md5"), F.col(text).alias("text"))
    marked = fingerprints(rows.select("md5", words(F.col("text")).alias("words")), short)
    # the outer form, since Spark would evaluate a filter on the array of the plain one anew for every word
    suspects = marked.select("md5", F.explode_outer("marks").alias("mark")).join(known, "mark", "left_semi").select("md5").distinct()
    judged = (rows.join(suspects.withColumn("suspect", F.lit(True)), "md5", "left")
              .select("id", "md5", "suspect", words(F.col("text")).alias("words")))
    judged = saved(judged.select("id", "md5", F.size("words").cast("long").alias("n_words"),
                                 F.when(F.col("suspect"), windows(F.col("words"), lengths)).alias("windows")), "suspects")
    inside = lambda w: F.sequence(w["start"], w["start"] + w["length"] - 1)
    hits = (judged.where("windows is not null").dropDuplicates(["md5"]).select("md5", F.explode("windows").alias("w"))
            .select("md5", "w.*").join(passages, ["length", "one", "two"])
            .groupBy("md5").agg(F.collect_list(F.struct("start", "length")).alias("found"), F.collect_set("items").alias("items"))
            .select("md5", F.size(F.array_distinct(F.flatten(F.transform("found", inside)))).cast("long").alias("n_hit"),
                    F.array_sort(F.array_distinct(F.flatten("items"))).alias("items")))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return judged.drop("windows").join(hits, "md5", "left").select(
        F.col("id").alias(id), "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), (n_hit > 0).alias("contaminated"))
