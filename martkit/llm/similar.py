"""Groups of near-identical documents: an exact Jaccard join on word shingles with adaptive multi-match prefixes.

Two sets of which one has n members can only reach a similarity if they share at least a certain part of n. So if each
set's members stand in one common order, the sets share at least m of their first (n - part + m) members. A longer prefix
thus demands more matches. The join goes from cheap prefixes to costly ones:

1. Every set shows a prefix in hash order, long enough to demand several matches. Sets of which too few shown members
   occur in any other set have no partner; most documents end here.
2. The rest show all members once, which yields how many sets have each. In the order from rare to frequent, each set
   lengthens its prefix, and the matches it demands, by the estimated cost of its candidates.
3. Candidates are verified exactly. To avoid all pairs within a group of copies, each shingle's sets are first compared
   with the most typical one of them; only sets that are still in different groups are compared further. Two edited
   copies of one source are compared only if what they have from it suffices, or if they share something it lacks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.storage import saved, text_md5
from martkit.llm.words import chunks, grams, mixed, words

#: Part of a set by which the first prefix is longer than the shortest possible one.
LONGER = 0.06
#: Candidates a set may expect before its prefix is lengthened for one more demanded match, each time tenfold.
COSTLY = 50


def shingles(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """For each text: the sorted names of its distinct runs of n words; of all its words if it has fewer."""
    found = words(column, lower=True)
    every = grams(found.name, n)
    for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist(), strict=True):
        if b - a >= n:
            yield np.unique(every[a:b - n + 1])
        else:
            yield mixed(grams(found.name[a:b], b - a) + np.uint64(b - a)) if b > a else np.zeros(0, np.uint64)


def least_shared(n: int, percent: int) -> int:
    """Members that a set of n shares with any set similar enough."""
    return -(-percent * n // 100)


def sketches(rows: DataFrame, n: int, percent: int) -> DataFrame:
    """Per row of id and text: the size of its set, the set's name, and its prefix in hash order."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            size, name, shown = [], [], []
            for own in shingles(batch.column("text"), n):
                size.append(len(own))
                name.append(int(mixed(np.array([np.bitwise_xor.reduce(mixed(own)) + np.uint64(len(own))]))[0].view(np.int64)) if len(own) else 0)
                shown.append(own[:len(own) - least_shared(len(own), percent) + 1 + int(LONGER * len(own))].view(np.int64))
            ends = np.cumsum([0, *map(len, shown)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*shown, np.zeros(0, np.int64)])))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("md5"), pa.array(size, pa.int64()), pa.array(name, pa.int64()), lists],
                                             names=["id", "md5", "n_shingles", "set", "shown"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(sketch, f"id {kind}, md5 string, n_shingles long, set long, shown array<long>")


def whole_sets(rows: DataFrame, n: int) -> DataFrame:
    """Per row of set and text: the set's members."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            members = [own.view(np.int64) for own in shingles(batch.column("text"), n)]
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, members)]), pa.int32()), pa.array(np.concatenate(members)))
            yield pa.RecordBatch.from_arrays([batch.column("set"), lists], names=["set", "members"])

    return rows.mapInArrow(collect, "set long, members array<long>")


def components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """`nodes` (set, group) with groups joined that `links` (a, b: sets) connect; a group is named by its smallest set."""
    group = nodes
    while True:
        ends = (links.join(group.select(F.col("set").alias("a"), F.col("group").alias("ga")), "a")
                .join(group.select(F.col("set").alias("b"), F.col("group").alias("gb")), "b").where("ga != gb"))
        moves = ends.select(F.greatest("ga", "gb").alias("old"), F.least("ga", "gb").alias("new")).groupBy("old").agg(F.min("new").alias("new"))
        moves = saved(moves, "moves")
        if moves.isEmpty():
            return group
        # a group moves to its smallest neighbour, and on to where that one moves
        onward = moves.select(F.col("old").alias("new"), F.col("new").alias("next"))
        moves = moves.join(onward, "new", "left").select("old", F.coalesce("next", "new").alias("new"))
        group = saved(group.join(moves, F.col("group") == F.col("old"), "left").select("set", F.coalesce("new", "group").alias("group")), "groups")


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b: sets) that are similar enough, by their whole sets."""
    both = (pairs.join(sets.select(F.col("set").alias("a"), F.col("members").alias("one")), "a")
            .join(sets.select(F.col("set").alias("b"), F.col("members").alias("two")), "b"))
    common = F.size(F.array_intersect("one", "two"))
    return both.where(100 * common >= percent * (F.size("one") + F.size("two") - common)).select("a", "b")


def beyond_source(apart: DataFrame, sets: DataFrame) -> DataFrame:
    """For each set in `apart`: its source, how many members it has from there (inside), and the others (beyond).

    The source is the most typical set that it shares a member with, perhaps itself: for edited copies, their original.
    """
    top = apart.groupBy("member").agg(F.max(F.struct("typical", "set")).alias("top"))
    source = apart.join(top, "member").groupBy("set", "n", "group").agg(F.max("top")["set"].alias("source"))
    return (source.join(sets, "set").join(sets.select(F.col("set").alias("source"), F.col("members").alias("origin")), "source")
            .withColumn("beyond", F.array_except("members", "origin"))
            .select("set", "n", "group", "source", (F.col("n") - F.size("beyond")).alias("inside"), "beyond"))


def alike_beyond_source(beyond: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs (a, b) of one source, in different groups, that share a member which the source lacks.

    Edited copies have most of their source in common, so that says little; two that share nothing else have at most
    the smaller `inside` in common.
    """
    member = beyond.select("set", "n", "group", "source", "inside", F.explode("beyond").alias("member"))
    frequency = (member.groupBy("source", "member").agg(F.count("*").alias("sets"), F.min("group").alias("x"), F.max("group").alias("y"))
                 .where("x != y").select("source", "member", "sets"))
    ranked = (member.join(frequency, ["source", "member"]).groupBy("set", "n", "group", "source", "inside")
              .agg(F.array_sort(F.collect_list(F.struct("sets", "member"))).alias("ranked")).withColumn("common", F.size("ranked")))
    # so many matches are needed beyond the source, and the first of them comes no later than this
    needed = F.greatest(F.lit(1), F.ceil(F.col("n") * F.lit(percent) / 100) - F.col("inside")).cast("int")
    shown = ranked.withColumn("last", F.col("common") - needed + 1).where("last > 0").select(
        "set", "n", "group", "source", "inside", "common", F.posexplode(F.slice("ranked", 1, F.col("last"))).alias("at", "r"))
    side = lambda name: shown.select("source", F.col("r.member").alias("member"), *(F.col(c).alias(f"{c}_{name}") for c in ("set", "n", "group", "inside", "common", "at")))
    most = F.least("inside_a", "inside_b") + F.least(F.col("common_a") - F.col("at_a"), F.col("common_b") - F.col("at_b"))
    return (side("a").join(side("b"), ["source", "member"]).where("set_a < set_b and group_a != group_b")
            .where((100 + percent) * most >= percent * (F.col("n_a") + F.col("n_b")))
            .select(F.col("set_a").alias("a"), F.col("set_b").alias("b")).distinct())


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 80, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents connected by links between texts of which 100 * shared >= percent * all distinct shingles of n words.

    A to Z are lower-cased and words are runs of anything but ASCII white space; a text of fewer than n words is one
    shingle. Per row of `docs`: its id, n_shingles and component_id, the smallest id in its group. A text without words is
    linked with nothing: each such row is its own group. Equal texts are linked; rows of equal id are told apart by
    their text; a null id belongs to the group of its text but never names it, so its group may be null. Other columns
    are ignored.
    """
    rows = docs.select(F.col(id).alias("id"), text_md5(F.col(text)).alias("md5"), F.col(text).alias("text"))
    drawn = saved(sketches(rows, n, percent), "sketches")

    # 1. sets with enough members shown that another set shows too
    shown = drawn.where("n_shingles > 0").select("set", "n_shingles", F.explode("shown").alias("member"))
    common = shown.groupBy("member").agg(F.min("set").alias("a"), F.max("set").alias("b")).where("a != b").select("member")
    # a partner may be smaller, and so demand fewer matches
    demanded = 1 + F.floor(F.lit(LONGER) * F.floor(F.col("n_shingles") * percent / 100))
    matched = saved(shown.join(common, "member").groupBy("set", "n_shingles").agg(F.count("*").alias("matches"))
                    .where(F.col("matches") >= demanded).select("set"), "matched")
    one_each = (drawn.join(matched, "set").groupBy("set").agg(F.min(F.struct("id", "md5")).alias("one"))
                .select("set", F.col("one.id").alias("of_id"), F.col("one.md5").alias("of_md5")))
    texts = rows.join(one_each, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("md5") == F.col("of_md5")))
    sets = saved(whole_sets(texts.select("set", "text").dropDuplicates(["set"]), n), "sets")

    # 2. from rare to frequent members, with longer prefixes where many candidates are expected
    member = sets.select("set", F.size("members").alias("n"), F.explode("members").alias("member"))
    frequency = member.groupBy("member").agg(F.count("*").alias("sets")).where("sets > 1")
    ranked = (member.join(frequency, "member").groupBy("set", "n")
              .agg(F.array_sort(F.collect_list(F.struct("sets", "member"))).alias("ranked")))
    spare = F.col("n") - F.ceil(F.col("n") * F.lit(percent) / 100) + 1 - (F.col("n") - F.size("ranked"))  # after members of its own
    ranked = ranked.withColumn("spare", spare.cast("int")).where("spare > 0")
    cost = F.aggregate(F.slice("ranked", 1, F.col("spare")), F.lit(0).cast("long"), lambda c, r: c + r["sets"])
    demand = F.lit(1) + (cost > COSTLY).cast("int") + (cost > 10 * COSTLY).cast("int") + (cost > 100 * COSTLY).cast("int")
    prefix = ranked.withColumn("demand", F.least(demand, F.size("ranked"))).withColumn("shared", F.size("ranked"))
    # how much a set has in common with all others, for its size: highest for the text that copies were made from
    prefix = prefix.withColumn("typical", F.aggregate("ranked", F.lit(0).cast("long"), lambda c, r: c + r["sets"]) / F.sqrt("n"))
    # every set shows the longest prefix anyone may ask for; `level` is the demand from which a member counts
    prefix = prefix.select("set", "n", "shared", "demand", "typical", F.posexplode(F.slice("ranked", 1, F.col("spare") + 3)).alias("at", "r"), "spare")
    prefix = saved(prefix.select("set", "n", "shared", "demand", "typical", F.col("r.member").alias("member"), "at",
                                 F.greatest(F.lit(1), F.col("at") - F.col("spare") + 2).alias("level")), "prefixes")

    # 3. compare with the most typical set of each member, then whatever is still apart
    group = saved(sets.select("set", F.col("set").alias("group")), "groups")
    centre = prefix.groupBy("member").agg(F.max(F.struct("typical", "set"))["set"].alias("b"))
    stars = prefix.join(centre, "member").where("set != b").select(F.least("set", "b").alias("a"), F.greatest("set", "b").alias("b")).distinct()
    group = components(group, saved(verified(stars, sets, percent), "links"))
    apart = prefix.join(group, "set")
    mixed_members = apart.groupBy("member").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x != y").select("member")
    apart = saved(apart.join(mixed_members, "member"), "apart")
    beyond = saved(beyond_source(apart, sets), "beyond")
    apart = apart.join(beyond.select("set", "source", "inside"), "set")
    side = lambda name: apart.select("member", *(F.col(c).alias(f"{c}_{name}") for c in ("set", "n", "shared", "demand", "level", "group", "at", "source", "inside")))
    need, enough = F.least("demand_a", "demand_b"), F.lit(percent) * (F.col("n_a") + F.col("n_b"))
    pairs = (side("a").join(side("b"), "member").where("set_a < set_b and group_a != group_b")
             .where((F.col("level_a") <= need) & (F.col("level_b") <= need))
             # of what the two must have in common for their sizes, the first match leaves all to come, the next one less
             .where((100 + percent) * (F.least(F.col("shared_a") - F.col("at_a"), F.col("shared_b") - F.col("at_b")) + need - 1) >= enough)
             .where((F.col("source_a") != F.col("source_b")) | ((100 + percent) * F.least("inside_a", "inside_b") >= enough))
             .groupBy(F.col("set_a").alias("a"), F.col("set_b").alias("b"), need.alias("need")).agg(F.count("*").alias("matches"))
             .where("matches >= need").select("a", "b"))
    pairs = pairs.union(alike_beyond_source(beyond, percent)).distinct()
    group = components(group, saved(verified(pairs, sets, percent), "links"))

    drawn = drawn.select("id", "n_shingles", "set").join(group, "set", "left").withColumn("group", F.coalesce("group", "set"))
    named = drawn.where("n_shingles > 0").groupBy("group").agg(F.min("id").alias("component_id"))
    return drawn.join(named, "group", "left").select(
        F.col("id").alias(id), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
