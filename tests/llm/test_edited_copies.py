"""Many edited copies of one text: links between the copies themselves, against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from martkit.llm.similar import similar_groups


def smallest_linked(texts: dict[int, str], n: int, percent: int) -> dict[int, int]:
    """By comparing every text with every other one."""
    sets = {}
    for number, text in texts.items():
        own = text.split()
        sets[number] = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)}
    group = {number: number for number in texts}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                new, old = sorted((group[a], group[b]))
                group = {k: new if g == old else g for k, g in group.items()}
    return group


@pytest.mark.parametrize("seed", [1, 2])
def test_edited_copies_are_linked_with_each_other(spark, seed):
    draw = random.Random(seed)
    source = [f"w{i}" for i in range(100)]
    texts = {0: " ".join(source)}
    for number in range(1, 150):  # few places and few new words, so that some copies share an edit that the source lacks
        own = list(source)
        for _ in range(draw.randint(1, 5)):
            own[draw.choice(range(5, 95, 9))] = draw.choice(["new", "other"])
        texts[number] = " ".join(own[:draw.choice([100, 100, 97, 92])])
    found = similar_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), n=4, percent=85)
    assert {r.doc_id: r.component_id for r in found.collect()} == smallest_linked(texts, 4, 85)
