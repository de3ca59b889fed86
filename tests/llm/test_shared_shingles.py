"""Linked documents against a comparison of all pairs."""

import random

import pytest

from panelreach.llm import shared_shingles
from panelreach.llm.shared_shingles import shingle_links

from .test_near_duplicates import shingles


def by_hand(rows, percent=80):
    sets = [(i, shingles(t)) for i, t in rows]
    group = {i: i for i, _ in rows}
    links = [(i, j) for i, x in sets for j, y in sets if i < j and x and y and 100 * len(x & y) >= percent * len(x | y)]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            least = min(group[i], group[j])
            changed |= group[i] != group[j]
            group[i] = group[j] = least
    return sorted((i, len(x), group[i]) for i, x in sets)


def family(rng, words, size, copies, changed):
    base = [rng.choice(words) for _ in range(size)]
    for _ in range(copies):
        yield " ".join(rng.choice(words) if rng.random() < changed else w for w in base)


@pytest.mark.parametrize("block", [2000, 7])
def test_same_as_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(shared_shingles, "BLOCK", block)
    rng = random.Random(block)
    words, texts = [f"w{k}" for k in range(3000)], []
    common = " ".join(rng.choice(words) for _ in range(60))
    for _ in range(10):
        texts += family(rng, words, rng.choice([3, 30, 150, 400]), rng.choice([1, 2, 20]), rng.choice([0, 0.01, 0.02, 0.03]))
    texts += [f"{common} {x}" for x in family(rng, words, 12, 15, 0.5)]
    texts += [None, "", " ", "One two", "one TWO", "two one", texts[3].upper(), texts[-1]]
    rows = [(k * 7919 % 10_007, t) for k, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, node string").repartition(5)
    assert sorted(tuple(r) for r in shingle_links(docs).collect()) == by_hand(rows)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(None, "a b c d e f")] * 2])
def test_nothing_to_link(spark, rows):
    got = shingle_links(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.component_id for r in got] == [i for i, _ in rows]


def test_repeated_rows(spark):
    rows = [(1, "a b c d e f g"), (2, "x y z"), (2, "a b c d e f g"), (2, "x y z"), (3, "x y z")]
    got = shingle_links(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(tuple(r) for r in got) == [(1, 3, 1), (2, 1, 2), (2, 1, 2), (2, 3, 1), (3, 1, 2)]
