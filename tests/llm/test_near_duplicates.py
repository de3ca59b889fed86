"""Near-duplicate groups against a comparison of all pairs, and the bounds of the sequential test."""

import random
import re

import pytest

from panelreach.llm.near_duplicates import least_matches, near_duplicates


def shingles(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def by_hand(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    group = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for i, x in sets:
            for j, y in sets:
                if x and y and 100 * len(x & y) >= 75 * len(x | y) and group[i] < group[j]:
                    group[j] = group[i]
                    changed = True
    return sorted((i, len(x), group[i], group[i] == i) for i, x in sets)


def test_same_as_comparing_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(2000)]
    rows = []
    for family in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([3, 40, 150, 300]))]
        for _ in range(rng.choice([1, 2, 25])):
            copy = [rng.choice(words) if rng.random() < rng.choice([0, 0.01, 0.03, 0.06]) else w for w in base]
            rows.append((len(rows) * 7 % 1000, " ".join(copy)))
    rows += [(2001, None), (2002, ""), (2003, " "), (2004, "One two"), (2005, "one TWO"), (2006, "two one"), (2007, rows[3][1].upper())]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert sorted(tuple(r) for r in near_duplicates(docs).collect()) == by_hand(rows)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(None, "a b c d e f")]])
def test_nothing_to_link(spark, rows):
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.component_id, r.kept) for r in got] == [(i, True) for i, _ in rows]


def test_pairs_far_below_the_threshold_go_after_one_batch():
    bounds = least_matches(0.75)
    assert 4 < bounds[0] < 10 and bounds[-1] < 0.75 * 640 and bounds == sorted(bounds)
