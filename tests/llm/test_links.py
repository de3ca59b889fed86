"""Connected components against a search by hand."""

import random

import pytest

from panelreach.llm.links import components


def by_hand(links):
    group = {x: x for link in links for x in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(group[a], group[b])
            changed |= group[a] != least or group[b] != least
            group[a] = group[b] = least
    return group


CHAIN = [(k, k + 1) for k in range(300)]
SHUFFLED = [(k * 37 % 301, (k + 1) * 37 % 301) for k in range(300)]
STAR = [(k, 150) for k in range(300)]
RANDOM = [(random.Random(k).randrange(400), random.Random(k + 1000).randrange(400)) for k in range(350)]


@pytest.mark.parametrize("links", [CHAIN, SHUFFLED, STAR, RANDOM, [(1, 2), (2, 1), (1, 2)]])
def test_smallest_id_reached(spark, links):
    rows = components(spark.createDataFrame(links, "a long, b long").repartition(7)).collect()
    want = by_hand([x for x in links if x[0] != x[1]])
    assert len(rows) == len(want)
    assert {r.node: r.component for r in rows} == want


def test_no_links(spark):
    assert components(spark.createDataFrame([(3, 3)], "a long, b long")).count() == 0
