"""Approximate queries checked against brute force: their stated error allowances hold."""

from collections import defaultdict
from panelreach.plans import persons as PP


def test_approx_median_within_half_weight_bound(spark, sf001):
    entries = defaultdict(list)
    for r in PP.household_viewers(spark, sf001).collect():
        if r.vpvh is not None and r.hh_weight:
            entries[r.node].append((r.vpvh, r.hh_weight))
    got = {r.node: r.vpvh for r in PP.approx_node_median_vpvh(spark, sf001).collect()}
    assert set(got) == {n for n, e in entries.items() if sum(w for _, w in e) > 0}
    for node, v in got.items():
        total = sum(w for _, w in entries[node])
        below = sum(w for x, w in entries[node] if x < v)
        at_or_below = sum(w for x, w in entries[node] if x <= v)
        assert v in {x for x, _ in entries[node]}
        assert below <= 0.51 * total and at_or_below >= 0.49 * total
