"""Repeated passages against a direct comparison of all windows, and odd rows."""

import random
import re

import pyarrow as pa
import pytest

from panelreach.llm import repeats
from panelreach.llm.repeats import remove_repeats


def by_hand(rows, window=50):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, w in words:
        if i is not None:
            for k in range(len(w) - window + 1):
                key = tuple(w[k : k + window])
                first[key] = min(first.get(key, i), i)
    out = []
    for i, w in words:
        gone = set()
        for k in range(len(w) - window + 1):
            if i is not None and first[tuple(w[k : k + window])] < i:
                gone.update(range(k, k + window))
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out, key=repr)


def test_same_as_comparing_every_window(spark):
    rng = random.Random(3)
    vocabulary = [f"w{k}" for k in range(300)]
    passages = [[rng.choice(vocabulary) for _ in range(n)] for n in (49, 50, 51, 75, 130)]
    rows = []
    for i in range(60):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += [rng.choice(vocabulary) for _ in range(rng.randint(0, 60))] + rng.choice(passages)
        rows.append((i * 3, rng.choice([" ", "\n", "\t "]).join(words)))
    rows += [(7, None), (8, ""), (9, " \n "), (None, rows[4][1]), (12, rows[4][1]), (400, "same " * 200), (401, "same " * 120), (402, "é ß\u00a0ü " * 60)]
    rows += [rows[5], rows[5]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    assert sorted([tuple(r) for r in remove_repeats(docs).collect()], key=repr) == by_hand(rows)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_nothing_to_compare(spark, rows):
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [tuple(r) for r in got] == [(i, 0, 0, "") for i, _ in rows]


def test_a_frequent_passage_is_spread_over_the_buckets():
    text = " ".join(f"w{k}" for k in range(50))
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array(range(1000), pa.int64()), "text": [text] * 1000, "places": pa.array([[0, 1]] * 1000, pa.list_(pa.int32()))})
    for step in (repeats._windows_at_blocks(50, 25, 16), repeats._blocks_and_probes(25, 16)):
        counts = [len(x or b"") // 8 for rows in step(iter([batch])) for x in rows.column("known_ids").to_pylist()]
        assert sum(counts) >= 999 and max(counts) < sum(counts) / 4
