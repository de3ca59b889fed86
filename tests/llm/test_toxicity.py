"""Held-out quality of toxicity scores on made-up texts, and texts or labels that are missing."""

import random
import tracemalloc

import pytest

from panelreach.llm import toxicity
from panelreach.llm.toxicity import fit, score

SCHEMA = "doc_id long, text string, lang string, toxic int"


def fitted(docs):
    return fit(docs, docs.select("doc_id", "toxic"))


def test_finds_toxic_texts_that_it_has_not_seen(spark):
    rng = random.Random(2)
    rows = []
    for k in range(1200):
        words = [f"w{int(rng.paretovariate(0.6)) % 5000}" for _ in range(rng.randint(5, 80))]
        toxic = k % 5 == 0
        if toxic:  # stand-ins for insults
            words[rng.randrange(len(words))] = rng.choice(["grumbix", "Snarfle!", "blorg"])
        rows.append((k, " ".join(words), "en", int(toxic)))
    docs = spark.createDataFrame(rows, SCHEMA)
    got = score(docs.where("doc_id >= 800"), fitted(docs.where("doc_id < 800"))).collect()
    wrong = sum((r.score >= 0.3) != (r.doc_id % 5 == 0) for r in got)
    assert len(got) == 400 and wrong <= 12
    assert all(0 <= r.score <= 1 for r in got)


def test_odd_rows(spark):
    rows = [(k, "you blorg" if k % 2 else "you friend", "en", k % 2) for k in range(40)]
    odd = [(90, None, None, None), (91, "", "en", 1), (None, "you blorg", "en", 1), (92, "nice " * 200_000 + "blorg", "xx", None)]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    got = {r.doc_id: r.score for r in score(docs, fitted(docs)).collect()}
    assert len(got) == 44 and got[90] == got[91]
    assert got[None] > 0.5 > got[0] and got[92] > 0.5


@pytest.mark.parametrize("label, want", [(None, 0.0), (0, 0.0), (1, 1.0)])
def test_without_both_labels(spark, label, want):
    docs = spark.createDataFrame([(1, "text", "en", label)], SCHEMA)
    assert [r.score for r in score(docs, fitted(docs)).collect()] == [want]


def test_learns_from_every_text_as_a_whole(spark):
    """What makes a text toxic is one made-up insult at the end of 96,000 characters."""
    rows = [(k, "plain words " * 8000 + ("blorg" if k % 2 else "friend"), "en", k % 2) for k in range(80)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = score(docs, fitted(docs)).collect()
    assert sum((r.score >= 0.3) != (r.doc_id % 2 == 1) for r in got) == 0


def test_groups_of_texts_are_learnt_together(spark, monkeypatch):
    """Words that only one group holds are known to the network made of all groups."""
    monkeypatch.setattr(toxicity, "TEXTS_A_GROUP", 150)
    rows = [(k, f"{'blorg' if k % 2 else 'friend'}{k // 150} and more", "en", k % 2) for k in range(600)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = score(docs, fitted(docs)).collect()
    assert sum((r.score >= 0.3) != (r.doc_id % 2 == 1) for r in got) == 0


def test_few_copies_of_the_network_are_held_at_once(spark):
    """Spark's driver would otherwise hold a network of each fold, and several copies of each change."""
    docs = spark.createDataFrame([(k, f"{'blorg' if k % 2 else 'friend'} and more", "en", k % 2) for k in range(200)], SCHEMA)
    tracemalloc.start()
    try:
        fitted(docs)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 12 * 4 * toxicity.BUCKETS * toxicity.SIZE
