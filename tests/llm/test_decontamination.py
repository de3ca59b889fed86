"""Leaks of benchmark items, whole and with words replaced, and documents that must stay clean."""

import random
from itertools import combinations

import pytest

from panelreach.llm.decontamination import LEAST, MASKS, OVERLAP, SHARE, leaks, unchecked

DOCS, ITEMS = "doc_id long, text string", "item_id long, text string"


def test_finds_copies_with_replaced_words_and_nothing_else(spark):
    rng = random.Random(11)
    draw = lambda n: [f"w{rng.randint(0, 3000)}" for _ in range(n)]
    items = [draw(n) for n in (8, 12, 13, 20, 40, 60) * 5]
    docs, want = [], set()
    for i in range(200):
        words = draw(rng.randint(0, 200))
        if i % 2:
            k = i // 2 % len(items)
            leak = [w if rng.random() > 0.05 or len(items[k]) < 20 else "other" for w in items[k]]
            words[len(words) // 2 : len(words) // 2] = [w.upper() + "," for w in leak]
            want.add((i, k))
        docs.append((i, " ".join(words)))
    # Five words of an item, and every second word of one, are no leak.
    docs += [(900, " ".join(items[4][:5])), (901, " ".join(w if k % 2 else "x" for k, w in enumerate(items[4]))), (902, None), (903, ""), (None, " ".join(items[4]))]
    docs += [docs[1]]
    table = [(k, " ".join(w)) for k, w in enumerate(items)] + [(77, None), (78, ""), (79, "too few words"), (None, "a b c d e f g h i j")]
    got = leaks(spark.createDataFrame(docs, DOCS).repartition(4), spark.createDataFrame(table, ITEMS)).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want
    assert len(got) == len(want) and all(r.n_equal >= 0.8 * r.n_words for r in got)


@pytest.mark.parametrize("docs, items", [([], [(1, "a b c d e f g h i")]), ([(1, "a b c d e f g h i")], [])])
def test_empty_tables(spark, docs, items):
    assert leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).count() == 0


@pytest.mark.parametrize("length", range(LEAST, OVERLAP + 1))
def test_a_mask_fits_between_any_replaced_words(length):
    most = next(k for k in range(length, -1, -1) if length - k >= SHARE * length)
    for replaced in combinations(range(length), most):
        assert any(not {at + k for k in mask} & set(replaced) for mask in MASKS for at in range(length - mask[-1])), replaced


def test_scripts_without_spaces_and_short_items(spark):
    items = [(1, "天気がいいから散歩しましょう。"), (2, "วันนี้อากาศดีมาก"), (3, "too few words"), (4, "短い"), (5, "eight words are just enough for a search"), (6, None)]
    docs = [(1, "昨日は雨でした。天気がいいから散歩しましょう。はい。"), (2, "เขาพูดว่าวันนี้อากาศดีมากครับ"), (3, "これは別の文章で、何も同じではありません。too few words 短い")]
    benchmark = spark.createDataFrame(items, ITEMS)
    assert {(r.doc_id, r.item_id) for r in leaks(spark.createDataFrame(docs, DOCS), benchmark).collect()} == {(1, 1), (2, 2)}
    assert {tuple(r) for r in unchecked(benchmark).collect()} == {(3, 3), (4, 2)}
