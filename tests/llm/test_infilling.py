"""Rearranged texts against a plain version that cuts with a regular expression."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from panelreach.llm.infilling import BLOCK, fill_in_middle, restored

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def by_hand(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    assert "".join(units) == text
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    n = len(units)
    if not text or re.search("<[PSM]>", text) or c % 100 >= 50:
        return n, "plain", None, None, text
    low, high = sorted((a % (n + 1), b % (n + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if d % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_same_as_cutting_by_hand(spark):
    rng = random.Random(3)
    texts = ["", None, " ", "\t\n ", "one", " one", "one ", "a b c", "x <P> y", "<S", "< P> <", "日本語 テキスト 🙂 é", "a" * (3 * BLOCK), " " * BLOCK + "x"]
    for size in [3, 10, 50, 400, 3000, 60_000]:
        for _ in range(15):
            texts.append("".join(rng.choice(["a", "bé", "語", "🙂", " ", "  ", "\n", "\x0b", "<", ">", "P"]) for _ in range(rng.randrange(size))))
    rows = [(k, text) for k, text in enumerate(texts * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("form", F.lit("clash")).repartition(3)
    out = fill_in_middle(docs).withColumn("again", restored(F.col("text"), F.col("form"))).collect()
    assert len(out) == len(rows)
    assert len({r.form for r in out}) == 3
    for row in out:
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.text) == by_hand(row.doc_id, rows[row.doc_id][1])
        assert row.again == (rows[row.doc_id][1] or "")


def test_empty_table_and_null_id(spark):
    schema = "doc_id long, text string"
    assert fill_in_middle(spark.createDataFrame([], schema)).count() == 0
    assert fill_in_middle(spark.createDataFrame([(None, "a b"), (None, "a b")], schema)).count() == 2
