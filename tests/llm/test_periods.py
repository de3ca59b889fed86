"""Repeating stretches against a search of all periods at every place."""

import hashlib
import random

from panelreach.llm.periods import collapse_runs, run_report


def by_hand(words):
    runs, n = [], len(words)
    for period in range(1, n // 4 + 1):
        at = 0
        while at + period < n:
            end = at
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if end > at and length >= max(6, 4 * period):
                piece = words[at : at + length]
                if not any(all(piece[k] == piece[k + q] for k in range(length - q)) for q in range(1, period)):
                    runs.append((at, length, period))
            at = end + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def texts():
    rng = random.Random(8)
    yield from [None, "", " \n", "a", "a a a a a", "a a a a a a", "A a A a a a", "a b " * 3, "a b " * 4, "x " + "a b c " * 9 + "a y"]
    for alphabet in ("ab", "abc", "abcdefgh"):
        for _ in range(25):
            yield " ".join(rng.choice(alphabet) for _ in range(rng.randrange(120)))
    for _ in range(40):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            unit = [rng.choice("abcdefghijklmnop") for _ in range(rng.choice([1, 2, 3, 5, 8, 13, 16, 17, 30]))]
            parts += (unit * rng.randrange(1, 8))[: rng.randrange(1, 150)]
        yield "\t".join(parts)


def test_same_as_trying_all_periods(spark):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    out = {r.doc_id: r for r in collapse_runs(docs).collect()}
    digests = {r.doc_id: r for r in run_report(docs).collect()}
    assert len(out) == len(digests) == len(rows)
    some = 0
    for doc_id, text in rows:
        words = (text or "").split()
        runs = by_hand(words)
        some += len(runs)
        assert [tuple(r) for r in out[doc_id].runs] == runs
        kept = [w for k, w in enumerate(words) if not any(s + p <= k < s + n for s, n, p in runs)]
        assert out[doc_id].text == " ".join(kept)
        row = digests[doc_id]
        best = min(((-n, s, p) for s, n, p in runs), default=None)
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *((best[1], -best[0], best[2]) if best else (None,) * 3))
        assert row.exponent_milli == (1000 * -best[0] // best[2] if best else None)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(" ".join(kept).encode()).hexdigest()
    assert some > 50


def test_long_text_repeated_rows_and_empty_table(spark):
    unit = " ".join(f"w{k}" for k in range(70_000))
    schema = "doc_id long, text string, runs string"
    rows = collapse_runs(spark.createDataFrame([(1, f"{unit} " * 5, "clash"), (None, "b " * 7, None), (None, "b " * 7, None)], schema)).collect()
    assert sorted((r.n_words, [tuple(x) for x in r.runs], len(r.text)) for r in rows) == [(7, [(0, 7, 1)], 1)] * 2 + [(350_000, [(0, 350_000, 70_000)], len(unit))]
    assert collapse_runs(spark.createDataFrame([], schema)).count() == 0
