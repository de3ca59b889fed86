"""Finds stretches of text in which the same few words repeat over and over, and keeps them once.

A run is a stretch of words with period p: words that are p apart are the same. Only its smallest period
counts, it is as long as it can be, and it holds at least TIMES periods and LEAST words.

Words get names, then stretches of 2, 4, 8, ... words do, each from the names of its two halves (a dictionary
of basic factors). For each length, every stretch looks for its next occurrence within a window of twice that
length. In a run these are always one period away, so that they form arithmetic progressions, one for each
word of the period. Neighbouring progressions with the same step are put together to the whole run. Each
length looks for periods above half of it and up to it, so no run is found twice.

Only stretches that occur again in their document are carried on to the next length. In ordinary text few are.

Cases: a null text has no words and no runs. Every row is treated by itself, repeated ones and those with a
null doc_id too. A long text is a part of its own, whose arrays hold some tens of bytes for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelreach.llm.words import hash_words, mix, slices, text_bytes

LEAST, TIMES = 6, 4
_RUNS = "array<struct<start:long,length:long,period:long>>"


def find_runs(words: np.ndarray, first: np.ndarray, least: int = LEAST, times: int = TIMES) -> tuple[np.ndarray, ...]:
    """Start (over all texts), length and period of every run, by start and period.

    words holds a hash for each word of several texts; text k has the words from first[k] to first[k + 1].
    """
    text = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    at, name = np.arange(len(words)), mix(words ^ mix(text + np.uint64(1)))
    longest = int(np.diff(first).max(initial=0))
    found = [np.zeros((3, 0), np.int64)]
    size = 1
    while len(at) and times * (size // 2 + 1) <= longest:
        order = np.argsort(name, kind="stable")
        again = np.flatnonzero(name[order[1:]] == name[order[:-1]])
        here, after = order[again], order[again + 1]
        step = np.zeros(len(at), np.int64)
        step[here] = at[after] - at[here]
        hit = np.flatnonzero((step > size // 2) & (step <= size))
        if len(hit):
            place, period = at[hit], step[hit]
            begin = np.flatnonzero(np.concatenate(([True], (np.diff(place) != 1) | (np.diff(period) != 0))))
            end = np.append(begin[1:], len(hit)) - 1
            start, period = place[begin], period[begin]
            length = place[end] - start + period + size
            long = length >= np.maximum(least, times * period)
            found.append(np.stack((start, length, period))[:, long])
        recurs = np.zeros(len(at), bool)
        recurs[here] = recurs[after] = True
        at, name = at[recurs], name[recurs]
        right = np.zeros(len(words) + size, np.uint64)
        right[at] = name
        known = np.zeros(len(right), bool)
        known[at] = True
        both = known[at + size]
        at, name = at[both], mix(name[both] * np.uint64(0x9E3779B97F4A7C15) + right[at[both] + size])
        size *= 2
    start, length, period = np.concatenate(found, 1)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _collapsed(least: int, times: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, first = hash_words(*text_bytes(part.column("text")))
                start, length, period = find_runs(words, first, least, times)
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, start + length, -1)
                stays = np.cumsum(change[:-1]) == 0
                cuts = np.searchsorted(start, first)
                texts = []
                for text, low, high, runs in zip(part.column("text").cast(pa.binary()).to_pylist(), first[:-1], first[1:], np.diff(cuts), strict=True):
                    own = (text or b"").split()
                    texts.append(b" ".join(compress(own, stays[low:high]) if runs else own))
                begin = start - np.repeat(first[:-1], np.diff(cuts))
                runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (begin, length, period)], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"), pa.array(np.diff(first), pa.int64()), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), runs),
                        pa.array(texts, pa.binary()).cast(pa.string()),
                    ],
                    ["doc_id", "n_words", "runs", "text"],
                )

    return run


def collapse_runs(docs: DataFrame, least: int = LEAST, times: int = TIMES) -> DataFrame:
    """One row for each row of docs (doc_id, text): doc_id, n_words, runs (start, length, period, in words), text.

    The text that comes back keeps the first period of each run; its words are joined by one space.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_collapsed(least, times), f"doc_id long, n_words long, runs {_RUNS}, text string")


def run_report(docs: DataFrame) -> DataFrame:
    """For every row of docs the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, and of those the one with the smallest period.
    """
    found = collapse_runs(docs)
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r.length).alias("rank"), r.start.alias("start"), r.period.alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string")), F.lit("\n")))
    rows = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), F.array_join(lines, "").alias("lines"), "text")
    length = -F.col("best.rank")
    return rows.select(
        "doc_id", "n_runs", F.col("best.start").alias("start"), length.alias("length"), F.col("best.period").alias("period"),
        F.floor(1000 * length / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )
