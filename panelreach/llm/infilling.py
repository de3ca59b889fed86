"""Rearranges texts so that a model learns to fill in a missing middle.

A text is cut into units: a word with the white space before it; white space at the end is one more. Two
cuts part it into prefix, middle and suffix, and the middle moves to the end behind marks (`FORMS`).

A cut is given as a number of units. A Fenwick tree over blocks of BLOCK bytes holds each block's number of
units and code points. Going down its powers of two leads to the block with the cut, and only that block is
searched for the place.

Which texts are rearranged, how, and where they are cut follows from a digest of seed and doc_id, so a rerun
gives the same rows. Texts that hold a mark already stay as they are, so every text can be restored.

Cases: a null text counts as empty; empty texts stay plain. A null doc_id draws like an empty one. Every
row is treated by itself, repeated ones too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelreach.llm.words import blanks, slices, text_bytes
from panelreach.sources.tables import table_path

SEED = 42
#: Of 100 texts, how many are rearranged, and of 100 of those, in how many the suffix comes first.
REARRANGED, SUFFIX_FIRST = 50, 80
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
BLOCK = 4096


class CountTree:
    """Running counts of units and code points over the blocks of one text."""

    def __init__(self, counts: np.ndarray) -> None:
        """counts: one row for each block."""
        total = np.vstack((np.zeros((1, counts.shape[1]), np.int64), np.cumsum(counts, 0)))
        number = np.arange(len(total))
        self.sums = total - total[number - (number & -number)]

    def before(self, unit: int) -> tuple[int, np.ndarray]:
        """The block in which this unit (from 1) ends, and the counts of all blocks before it."""
        block, counts = 0, np.zeros_like(self.sums[0])
        step = 1 << (len(self.sums) - 1).bit_length()
        while step := step >> 1:
            if block + step < len(self.sums) and counts[0] + self.sums[block + step, 0] < unit:
                block += step
                counts = counts + self.sums[block]
        return block, counts


def cut_places(ends: np.ndarray, points: np.ndarray, cuts: list[int]) -> list[tuple[int, int]]:
    """For each cut, the bytes and the code points before it.

    ends marks the last byte of every unit of a text, points the first byte of every code point.
    """
    starts = np.arange(0, len(ends), BLOCK)
    tree = CountTree(np.stack([np.add.reduceat(x, starts, dtype=np.int64) for x in (ends, points)], 1))
    places = []
    for cut in cuts:
        if not cut:
            places.append((0, 0))
            continue
        block, (units, chars) = tree.before(cut)
        low = block * BLOCK
        end = low + int(np.flatnonzero(ends[low : low + BLOCK])[cut - units - 1]) + 1
        places.append((end, int(chars) + int(np.count_nonzero(points[low:end]))))
    return places


def _draws(doc_id: int | None, seed: int) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[k : k + 4]) for k in range(0, 16, 4)]


def _rearranged(seed: int, rearranged: int, suffix_first: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, bounds = text_bytes(part.column("text"))
                blank = blanks(data)
                # A unit ends with a word, or with the text.
                ends = ~blank
                ends[:-1] &= blank[1:]
                ends[bounds[1:][np.diff(bounds) > 0] - 1] = True
                words_end = np.flatnonzero(ends)
                counts = np.diff(np.searchsorted(words_end, bounds))
                points = (data & 0xC0) != 0x80
                forms, texts, prefixes, middles = [], [], [], []
                for doc_id, low, high, n in zip(part.column("doc_id").to_pylist(), bounds[:-1], bounds[1:], counts.tolist(), strict=True):
                    text = data[low:high].tobytes()
                    one, other, chance, order = _draws(doc_id, seed)
                    if not text or chance % 100 >= rearranged or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
                        forms.append("plain")
                        texts.append(text)
                        prefixes.append(None)
                        middles.append(None)
                        continue
                    cuts = sorted((one % (n + 1), other % (n + 1)))
                    (a, chars_a), (b, chars_b) = cut_places(ends[low:high], points[low:high], cuts)
                    first = order % 100 < suffix_first
                    forms.append("spm" if first else "psm")
                    head = (SUFFIX, text[b:], PREFIX, text[:a]) if first else (PREFIX, text[:a], SUFFIX, text[b:])
                    texts.append(b"".join((*head, MIDDLE, text[a:b])))
                    prefixes.append(chars_a)
                    middles.append(chars_b - chars_a)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(forms), pa.array(prefixes, pa.int64()),
                        pa.array(middles, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string()),
                    ],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "text"],
                )

    return run


def fill_in_middle(docs: DataFrame, seed: int = SEED, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """One row for each row of docs (doc_id, text): doc_id, n (units), form, prefix_chars, middle_chars, text.

    form is plain (text as it was), psm (prefix, suffix, middle) or spm (suffix, prefix, middle); the numbers of
    code points are null for plain texts.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(
        _rearranged(seed, rearranged, suffix_first),
        "doc_id long, n long, form string, prefix_chars long, middle_chars long, text string",
    )


def restored(text: Column, form: Column) -> Column:
    """The text before it was rearranged."""
    parts = F.split(text, "|".join(mark.decode() for mark in (PREFIX, SUFFIX, MIDDLE)))
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(text)
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is rearranged, with digests of the result and of the text restored from it."""
    rows = fill_in_middle(spark.read.parquet(table_path(data_dir, "documents")))
    return rows.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("text", 256).alias("output_sha256"), F.sha2(restored(F.col("text"), F.col("form")), 256).alias("restored_sha256"),
    )
