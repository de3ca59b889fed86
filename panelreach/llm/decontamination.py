"""Finds benchmark items in training documents, also with some words replaced.

Spaced seeds are hashes of a few words at fixed distances; the words between them don't count. Every
document position is hashed under each mask. Hashes that no benchmark item has are dropped on the spot by
a bit table of fixed size; the others are joined with the items' hashes. Each hit lines a document up with
an item, and the overlap is then compared word by word: it is a leak if within some OVERLAP words in a row
(or the whole of a shorter item) at least SHARE of them are equal.

Words are runs of letters and digits; ASCII punctuation and the case of A-Z don't count. In scripts without
spaces every character is a word. Items with fewer than LEAST words can't be told from common phrases and are
left out; `unchecked` lists them. Rows with a null id or text are left out too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelreach.llm.words import hash_words, mix, slices, text_bytes
from panelreach.session import materialize
from panelreach.sources.tables import table_path

OVERLAP = 13
SHARE = 0.8
LEAST = 8
#: Word positions that count, for each mask. Wherever the replaced words of a leak are, one mask misses them all.
MASKS = ((0, 1, 2, 3, 4, 5), (0, 1, 3, 4, 6, 7), (0, 2, 3, 5, 6, 7), (0, 1, 2, 5, 6, 7), (0, 1, 2, 3, 5), (0, 1, 3, 5, 7))
TABLE_BITS = 27


def _words(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return hash_words(*text_bytes(part.column("text")), lower=True, marks=True, unspaced=True)


def _seeds(hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask: the places at which it lies within one text, and the seeds there."""
    for number, mask in enumerate(MASKS):
        n = len(hashes) - mask[-1]
        if n > 0:
            total = np.full(n, number + 1, np.uint64)
            for k in mask:
                total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n]
            crossing = np.zeros(n + 1, np.int64)
            inner = first[1:-1]
            np.add.at(crossing, np.clip(inner - mask[-1], 0, n), 1)
            np.add.at(crossing, np.clip(inner, 0, n), -1)
            at = np.flatnonzero(np.cumsum(crossing[:-1]) == 0)
            yield at, mix(total[at])


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            hashes, first = _words(part)
            ids, long_enough = part.column("item_id").to_numpy(), np.diff(first) >= LEAST
            for at, seed in _seeds(hashes, first):
                item = np.searchsorted(first, at, "right") - 1
                at, seed, item = (x[long_enough[item]] for x in (at, seed, item))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seed.view(np.int64)), pa.array(ids[item]), pa.array(at - first[item], pa.int64())], ["seed", "item_id", "place"]
                )


def _word_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            hashes, first = _words(part)
            lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("item_id"), lists], ["item_id", "item_words"])


def _bit_table(seeds: DataFrame) -> np.ndarray:
    """A table of 2**TABLE_BITS bits with those of the seeds set: 16 MB, whatever the number of items."""
    bit = F.shiftrightunsigned("seed", 64 - TABLE_BITS)
    words = seeds.select(F.shiftright(bit, 5).alias("k"), F.pow(F.lit(2.0), bit % 32).cast("long").alias("b"))
    rows = words.groupBy("k").agg(F.bit_or("b").alias("b")).toArrow()
    table = np.zeros(1 << (TABLE_BITS - 5), np.uint32)
    table[rows.column("k").to_numpy()] = rows.column("b").to_numpy().astype(np.uint32)
    return table


def _places_to_compare(table: np.ndarray):
    """Stretches of documents around seeds that the bit table has: their words, seeds and places."""
    reach = OVERLAP

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, first = _words(part)
                places, seeds = [], []
                for at, seed in _seeds(hashes, first):
                    bit = (seed >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
                    hit = (table[bit >> 5] >> (bit & 31).astype(np.uint32)) & np.uint32(1) > 0
                    places.append(at[hit])
                    seeds.append(seed[hit])
                places, seeds = np.concatenate([np.zeros(0, np.int64), *places]), np.concatenate([np.zeros(0, np.uint64), *seeds])
                if not len(places):
                    continue
                order = np.argsort(places, kind="stable")
                places, seeds = places[order], seeds[order]
                doc = np.searchsorted(first, places, "right") - 1
                new = np.concatenate(([True], (doc[1:] != doc[:-1]) | (np.diff(places) > 2 * reach)))
                begin = np.flatnonzero(new)
                last = np.append(begin[1:], len(places))
                low = np.maximum(places[begin] - reach, first[doc[begin]])
                high = np.minimum(places[last - 1] + max(m[-1] for m in MASKS) + 1 + reach, first[doc[begin] + 1])
                stretch = np.cumsum(new) - 1
                words = pa.array([hashes[a:b].view(np.int64) for a, b in zip(low, high, strict=True)], pa.list_(pa.int64()))
                cuts = pa.array(np.append(begin, len(places)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(doc[begin])), pa.array(low - first[doc[begin]], pa.int64()), words,
                        pa.ListArray.from_arrays(cuts, pa.array(seeds.view(np.int64))), pa.ListArray.from_arrays(cuts, pa.array(places - low[stretch], pa.int64())),
                    ],
                    ["doc_id", "start", "words", "seeds", "places"],
                )

    return run


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best stretch of OVERLAP words of each aligned pair, if enough of them are equal."""
    for batch in batches:
        keep, places, equal_words, lengths = [], [], [], []
        for row, (words, item, shift, start) in enumerate(zip(*(batch.column(n) for n in ("words", "item_words", "shift", "start")), strict=True)):
            words, item, shift = words.values.to_numpy(), item.values.to_numpy(), shift.as_py()
            low, high = max(0, shift), min(len(words), shift + len(item))
            size = min(OVERLAP, len(item))
            if high - low < size:
                continue
            equal = np.concatenate(([0], np.cumsum(words[low:high] == item[low - shift : high - shift])))
            counts = equal[size:] - equal[:-size]
            best = int(counts.argmax())
            if counts[best] >= SHARE * size:
                keep.append(row)
                places.append(start.as_py() + low + best)
                equal_words.append(int(counts[best]))
                lengths.append(size)
        rows = batch.take(pa.array(keep, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), rows.column("item_id"), *(pa.array(x, pa.int64()) for x in (places, lengths, equal_words))],
            ["doc_id", "item_id", "place", "n_words", "n_equal"],
        )


def _usable_items(benchmark: DataFrame) -> DataFrame:
    return benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("item_id is not null and text is not null")


def unchecked(benchmark: DataFrame) -> DataFrame:
    """The benchmark items (item_id, text) that are too short to be searched for: item_id, n_words."""
    words = _usable_items(benchmark).mapInArrow(_word_lists, "item_id long, item_words array<long>")
    return words.select("item_id", F.size("item_words").alias("n_words")).where(F.col("n_words") < LEAST)


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document (doc_id, text) and a benchmark item (item_id, text) that it holds.

    place is the document's first word of the best overlap, n_words its length, n_equal its equal words.
    """
    items = _usable_items(benchmark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null and text is not null")
    seeds = materialize(items.mapInArrow(_item_seeds, "seed long, item_id long, place long").distinct())
    found = materialize(docs.mapInArrow(_places_to_compare(_bit_table(seeds)), "doc_id long, start long, words array<long>, seeds array<long>, places array<long>"))
    hits = found.select("doc_id", "start", F.explode(F.arrays_zip("seeds", "places")).alias("hit")).select("doc_id", "start", F.col("hit.seeds").alias("seed"), F.col("hit.places").alias("at"))
    aligned = hits.join(seeds, "seed").select("doc_id", "start", "item_id", (F.col("at") - F.col("place")).alias("shift")).distinct()
    pairs = aligned.join(found.select("doc_id", "start", "words"), ["doc_id", "start"]).join(items.mapInArrow(_word_lists, "item_id long, item_words array<long>"), "item_id")
    overlaps = pairs.mapInArrow(_overlaps, "doc_id long, item_id long, place long, n_words long, n_equal long")
    best = overlaps.groupBy("doc_id", "item_id").agg(F.max(F.struct("n_equal", (-F.col("place")).alias("p"), "n_words")).alias("x"))
    return best.select("doc_id", "item_id", (-F.col("x.p")).alias("place"), "x.n_words", "x.n_equal")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and where it is."""
    return leaks(*(spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "benchmark")))
