"""Removes passages that an earlier document already has, word for word.

A passage is any run of `window` words. Fixed blocks are the anchors: every document is cut into
blocks of half a window, so each window holds at least one whole block of its document. An index of
those blocks is probed with the runs of half a window that start at every word of the corpus. Only
around blocks that occur elsewhere are whole windows compared, which extends the hits to the maximal
exact repeats.

Cases: a null text has no words. Rows with a null id, or with an id that stands for different texts, keep
all words and remove none elsewhere. Equal rows don't remove each other's. Texts shorter than a window stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelreach.llm.buckets import bucket_count, bucket_of, pack, unpack
from panelreach.llm.words import hash_words, inside, mix, slices, text_bytes, windows
from panelreach.sources.tables import table_path

WINDOW = 50
_PACKED = "bucket int, probes binary, hashes binary, ids binary, places binary, known_ids binary, known_places binary"


def _groups(sorted_values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    return np.flatnonzero(np.concatenate(([True], sorted_values[1:] != sorted_values[:-1]))) if len(sorted_values) else np.zeros(0, np.int64)


def _bucket_of_ids(ids: np.ndarray, buckets: int) -> np.ndarray:
    """For what is known to recur: it needs no partner, so a frequent passage is spread over all buckets."""
    return bucket_of(mix(ids.astype(np.uint64)), buckets)


def _packed_rows(buckets: int, columns: dict[str, list[bytes]]) -> pa.RecordBatch:
    names = [x.split()[0] for x in _PACKED.split(", ")[1:]]
    arrays = [pa.array(columns.get(n, [None] * buckets), pa.binary()) for n in names]
    rows = pa.RecordBatch.from_arrays([pa.array(range(buckets), pa.int32()), *arrays], ["bucket", *names])
    return rows.filter(pa.array([any(columns[n][k] for n in columns) for k in range(buckets)]))


def _blocks_and_probes(size: int, buckets: int):
    """Blocks of `size` words with their places, and the hashes of all other runs of that length.

    Blocks that two documents of the part share are known to recur; the rest of the corpus only needs their hash.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, first = hash_words(*text_bytes(part.column("text")))
                at = inside(first, size)
                if not len(at):
                    continue
                runs = windows(hashes, size)[at]
                doc = np.repeat(np.arange(len(first) - 1), np.maximum(np.diff(first) - size + 1, 0))
                place = at - first[doc]
                block = place % size == 0
                order = np.argsort(runs[block], kind="stable")
                key, owner, number = (x[block][order] for x in (runs, part.column("doc_id").to_numpy()[doc], place // size))
                begin = _groups(key)
                count = np.diff(np.append(begin, len(key)))
                shared = np.repeat(np.minimum.reduceat(owner, begin) < np.maximum.reduceat(owner, begin), count)
                probes = np.unique(np.concatenate((runs[~block], key[shared])))
                packed = pack(bucket_of(probes, buckets), buckets, probes=probes.astype(np.uint32))
                single = ~shared
                packed |= pack(bucket_of(key[single], buckets), buckets, hashes=key[single].astype(np.uint32), ids=owner[single], places=number[single].astype(np.int32))
                packed |= pack(_bucket_of_ids(owner[shared], buckets), buckets, known_ids=owner[shared], known_places=number[shared].astype(np.int32))
                yield _packed_rows(buckets, packed)

    return run


def _by_document(ids: np.ndarray, places: np.ndarray) -> pa.Table:
    """One row for each document, with its places as a list."""
    order = np.argsort(ids, kind="stable")
    begin = _groups(ids[order])
    lists = pa.ListArray.from_arrays(pa.array(np.append(begin, len(ids)), pa.int32()), pa.array(places[order], pa.int32()))
    return pa.table({"doc_id": pa.array(ids[order][begin], pa.int64()), "places": lists})


def _recurring_blocks(table: pa.Table) -> pa.Table:
    """Blocks that also start elsewhere, as a run of words or as a block of another document."""
    hashes, ids, places = unpack(table, "hashes", np.uint32), unpack(table, "ids", np.int64), unpack(table, "places", np.int32)
    values, number, count = np.unique(hashes, return_inverse=True, return_counts=True)
    hit = (np.isin(values, unpack(table, "probes", np.uint32)) | (count > 1))[number]
    return _by_document(np.concatenate((ids[hit], unpack(table, "known_ids", np.int64))), np.concatenate((places[hit], unpack(table, "known_places", np.int32))))


def _windows_at_blocks(window: int, size: int, buckets: int):
    """The windows that hold a recurring block. Those that an earlier document of the part has are known repeats."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.filter(batch.column("places").is_valid())):
                hashes, first = hash_words(*text_bytes(part.column("text")))
                lists = part.column("places")
                blocks = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                doc = np.repeat(np.arange(part.num_rows), np.diff(np.concatenate(([0], np.cumsum([len(x) if x else 0 for x in lists.to_pylist()])))))
                end = first[doc] + blocks * size
                last = first[doc + 1] - window
                low, high = np.maximum(end - (window - size), first[doc]), np.minimum(end, last) + 1
                real = low < high
                change = np.zeros(len(hashes) + 1, np.int64)
                np.add.at(change, low[real], 1)
                np.add.at(change, high[real], -1)
                at = np.flatnonzero(np.cumsum(change))
                if not len(at):
                    continue
                runs = windows(hashes, window)[at]
                doc = np.searchsorted(first, at, "right") - 1
                ids, places = part.column("doc_id").to_numpy()[doc], (at - first[doc]).astype(np.int32)
                order = np.argsort(runs, kind="stable")
                begin = _groups(runs[order])
                least = np.empty(len(runs), np.int64)
                least[order] = np.repeat(np.minimum.reduceat(ids[order], begin), np.diff(np.append(begin, len(runs))))
                known = ids > least
                packed = pack(bucket_of(runs[~known], buckets), buckets, hashes=runs[~known], ids=ids[~known], places=places[~known])
                yield _packed_rows(buckets, packed | pack(_bucket_of_ids(ids[known], buckets), buckets, known_ids=ids[known], known_places=places[known]))

    return run


def _later_windows(table: pa.Table) -> pa.Table:
    """Windows that a document with a smaller id has too."""
    hashes, ids, places = unpack(table, "hashes", np.uint64), unpack(table, "ids", np.int64), unpack(table, "places", np.int32)
    order = np.argsort(hashes, kind="stable")
    hashes, ids, places = hashes[order], ids[order], places[order]
    begin = _groups(hashes)
    later = ids > np.repeat(np.minimum.reduceat(ids, begin), np.diff(np.append(begin, len(ids)))) if len(ids) else np.zeros(0, bool)
    return _by_document(np.concatenate((ids[later], unpack(table, "known_ids", np.int64))), np.concatenate((places[later], unpack(table, "known_places", np.int32))))


def _without_windows(window: int, as_is: bool):
    """The text without the words that the listed windows cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                counts, removed, kept = [], [], []
                along = [name for name in part.schema.names if name == "row"]
                texts = part.column("text").cast(pa.binary()).to_pylist()
                for text, places in zip(texts, part.column("places"), strict=True):
                    words = (text or b"").split()
                    counts.append(len(words))
                    if places.is_valid and len(places):
                        at = places.values.to_numpy()
                        change = np.zeros(len(words) + 1, np.int64)
                        np.add.at(change, at, 1)
                        np.add.at(change, at + window, -1)
                        words = list(compress(words, np.cumsum(change[:-1]) == 0))
                    removed.append(counts[-1] - len(words))
                    kept.append(text if as_is and not removed[-1] else b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string()), *map(part.column, along)],
                    ["doc_id", "n_words", "n_removed", "kept_text", *along],
                )

    return run


def remove_repeats(docs: DataFrame, window: int = WINDOW, carry: bool = False) -> DataFrame:
    """One row for each row of docs (doc_id, text): doc_id, n_words, n_removed, kept_text.

    kept_text holds the words that stay, joined by one space. `window` is even. carry: a column `row` of docs comes
    along, and texts that lose nothing stay as they are.
    """
    size = window // 2
    along = ["row"] if carry else []
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *along)
    buckets = bucket_count(docs)
    known = docs.where("doc_id is not null").select("doc_id", "text")
    repeated = known.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if not repeated.isEmpty():
        texts = known.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.count_distinct(F.xxhash64("text")).alias("texts"))
        known = known.join(texts.where("texts > 1"), "doc_id", "left_anti")

    def places(rows: DataFrame, decide) -> DataFrame:
        found = rows.groupBy("bucket").applyInArrow(decide, "doc_id long, places array<int>")
        return found.groupBy("doc_id").agg(F.flatten(F.collect_list("places")).alias("places"))

    # Both joins deal the texts out in the same way, so Spark shuffles them once.
    anchors = places(known.mapInArrow(_blocks_and_probes(size, buckets), _PACKED), _recurring_blocks)
    near = docs.join(anchors.hint("shuffle_hash"), "doc_id", "left").select("doc_id", "text", *along, "places")
    repeats = places(near.mapInArrow(_windows_at_blocks(window, size, buckets), _PACKED), _later_windows)
    schema = StructType().add("doc_id", "long").add("n_words", "long").add("n_removed", "long").add("kept_text", "string")
    schema = StructType([*schema.fields, *[docs.schema[name] for name in along]])
    return docs.join(repeats.hint("shuffle_hash"), "doc_id", "left").select("doc_id", "text", *along, "places").mapInArrow(_without_windows(window, carry), schema)


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document an earlier one has already, and a digest of what stays."""
    cut = remove_repeats(spark.read.parquet(table_path(data_dir, "documents")))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
