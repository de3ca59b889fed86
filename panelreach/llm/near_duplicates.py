"""Groups documents whose sets of word shingles overlap, by MinHash with sequential Bayesian verification.

1. Each document's distinct shingles of five words (A-Z in lower case) give a fingerprint of the set and
   a signature of 128 minima. Documents with the same set form a class; its smallest id stands for it.
2. Signatures are cut into 32 bands of four minima. Documents that share a band are candidates.
3. Candidates compare their signatures in batches of minima. After each batch a pair goes if the chance
   that its similarity reaches the threshold has fallen below MISS, given the matches so far.
4. The pairs left are confirmed on their full sets.

A pair at similarity 0.75 shares no band with a chance of 5 in a million. Large groups of near copies
are never written out as pairs: candidates first meet only the smallest id of their band, and then, where
that leaves several groups, one random member. Where a band still joins several groups after that, its members are compared with each other inside tasks, in blocks, and
only pairs of different groups that survive step 3, here with 640 minima, leave the task.

Cases: a text with fewer than five words has its whole sequence as one shingle. Null texts and texts
without words have no shingles and no links. Rows with a null id have no component and stay. Rows that
repeat an id count as one document with all their sets.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelreach.llm.links import components, merge_components
from panelreach.llm.words import PIECE, hash_words, mix, slices, text_bytes, windows
from panelreach.session import materialize
from panelreach.sources.tables import table_path

WORDS = 5
PERCENT = 75
BANDS, ROWS = 32, 4
MISS = 1e-4
#: Minima compared after each batch; those after the signature's 128 are only made where large groups need them.
STEPS = (*range(16, BANDS * ROWS + 1, 16), *range(192, 641, 64))
BLOCK = 1000

_RANDOM = np.random.default_rng(7).integers(0, 2**32, (2, STEPS[-1]), np.uint32)
_FACTOR, _FLIP = _RANDOM[0] | np.uint32(1), _RANDOM[1]


def shingle_sets(column: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text as sorted hashes, and where each text's set starts (one more at the end)."""
    hashes, first = hash_words(*text_bytes(column), lower=True)
    runs = windows(hashes, words)
    sets = []
    for low, high in zip(first[:-1], first[1:], strict=True):
        if high - low >= words:
            sets.append(np.unique(runs[low : high - words + 1]))
        elif high > low:
            sets.append(mix(windows(hashes[low:high], high - low) + np.uint64(high - low)))
        else:
            sets.append(hashes[:0])
    return np.concatenate([hashes[:0], *sets]), np.concatenate(([0], np.cumsum([len(x) for x in sets], dtype=np.int64)))


def signatures(values: np.ndarray, starts: np.ndarray, minima: range = range(BANDS * ROWS)) -> np.ndarray:
    """The lower 16 bits of the minima with these numbers, for each set; no set is empty."""
    short = values.astype(np.uint32)
    out = np.empty((len(starts) - 1, len(minima)), np.uint16)
    step = PIECE // 16
    cuts = [0, *(np.flatnonzero(np.diff(starts[1:] // step)) + 1), len(starts) - 1]
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        piece, begin = short[starts[low] : starts[high]], starts[low:high] - starts[low]
        for column, k in enumerate(minima):
            out[low:high, column] = np.minimum.reduceat((piece ^ _FLIP[k]) * _FACTOR[k], begin)
    return out


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            values, starts = shingle_sets(part.column("text"))
            size = np.diff(starts)
            full = size > 0
            prints, bands = np.zeros((2, len(size)), np.uint64), np.zeros((len(size), BANDS), np.int64)
            if full.any():
                begin = starts[:-1][full]
                prints[0, full], prints[1, full] = np.add.reduceat(values, begin), np.add.reduceat(mix(values), begin)
                bands[full] = signatures(values, np.append(begin, starts[-1])).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(size) + 1) * BANDS, pa.int32()), pa.array(bands.ravel()))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(size), *(pa.array(x.view(np.int64)) for x in prints), lists],
                ["doc_id", "n_shingles", "print_a", "print_b", "bands"],
            )


def least_matches(threshold: float, miss: float = MISS, steps: tuple[int, ...] = STEPS) -> list[int]:
    """After each batch of minima, the fewest matches with which a pair may still reach the threshold.

    The similarity has a uniform prior, so after m matches in n it follows a beta distribution; a pair goes
    once the part of it above the threshold is under `miss`.
    """
    grid = (np.arange(5000) + 0.5) / 5000

    def possible(m: int, n: int) -> bool:
        log = m * np.log(grid) + (n - m) * np.log1p(-grid)
        density = np.exp(log - log.max())
        return density[grid >= threshold].sum() >= miss * density.sum()

    return [bisect_left(range(n), True, key=lambda m, n=n: possible(m, n)) for n in steps]


_LEAST = least_matches(PERCENT / 100)


def may_be_similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which of the paired signatures survive all batches; a pair that is out is not compared further."""
    alive, matches, low = np.arange(len(a)), np.zeros(len(a), np.int64), 0
    for high, least in zip(STEPS, _LEAST, strict=True):
        if high > a.shape[1]:
            break
        matches[alive] += (a[alive, low:high] == b[alive, low:high]).sum(1)
        alive, low = alive[matches[alive] >= least], high
    return alive


def _more_minima(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column("shingles")]
        full = np.array([len(x) > 0 for x in sets], bool)
        if full.any():
            starts = np.concatenate(([0], np.cumsum([len(x) for x in sets if len(x)])))
            rows = signatures(np.concatenate(sets), starts, range(BANDS * ROWS, STEPS[-1]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").filter(pa.array(full)), pa.array([x.tobytes() for x in rows], pa.binary())], ["node", "more"])


def _minima(batch: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    column = batch.column(name)
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().view(np.uint16).reshape(-1, BANDS * ROWS)


def _survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield batch.take(pa.array(may_be_similar(_minima(batch, "bands_a"), _minima(batch, "bands_b")))).select(["a", "b"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * both >= PERCENT * (len(x) + len(y) - both))
        yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            values, starts = shingle_sets(part.column("text"))
            data = values.tobytes()
            rows = [data[8 * a : 8 * b] for a, b in zip(starts[:-1], starts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(rows, pa.binary())], ["doc_id", "shingles"])


def _across_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs within sorted runs of equal (band, i, j) that are of different groups and survive.

    A pair with several bands in common is only returned for the first.
    """
    rest = None
    for batch in _with_end(batches):
        held = [x for x in (rest, batch) if x is not None and x.num_rows]
        if not held:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        cell = np.stack([table.column(n).to_numpy() for n in ("band", "i", "j")])
        new = np.concatenate(([True], (cell[:, 1:] != cell[:, :-1]).any(0)))
        whole = table.num_rows if batch is None else int(np.flatnonzero(new)[-1])
        rest = table.slice(whole).combine_chunks().to_batches()[0] if whole < table.num_rows else None
        run, (band, i, j) = np.cumsum(new)[:whole], cell[:, :whole]
        node, group, part = (table.column(n).to_numpy()[:whole] for n in ("node", "component", "part"))
        minima = _minima(table, "bands")[:whole]
        longs = minima.view(np.int64)
        more = np.frombuffer(b"".join(table.column("more").to_pylist()), np.uint16).reshape(table.num_rows, -1)
        for shift in range(1, whole):
            low = np.flatnonzero(run[shift:] == run[:-shift])
            if not len(low):
                break
            high = low + shift
            ok = (group[low] != group[high]) & ((i[low] == j[low]) | (part[low] != part[high]))
            low, high = low[ok], high[ok]
            for known in (minima,), (minima, more):
                alive = may_be_similar(*(np.hstack([x[side] for x in known]) for side in (low, high)))
                low, high = low[alive], high[alive]
            first = (longs[low] == longs[high]).argmax(1)
            mine = longs[low, first] == band[low]
            yield pa.RecordBatch.from_arrays([pa.array(node[low[mine]]), pa.array(node[high[mine]])], ["a", "b"])


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row for each row of docs (doc_id, text): doc_id, n_shingles, component_id, kept.

    component_id is the smallest id that the document is linked to, directly or through others; kept is true
    for that one.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = materialize(docs.mapInArrow(_signed, "doc_id long, n_shingles long, print_a long, print_b long, bands array<long>"))
    sets = ["n_shingles", "print_a", "print_b"]
    real = signed.where("n_shingles > 0 and doc_id is not null")
    heads = real.groupBy(*sets).agg(F.min("doc_id").alias("head"))
    members = materialize(real.select("doc_id", *sets).join(heads, sets).select("doc_id", "head").distinct())
    heads = materialize(real.join(members.where("doc_id = head").select("doc_id"), "doc_id", "left_semi").select(F.col("doc_id").alias("node"), "bands"))

    banded = heads.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("least"), F.max("node").alias("most"), F.count("*").alias("size")).where("least < most")
    met = materialize(banded.join(shared, "band").select("band", "node", "least", "size"))
    near = met.select(F.col("node").alias("doc_id")).distinct()
    shingles = materialize(docs.join(near, "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, shingles binary"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        full = pairs.join(shingles.toDF("b", "set_b"), "b").join(shingles.toDF("a", "set_a"), "a")
        return materialize(full.mapInArrow(_confirm, "a long, b long"))

    def surviving(pairs: DataFrame) -> DataFrame:
        signed_pairs = pairs.distinct().join(heads.toDF("b", "bands_b"), "b").join(heads.toDF("a", "bands_a"), "a")
        return signed_pairs.mapInArrow(_survivors, "a long, b long")

    def grouped(parts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The members of shared bands with their groups, and the bands that still join several."""
        rows = materialize(met.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node")))
        several = F.min("component") < F.max("component")
        chance = F.xxhash64("node", "band")
        return rows, rows.groupBy("band").agg(several.alias("several"), F.min(F.struct(chance, "node", "component")).alias("one")).where("several")

    # Copies need no links: they take the group of their head. Only the sets of a repeated id are linked here.
    sets_of_one = members.groupBy("doc_id").agg(F.min("head").alias("a"), F.max("head").alias("most")).where("a < most").select("doc_id", "a")
    repeated = members.join(sets_of_one, "doc_id").select("a", F.col("head").alias("b"))
    star = met.where("node > least").select(F.col("least").alias("a"), F.col("node").alias("b"))
    parts = components(confirmed(surviving(star)).unionByName(repeated))
    # What the smallest id of a band doesn't join may be joined by another member, a random one for each band.
    rows, open_bands = grouped(parts)
    apart = rows.join(open_bands, "band").where("component <> one.component").select(F.least("node", "one.node").alias("a"), F.greatest("node", "one.node").alias("b"))
    parts = merge_components(parts, confirmed(surviving(apart)))

    # Bands that join several groups even so: all their members meet, in blocks of bounded size.
    rows, open_bands = grouped(parts)
    shares = F.ceil(F.col("size") / BLOCK).cast("int")
    blocks = (
        rows.where("size > 2").join(open_bands, "band", "left_semi")
        .withColumn("part", F.pmod(F.xxhash64("node"), shares).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), shares - 1)))
        .select("band", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "part", "node", "component")
        .join(heads.join(shingles.mapInArrow(_more_minima, "node long, more binary"), "node"), "node")
        .repartition("band", "i", "j").sortWithinPartitions("band", "i", "j")
    )
    parts = merge_components(parts, confirmed(blocks.mapInArrow(_across_groups, "a long, b long")))

    groups = members.join(parts.withColumnRenamed("node", "head"), "head", "left").groupBy("doc_id").agg(F.min(F.coalesce("component", "head")).alias("component"))
    out = signed.select("doc_id", "n_shingles").join(groups, "doc_id", "left")
    out = out.withColumn("component_id", F.coalesce("component", "doc_id"))
    return out.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, and whether it is the one that stays."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
