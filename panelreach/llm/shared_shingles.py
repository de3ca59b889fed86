"""Links documents with nearly the same set of word shingles, by a prefix join over groups.

Shingles are ordered from rare to frequent. Two sets with a similarity of at least PERCENT have a shingle in
common among the first of each, its prefix: as many as one set may lack of the other, and one more.

1. Documents with the same set stand for each other; one of them goes on.
2. Shingles are counted: each is sent to a bucket by its hash, and documents learn which of theirs others have
   too. Those that no one else has come first in the order and need no partner. Very frequent ones, told by
   counts over all documents in a table of fixed size, come last and are not sent.
3. Documents with equal size and prefix form one group, which is listed once under each shingle of its prefix.
4. Groups that are listed under one shingle are compared: by size, by place in the prefix and by the parity of
   their shingles in PARITY classes, from which the least number of differences follows. What passes is expanded
   to its members and confirmed on the full sets.

Only links between documents that are not connected yet are looked for: first each is compared with two
neighbours in its lists; then every connected part tries its most similar pair with another; at last all pairs
between different parts are tried. Nothing is lost, and large groups of copies never turn into all their pairs.
Lists with more than BLOCK members are compared block by block.

Cases: a text with fewer words than a shingle has its whole sequence as one. Null texts and texts without words
have no shingles and no links. Rows with a null doc_id are linked with nothing. Rows that repeat a doc_id are linked
by their own texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelreach.llm.buckets import bucket_count, bucket_of, pack, unpack
from panelreach.llm.links import components, merge_components
from panelreach.llm.near_duplicates import shingle_sets
from panelreach.llm.words import mix, slices
from panelreach.session import materialize
from panelreach.sources.tables import table_path

WORDS = 5
PERCENT = 80
PARITY = 2048
BLOCK = 2000
#: Shingles are frequent if their cell of this table holds more than FREQUENT times the average.
CELLS, FREQUENT = 1 << 20, 8
CHUNK = 1 << 16
_LAST = np.int64(120) << np.int64(56)


def _cells(values: np.ndarray) -> np.ndarray:
    return (values & np.uint64(CELLS - 1)).astype(np.int64)


def _numbers(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A number for each set, equal for equal sets; 0 for empty ones."""
    full, out = np.diff(starts) > 0, np.zeros(len(starts) - 1, np.uint64)
    if full.any():
        out[full] = mix(np.add.reduceat(mix(values), starts[:-1][full]) + np.diff(starts)[full].astype(np.uint64))
    return out.view(np.int64)


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and number of each set, and at the end how many shingles of the task fell into each cell."""
    names = ["doc_id", "n_shingles", "node", "chunk", "counts"]
    counts = np.zeros(CELLS, np.int64)
    for batch in batches:
        for part in slices(batch):
            values, starts = shingle_sets(part.column("text"), WORDS)
            counts += np.bincount(_cells(values), minlength=CELLS)
            none = pa.nulls(part.num_rows)
            columns = [part.column("doc_id"), pa.array(np.diff(starts)), pa.array(_numbers(values, starts)), none.cast(pa.int32()), none.cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names)
    for chunk in np.flatnonzero(counts.reshape(-1, CHUNK).any(1)):
        own = counts[chunk * CHUNK : (chunk + 1) * CHUNK].astype(np.uint32).tobytes()
        yield pa.RecordBatch.from_arrays([*(pa.nulls(1, pa.int64()) for _ in range(3)), pa.array([chunk], pa.int32()), pa.array([own])], names)


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cells with more than their share of all shingles; chunks have about the same total."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, counts in zip(batch.column("chunk").to_pylist(), batch.column("counts"), strict=True):
            sums[chunk] = sums.get(chunk, 0) + np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64)
    for chunk, total in sums.items():
        many = np.flatnonzero(total > FREQUENT * (1 + total.mean())) + chunk * CHUNK
        yield pa.RecordBatch.from_arrays([pa.array(many, pa.int64())], ["cell"])


def _listed(buckets: int, frequent: np.ndarray):
    """All shingles packed by bucket, with their documents; frequent ones are only handed through."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                values, starts = shingle_sets(part.column("text"), WORDS)
                owner = np.repeat(_numbers(values, starts), np.diff(starts))
                last = frequent[_cells(values)]
                own = values[~last]
                columns = pack(bucket_of(own, buckets), buckets, hashes=own.astype(np.uint32), nodes=owner[~last])
                late = owner[last]
                columns |= pack(bucket_of(mix(late.astype(np.uint64)), buckets), buckets, late=(values[last] >> np.uint64(8)).astype(np.int64) | _LAST, late_nodes=late)
                some = np.array([any(columns[n][k] for n in columns) for k in range(buckets)])
                rows = pa.RecordBatch.from_arrays([pa.array(range(buckets), pa.int32()), *(pa.array(x, pa.binary()) for x in columns.values())], ["bucket", *columns])
                yield rows.filter(pa.array(some))

    return run


def _with_partners(key: tuple, table: pa.Table) -> pa.Table:
    """The shingles of a bucket that several documents have, by document. Their numbers grow with their frequency."""
    hashes, ids = unpack(table, "hashes", np.uint32), unpack(table, "nodes", np.int64)
    order = np.argsort(hashes, kind="stable")
    hashes, ids = hashes[order], ids[order]
    begin = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1]))) if len(hashes) else np.zeros(0, np.int64)
    count = np.diff(np.append(begin, len(hashes)))
    count = np.repeat(count, count)
    shared = count > 1
    level = np.log2(count[shared] * count[shared]).astype(np.int64)
    tokens = level << np.int64(56) | np.int64(key[0].as_py()) << np.int64(32) | hashes[shared].astype(np.int64)
    tokens, ids = np.concatenate((tokens, unpack(table, "late", np.int64))), np.concatenate((ids[shared], unpack(table, "late_nodes", np.int64)))
    order = np.argsort(ids, kind="stable")
    tokens, ids = tokens[order], ids[order]
    begin = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1]))) if len(ids) else np.zeros(0, np.int64)
    return pa.table({"node": ids[begin], "tokens": pa.ListArray.from_arrays(pa.array(np.append(begin, len(ids)), pa.int32()), pa.array(tokens))})


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each set as sorted hashes, and the parity of the number of its shingles in each of PARITY classes."""
    for batch in batches:
        for part in slices(batch):
            values, starts = shingle_sets(part.column("text"), WORDS)
            data, rows = values.tobytes(), []
            place = (values >> np.uint64(40)).astype(np.int64) % PARITY
            for a, b in zip(starts[:-1], starts[1:], strict=True):
                odd = np.packbits((np.bincount(place[a:b], minlength=PARITY) & 1).astype(bool)).tobytes()
                rows.append((data[8 * a : 8 * b], odd))
            columns = [pa.array(_numbers(values, starts)), *(pa.array([r[k] for r in rows], pa.binary()) for k in (0, 1))]
            yield pa.RecordBatch.from_arrays(columns, ["node", "shingles", "parity"])


def _confirmed(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])

    return run


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of neighbours in lists that are sorted by size."""
    for batch in batches:
        token, node = batch.column("token").to_numpy(), batch.column("node").to_numpy()
        at = np.flatnonzero((token[1:] == token[:-1]) & (node[1:] != node[:-1]))
        yield pa.RecordBatch.from_arrays([pa.array(node[at]), pa.array(node[at + 1])], ["a", "b"])


def _whole_lists(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """The sorted rows in tables that hold whole lists, and the number of each row's list."""
    held: list[pa.RecordBatch] = []
    for batch in _and_end(batches):
        if batch is not None and batch.num_rows:
            held.append(batch)
        if not held or (batch is not None and sum(b.num_rows for b in held) < 2 * BLOCK):
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        key = np.stack([table.column(k).to_numpy() for k in keys])
        new = np.concatenate(([True], (key[:, 1:] != key[:, :-1]).any(0)))
        whole = table.num_rows if batch is None else int(np.flatnonzero(new)[-1])
        held = table.slice(whole).to_batches() if whole < table.num_rows else []
        if whole:
            yield table.slice(0, whole), np.cumsum(new)[:whole]


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _across(percent: int, best: bool):
    """Pairs of different parts within a list whose sets may be similar enough; `best`: for each part only the likeliest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, number in _whole_lists(batches, ["token", "i", "j"]):
            node, part, size, left, block = (table.column(n).to_numpy() for n in ("node", "component", "n", "left", "block"))
            one_block = table.column("i").to_numpy() == table.column("j").to_numpy()
            odd = np.frombuffer(b"".join(table.column("parity").to_pylist()), np.uint64).reshape(len(node), -1)
            out = [np.zeros((3, 0), np.int64)]
            for shift in range(1, len(node)):
                low = np.flatnonzero(number[shift:] == number[:-shift])
                if not len(low):
                    break
                high = low + shift
                total = size[low] + size[high]
                # Both may have in common at most this shingle and those after it.
                common = 1 + np.minimum(left[low], left[high])
                ok = (part[low] != part[high]) & (one_block[low] | (block[low] != block[high])) & ((100 + percent) * common >= percent * total)
                low, high, total = low[ok], high[ok], total[ok]
                apart = np.maximum(np.bitwise_count(odd[low] ^ odd[high]).sum(1, dtype=np.int64), np.abs(size[low] - size[high]))
                ok = (100 + percent) * apart <= (100 - percent) * total
                out.append(np.stack((low[ok], high[ok], 1_000_000 * apart[ok] // total[ok])))
            low, high, apart = np.concatenate(out, 1)
            if best:
                who = np.concatenate((part[low], part[high]))
                order = np.lexsort((np.concatenate((apart, apart)), who))
                first = order[np.concatenate(([True], np.diff(who[order]) != 0))] if len(order) else order
                kept = np.unique(first % max(1, len(low)))
                low, high, apart = low[kept], high[kept], apart[kept]
            a, b = np.minimum(node[low], node[high]), np.maximum(node[low], node[high])
            _, kept = np.unique(np.stack((a, b)), axis=1, return_index=True)
            columns = a, b, np.where(node[low] < node[high], part[low], part[high]), np.where(node[low] < node[high], part[high], part[low]), apart
            yield pa.RecordBatch.from_arrays([pa.array(x[kept]) for x in columns], ["a", "b", "part_a", "part_b", "apart"])

    return run


def shingle_links(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row for each row of docs (doc_id, text): doc_id, n_shingles, component_id.

    component_id is the smallest doc_id that the document is linked to, directly or through others.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = materialize(docs.mapInArrow(_fingerprints, "doc_id long, n_shingles long, node long, chunk int, counts binary"))
    rows = found.where("chunk is null").select("doc_id", "n_shingles", "node")
    cells = found.where("chunk is not null").select("chunk", "counts").repartition("chunk").mapInArrow(_added_up, "cell long")
    frequent = np.zeros(CELLS, bool)
    frequent[cells.toArrow().column("cell").to_numpy()] = True  # at most CELLS / FREQUENT numbers

    heads = materialize(rows.where("n_shingles > 0 and doc_id is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n")))
    texts = docs.join(heads.select("doc_id"), "doc_id", "left_semi").distinct()

    # The prefix of each set. Shingles that no other set has come first; they are only counted.
    listed = texts.mapInArrow(_listed(bucket_count(docs), frequent), "bucket int, hashes binary, nodes binary, late binary, late_nodes binary")
    shared = listed.groupBy("bucket").applyInArrow(_with_partners, "node long, tokens array<long>")
    shared = shared.groupBy("node").agg(F.array_sort(F.flatten(F.collect_list("tokens"))).alias("tokens"))
    single = F.greatest(F.col("n") - F.size("tokens"), F.lit(0))
    length = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    sets = heads.join(shared, "node").withColumn("single", single).where(length > F.col("single"))
    sets = sets.withColumn("tokens", F.slice("tokens", F.lit(1), (length - F.col("single")).cast("int")))
    alone = F.when(F.col("single") > 0, F.col("node"))
    sets = materialize(sets.withColumn("group", F.min("node").over(Window.partitionBy("n", "tokens", alone))))
    near = docs.join(sets.select("doc_id"), "doc_id", "left_semi").distinct()
    full = materialize(near.mapInArrow(_full_sets, "node long, shingles binary, parity binary"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        both = pairs.join(full.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
        both = both.join(full.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
        return both.mapInArrow(_confirmed(percent), "a long, b long")

    def under_shingles(members: DataFrame) -> DataFrame:
        """Members under each shingle of their prefix; left is how many shingles come after it."""
        out = members.select(*[c for c in members.columns if c != "tokens"], F.posexplode("tokens").alias("place", "token"))
        return out.withColumn("left", F.col("n") - F.col("single") - F.col("place") - 1).drop("single", "place")

    # Neighbours in lists sorted by size; two for each group are enough to begin with.
    lists = under_shingles(sets.where("node = group").select("node", "n", "single", "tokens"))
    beside = lists.repartitionByRange("token", "n", "node").sortWithinPartitions("token", "n", "node").mapInArrow(_neighbours, "a long, b long")
    chance = F.struct(F.xxhash64("a", "b"), F.col("a"))
    few = beside.groupBy("b").agg(F.array(F.min(chance), F.max(chance)).alias("x")).select("b", F.explode(F.array_distinct("x.a")).alias("a"))
    inside = sets.where("node <> group").select(F.col("node").alias("b"), F.col("group").alias("a"))
    parts = components(confirmed(few.unionByName(inside)))

    for best in (True, False):
        members = sets.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
        members = materialize(members.select("node", "n", "single", "tokens", "component"))
        lists = under_shingles(members)
        several = F.min("component") < F.max("component")
        open_lists = lists.groupBy("token").agg(several.alias("several"), F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("several").drop("several")
        blocks = (
            lists.join(open_lists, "token").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})
            .join(full.select("node", "parity"), "node").select("token", "i", "j", "block", "node", "component", "n", "left", "parity")
            .repartition("token", "i", "j").sortWithinPartitions("token", "i", "j")
        )
        pairs = blocks.mapInArrow(_across(percent, best), "a long, b long, part_a long, part_b long, apart long")
        if best:
            rank = F.struct("apart", "a", "b")
            ends = pairs.select("apart", "a", "b", F.explode(F.array("part_a", "part_b")).alias("component"))
            pairs = ends.groupBy("component").agg(F.min(rank).alias("x")).select("x.a", "x.b")
        parts = merge_components(parts, confirmed(pairs.select("a", "b").distinct()))

    # The smallest doc_id of each component, and back to all rows with the same set.
    linked = heads.select("node", "doc_id").join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = linked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = linked.join(least, "component").select("node", "component_id")
    out = rows.join(named, "node", "left")
    return out.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of documents with nearly the same shingles that every document belongs to."""
    return shingle_links(spark.read.parquet(table_path(data_dir, "documents")))
