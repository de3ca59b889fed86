"""Nearest vectors by inner product, in an inverted file whose lists are scanned a few dimensions at a time.

Vectors get one more number, so that the nearest in distance are those with the largest inner product. They
are dealt to the nearest of some centres, learnt from a bounded sample. A query visits the lists of its
nearest centres, as many as the sample needs for RECALL. There, vectors are turned by a random rotation, after
which the first columns are a fair sample of a distance: after each block of columns, a candidate goes if its
distance so far is so large that it would hardly be among the nearest (a hypothesis test). What is left is ranked
by the exact product of the original vectors in double precision. The list of the nearest centre is searched
first. What it holds sets the distance to beat in the others, which gets smaller as they are read.

Equal vectors are stored once, with their smallest ids: one more than a result holds, since a row's own id is
left out. Equal queries share one search. A list with more than BLOCK vectors is split, and so are the
queries that visit it, after ASKED; each part is searched by itself and the best are merged.

Cases: vectors that are null, zero, hold nulls or non-finite numbers, or have another length than most, take
no part, nor do rows with a null id. A row is no candidate for its own id. Ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelreach.session import materialize
from panelreach.sources.tables import table_path

NEAREST = 20
SAMPLE = 20_000
MOST_LISTS = 1024
#: Queries visit the least share of the lists that finds this share of the nearest vectors in the sample.
RECALL = 0.97
TRIED = 300
BLOCK = 4096
#: Each further block of queries needs another copy of the list, so it holds several times as many rows.
ASKED = 4 * BLOCK
COLUMNS = 16
#: Larger values drop fewer candidates. On 51,000 vectors of 64 dimensions, 1 reads about half of the numbers and loses
#: one in a hundred of the nearest; 2 reads nearly all.
STRICT = 1.0
#: Queries and vectors that are compared at once.
AT_ONCE = 512


@dataclass
class Index:
    centres: np.ndarray
    rotation: np.ndarray
    longest: float
    visited: int = 1

    def lifted(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """With the extra number: 0 for queries, and what brings every stored vector to the same length."""
        rest = np.maximum(self.longest**2 - (vectors**2).sum(1), 0)
        return np.hstack([vectors, (np.zeros(len(vectors)) if query else np.sqrt(rest))[:, None]])

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """To every centre, squared, less the vector's own square."""
        return (self.centres**2).sum(1) - 2 * vectors @ self.centres.T


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().astype(float).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _with_smallest_ids(most: int):
    """Each different vector of a batch once, with at most `most` ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids, vectors = batch.column("vec_id").to_numpy(), _matrix(batch.column("vector"))
                raw = vectors.view(f"V{vectors.itemsize * vectors.shape[1]}")[:, 0]
                _, first, number = np.unique(raw, return_index=True, return_inverse=True)
                order = np.lexsort((ids, number))
                ids, number = ids[order], number[order]
                new = np.append(True, (ids[1:] != ids[:-1]) | (number[1:] != number[:-1]))
                ids, number = ids[new], number[new]
                small = np.arange(len(ids)) - np.searchsorted(number, number) < most
                cuts = np.searchsorted(number[small], np.arange(len(first) + 1))
                lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids[small], pa.int64()))
                yield pa.RecordBatch.from_arrays([lists, batch.column("vector").take(pa.array(first))], ["ids", "vector"])

    return run


def fit(sample: np.ndarray, rows: int, longest: float, nearest: int = NEAREST, seed: int = 3) -> Index:
    """Centres by k-means; their number follows the cube root of the number of rows."""
    rng = np.random.default_rng(seed)
    index = Index(np.zeros((1, sample.shape[1] + 1)), np.linalg.qr(rng.normal(size=(sample.shape[1] + 1,) * 2))[0], longest)
    points = index.lifted(sample)
    index.centres = points[rng.choice(len(points), min(len(points), MOST_LISTS, round(2 * rows ** (1 / 3))), replace=False)]
    for _ in range(8):
        own = index.distances(points).argmin(1)
        size = np.bincount(own, minlength=len(index.centres))
        total = np.zeros_like(index.centres)
        np.add.at(total, own, points)
        index.centres = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], index.centres)
    asked = sample[:TRIED]
    scores = asked @ sample.T
    np.fill_diagonal(scores, -np.inf)
    best = np.argsort(-scores, axis=1)[:, :nearest]
    # How many lists each query visits before the one with each of its nearest.
    order = np.argsort(index.distances(index.lifted(asked, query=True)), axis=1)
    visits = np.take_along_axis(np.argsort(order, axis=1), index.distances(points).argmin(1)[best], axis=1)
    index.visited = 1 + int(np.quantile(visits, RECALL))
    return index


def _dealt(index: Index):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lists = index.distances(index.lifted(_matrix(batch.column("vector")))).argmin(1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lists, pa.int32())], ["ids", "vector", "list"])

    return run


def _visits(index: Index, sizes: np.ndarray, nearest: int):
    """The lists that each query visits: as many as the index says, and more if those hold too few vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                order = np.argsort(index.distances(index.lifted(_matrix(batch.column("vector")), query=True)), axis=1)
                before = np.cumsum(sizes[order], 1) - sizes[order]
                visited = (np.arange(len(sizes)) < index.visited) | (before <= nearest)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([o[v] for o, v in zip(order, visited, strict=True)], pa.list_(pa.int32()))], ["query", "vector", "lists"])

    return run


def _near_enough(stored: list[np.ndarray], asked: list[np.ndarray], beat: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Pairs of a query and a vector, both in blocks of columns, that no test along the way finds too far apart.

    Also returns which share of the numbers had to be compared.
    """
    width = sum(x.shape[1] for x in stored)
    limits = [beat * (1 + STRICT / n**0.5) ** 2 * n / width for n in np.cumsum([x.shape[1] for x in stored])[:-1]] + [beat * (1 + 1e-5) + 1e-6]
    so_far = (asked[0] ** 2).sum(1)[:, None] + (stored[0] ** 2).sum(1) - 2 * asked[0] @ stored[0].T
    number, row = np.nonzero(so_far <= limits[0][:, None] + 1e-6)
    pairs, read = so_far.size, so_far.size * stored[0].shape[1]
    so_far = so_far[number, row]
    for rows, points, limit in zip(stored[1:], asked[1:], limits[1:], strict=True):
        read += len(row) * rows.shape[1]
        apart = rows[row] - points[number]
        so_far = so_far + np.einsum("ij,ij->i", apart, apart)
        good = so_far <= limit[number]
        number, row, so_far = number[good], row[good], so_far[good]
    return number, row, read / (pairs * width)


def _search(index: Index, nearest: int):
    """The best ids for each query, and enough of them that `nearest` are left without any one id.

    `bar` is a score that the results of other lists reach already. It rises after each block of vectors.
    """

    def columns(lifted: np.ndarray) -> list[np.ndarray]:
        turned = (lifted @ index.rotation).astype(np.float32)
        return [np.ascontiguousarray(turned[:, low : low + COLUMNS]) for low in range(0, turned.shape[1], COLUMNS)]

    def run(queries: pa.Table, stored: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if stored.num_rows and queries.num_rows:
            lists = stored.column("ids").combine_chunks()
            ids, count = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
            begin = np.cumsum(count) - count
            # An id can have several vectors.
            wanted = nearest + int(np.unique(ids, return_counts=True)[1].max())
            vectors, every = _matrix(stored.column("vector")), _matrix(queries.column("vector"))
            bars = queries.column("bar").to_numpy().astype(float)
            turned = columns(index.lifted(vectors))
            for first in range(0, len(every), AT_ONCE):
                asked, bar = every[first : first + AT_ONCE], np.nan_to_num(bars[first : first + AT_ONCE], nan=-np.inf)
                points, square = columns(index.lifted(asked, query=True)), (asked**2).sum(1) + index.longest**2
                number, row, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
                for low in range(0, len(vectors), AT_ONCE):
                    n, r, _ = _near_enough([x[low : low + AT_ONCE] for x in turned], points, (square - 2 * bar).astype(np.float32))
                    number, row = np.concatenate((number, n)), np.concatenate((row, r + low))
                    scores = np.concatenate((scores, np.einsum("ij,ij->i", vectors[r + low], asked[n])))
                    order = np.lexsort((ids[begin[row]], -scores, number))
                    number, row, scores = number[order], row[order], scores[order]
                    rank = np.arange(len(number)) - np.searchsorted(number, number)
                    last = rank == wanted - 1
                    bar[number[last]] = np.maximum(bar[number[last]], scores[last])
                    number, row, scores = (x[rank < wanted] for x in (number, row, scores))
                # Every id of a vector is a result of its own.
                copies = count[row]
                place = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
                own, number, scores = ids[np.repeat(begin[row], copies) + place], np.repeat(number, copies), np.repeat(scores, copies)
                order = np.lexsort((own, -scores, number))
                order = order[np.arange(len(order)) - np.searchsorted(number[order], number[order]) < wanted]
                for x, values in zip(out, (number[order] + first, own[order], scores[order]), strict=True):
                    x.append(values)
        number, ids, scores = (np.concatenate(x) for x in out)
        return pa.table({"query": queries.column("query").take(pa.array(number)), "vec_id": pa.array(ids), "score": pa.array(scores)})

    return run


def _by_list(values: np.ndarray) -> F.Column:
    """The value of the row's list."""
    return F.element_at(F.array(*[F.lit(int(x)) for x in values]), F.col("list") + 1)


def _list_sizes(rows: DataFrame, lists: int) -> np.ndarray:
    sizes = np.zeros(lists, np.int64)
    for row in rows.groupBy("list").count().collect():  # one row for each centre
        sizes[row.list] = row["count"]
    return sizes


def nearest_vectors(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """For each vector of queries, its `nearest` in vectors (both vec_id, embedding): query_id, rank, vec_id, score."""
    floats = all(x.schema["embedding"].dataType.simpleString() == "array<float>" for x in (vectors, queries))
    kind = "array<float>" if floats else "array<double>"

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(kind).alias("vector"))
        sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(F.col("vec_id").isNotNull() & sound & F.exists("vector", lambda x: x != 0))

    stored, asked = usable(vectors), usable(queries)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    lengths = stored.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n"), F.max(norm).alias("longest")).orderBy(F.desc("n"), "length").first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    stored, asked = (x.where(F.size("vector") == lengths.length) for x in (stored, asked))
    # Copies meet as a few rows of each batch, however many there are.
    ids = F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))), 1, nearest + 1)
    stored = stored.mapInArrow(_with_smallest_ids(nearest + 1), f"ids array<long>, vector {kind}").groupBy("vector").agg(ids.alias("ids"))
    stored = materialize(stored.select("ids", "vector"))
    sample = stored.orderBy(F.xxhash64(F.element_at("ids", 1))).limit(SAMPLE).select("vector").toArrow()
    index = fit(_matrix(sample.column("vector")), stored.count(), lengths.longest, nearest)

    # 128 bits stand for a query's vector.
    asked = asked.withColumn("query", F.struct(F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b")))
    query = "query struct<a:long,b:long>"
    dealt = stored.mapInArrow(_dealt(index), f"ids array<long>, vector {kind}, list int")
    sizes = _list_sizes(dealt, len(index.centres))
    visits = materialize(asked.select("query", "vector").distinct().mapInArrow(_visits(index, sizes, nearest), f"{query}, vector {kind}, lists array<int>"))
    parts = _by_list(np.maximum(1, -(-sizes // BLOCK)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64(F.element_at("ids", 1)), parts).cast("int"))

    def searched(visits: DataFrame) -> DataFrame:
        blocks = _by_list(np.maximum(1, -(-_list_sizes(visits, len(sizes)) // ASKED)))
        stored = dealt.withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
        visits = visits.withColumn("block", F.pmod(F.xxhash64("query"), blocks).cast("int")).withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
        group = ["list", "part", "block"]
        return visits.groupBy(*group).cogroup(stored.groupBy(*group)).applyInArrow(_search(index, nearest), f"{query}, vec_id long, score double")

    def merged_best(found: DataFrame) -> DataFrame:
        """For each query the best results, and one more of other ids than a result holds."""
        best = found.groupBy("query").agg(F.array_sort(F.collect_set(F.struct((-F.col("score")).alias("far"), "vec_id"))).alias("best"))
        again = F.size("best") - F.size(F.array_distinct("best.vec_id"))
        return best.withColumn("best", F.slice("best", 1, again + nearest + 1))

    # The nearest list sets the score to beat in all others.
    first = materialize(searched(visits.select("query", "vector", F.lit(None).cast("double").alias("bar"), F.element_at("lists", 1).alias("list"))))
    full = F.size(F.array_distinct("best.vec_id")) > nearest
    bars = merged_best(first).where(full).select("query", (-F.element_at("best", -1).far).alias("bar"))
    others = visits.select("query", "vector", F.explode(F.slice("lists", 2, len(sizes))).alias("list")).join(bars, "query", "left")
    best = merged_best(first.unionByName(searched(others)))

    # Results go back to the ids that asked; those of a frequent query are dealt out.
    asked = materialize(asked.select(F.col("vec_id").alias("query_id"), "query").distinct())
    frequent = F.broadcast(asked.groupBy("query").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("shares")).where("shares > 1"))
    shares = F.coalesce("shares", F.lit(1))
    asked = asked.join(frequent, "query", "left").select("query_id", "query", F.pmod(F.xxhash64("query_id"), shares).cast("int").alias("share"))
    best = best.join(frequent, "query", "left").select("query", "best", F.explode(F.sequence(F.lit(0), shares - 1)).alias("share"))
    merged = asked.join(best, ["query", "share"]).groupBy("query_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("best")))).alias("best"))
    others = F.slice(F.filter("best", lambda x: x.vec_id != F.col("query_id")), 1, nearest)
    ranked = merged.select("query_id", F.posexplode(others).alias("place", "x"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), "x.vec_id", (-F.col("x.far")).alias("score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by id."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
