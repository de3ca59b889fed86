"""Scores whole texts for toxicity with a small convolutional network, trained in numpy.

Words are hashed to BUCKETS embeddings. Filters over one, two and three words in a row run over the whole
text, the strongest answer of each is kept, and a logistic unit weighs them. The first number of each
embedding starts from how much oftener toxic texts hold the word; the others start at random.

Learning reads every labelled text as a whole. Tasks train copies of the network on groups of up to
TEXTS_A_GROUP texts, each from the same start, and the mean of their changes makes the next start. A task holds one
group at a time, and only counts and sums of the network's own size reach Spark's driver.

Scores are chances: the network's output is calibrated on all labelled texts, each scored by a network that was
not fitted to it. Each language gets a threshold of its own from the same scores; a language with fewer than
LEAST_TOXIC toxic texts has DEFAULT_THRESHOLD.

Cases: null and empty texts get the score of a text in which no filter answers; if only one label is known, all
scores are its value, and without labels 0. Rows without a label, text or doc_id aren't learnt from.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelreach.llm.samples import held_out
from panelreach.llm.words import hash_words, slices, text_bytes
from panelreach.session import intermediates, materialize
from panelreach.sources.tables import table_path

BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
PASSES = 6
#: Passes over a group of texts before the networks of all groups are brought together.
PASSES_APART = 3
TEXTS_A_GROUP = 20_000
WORDS_A_GROUP = 1 << 24
#: Texts of the rarer label in two steps of the training.
TEXTS_AT_ONCE = 32
FOLDS = 4
WORDS_AT_ONCE = 1 << 16
DEFAULT_THRESHOLD = 0.3
LEAST_TOXIC = 20
#: Sums travel in parts of this many numbers, and changes of the network in whole units of 1 / UNIT, which add up exactly.
PART = 1 << 16
UNIT = 1 << 20
#: Logits are counted in steps of 1 / STEPS.
STEPS = 100


def word_numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """An embedding's number for every word, with as many blanks after each text as filters reach; where texts start."""
    hashes, first = hash_words(*text_bytes(column), lower=True, marks=True)
    blanks = max(WIDTHS) - 1
    out = np.full(len(hashes) + blanks * (len(first) - 1), BUCKETS, np.int32)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    out[np.arange(len(hashes)) + blanks * text] = hashes >> np.uint64(64 - BUCKET_BITS)
    return out, first + blanks * np.arange(len(first))


@dataclass
class ToxicityModel:
    words: np.ndarray
    filters: np.ndarray
    shift: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    level: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)

    def answers(self, numbers: np.ndarray) -> np.ndarray:
        """Every filter at every word; the last words only serve the filters that start before them."""
        n = len(numbers) - max(WIDTHS) + 1
        vectors = self.words[numbers]
        return np.hstack([vectors[k : k + n] for k in range(max(WIDTHS))]) @ self.filters + self.shift

    def strongest(self, numbers: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The largest answer of each filter in each text, at least 0; long texts go through in pieces."""
        best = np.zeros((len(first) - 1, self.filters.shape[1]), np.float32)
        blanks = max(WIDTHS) - 1
        for low in range(0, len(numbers) - blanks, WORDS_AT_ONCE):
            answers = self.answers(numbers[low : low + WORDS_AT_ONCE + blanks])
            answers[numbers[low : low + len(answers)] == BUCKETS] = 0
            text = np.arange(np.searchsorted(first, low, "right") - 1, np.searchsorted(first, low + len(answers), "left"))
            best[text] = np.maximum(best[text], np.maximum.reduceat(answers, np.maximum(first[text] - low, 0)))
        return best

    def logits(self, numbers: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self.strongest(numbers, first) @ self.weights + self.bias

    def scores(self, numbers: np.ndarray, first: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.logits(numbers, first).astype(np.float64) + self.level, -30, 30)))


    def flat(self) -> np.ndarray:
        """All numbers that training changes, in one row."""
        return np.concatenate([self.words.ravel(), self.filters.ravel(), self.shift, self.weights, [self.bias]], dtype=np.float32)

    def moved(self, changes: Iterable[tuple[int, np.ndarray]] = ()) -> ToxicityModel:
        """A copy with changes added to its flat numbers, each from a place on."""
        flat = self.flat()
        for at, change in changes:
            flat[at : at + len(change)] += change
        sizes = [self.words.size, self.filters.size, self.shift.size, self.weights.size]
        words, filters, shift, weights, bias = np.split(flat, np.cumsum(sizes))
        return ToxicityModel(words.reshape(self.words.shape), filters.reshape(self.filters.shape), shift, weights, float(bias[0]))


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as word numbers of three bytes."""
    for batch in batches:
        for part in slices(batch):
            numbers, first = word_numbers(part.column("text"))
            data = np.ascontiguousarray(numbers.astype("<i4").view(np.uint8).reshape(-1, 4)[:, :3])
            words = pa.Array.from_buffers(pa.large_binary(), part.num_rows, [None, pa.py_buffer(3 * first.astype(np.int64)), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("lang"), words.cast(pa.binary())], ["doc_id", "lang", "words"])


def _unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """What word_numbers gave for these texts."""
    data, bounds = text_bytes(column.cast(pa.large_binary()).view(pa.large_string()))
    numbers = np.zeros((len(data) // 3, 4), np.uint8)
    numbers[:, :3] = data.reshape(-1, 3)
    return numbers.view("<i4").ravel(), bounds // 3


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """A bounded number of texts at a time: word numbers, where texts start, labels."""
    def joined_up() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        out = np.concatenate(texts), np.cumsum([0, *map(len, texts)]), np.array(labels)
        texts.clear()
        labels.clear()
        return out

    texts, labels, words = [], [], 0
    for batch in batches:
        joined, first = _unpacked(batch.column("words"))
        for a, b, toxic in zip(first[:-1], first[1:], batch.column("toxic").to_pylist(), strict=True):
            if texts and (len(texts) == TEXTS_A_GROUP or words + b - a > WORDS_A_GROUP):
                yield joined_up()
                words = 0
            texts.append(joined[a:b])
            labels.append(toxic)
            words += b - a
    if texts:
        yield joined_up()


def _in_parts(sums: np.ndarray) -> Iterator[pa.RecordBatch]:
    for part, low in enumerate(range(0, len(sums), PART)):
        own = sums[low : low + PART]
        if own.any():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([own.tobytes()], pa.binary())], ["part", "sums"])


def _added_up(unit: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, own in zip(batch.column("part").to_pylist(), batch.column("sums"), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(own.as_buffer(), np.int64)
        for part, own in sums.items():
            own = (own / unit).astype(np.float32) if unit else own
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([own.tobytes()], pa.binary())], ["part", "sums"])

    return run


def _total(rows: DataFrame, sums_of_task, unit: int | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """The sum of the rows of whole numbers that sums_of_task makes of each task's rows: parts other than 0 and their places.

    With a unit, sums are counted in it and come as single-precision numbers. Few parts travel in one task's result and
    only parts are handed on, so that Spark's driver holds no further copies of a sum as large as the network.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _in_parts(sums_of_task(batches))

    schema = "part int, sums binary"
    parts = rows.select("words", "toxic").mapInArrow(run, schema).repartition(math.ceil(BUCKETS * SIZE / PART), "part")
    for batch in parts.mapInArrow(_added_up(unit), schema).toArrow().to_batches():
        for part, own in zip(batch.column("part").to_pylist(), batch.column("sums"), strict=True):
            yield part * PART, np.frombuffer(own.as_buffer(), np.float32 if unit else np.int64)


def _texts_with_word(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """For each label the texts that hold each word, and after that the number of its texts."""
    counts = np.zeros((2, BUCKETS + 2), np.int64)
    for batch in batches:
        joined, first = _unpacked(batch.column("words"))
        for a, b, toxic in zip(first[:-1], first[1:], batch.column("toxic").to_pylist(), strict=True):
            counts[int(toxic), np.unique(joined[a:b])] += 1
            counts[int(toxic), -1] += 1
    return counts.ravel()


def _blank_model(texts: np.ndarray, share: float, rng: np.random.Generator) -> ToxicityModel:
    prior = 10
    words = rng.normal(0, 0.1, (BUCKETS + 1, SIZE)).astype(np.float32)
    words[:, 0] = np.log((texts[1] + prior * share) / (texts.sum(0) + prior) / share)
    words[BUCKETS] = 0
    filters = rng.normal(0, 0.1, (max(WIDTHS) * SIZE, len(WIDTHS) * FILTERS)).astype(np.float32)
    for k, width in enumerate(WIDTHS):
        own = slice(k * FILTERS, (k + 1) * FILTERS)
        filters[width * SIZE :, own] = 0
        filters[: width * SIZE : SIZE, own] += 1 / width
    return ToxicityModel(words, filters, np.zeros(filters.shape[1], np.float32), np.full(filters.shape[1], 0.1, np.float32), -1.0)


def _train(model: ToxicityModel, numbers: np.ndarray, first: np.ndarray, toxic: np.ndarray, share: float, turns: range, rng: np.random.Generator) -> None:
    """Stochastic gradient descent; only the words at which a filter answers strongest take part in a step.

    Both labels weigh the same. A step has as many texts as hold TEXTS_AT_ONCE / 2 of the rarer label on average.
    """
    allowed = model.filters != 0
    reach, units, step = max(WIDTHS), np.arange(len(model.shift)), 0.5
    even = np.where(toxic, 0.5 / share, 0.5 / (1 - share))
    at_once = math.ceil(TEXTS_AT_ONCE / 2 / min(share, 1 - share))
    words = model.words.reshape(-1)
    for turn in turns:
        order, rate = rng.permutation(len(toxic)), step / (1 + turn)
        for low in range(0, len(order), at_once):
            rows = order[low : low + at_once]
            best, at = np.zeros((len(rows), len(units)), np.float32), np.zeros((len(rows), len(units)), np.int64)
            filters = np.ascontiguousarray(model.filters.T)
            for k, (a, b) in enumerate(zip(first[rows], first[rows + 1], strict=True)):
                if b - a >= reach:
                    vectors = model.words.take(numbers[a:b], 0)
                    answers = filters @ sliding_window_view(vectors.reshape(-1), reach * SIZE)[::SIZE].T
                    at[k] = answers.argmax(1)
                    best[k] = np.maximum(answers[units, at[k]] + model.shift, 0)
            error = (1 / (1 + np.exp(-np.clip(best @ model.weights + model.bias, -30, 30))) - toxic[rows]) * even[rows] / at_once
            back = (error[:, None] * model.weights * (best > 0)).astype(np.float32)
            text, unit = np.nonzero(back)
            seen = numbers[(first[rows[text]] + at[text, unit])[:, None] + np.arange(reach)]
            pull = back[text, unit][:, None]
            inputs = np.zeros((len(rows), len(units), reach * SIZE), np.float32)
            inputs[text, unit] = model.words[seen].reshape(len(text), reach * SIZE) * pull
            into = (-rate * pull * filters[unit]).reshape(-1, SIZE)
            np.add.at(words, (seen.reshape(-1, 1) * SIZE + np.arange(SIZE)).ravel(), into.ravel())
            model.words[BUCKETS] = 0
            model.filters -= rate * (inputs.sum(0).T + 1e-3 * model.filters) * allowed
            model.shift -= rate * back.sum(0)
            model.weights -= (rate * (error @ best + 1e-3 * model.weights)).astype(np.float32)
            model.bias -= rate * error.sum()


def _changes(start: ToxicityModel, share: float, turns: range, seed: int):
    """What training on each group of a task changes, times its texts, added up."""
    def run(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        before = start.flat()
        total = np.zeros(len(before), np.int64)
        for numbers, first, toxic in _groups(batches):
            model = start.moved()
            _train(model, numbers, first, toxic, share, turns, np.random.default_rng((seed, turns.start)))
            total += np.rint((model.flat() - before) * (UNIT * len(toxic))).astype(np.int64)
        return total

    return run


def _trained(rows: DataFrame, seed: int) -> ToxicityModel | None:
    """A network fitted to all rows (words, toxic); none if they don't hold both labels."""
    counts = np.zeros((2, BUCKETS + 2), np.int64)
    for at, own in _total(rows, _texts_with_word):
        counts.reshape(-1)[at : at + len(own)] = own
    clean, toxic = counts[:, -1].tolist()
    if not clean or not toxic:
        return None
    share = toxic / (clean + toxic)
    model = _blank_model(counts[:, :-1], share, np.random.default_rng(seed))
    for low in range(0, PASSES, PASSES_APART):
        turns = range(low, min(PASSES, low + PASSES_APART))
        model = model.moved(_total(rows, _changes(model, share, turns, seed), UNIT * (clean + toxic)))
    return model


def _calibration(logits: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and level of a logistic curve, by Newton's steps with a light pull towards a slope of 1."""
    x, at = np.stack([logits, np.ones_like(logits)], 1), np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (weight * (p - toxic)) + np.array([at[0] - 1, 0])
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag([1, 1e-6])
        at -= np.linalg.solve(bend, slope)
    return float(max(at[0], 1e-3)), float(at[1])


def _best_threshold(scores: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> float:
    """The score from which on calling texts toxic has the best balance of precision and recall (F1)."""
    order = np.argsort(-scores)
    hits, called = np.cumsum((weight * toxic)[order]), np.cumsum(weight[order])
    return float(scores[order][np.argmax(2 * hits / (called + (weight * toxic).sum()))])


def _logits(model: ToxicityModel | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = model.logits(*_unpacked(batch.column("words"))) if model else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("toxic"), pa.array(logits.astype(np.float64))], ["lang", "toxic", "logit"])

    return run


def _fold_steps(rows: DataFrame, grouped: DataFrame, fold: int, seed: int) -> DataFrame:
    """Texts of a fold by language and logit, by a network that was fitted to the other folds and isn't kept."""
    model = _trained(grouped.where(F.col("fold") != fold), seed)
    logits = rows.where(F.col("fold") == fold).select("lang", "toxic", "words").mapInArrow(_logits(model), "lang string, toxic boolean, logit double")
    step = F.floor(F.greatest(F.lit(-30), F.least(F.lit(30), "logit")) * STEPS).alias("step")
    return materialize(logits.groupBy("lang", step).agg(F.count("*").alias("texts"), F.count_if("toxic").alias("toxic")))


def fit(docs: DataFrame, labels: DataFrame, seed: int = 5) -> ToxicityModel | float:
    """Learns from every text of docs (doc_id, text, lang) with a label in labels (doc_id, toxic).

    A single number if the labels of these texts aren't of both kinds.
    """
    docs = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    labels = labels.where("toxic is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("boolean").alias("toxic"))
    fold = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(FOLDS)).cast("int").alias("fold")
    with intermediates(docs.sparkSession):
        # Both sides are always shuffled by id: a group of texts is then a mix of all, however the files are ordered.
        rows = materialize(docs.mapInArrow(_numbered, "doc_id long, lang string, words binary").join(labels.hint("merge"), "doc_id").select("lang", "words", "toxic", fold))
        sizes = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
        if len(sizes) < 2:
            return float(True in sizes)
        # Enough texts for a group in each task, and not more tasks than the cores need: each sends a whole network's changes.
        tasks = min(math.ceil(sum(sizes.values()) / TEXTS_A_GROUP), 4 * docs.sparkSession.sparkContext.defaultParallelism)
        grouped = rows.coalesce(tasks)
        # Few texts make few tasks, so two networks are trained side by side; more would only fill the memory of Spark's driver.
        with ThreadPoolExecutor(2) as pool:
            folds = [pool.submit(copy_context().run, _fold_steps, rows, grouped, k, seed) for k in range(FOLDS)]
            model = pool.submit(_trained, grouped, seed).result()
            steps = reduce(DataFrame.unionByName, [fold.result() for fold in folds])
        counted = steps.groupBy("lang", "step").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        whole = counted.groupBy("step").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")).orderBy("step").toArrow()
        known = counted.where("lang <> ''").groupBy("lang").agg(F.sum("toxic").alias("all")).where(F.col("all") >= LEAST_TOXIC)
        languages = counted.join(known, "lang").select("lang", "step", "texts", "toxic").orderBy("lang", "step").toArrow()
    logit, texts, toxic = (whole.column(n).to_numpy().astype(np.float64) for n in ("step", "texts", "toxic"))
    model.slope, model.level = _calibration(logit / STEPS, toxic / texts, texts)
    lang = np.array(languages.column("lang").to_pylist(), object)
    logit, texts, toxic = (languages.column(n).to_numpy().astype(np.float64) for n in ("step", "texts", "toxic"))
    scores = 1 / (1 + np.exp(-np.clip(model.slope * logit / STEPS + model.level, -30, 30)))
    for language in sorted(set(lang)):
        own = lang == language
        model.thresholds[language] = _best_threshold(scores[own], toxic[own] / texts[own], texts[own])
    return model


def _score(model: ToxicityModel | float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                scores = model.scores(*word_numbers(part.column("text"))) if isinstance(model, ToxicityModel) else np.full(part.num_rows, model)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("lang"), pa.array(scores)], ["doc_id", "lang", "score"])

    return run


def score(docs: DataFrame, model: ToxicityModel | float) -> DataFrame:
    """One row for each row of docs (doc_id, text, lang): doc_id, score, threshold of its language, flagged.

    lang only chooses the threshold.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    scored = rows.mapInArrow(_score(model), "doc_id long, lang string, score double")
    known = model.thresholds if isinstance(model, ToxicityModel) else {}
    threshold = F.lit(DEFAULT_THRESHOLD)
    for language, value in sorted(known.items()):
        threshold = F.when(F.col("lang") == language, F.lit(value)).otherwise(threshold)
    return scored.select("doc_id", "score", threshold.alias("threshold"), (F.col("score") >= threshold).alias("flagged"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is toxic, learnt from three quarters of those with a label."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels")).where("doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    fold = held_out(4, 2)
    scored = score(docs, fit(docs.where(~fold), labels))
    return scored.select("doc_id", fold.alias("held_out"), "score", (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"), "threshold", "flagged")
