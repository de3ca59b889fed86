"""Names the language of whole texts with string kernels.

Two texts are as similar as the share of runs of two to four bytes that both have (a blended spectrum
kernel on presence, scaled to 1 for equal texts). A few texts of the sample serve as landmarks; the
similarities with them, made independent of each other (Nyström), are the features of one ridge regression
for each language against the rest. All of this is linear in the presence of a run, so it folds into one
matrix, and a batch of texts is scored by one matrix product.

Learning uses at most PER_LANGUAGE texts of each language and LONGEST characters of each. Cases: a text
that is null or has no letter is `und` with score 0; so is every text if no row has a language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelreach.llm.samples import held_out, labelled_sample
from panelreach.llm.words import PIECE, slices, text_bytes
from panelreach.sources.tables import table_path

UNKNOWN = "und"
PER_LANGUAGE = 300
LONGEST = 2000
LANDMARKS = 128
RIDGE = 1e-3
LENGTHS = (2, 3, 4)
CODE_BITS = 18
TEXTS_AT_ONCE = 256

#: Letters in lower case and bytes of other scripts stay; everything else is a space.
_FOLD = np.array([ord(chr(k).lower()) if chr(k).isalpha() or k > 127 else 32 for k in range(256)], np.uint32)
_FOLD[128:] = np.arange(128, 256)


def _codes(data: np.ndarray, length: int) -> np.ndarray:
    """A number below 2**CODE_BITS for the run of bytes that starts at each place."""
    symbols = _FOLD[data]
    n = max(0, len(symbols) - length + 1)
    run = np.zeros(n, np.uint32)
    for k in range(length):
        run = (run << np.uint32(8)) | symbols[k : k + n]
    return ((run ^ np.uint32(length)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - CODE_BITS)


def presence(data: np.ndarray, bounds: np.ndarray, column_of: np.ndarray, columns: int) -> np.ndarray:
    """Which runs each text has, for those with a column; column_of gives `columns` for the others."""
    texts = len(bounds) - 1
    out = np.zeros((texts, columns + 1), np.uint8)
    flat = out.reshape(-1)
    longest = max(LENGTHS)
    for low in range(0, len(data), PIECE):
        piece = data[low : low + PIECE + longest - 1]
        text = np.repeat(np.arange(texts), np.diff(np.clip(bounds, low, low + len(piece))))
        for length in LENGTHS:
            column = column_of[_codes(piece, length)]
            ends = bounds[1:-1] - low
            for back in range(1, length):
                at = ends - back
                column[at[(at >= 0) & (at < len(column))]] = columns
            flat[text[: len(column)] * (columns + 1) + column] = 1
    return out[:, :columns]


@dataclass
class LanguageModel:
    languages: list[str]
    column_of: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def scores(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For each text and language, about 1 if it is that language and -1 if not."""
        runs = presence(data, bounds, self.column_of, len(self.weights)).astype(np.float32)
        return runs @ self.weights / np.sqrt(np.maximum(runs.sum(1), 1))[:, None] + self.offset


def fit(sample: pa.Table) -> LanguageModel | None:
    """sample: text, lang. None if it is empty."""
    if not sample.num_rows:
        return None
    languages = sorted(set(sample.column("lang").to_pylist()))
    data, bounds = text_bytes(sample.column("text").combine_chunks())
    # Rows come in random order, so the first of each language are a random choice.
    labels = np.array([languages.index(x) for x in sample.column("lang").to_pylist()])
    each = max(1, LANDMARKS // len(languages))
    landmarks = np.sort(np.concatenate([np.flatnonzero(labels == k)[:each] for k in range(len(languages))]))
    used = np.zeros(1 << CODE_BITS, bool)
    for k in landmarks:
        for length in LENGTHS:
            used[_codes(data[bounds[k] : bounds[k + 1]], length)] = True
    columns = int(used.sum())
    column_of = np.full(1 << CODE_BITS, columns, np.int32)
    column_of[used] = np.arange(columns)
    runs = presence(data, bounds, column_of, columns).astype(np.float32)
    runs /= np.sqrt(np.maximum(runs.sum(1), 1))[:, None]
    marks = runs[landmarks]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    real = values > 1e-6 * values.max()
    independent = vectors[:, real] / np.sqrt(values[real])
    features = (runs @ marks.T) @ independent
    targets = np.where(labels[:, None] == np.arange(len(languages)), 1.0, -1.0)
    weight = 1 / np.bincount(labels)[labels]
    centre, offset = weight @ features / weight.sum(), weight @ targets / weight.sum()
    moved = features - centre
    scaled = moved * weight[:, None]
    ridge = np.linalg.solve(scaled.T @ moved + RIDGE * np.eye(moved.shape[1]), scaled.T @ (targets - offset))
    return LanguageModel(languages, column_of, (marks.T @ (independent @ ridge)).astype(np.float32), (offset - centre @ ridge).astype(np.float32))


def _predict(model: LanguageModel | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                for low in range(0, part.num_rows, TEXTS_AT_ONCE):
                    rows = part.slice(low, TEXTS_AT_ONCE)
                    names, score = np.full(rows.num_rows, UNKNOWN, object), np.zeros(rows.num_rows)
                    if model:
                        scores = model.scores(*text_bytes(rows.column("text")))
                        known = rows.column("letters").to_numpy(zero_copy_only=False).astype(bool)
                        best = scores.argmax(1)
                        names[known] = np.array(model.languages, object)[best[known]]
                        score[known] = np.clip((scores.max(1)[known] + 1) / 2, 0, 1)
                    yield pa.RecordBatch.from_arrays(
                        [*(rows.column(c) for c in rows.schema.names if c != "letters"), pa.array(names, pa.string()), pa.array(score)],
                        [*(c for c in rows.schema.names if c != "letters"), "lang_pred", "lang_score"],
                    )

    return run


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id and text of every row, with lang_pred (a learnt language or `und`) and lang_score from 0 to 1."""
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    rows = rows.withColumn("letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    return rows.mapInArrow(_predict(model), StructType([docs.schema["doc_id"]]).add("text", "string").add("lang_pred", "string").add("lang_score", "double"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from two thirds of those with a known one."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    fold = held_out(3, 1)
    model = fit(labelled_sample(docs.where(~fold).select("doc_id", "text", "lang"), "lang", PER_LANGUAGE, LONGEST))
    return identify(docs, model).select("doc_id", fold.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
