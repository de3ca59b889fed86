"""Tokens per section of a document, from encoding the whole document once.

Encoding sections one by one gives other tokens at their edges than the document has. Here the whole text is
encoded, every token keeps its place in the text, and the places are joined with those of the sections. A
token that crosses an edge is given out by a rule:

- FIRST: to the section that holds the token's first byte;
- MOST: to the section that holds most of its bytes, the earlier one if two hold as many;
- SHARE: to each section by its share of the token's bytes.

So under every rule the sections of a document that cover it add up to the document's tokens.

Cases: a null or empty text has no section and no tokens. Stretches that no section covers keep their tokens
to themselves. Sections must not overlap.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelreach.llm.pieces import tokenizer_file
from panelreach.llm.words import slices
from panelreach.sources.tables import table_path

FIRST, MOST, SHARE = "first", "most", "share"
RANKS = "byte_bpe_multi_50k.tiktoken"
#: How the vocabulary's texts are cut before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def _encoder(ranks: bytes):
    """The encoder and the number of bytes of each token; made once in a Python worker."""
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    sizes = np.zeros(max(merges.values()) + 1, np.int64)
    for token, rank in merges.items():
        sizes[rank] = len(token)
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={}), sizes


def attribute(token_ends: np.ndarray, starts: np.ndarray, ends: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section; all places are bytes of one text, sections are in order."""
    token_starts = np.concatenate(([0], token_ends[:-1])).astype(np.int64)
    if rule == FIRST:
        return (np.searchsorted(token_starts, ends) - np.searchsorted(token_starts, starts)).astype(float)
    out = np.zeros(len(starts))
    # The sections that each token meets: first to last.
    low, high = np.searchsorted(ends, token_starts, "right"), np.searchsorted(starts, token_ends, "left")
    met = np.maximum(high - low, 0)
    token = np.repeat(np.arange(len(token_ends)), met)
    section = np.arange(met.sum()) - np.repeat(np.cumsum(met) - met, met) + np.repeat(low, met)
    part = np.minimum(token_ends[token], ends[section]) - np.maximum(token_starts[token], starts[section])
    if rule == SHARE:
        np.add.at(out, section, part / (token_ends - token_starts)[token])
    else:
        order = np.lexsort((section, -part, token))
        order = order[part[order] > 0]
        best = order[np.concatenate(([True], np.diff(token[order]) > 0))] if len(order) else order
        np.add.at(out, section[best], 1)
    return out


def _line_edges(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Every line with its line feed."""
    ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 10) + 1
    ends = ends if len(ends) and ends[-1] == len(data) else np.append(ends, len(data))
    return np.concatenate(([0], ends[:-1])), ends


def _given_edges(data: bytes, sections: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Places in characters as places in bytes."""
    starts_of = np.append(np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80), len(data))
    places = np.array([(s["start"], s["end"]) for s in sections], np.int64).reshape(-1, 2).clip(0, len(starts_of) - 1)
    return starts_of[places[:, 0]], starts_of[places[:, 1]]


def _count(ranks: bytes, rule: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sizes = _encoder(ranks)
        for batch in batches:
            for part in slices(batch, size=1 << 20):
                rows, names, counts = [], [], []
                given = part.column("sections").to_pylist()
                for row, (text, sections) in enumerate(zip(part.column("text").to_pylist(), given, strict=True)):
                    if not text:
                        continue
                    data = text.encode()
                    sections = None if sections is None else sorted(sections, key=lambda s: s["start"])
                    starts, ends = _line_edges(data) if sections is None else _given_edges(data, sections)
                    found = attribute(np.cumsum(sizes[encoder.encode_ordinary(text)]), starts, ends, rule)
                    rows += [row] * len(found)
                    names += range(len(found)) if sections is None else [s["section"] for s in sections]
                    counts.append(found)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(map(str, names), pa.string()), pa.array(np.concatenate([np.zeros(0), *counts]))],
                    ["doc_id", "section", "n_tokens"],
                )

    return run


def section_tokens(docs: DataFrame, ranks: bytes, rule: str = FIRST) -> DataFrame:
    """One row for each section of docs (doc_id, text, sections): doc_id, section, n_tokens.

    sections lists (section, start, end) in characters; without that column, or where it is null, the lines of
    the text are its sections, numbered from 0.
    """
    kind = "array<struct<section:string,start:int,end:int>>"
    sections = F.col("sections").cast(kind) if "sections" in docs.columns else F.lit(None).cast(kind)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), sections.alias("sections"))
    return rows.mapInArrow(_count(ranks, rule), "doc_id long, section string, n_tokens double")


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokens of every line of every document."""
    counted = section_tokens(spark.read.parquet(table_path(data_dir, "documents")), tokenizer_file(RANKS))
    return counted.select("doc_id", F.col("section").cast("int").alias("line"), F.col("n_tokens").cast("long").alias("n_tokens"))
