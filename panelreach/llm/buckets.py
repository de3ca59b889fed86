"""Exchange of packed numbers: many small facts travel as a few binary rows for each hash bucket.

A row for each word of a corpus would cost Spark tens of bytes and a microsecond apiece. Here a task
packs what it has for one bucket into one row of plain arrays, and each bucket is one group of the
next step. Buckets follow the size of the corpus, so a group's memory stays the same as data grows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_BYTES = 32 << 20


def bucket_count(docs: DataFrame, text: str = "text", least: int = 64) -> int:
    """One bucket for every 32 MB of text, and at least `least`."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(least, total // BUCKET_BYTES)


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """From the upper 32 bits of the hash, so that the lower ones still tell hashes of a bucket apart."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def pack(bucket: np.ndarray, buckets: int, **columns: np.ndarray) -> dict[str, list[bytes]]:
    """Each column's values as one byte string for each bucket, in the order in which they came."""
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=bucket.dtype))
    out = {}
    for name, values in columns.items():
        data, wide = values[order].tobytes(), values.itemsize
        out[name] = [data[a * wide : b * wide] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return out


def unpack(table: pa.Table | pa.RecordBatch, name: str, kind) -> np.ndarray:
    """All values of a packed column."""
    return np.frombuffer(b"".join(x for x in table.column(name).to_pylist() if x), kind)
