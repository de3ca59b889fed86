"""Hashes of the words of many texts at once, straight from Arrow's buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Texts are never turned into Python strings; every step is one numpy pass over a piece of the
batch, so memory is bounded by the piece and not by the longest text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_MARKS = np.array([k < 128 and not chr(k).isalnum() for k in range(256)])
_BYTES = np.random.default_rng(20).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = (_powers(b, PIECE) for b in (_BASE, pow(_BASE, -1, 2**64)))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text starts (one more entry at the end)."""
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds.astype(np.int64) - bounds[0]


def blanks(data: np.ndarray) -> np.ndarray:
    """Which bytes part words."""
    return _SPACE[data]


def _unspaced(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every character of scripts without spaces: Chinese, Japanese, Thai, Lao, Burmese, Khmer."""
    lead = np.flatnonzero(data >= 0xE0)
    first, second = data[lead], data[np.minimum(lead + 1, len(data) - 1)]
    three = (first >= 0xE3) & (first <= 0xE9) | (first == 0xE0) & (second >= 0xB8) & (second <= 0xBB)
    three |= (first == 0xE1) & ((second <= 0x82) | (second == 0x9E) | (second == 0x9F)) | (first == 0xEF) & (second >= 0xA4) & (second <= 0xAB)
    four = (first == 0xF0) & (second >= 0xA0) & (second <= 0xB3)
    starts = lead[three | four]
    return starts, starts + np.where(four[three | four], 4, 3)


def word_spans(data: np.ndarray, bounds: np.ndarray, marks: bool = False, unspaced: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; a text's end also ends its last word.

    marks: ASCII punctuation parts words too. unspaced: every character of scripts without spaces is a word.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    letter = ~(_MARKS if marks else _SPACE)[data]
    edge = np.ones(len(data) + 1, bool)
    np.not_equal(letter[1:], letter[:-1], out=edge[1:-1])
    edge[bounds] = True
    if unspaced:
        for places in _unspaced(data):
            edge[places] = True
    return np.flatnonzero(edge[:-1] & letter), np.flatnonzero(edge[1:] & letter) + 1


def hash_words(data: np.ndarray, bounds: np.ndarray, lower: bool = False, marks: bool = False, unspaced: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every word, and the number of the first word of each text (one more at the end).

    lower: A to Z count as a to z. marks and unspaced: as in word_spans.
    """
    starts, ends = word_spans(data, bounds, marks, unspaced)
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + PIECE, "right")))
        piece = data[low : ends[to - 1]]
        up, down = (_UP, _DOWN) if len(piece) <= PIECE else (_powers(_BASE, len(piece)), _powers(pow(_BASE, -1, 2**64), 1))
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTES[_LOWER[piece] if lower else piece] * up[: len(piece)], out=total[1:])
        first = starts[at:to] - low
        out[at:to] = (total[ends[at:to] - low] - total[first]) * down[first]
        at = to
    return mix(out + (ends - starts).astype(np.uint64)), np.searchsorted(starts, bounds).astype(np.int64)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of `size` words; runs may cross texts, which the caller leaves out."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    if size <= 8:
        total = np.zeros(n, np.uint64)
        for k, c in enumerate(_powers(_BASE, size)):
            total += hashes[k : k + n] * c
        return mix(total)
    # Doubling: runs of 1, 2, 4, ... words are put together into runs of the size asked for.
    part, width, done, covered = hashes, 1, None, 0
    while True:
        if size & width:
            done = part if done is None else (done[: len(part) - covered] if covered else done)[: max(0, len(part) - covered)] * np.uint64(_BASE) + part[covered:]
            covered += width
        if covered == size:
            return mix(done[:n])
        part = mix(part[:-width] * np.uint64(_BASE) + part[width:])
        width *= 2


def inside(first: np.ndarray, size: int) -> np.ndarray:
    """Numbers of the words at which a run of `size` words of one text starts."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    skipped = np.repeat(first[:-1] - np.concatenate(([0], np.cumsum(counts)[:-1])), counts)
    return np.arange(counts.sum()) + skipped


def slices(batch: pa.RecordBatch, column: str = "text", size: int = 4 * PIECE):
    """The batch in parts whose texts hold about `size` bytes; a longer text is a part of its own."""
    if not batch.num_rows:
        return
    _, bounds = text_bytes(batch.column(column))
    cuts = np.flatnonzero(np.diff(bounds[1:] // size)) + 1
    for low, high in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        yield batch.slice(low, high - low)
