"""SentencePiece encoding and decoding as the shortest path through a weighted transducer.

The transducer is compiled from a model file: its first part writes the marker for spaces and puts one in
front of the text; its second reads pieces, or the bytes of a character that no piece has. Composed with a
text it is a lattice of pieces from one place to another. The path with the least total cost (the tropical
semiring) is the encoding.

For a unigram model a piece costs its negative score. Costs are added in double precision, so where two paths
differ by rounding only, the cheaper one is taken even if single precision would prefer the other. A byte-pair
model has no costs that add up: its merges decide which pieces may follow each other. There, going from one piece
to the next costs nothing if merging the two pieces' characters gives exactly these two, and is impossible
otherwise; one path is left.

In most models no piece goes on past the end of a word, and none holds letters and other characters. Then the text
is parted there, and each part is encoded by itself and remembered.

Cases: null and empty texts have no pieces. Text that holds the space marker itself is decoded with a space.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelreach.llm.words import slices
from panelreach.sources.tables import table_path

MARK = "▁"
MODEL = "piece_bpe_32k.model"
REMEMBERED = 500_000
#: Ways to part a text where no piece goes on: letters from other characters, or only words. The first that cuts no piece counts.
_DIGITS = r"\d_²³¹¼-¾"
_LETTERS, _OTHERS = rf"[^\W{_DIGITS}]+", rf"(?:[^\w{MARK}]|[{_DIGITS}])+"
_PARTS = [re.compile(x) for x in (f"{MARK}*(?:{_LETTERS}|{_OTHERS})|{MARK}+", f"{MARK}*[^{MARK}]+|{MARK}+")]


class PieceCoder:
    """One model's transducer."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules, kinds = spec.normalizer_spec, sentencepiece_model_pb2.ModelProto.SentencePiece
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models that keep characters as they are can be compiled")
        self.prefix = MARK if rules.add_dummy_prefix else ""
        self.merges = spec.trainer_spec.model_type == 2
        self.numbers: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.output: list[bytes] = []
        self.bytes = [0] * 256
        self.unknown = 0
        for number, piece in enumerate(spec.pieces):
            self.output.append(piece.piece.replace(MARK, " ").encode())
            if piece.type in (kinds.NORMAL, kinds.USER_DEFINED):
                self.numbers[piece.piece], self.scores[piece.piece] = number, piece.score
            elif piece.type == kinds.BYTE:
                self.bytes[int(piece.piece[3:5], 16)] = number
                self.output[-1] = bytes([int(piece.piece[3:5], 16)])
            else:
                self.output[-1] = b""
                self.unknown = number if piece.type == kinds.UNKNOWN else self.unknown
        self.falls_back = all(self.bytes)
        #: Cost of a character without a piece of its own in a unigram model: ten more than the dearest piece.
        self.stray = 10.0 - min(self.scores.values(), default=0.0)
        self.longest = max(map(len, self.numbers), default=1)
        self.parts = next((p for p in _PARTS if all(len(p.findall(piece)) == 1 for piece in self.numbers)), None)
        #: Parts met lately, and those met before them; frequent ones move over when the older half is dropped.
        self.words: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}
        self.ranks = {piece: -score for piece, score in self.scores.items() if len(piece) > 1}
        self.last: dict[str, tuple[float, str, str]] = {}
        if self.merges:
            self.last = {piece: merge for piece in self.scores if (merge := self.last_merge(piece))}
        #: The length of the longest piece for each four characters that pieces start with.
        self.reach: dict[str, int] = {}
        for piece in self.last:
            self.reach[piece[:4]] = max(len(piece), self.reach.get(piece[:4], 3))
        self.may_follow = lru_cache(REMEMBERED // 2)(self.may_follow)

    def last_merge(self, piece: str) -> tuple[float, str, str] | None:
        """When merging neighbours, best first, gives this piece, and from which two; None if it never does."""
        parts, ranks = list(piece), self.ranks
        rank, left, right = -1.0, piece, piece
        while len(parts) > 1:
            rank, best = min((ranks.get(parts[k] + parts[k + 1], np.inf), k) for k in range(len(parts) - 1))
            if rank == np.inf:
                return None
            left, right = parts[best : best + 2]
            parts[best : best + 2] = [left + right]
        return rank, left, right

    def may_follow(self, left: str, right: str) -> bool:
        """Whether merging leaves the border between two pieces alone, seen backwards from the last merge."""
        ranks, merges, limit = self.ranks, self.last, np.inf
        while True:
            if ranks.get(left + right, np.inf) < limit:
                return False
            (a, _, inner), (b, outer, _) = merges[left], merges[right]
            if a < 0 and b < 0:
                return True
            # Of equal merges the one on the left comes first.
            if a > b:
                limit, left = a, inner
            else:
                limit, right = b + 0.5, outer

    def only_path(self, text: str) -> list[str]:
        """The one way through a byte-pair lattice: longest pieces first, and back where none may follow."""
        scores, last, may_follow, longest, size = self.scores, self.last, self.may_follow, self.reach, len(text)
        path, at, reach, before, closed = [], 0, self.longest, None, set()
        while at < size:
            for end in range(min(size, at + min(reach, longest.get(text[at : at + 4], 3))), at, -1):
                piece = text[at:end]
                if piece in last and end not in closed and (before is None or may_follow(before, piece)):
                    break
            else:
                if text[at] in scores:
                    closed.add(at)
                    piece = path.pop()
                    at, reach = at - len(piece), len(piece) - 1
                    before = path[-1] if path and path[-1] in last else None
                    continue
                piece, end = text[at], at + 1  # no piece has this character
            path.append(piece)
            before, at, reach = piece if piece in last else None, end, self.longest
        return path

    def cheapest_path(self, text: str) -> list[str]:
        """The way through a unigram lattice with the highest total score."""
        scores = self.scores
        cost, arrived = [0.0] + [np.inf] * len(text), [""] * (len(text) + 1)
        for end in range(1, len(text) + 1):
            for start in range(max(0, end - self.longest), end):
                score = scores.get(text[start:end])
                if score is not None and cost[start] - score < cost[end]:
                    cost[end], arrived[end] = cost[start] - score, text[start:end]
            if text[end - 1] not in scores and cost[end - 1] + self.stray < cost[end]:
                cost[end], arrived[end] = cost[end - 1] + self.stray, text[end - 1]
        path, end = [], len(text)
        while end:
            path.append(arrived[end])
            end -= len(arrived[end])
        return path[::-1]

    def shortest_path(self, text: str) -> list[int]:
        """Numbers of the pieces along the shortest path; a character without a piece is its bytes, or unknown."""
        out: list[int] = []
        for piece in self.only_path(text) if self.merges else self.cheapest_path(text):
            number = self.numbers.get(piece)
            out += [number] if number is not None else [self.bytes[b] for b in piece.encode()] if self.falls_back else [self.unknown]
        return out

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        text = self.prefix + text.replace(" ", MARK)
        if not self.parts:
            return self.joined(self.shortest_path(text))
        words, found = self.words, self.parts.findall(text)
        out = []
        for word in found:
            numbers = words.get(word)
            if numbers is None:
                if len(words) >= REMEMBERED // 2:
                    self.older, self.words = words, {}
                    words = self.words
                numbers = words[word] = self.older.get(word) or tuple(self.shortest_path(word))
            out.append(numbers)
        return self.joined(list(chain.from_iterable(out)))

    def joined(self, numbers: list[int]) -> list[int]:
        """Without byte fallback, neighbouring characters that no piece has are one unknown piece."""
        if self.falls_back or self.unknown not in numbers:
            return numbers
        return [n for before, n in zip([None, *numbers], numbers) if n != self.unknown or before != n]

    def decode(self, numbers: list[int]) -> str:
        text = b"".join(map(self.output.__getitem__, numbers)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@cache
def coder(model: bytes) -> PieceCoder:
    """The compiled model; a Python worker compiles it once and keeps the words that it has met."""
    return PieceCoder(model)


def _encode(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(model)
        for batch in batches:
            for part in slices(batch, size=1 << 20):
                texts = part.column("text").to_pylist()
                rows = [own.encode(x) if x else [] for x in texts]
                same = [own.decode(x) == (text or "") for x, text in zip(rows, texts, strict=True)]
                ends = pa.array(np.concatenate(([0], np.cumsum([len(x) for x in rows]))), pa.int32())
                lists = pa.ListArray.from_arrays(ends, pa.array(np.fromiter(chain.from_iterable(rows), np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, pa.array(same)], ["doc_id", "pieces", "round_trip"])

    return run


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """One row for each row of docs (doc_id, text): doc_id, pieces (their numbers), round_trip (decoding gives the text again)."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_encode(model), "doc_id long, pieces array<int>, round_trip boolean")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file from the given folder, or from the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of every document."""
    encoded = encode_pieces(spark.read.parquet(table_path(data_dir, "documents")), tokenizer_file(MODEL))
    return encoded.select("doc_id", F.size("pieces").alias("n_pieces"), "round_trip", "pieces")
