"""Finds the article in web pages with a linear-chain conditional random field over their text blocks.

A block is known by the elements around it, the words of their classes and ids, its length, its share of
links and its punctuation. The field weighs these and how likely article and other blocks follow each
other. It is fitted to labelled pages by maximum likelihood and read out with Viterbi's algorithm.

Cases: null and empty pages have no text. Pages of any length are read whole, one at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelreach.llm.layouts import labelled_pages
from panelreach.llm.pages import Block, blocks
from panelreach.sources.tables import table_path

STEPS = 250
PENALTY = 0.002


def _own_traits(block: Block, last: bool) -> tuple[str, ...]:
    size, text = len(block.text), block.text
    return (
        f"length {min(size, 600).bit_length()}",
        f"linked {4 * block.linked // size}",
        f"ends {'.' if text[-1] in '.!?:;。' else 'word'}",
        "last" if last else "not last",
        "sign" if text[0] in "©®™" else "no sign",
    )


@dataclass
class ArticleModel:
    """Weights for `article` minus those for `other`."""

    weights: dict[str, float]
    start: float
    #: From other and article (rows) to other and article.
    follow: list[list[float]]
    _around: dict[tuple[str, ...], float] = field(default_factory=dict)

    def decode(self, page: list[Block]) -> list[bool]:
        """The likeliest labels of a page's blocks."""
        if not page:
            return []
        weight, follow, came = self.weights.get, self.follow, []
        other, article = 0.0, self.start
        for k, block in enumerate(page):
            around = self._around.get(block.around)
            if around is None:
                if len(self._around) > 50_000:
                    self._around.clear()
                around = self._around[block.around] = sum(weight(t, 0.0) for t in set(block.around))
            if k:
                a, b, c, d = other + follow[0][0], article + follow[1][0], other + follow[0][1], article + follow[1][1]
                came.append((b > a, d > c))
                other, article = max(a, b), max(c, d)
            article += around + sum(weight(t, 0.0) for t in _own_traits(block, k == len(page) - 1))
        labels = [article > other]
        for step in reversed(came):
            labels.append(step[labels[-1]])
        return labels[::-1]


def fit(pages: list[tuple[list[Block], list[bool]]]) -> ArticleModel:
    """Gradient ascent on the likelihood of the labels; all pages take each step together."""
    pages = [p for p in pages if p[0]]
    traits = [[{*b.around, *_own_traits(b, k == len(page) - 1)} for k, b in enumerate(page)] for page, _ in pages]
    names = sorted({t for page in traits for b in page for t in b})
    number = {t: k for k, t in enumerate(names)}
    longest = max(map(len, traits))
    inputs = np.zeros((longest, len(pages), len(names)), np.float32)
    truth, real = np.zeros((longest, len(pages)), int), np.zeros((longest, len(pages)), bool)
    for p, (page, (_, labels)) in enumerate(zip(traits, pages, strict=True)):
        real[: len(page), p], truth[: len(page), p] = True, labels
        for k, block in enumerate(page):
            inputs[k, p, [number[t] for t in block]] = 1
    flat = inputs.reshape(-1, len(names))
    both = real[1:] & real[:-1]
    seen = np.array([[(both & (truth[:-1] == a) & (truth[1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    at = np.zeros(len(names) + 5)
    mean, spread = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, STEPS + 1):
        weights, start, follow = at[:-5], at[-5], at[-4:].reshape(2, 2)
        score = np.zeros((longest, len(pages), 2))
        score[..., 1] = (flat @ weights.astype(np.float32)).reshape(longest, -1)
        score[0, :, 1] += start
        ahead, back = score.copy(), np.zeros_like(score)
        for k in range(1, longest):
            ahead[k] += np.logaddexp(ahead[k - 1, :, :1] + follow[0], ahead[k - 1, :, 1:] + follow[1])
            ahead[k] = np.where(real[k][:, None], ahead[k], ahead[k - 1])
        for k in range(longest - 2, -1, -1):
            after = score[k + 1] + back[k + 1]
            back[k] = np.where(real[k + 1][:, None], np.logaddexp(follow[:, 0] + after[:, :1], follow[:, 1] + after[:, 1:]), 0)
        total = np.logaddexp(ahead[-1, :, 0], ahead[-1, :, 1])
        chance = np.exp(ahead + back - total[:, None])[..., 1] * real
        pairs = np.exp(ahead[:-1, :, :, None] + follow + (score + back)[1:, :, None, :] - total[:, None, None]) * both[..., None, None]
        error = (truth - chance) * real
        slope = np.concatenate((flat.T @ error.ravel(), [error[0].sum()], (seen - pairs.sum((0, 1))).ravel())) / len(pages) - PENALTY * at
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        at += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return ArticleModel(dict(zip(names, at[:-5].tolist(), strict=True)), float(at[-5]), at[-4:].reshape(2, 2).tolist())


@cache
def default_model() -> ArticleModel:
    return fit(labelled_pages())


def article(html: str | None, model: ArticleModel) -> str:
    """The article's blocks, parted by an empty line."""
    page = blocks(html)
    return "\n\n".join(b.text for b, own in zip(page, model.decode(page), strict=True) if own)


def _extract(model: ArticleModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                rows = batch.slice(low, 500)
                texts = [article(html.as_py(), model) for html in rows.column("html")]
                yield pa.RecordBatch.from_arrays([rows.column("page_id"), rows.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return run


def main_text(pages: DataFrame, model: ArticleModel | None = None) -> DataFrame:
    """One row for each row of pages (page_id, url, html): page_id, url, text (empty if there is no article)."""
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(_extract(model or default_model()), "page_id long, url string, text string")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page and its length."""
    return main_text(spark.read.parquet(table_path(data_dir, "pages"))).withColumn("n_chars", F.length("text").cast("long"))
