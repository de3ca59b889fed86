"""Cleans a table of documents and encodes what stays; each stage reads what the one before it kept.

Cases: rows that repeat a doc_id go or stay together as near copies and benchmark leaks, and keep their own texts.
Other columns come through all stages but the last, whatever their names. An empty table gives an empty one.

Run it on a folder that holds documents.parquet and benchmark.parquet::

    from corpus_pipeline import run
    run(spark, "s3://bucket/corpus").write.parquet("s3://bucket/encoded")
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelreach.llm.decontamination import leaks
from panelreach.llm.language import LONGEST, PER_LANGUAGE, UNKNOWN, fit, identify
from panelreach.llm.near_duplicates import near_duplicates
from panelreach.llm.pieces import MODEL, encode_pieces, tokenizer_file
from panelreach.llm.repeats import remove_repeats
from panelreach.llm.samples import labelled_sample
from panelreach.session import fresh_dir
from panelreach.sources.tables import table_path


def _others(docs: DataFrame) -> Column:
    """All columns but the text in one, so that none clashes with what a step adds."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])


def _again(docs: DataFrame, rows: DataFrame, **changed: Column) -> DataFrame:
    """The columns of docs from those that came along as `row`, and the changed ones."""
    return rows.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def name_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fills in the language of documents that have none; those in which no language can be told go.

    If no document has one, there is nothing to learn from: only texts that are null or have no letter go.
    """
    model = fit(labelled_sample(docs.select("doc_id", "text", "lang"), "lang", PER_LANGUAGE, LONGEST))
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    named = identify(docs.select(_others(docs).alias("doc_id"), "text"), model).where(F.col("lang_pred") != UNKNOWN)
    return _again(docs, named.withColumnRenamed("doc_id", "row"), text=F.col("text"), lang=F.coalesce("row.lang", "lang_pred"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    copies = near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes out passages that earlier documents have; documents of which nothing is left go.

    n_chars, if there is one, follows the text where it changes.
    """
    cut = remove_repeats(docs.select("doc_id", "text", _others(docs).alias("row")), carry=True).where("n_removed = 0 or n_removed < n_words")
    text = F.col("kept_text")
    length = {"n_chars": F.when(F.col("n_removed") == 0, F.col("row.n_chars")).otherwise(F.length(text).cast("long"))} if "n_chars" in docs.columns else {}
    return _again(docs, cut, text=text, **length)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    leaked = leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark"))).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of each document that is left."""
    return encode_pieces(docs, tokenizer_file(MODEL))


STAGES = [
    ("language", name_languages),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeats),
    ("benchmark leaks", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents below data_dir; each stage's result is written and read again."""
    root = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
