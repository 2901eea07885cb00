"""Prepare a corpus of documents for training, stage by stage.

Each stage takes the documents that the one before kept, and writes its own
before the next one starts.  All stages but the last return the columns of
``documents``; the last returns each kept document's token ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.llm import languages, leaks, overlap, secrets, tokens
from squall.llm.store import written
from squall.session import fresh_dir
from squall.sources.tables import read_table


def _digest() -> Column:
    return F.unhex(F.sha2(F.col("text").cast("binary"), 256))


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row``, which tells rows apart also where ids are null or repeat: the id and a digest of the text."""
    return docs.withColumn("row", F.struct("doc_id", _digest().alias("digest")))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id and text are not those of a ``row`` in ``dropped``; null equals null."""
    gone = dropped.select(F.col("row.doc_id").alias("gone"), F.col("row.digest").alias("digest")).distinct()
    return docs.join(gone, F.col("doc_id").eqNullSafe(F.col("gone")) & _digest().eqNullSafe(F.col("digest")), "left_anti")


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language: those without a letter, and those that fit none of the languages of the labelled ones."""
    model = languages.learn(docs)
    return _without(docs, languages.in_no_language(_keyed(docs), model, languages.least_evidence(docs, model), "row"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id (null comes last) of each group of near copies (five-word shingles, similarity 0.8)."""
    # Numbers stand for the rows, since ids may be null or repeat; written, so that they stay the same.
    rows = written(docs.dropDuplicates(["doc_id", "text"]).withColumn("row", F.monotonically_increasing_id()), "numbered")
    groups = overlap.components(rows, words=5, similarity=(80, 100), id_col="row")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", _digest(), "row")
    kept = (rows.select("row", order.alias("order")).join(groups, "row").groupBy("component_id")
            .agg(F.min("order").alias("first")).select(F.col("first.row").alias("row")))
    return rows.join(kept, "row", "left_semi").select(docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _without(docs, leaks.find_leaks(_keyed(docs), read_table(spark, data_dir, "benchmark"), "row"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each secret in the texts by a mark that names its kind; all documents stay."""
    return secrets.mask(docs, fresh_dir(spark, "secret-ledger"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document."""
    return tokens.encode_column(docs, tokens.read_model())


STAGES = [
    ("language", identify_language),
    ("near copies", keep_one_of_near_copies),
    ("benchmark leaks", drop_leaked),
    ("secrets", mask_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each one's result is a table that the next one reads."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
