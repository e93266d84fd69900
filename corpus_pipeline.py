"""Prepare a corpus of documents for training: filter, deduplicate, decontaminate, encode.

``STAGES`` names the steps in order. Each takes the session, the documents that
its predecessor kept and the folder of the other tables, and returns a
DataFrame; all but the last return the columns they were given. ``run`` applies
them to the ``documents`` table and writes every step's result as Parquet, so a
lost executor repeats part of one step only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuegrid.llm import benchmark_leaks, language, near_copies, pieces, quality
from venuegrid.llm.frames import table
from venuegrid.session import materialize


def _kept(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], good: Column) -> DataFrame:
    """The rows that ``judge`` finds good, as they were, whatever their other columns are called."""
    others = F.struct(*[c for c in docs.columns if c.lower() != "text"]).alias("document")
    judged = judge(docs.select(others, "text")).where(good)
    return judged.select(*[F.col("text") if c.lower() == "text" else F.col("document")[c].alias(c) for c in docs.columns])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that resemble those labelled as poor."""
    space = quality.fit_on_labels(spark, docs, sf_dir)
    return _kept(docs, lambda d: quality.classify(d, space), F.col("score") >= quality.ACCEPTED if space else F.lit(True))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in a language."""
    parser = language.fit(docs)
    return _kept(docs, lambda d: language.identify(d, parser), F.col("lang_pred") != "und" if parser.languages else F.lit(True))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return near_copies.drop_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    items = table(spark, sf_dir, "benchmark")
    return _kept(docs, lambda d: benchmark_leaks.find_leaks(d, items), F.size("leaks") == 0)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as piece ids, and whether decoding gives back the text."""
    encoded = pieces.encode(docs.select("doc_id", "lang", "source", "text"))
    exact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", "lang", "source", "piece_ids", exact.alias("decodes_exactly"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("language ID", keep_known_languages),
    ("near-duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the ``documents`` table of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), purpose=name.replace(" ", "-"))
    return docs
