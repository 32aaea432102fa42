"""Documents to token ids: good texts, once each, free of benchmark questions.

Every stage takes all that the one before it kept. ``run`` writes each stage's result to the
shared folder and reads it back for the next, so a failure never goes back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.llm.decontaminate import drop_leaks
from salesmart.llm.exact_dedup import drop_copies
from salesmart.llm.near_dedup import DOCUMENT_WORDS, drop_near_copies
from salesmart.llm.pieces import default_model, encode
from salesmart.llm.quality import keep_good
from salesmart.llm.tables import read_table, stored


def good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_good(docs, read_table(spark, folder, "labels"))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_copies(docs)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_near_copies(docs, DOCUMENT_WORDS)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_leaks(docs, read_table(spark, folder, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return encode(docs, default_model())


STAGES = [
    ("quality", good_texts),
    ("exact copies", distinct_texts),
    ("near copies", dissimilar_texts),
    ("benchmark questions", clean_of_benchmarks),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
