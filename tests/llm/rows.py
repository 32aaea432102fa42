"""Small document tables that the tests make up: copies, near copies, nulls, empty and odd texts."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: list[tuple[int | None, str | None]]) -> DataFrame:
    return spark.createDataFrame([(i, t, "en", "made-up", len(t or "")) for i, t in texts], DOCUMENTS)


def prose(seed: int, words: int, vocabulary: int = 5000) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words))


def edited(text: str, seed: int, changes: int) -> str:
    """``text`` with some words replaced by new ones."""
    draw, words = random.Random(seed), text.split()
    for i in draw.sample(range(len(words)), changes):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)
