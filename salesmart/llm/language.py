"""Language identification: multinomial naive Bayes over hashed character n-grams.

Every training text is counted: tasks add up n-gram counts per language in dense vectors and
Spark sums them. The log-probability matrix (languages x buckets) is broadcast; it holds
``BUCKETS`` floats a language whatever the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import fold, read_table

UNDETERMINED = "und"
BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
# Characters hashed at a time, so that a very long text needs no more memory than this.
PIECE = 1 << 19
# Languages counted side by side in a task before their counts are handed on.
COUNTED_LANGUAGES = 64


def gram_buckets(text: str) -> Iterator[np.ndarray]:
    """Buckets of all runs of one to three characters of the lower-cased text, piece by piece."""
    text = f" {text.lower()} "
    shift = np.uint32(32 - BUCKET_BITS)
    for start in range(0, len(text), PIECE):
        # Two characters of overlap: runs across the border belong to the earlier piece.
        codes = np.frombuffer(text[start:start + PIECE + 2].encode("utf-32-le", "surrogatepass"), np.uint32)
        grams = (codes + np.uint32(1)) * np.uint32(0x9E3779B1)
        found = [grams[:PIECE] >> shift]
        for _ in range(2):
            grams = (grams[:-1] ^ (codes[len(codes) - len(grams) + 1:])) * np.uint32(0x85EBCA6B)
            grams ^= grams >> np.uint32(15)
            found.append(grams[:PIECE] >> shift)
        yield np.concatenate(found)


def has_letter(text: str | None) -> bool:
    return bool(text) and next(filter(str.isalpha, text), None) is not None


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}

    def rows() -> Iterator[pd.DataFrame]:
        for lang, vector in counts.items():
            used = np.flatnonzero(vector)
            yield pd.DataFrame({"lang": lang, "bucket": used.astype(np.int32), "n": vector[used]})
        counts.clear()

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            lang, text = lang.as_py(), text.as_py()
            if lang not in counts:
                if len(counts) >= COUNTED_LANGUAGES:
                    yield from rows()
                counts[lang] = np.zeros(BUCKETS, np.int64)
            for buckets in gram_buckets(text):
                counts[lang] += np.bincount(buckets, minlength=BUCKETS)
    yield from rows()


def train(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probabilities (buckets x languages) from rows of (lang, text).

    Rows without a language or without a letter teach nothing. The prior is uniform: a
    text's own characters decide, not how common its language is.
    """
    usable = labelled.select("lang", "text").filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _count(batches):
            yield pa.RecordBatch.from_pandas(rows, preserve_index=False)

    def as_vector(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        vector = np.zeros(BUCKETS, np.int64)
        vector[rows["bucket"]] = rows["n"]
        return pd.DataFrame({"lang": [key[0]], "counts": [vector.tobytes()]})

    sums = usable.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(
        F.sum("n").alias("n"))
    # One row per language, each built from at most BUCKETS rows.
    vectors = sorted(sums.groupBy("lang").applyInPandas(as_vector, "lang string, counts binary").collect())
    counts = np.array([np.frombuffer(row["counts"], np.int64) for row in vectors], np.float64).reshape(-1, BUCKETS)
    smoothed = counts + 0.5
    logs = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return [row["lang"] for row in vectors], np.ascontiguousarray(logs.T, np.float32)


def predict(docs: DataFrame, languages: list[str], logs: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the posterior probability of that language.

    A text that is null or has no letter, or any text when no language was learned, gets
    ``und`` and score 0.
    """
    model = docs.sparkSession.sparkContext.broadcast((languages, logs))
    others = [c for c in docs.columns if c not in (text, "lang_pred", "score")]

    def score(texts: pa.Array) -> tuple[list[str], list[float]]:
        names, table = model.value
        best, scores = [], []
        for value in texts:
            value = value.as_py()
            if not names or not has_letter(value):
                best.append(UNDETERMINED)
                scores.append(0.0)
                continue
            total = np.zeros(len(names))
            for buckets in gram_buckets(value):
                total += np.take(table, buckets, axis=0).sum(axis=0, dtype=np.float64)
            top = int(total.argmax())
            best.append(names[top])
            scores.append(float(1 / np.exp(total - total[top]).sum()))
        return best, scores

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, scores = score(batch[text])
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), pa.array(best, pa.string()),
                                              pa.array(scores, pa.float64())], [*others, "lang_pred", "score"])

    schema = docs.select(*others).schema.add("lang_pred", "string").add("score", "double")
    return docs.select(*others, text).mapInArrow(run, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from four of the five folds of rows."""
    docs = read_table(spark, folder, "documents")
    languages, logs = train(docs.filter(fold() != 0))
    rows = docs.select("doc_id", (fold() == 0).alias("held_out"), "text")
    return predict(rows, languages, logs)
