"""Ranked word search over all documents with an index in segments.

Documents are indexed in segments of bounded size: each holds, for every word, the documents with
it and how often it occurs there. Counts of all documents give every word its weight. Each task
then searches its segments one after another and keeps the best documents of each question so far,
whose lowest score is the bar for all that follow.

In a segment, a question's rare words are added up first, word by word, into one list of documents
with part scores. That list then takes part as one more word, with its highest part score as bound,
in a search document by document over the frequent words. Words whose bounds together stay below
the bar can't bring a document up by themselves: documents that hold only those are skipped, and
their lists are looked up just for the documents that the other words bring up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.tables import read_table, stored
from salesmart.llm.words import WordHashes

# Documents returned for each question.
BEST = 10
# Words of text in a segment, about; a longer document is a segment by itself.
SEGMENT_WORDS = 1 << 20
# Segments in a file of a stored index. Spark holds those of one file in memory at once, both to write and to read them.
FILE_SEGMENTS = 4
# A word is rare in a segment when at most this share of its documents hold it.
RARE_SHARE = 1 / 64
# Documents scored between two looks at the bar.
STEP = 256
# Words of questions searched for in one pass over the index.
PASS_WORDS = 200_000

# How much a document's length counts, in percent, and the scale of a single word's score.
LENGTH_PERCENT = 90
SCALE = 1_000_000_000

# Every byte that parts words (ASCII other than letters and digits) becomes a space; A to Z are lower-cased.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
# Rows without an id rank after others with the same score.
NO_ID = (1 << 63) - 1

SEGMENT = "ids array<long>, lengths array<long>, words array<long>, ends array<long>, docs array<int>, times array<int>"


def terms(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(WORD_BYTES).split() if text else []


def _segment(ids: list[int], texts: list[np.ndarray]) -> dict:
    """Word lists of some documents: the list of ``words[i]`` ends at ``ends[i]`` in docs and times."""
    lengths = np.array([len(t) for t in texts], np.int64)
    words, docs = np.concatenate(texts).view(np.int64), np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    order = np.argsort(words, kind="stable")
    words, docs = words[order], docs[order]
    new_word = np.r_[True, words[1:] != words[:-1]][:len(words)]
    starts = np.flatnonzero(new_word | np.r_[True, docs[1:] != docs[:-1]][:len(words)])
    first = np.flatnonzero(new_word[starts])
    return {"ids": np.array(ids, np.int64), "lengths": lengths, "words": words[starts[first]],
            "ends": np.r_[first[1:], len(starts)][:len(first)], "docs": docs[starts],
            "times": np.diff(np.r_[starts, len(words)]).astype(np.int32)}


def build_index(docs: DataFrame) -> DataFrame:
    """One row per segment (``SEGMENT``). Documents without a word are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, ids, texts, size = WordHashes(), [], [], 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = hashes.of(terms(text.as_py()))
                if len(words):
                    ids.append(NO_ID if doc is None else doc)
                    texts.append(words)
                    size += len(words)
                if size >= SEGMENT_WORDS:
                    yield pa.RecordBatch.from_pylist([_segment(ids, texts)], schema)
                    ids, texts, size = [], [], 0
        if ids:
            yield pa.RecordBatch.from_pylist([_segment(ids, texts)], schema)

    longs, ints = pa.list_(pa.int64()), pa.list_(pa.int32())
    schema = pa.schema([("ids", longs), ("lengths", longs), ("words", longs), ("ends", longs), ("docs", ints), ("times", ints)])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SEGMENT)


def question_words(questions: DataFrame) -> DataFrame:
    """item_id and word (its hash), once each. Rows that share an id ask one question together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            words = [np.unique(hashes.of(terms(text.as_py()))).view(np.int64) for text in batch["text"]]
            ids = pa.array([i for i, w in zip(batch["item_id"].to_pylist(), words) for _ in w], pa.int64())
            yield pa.RecordBatch.from_arrays([ids, pa.array(np.concatenate([np.zeros(0, np.int64), *words]))], ["item_id", "word"])

    return questions.select(F.col("item_id").cast("long"), "text").mapInArrow(run, "item_id long, word long").distinct()


def _holders(index: DataFrame) -> DataFrame:
    """How many documents hold each word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, ends in zip(batch["words"], batch["ends"]):
                yield pa.RecordBatch.from_arrays([words.values, pa.array(np.diff(ends.values.to_numpy(), prepend=0))], ["word", "n"])

    return index.select("words", "ends").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("holders"))


def _weight(documents: int, holders: Column) -> Column:
    return F.floor(1000 * F.log((F.lit(2.0) * documents + 2) / (2 * holders + 1)))


class SegmentSearch:
    """One segment, with the score of a word in each of its documents worked out when first asked for."""

    def __init__(self, segment: dict[str, np.ndarray], documents: int, words: int) -> None:
        self.ids, self.segment, self.known = segment["ids"], segment, {}
        self.penalty = 100 - LENGTH_PERCENT + LENGTH_PERCENT * segment["lengths"] * documents // words

    def scores(self, word: int, weight: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents with the word, in order, and what the word adds to each."""
        if word not in self.known:
            s = self.segment
            i = np.searchsorted(s["words"], word)
            found = i < len(s["words"]) and s["words"][i] == word
            part = slice(s["ends"][i - 1] if i else 0, s["ends"][i]) if found else slice(0)
            docs, times = s["docs"][part], s["times"][part].astype(np.int64)
            self.known[word] = docs, weight * (SCALE * times // (1000 * times + 8 * self.penalty[docs]))
        return self.known[word]

    def search(self, asked: list[tuple[int, int]], best: np.ndarray, top: int) -> np.ndarray:
        """``best`` (rows of negative score and id, in rank order) brought up to date with this segment."""
        lists = [found for found in (self.scores(*word) for word in asked) if len(found[0])]
        rare = [x for x in lists if len(x[0]) <= RARE_SHARE * len(self.ids)]
        lists = [x for x in lists if len(x[0]) > RARE_SHARE * len(self.ids)]
        if rare:
            docs, at = np.unique(np.concatenate([d for d, _ in rare]), return_inverse=True)
            sums = np.zeros(len(docs), np.int64)
            np.add.at(sums, at, np.concatenate([s for _, s in rare]))
            lists.append((docs, sums))
        lists.sort(key=lambda x: x[1].max())
        bounds = np.cumsum([x[1].max() for x in lists])
        after = -1
        while True:
            bar = -best[-1, 0] if len(best) == top else 1
            # Lists below ``needed`` can't reach the bar together, so one of the others must hold the document.
            needed = int(np.searchsorted(bounds, bar))
            ahead = [docs[(i := np.searchsorted(docs, after, "right")):i + STEP] for docs, _ in lists[needed:]]
            ahead = [docs for docs in ahead if len(docs)]
            if not ahead:
                return best
            # Each list was read up to some document; all are known to the nearest of these.
            until = min((docs[-1] for docs in ahead if len(docs) == STEP), default=len(self.ids))
            docs = np.unique(np.concatenate(ahead))
            docs, after = docs[docs <= until], until
            scores = np.zeros(len(docs), np.int64)
            for i in reversed(range(len(lists))):
                if i < needed:
                    likely = scores + bounds[i] >= bar
                    docs, scores = docs[likely], scores[likely]
                theirs, adds = lists[i]
                at = np.minimum(np.searchsorted(theirs, docs), len(theirs) - 1)
                scores += np.where(theirs[at] == docs, adds[at], 0)
            good = scores >= bar
            best = np.concatenate([best, np.stack([-scores[good], self.ids[docs[good]]], axis=1)])
            best = best[np.lexsort((best[:, 1], best[:, 0]))[:top]]


def _search(index: DataFrame, asked: DataFrame, documents: int, words: int, top: int) -> DataFrame:
    """The best documents of each task for the questions in ``asked``, which has a bounded number of rows."""
    questions: dict[int | None, list[tuple[int, int]]] = {}
    for item, word, weight in asked.select("item_id", "word", "weight").toLocalIterator():
        questions.setdefault(item, []).append((word, weight))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: np.zeros((0, 2), np.int64) for item in questions}
        for batch in batches:
            for row in range(len(batch)):
                part = SegmentSearch({name: batch[name][row].values.to_numpy() for name in batch.schema.names}, documents, words)
                for item, wanted in questions.items():
                    best[item] = part.search(wanted, best[item], top)
        for item, found in best.items():
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(found), pa.int64()), pa.array(found[:, 1]),
                                              pa.array(-found[:, 0])], ["item_id", "doc_id", "score"])

    return index.mapInArrow(run, "item_id long, doc_id long, score long")


def search(index: DataFrame, questions: DataFrame, top: int = BEST) -> DataFrame:
    """The ``top`` documents for each question: item_id, rank, doc_id and score.

    Every word of a question counts once; rare words weigh more, and long documents less. Only
    scores above 0 count, and equal scores go by id. A question without a word that any document
    holds gives no row. Questions are dealt into passes of a bounded number of words.
    """
    spark = index.sparkSession
    documents, words = index.agg(F.sum(F.size("ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    asked = question_words(questions)
    known = _holders(index).join(asked.select("word").distinct(), "word", "left_semi")
    asked = stored(asked.join(known, "word").withColumn("weight", _weight(documents or 0, F.col("holders"))), "search-words")
    passes = math.ceil(asked.count() / PASS_WORDS)
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for i in range(passes):
        part = asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i)
        found = found.unionByName(_search(index, part, documents, words, top))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select(
        "item_id", "rank", F.when(F.col("doc_id") < NO_ID, F.col("doc_id")).alias("doc_id"), "score")


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder that are most like each benchmark question."""
    index = stored(build_index(read_table(spark, folder, "documents")), "search-index", maxRecordsPerFile=FILE_SEGMENTS)
    return search(index, read_table(spark, folder, "benchmark"))
