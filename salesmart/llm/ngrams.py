"""Interpolated modified Kneser-Ney language model over pairs of words.

Spark counts words, then pairs of words. Tasks count what they read and hand on sorted arrays
cut into key ranges; one task merges each range, so a word that is everywhere arrives once per
task. The model is a folder of sorted arrays: word hashes with their counts, word pairs with
theirs, and per word the sums that discounting needs. Workers map the arrays into memory and look
up a batch of texts in key order. All texts are counted, so the model grows with the corpus.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.mapped import find, load, parts, save, summed
from salesmart.llm.tables import fold, read_table, stored
from salesmart.llm.words import WordHashes, words_of
from salesmart.session import run_folder

# Texts that fill one key range of the model, and tokens handled at a time in a task.
TEXTS_PER_RANGE = 8000
CHUNK_TOKENS = 1 << 20
# Entries a task counts before it hands them on.
COUNTED = 1 << 22

# The end of a text is a token of its own. Words are never empty, so the empty one stands for it.
END = b""
# Word ids take half of a pair's 64 bits.
ID_BITS = np.uint64(32)

COUNTS = "part long, high binary, keys binary, counts binary"
SIZES = "part long, size long, tokens long, files array<string>, ones array<long>"


@dataclass
class Model:
    """Where the arrays are, and the few sums over all of them."""

    hash_borders: np.ndarray
    id_width: int
    offsets: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    words: list[list[str]] = field(default_factory=list)
    pairs: list[list[str]] = field(default_factory=list)
    befores: list[list[str]] = field(default_factory=list)
    n_words: int = 0
    tokens: int = 0
    n_pairs: int = 0
    pair_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    word_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    word_rest: float = 1.0

    @property
    def id_borders(self) -> np.ndarray:
        return np.arange(len(self.words), dtype=np.uint64) * np.uint64(self.id_width)


@functools.lru_cache(maxsize=4096)
def _mapped(address: str, kind: type) -> np.ndarray:
    return load(address, kind)


def discounts(ones: np.ndarray) -> np.ndarray:
    """Discounts of counts 0, 1, 2 and 3 or more, from how many entries have count 1, 2, 3 and 4."""
    n1, n2, n3, n4 = (float(x) for x in ones)
    if min(n1, n2, n3, n4) <= 0:
        return np.array([0, 0.5, 1, 1.5])  # too little text to estimate them
    y = n1 / (n1 + 2 * n2)
    found = np.array([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.clip(found, [0, 0.05, 0.05, 0.05], [0, 1, 2, 3])


def _ones(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5].tolist()


def _chunks(texts: pa.Array, hashes: WordHashes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of whole texts, each closed by the end token, and where each text begins."""
    held, starts, size = [], [], 0
    for text in texts:
        found = hashes.of([*words_of(text.as_py()), END])
        held.append(found)
        starts.append(size)
        size += len(found)
        if size >= CHUNK_TOKENS:
            yield np.concatenate(held), np.array(starts)
            held, starts, size = [], [], 0
    if held:
        yield np.concatenate(held), np.array(starts)


def _lookup_words(model: Model, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token the position of its word among the chunk's distinct ones; their ids and counts.

    An unknown word has count 0 and the id after that of the beginning of a text.
    """
    distinct, back = np.unique(hashes, return_inverse=True)
    at, hit = find(distinct, model.hash_borders, [_mapped(files[0], np.uint64) for files in model.words])
    ids, counts = np.full(len(distinct), model.n_words + 1, np.uint64), np.zeros(len(distinct), np.int64)
    for segment, here in parts(distinct, model.hash_borders):
        known = hit[here]
        ids[here][known] = (at[here][known] + model.offsets[segment]).astype(np.uint64)
        counts[here][known] = _mapped(model.words[segment][1], np.int64)[at[here][known]]
    return back, ids, counts


def _pairs(model: Model, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each token's pair key: the id of the word before it (n_words at a text's beginning), then its own."""
    before = np.empty_like(ids)
    before[1:] = ids[:-1]
    before[starts] = model.n_words
    return (before << ID_BITS) | ids


def _counting(keys_of: Callable, part_of: Callable) -> Callable:
    """Task that counts the keys of its texts and hands them on by range, sorted."""

    def rows(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        part = part_of(keys)
        cuts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]]))
        pieces = [slice(a, b) for a, b in zip(cuts, cuts[1:], strict=False)]
        # The upper halves of sorted keys rise slowly; their steps compress well.
        high = [np.diff(keys[p] >> ID_BITS, prepend=np.uint64(0)).astype(np.uint32).tobytes() for p in pieces]
        return pa.RecordBatch.from_arrays(
            [pa.array([int(part[p.start]) for p in pieces], pa.int64()), pa.array(high, pa.binary()),
             pa.array([keys[p].astype(np.uint32).tobytes() for p in pieces], pa.binary()),
             pa.array([counts[p].astype(np.uint32).tobytes() for p in pieces], pa.binary())],
            ["part", "high", "keys", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held, size = WordHashes(), [], 0
        for batch in batches:
            for tokens, starts in _chunks(batch["text"], hashes):
                held.append(np.unique(keys_of(tokens, starts), return_counts=True))
                size += len(held[-1][0])
                if size >= COUNTED:
                    yield rows(*_together(held))
                    held, size = [], 0
        if held:
            yield rows(*_together(held))

    return run


def _together(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    return summed(np.concatenate([k for k, _ in held]), np.concatenate([c for _, c in held]).astype(np.int64))


def _merged(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All counts of one range."""
    held = []
    for high, low, counts in zip(rows["high"], rows["keys"], rows["counts"], strict=True):
        upper = np.cumsum(np.frombuffer(high, np.uint32), dtype=np.uint64)
        held.append(((upper << ID_BITS) | np.frombuffer(low, np.uint32), np.frombuffer(counts, np.uint32)))
    return _together(held)


def _sizes(part: int, size: int, tokens: int, files: list[str], ones: list[int]) -> pd.DataFrame:
    return pd.DataFrame({"part": [part], "size": [size], "tokens": [tokens], "files": [files], "ones": [ones]})


def _collected(rows: DataFrame, ranges: int) -> list:
    """One small row per range, in order; None where no key fell into a range."""
    found = {row["part"]: row for row in rows.collect()}
    return [found.get(part) for part in range(ranges)]


def train(texts: DataFrame) -> Model:
    """Count the column ``text`` and build the model in the shared folder."""
    folder = run_folder(texts.sparkSession, "word-pairs")
    texts = texts.select("text")
    bits = (texts.count() // TEXTS_PER_RANGE).bit_length()
    ranges, empty = 1 << bits, save(folder, np.zeros(0))
    borders = np.array([i << (64 - bits) for i in range(ranges)], np.uint64)

    def merge_words(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        hashes, counts = _merged(rows)
        return _sizes(key[0], len(hashes), counts.sum(), [save(folder, hashes), save(folder, counts)], [])

    def hash_range(hashes: np.ndarray) -> np.ndarray:
        return np.searchsorted(borders, hashes, side="right") - 1

    counted = texts.mapInArrow(_counting(lambda tokens, starts: tokens, hash_range), COUNTS)
    found = _collected(stored(counted.groupBy("part").applyInPandas(merge_words, SIZES), "word-ranges"), ranges)
    sizes = np.array([row["size"] if row else 0 for row in found])
    model = Model(borders, 0, np.cumsum(sizes) - sizes, [row["files"] if row else [empty, empty] for row in found],
                  n_words=int(sizes.sum()), tokens=sum(row["tokens"] for row in found if row))
    if not model.tokens:
        return model
    if model.n_words >= 2**32 - 2:
        raise ValueError(f"{model.n_words} distinct words; ids hold 4 billion")
    width = model.id_width = (model.n_words + 1) // ranges + 1

    def pair_keys(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
        back, ids, _ = _lookup_words(model, tokens)
        return _pairs(model, ids[back], starts)

    def merge_pairs(key: tuple, rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        """Arrays of one range of first words, and how many different words stand before each second word."""
        keys, counts = _merged(rows)
        before = (keys >> ID_BITS).astype(np.int64) - key[0] * width
        sums = [np.bincount(before, counts, width)] + [
            np.bincount(before[chosen], minlength=width).astype(np.float64)
            for chosen in (counts == 1, counts == 2, counts > 2)]
        files = [save(folder, keys), save(folder, counts.astype(np.uint32)), save(folder, np.stack(sums, axis=1))]
        seconds, befores = np.unique(keys.astype(np.uint32), return_counts=True)
        for part, here in parts(seconds.astype(np.uint64), model.id_borders):
            yield pd.DataFrame({"part": [part], "keys": [seconds[here].tobytes()],
                                "counts": [befores[here].astype(np.uint32).tobytes()]})
        yield _sizes(key[0], len(keys), counts.sum(), files, _ones(counts))

    def merge_all(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.concat(merge_pairs(key, rows), ignore_index=True).reindex(
            columns=["part", "size", "tokens", "files", "ones", "keys", "counts"]).astype(object).where(
            lambda x: x.notna(), None)

    def merge_befores(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(width, np.int64)
        for words, counts in zip(rows["keys"], rows["counts"], strict=True):
            total[np.frombuffer(words, np.uint32).astype(np.int64) - key[0] * width] += np.frombuffer(counts, np.uint32)
        return _sizes(key[0], int((total > 0).sum()), total.sum(), [save(folder, total)],
                      [*_ones(total), int((total > 2).sum())])

    counted = texts.mapInArrow(_counting(pair_keys, lambda keys: (keys >> ID_BITS).astype(np.int64) // width), COUNTS)
    merged = stored(counted.groupBy("part").applyInPandas(merge_all, f"{SIZES}, keys binary, counts binary"),
                    "pair-ranges")
    found = _collected(merged.filter("size is not null").drop("keys", "counts"), ranges)
    nothing = save(folder, np.zeros((width, 4)))
    model.pairs = [row["files"] if row else [empty, empty, nothing] for row in found]
    model.n_pairs = sum(row["size"] for row in found if row)
    model.pair_discounts = discounts(np.sum([row["ones"] for row in found if row], axis=0))
    befores = stored(merged.filter("size is null").groupBy("part").applyInPandas(merge_befores, SIZES), "word-befores")
    found = _collected(befores, ranges)
    nothing = save(folder, np.zeros(width, np.int64))
    model.befores = [row["files"] if row else [nothing] for row in found]
    n1, n2, n3, n4, more = np.sum([row["ones"] for row in found if row], axis=0)
    model.word_discounts = discounts([n1, n2, n3, n4])
    model.word_rest = float(model.word_discounts @ [0, n1, n2, more]) / model.n_pairs
    return model


def probabilities(model: Model, keys: np.ndarray) -> np.ndarray:
    """Probability of each sorted distinct pair's second word after its first."""
    before, word = keys >> ID_BITS, keys & np.uint64(2**32 - 1)
    distinct, back = np.unique(word, return_inverse=True)
    different = np.zeros(len(distinct), np.int64)
    known = distinct[:np.searchsorted(distinct, model.n_words)]
    for part, here in parts(known, model.id_borders):
        at = known[here].astype(np.int64) - part * model.id_width
        different[here] = _mapped(model.befores[part][0], np.int64)[at]
    alone = (different - model.word_discounts[np.minimum(different, 3)]) / max(model.n_pairs, 1)
    alone = (alone + model.word_rest / (model.n_words + 1))[back]

    counts, sums = np.zeros(len(keys), np.int64), np.zeros((len(keys), 4))
    # Unknown words begin no known pair.
    inside = keys[:np.searchsorted(before, model.n_words, side="right") if model.n_pairs else 0]
    borders = model.id_borders << ID_BITS
    at, hit = find(inside, borders, [_mapped(files[0], np.uint64) for files in model.pairs])
    for part, here in parts(inside, borders):
        found = hit[here]
        counts[here][found] = _mapped(model.pairs[part][1], np.uint32)[at[here][found]]
        rows = before[here].astype(np.int64) - part * model.id_width
        sums[here] = _mapped(model.pairs[part][2], np.float64).reshape(-1, 4)[rows]
    total = np.maximum(sums[:, 0], 1)
    rest = np.where(sums[:, 0] > 0, sums[:, 1:] @ model.pair_discounts[1:] / total, 1)
    return (counts - model.pair_discounts[np.minimum(counts, 3)]) / total + rest * alone


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``text`` replaced by n_tokens, n_known, train_tokens, base_score and score.

    ``score`` is the model's log10 probability of the text, ``base_score`` that of single words
    with half a count added to each. A null or empty text is just the end token.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = {"n_tokens": pa.int64(), "n_known": pa.int64(), "train_tokens": pa.int64(), "base_score": pa.float64(),
             "score": pa.float64()}
    others = [c for c in docs.columns if c != "text" and c not in added]

    def numbers(tokens: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
        known = shared.value
        back, ids, counts = _lookup_words(known, tokens)
        keys, pair = np.unique(_pairs(known, ids[back], starts), return_inverse=True)
        plain = np.log10((counts + 0.5) / (known.tokens + 0.5 * (known.n_words + 1)))
        return [np.diff(starts, append=len(tokens)), np.add.reduceat((counts > 0).astype(np.int64)[back], starts),
                np.full(len(starts), known.tokens), np.add.reduceat(plain[back], starts),
                np.add.reduceat(np.log10(probabilities(known, keys))[pair], starts)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            if batch.num_rows:
                columns = zip(*[numbers(*chunk) for chunk in _chunks(batch["text"], hashes)], strict=True)
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c] for c in others), *(pa.array(np.concatenate(c), kind)
                                                    for c, kind in zip(columns, added.values(), strict=True))],
                    [*others, *added])

    schema = docs.select(*others).schema
    for name, kind in added.items():
        schema = schema.add(name, "long" if kind == pa.int64() else "double")
    return docs.select(*others, "text").mapInArrow(run, schema)


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; one of five folds of rows is held out of the counts."""
    docs = read_table(spark, folder, "documents")
    return score(docs.select("doc_id", (fold() == 1).alias("held_out"), "text"), train(docs.filter(fold() != 1)))
