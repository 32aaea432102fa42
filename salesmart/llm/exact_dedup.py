"""Exact deduplication against a minimal perfect hash of the digests seen before.

Texts are equal when they agree after white space is removed. The digests of earlier documents
are dealt into shards; each shard stores a minimal perfect hash, so that every digest has a slot
of its own holding the full digest and the locator of the row that stays. A new digest is hashed
to a slot and compared byte by byte: equal means a repeat, anything else is new and forms its
own group. Copies are added up per digest before any shuffle, so a text that fills a third of
the table arrives as a few rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import read_table, stored
from salesmart.llm.words import mixed

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# Digests per shard of the index; one task holds one shard at a time.
SHARD_ROWS = 4000
# Bits per key of each level of the perfect hash.
SPACING = 2

# Of equal texts the row with the most code points stays, then the smallest id (null last).
RANK = ("fewer", "no_id", "id", "row")
GROUP = "digest binary, fewer long, no_id long, id long, row long, size long"
INDEX = "shard long, levels array<long>, bits binary, digests binary, winners binary"


def digest(text: str = "text") -> Column:
    """SHA-256 of the text without white space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, ""), 256))


def _slots(words: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mixed(words[:, 0] + np.uint64(level) * words[:, 1]) % np.uint64(size)).astype(np.int64)


def build_perfect_hash(words: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Level sizes and occupied bits for distinct digests given as rows of 64-bit words.

    On each level the keys that fall alone on a bit keep it; the others go one level down.
    """
    sizes, bits = [], []
    while len(words):
        sizes.append(SPACING * len(words))
        at = _slots(words, len(sizes), sizes[-1])
        alone = np.bincount(at, minlength=sizes[-1]) == 1
        bits.append(alone)
        words = words[~alone[at]]
    return sizes, np.concatenate([np.zeros(0, bool), *bits])


def find_slots(words: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """Slot of each digest: 0 to n-1, each once, for the n keys; -1 or any slot for others."""
    rank = np.cumsum(bits) - 1
    slots, offset = np.full(len(words), -1), 0
    for level, size in enumerate(sizes, 1):
        at = offset + _slots(words, level, size)
        found = (slots < 0) & bits[at]
        slots[found] = rank[at[found]]
        offset += size
    return slots


def _columns(groups: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Digests as rows of four 64-bit words, and the numbers beside them."""
    digests = np.frombuffer(b"".join(groups["digest"].to_pylist()), np.uint64).reshape(-1, 4)
    return digests, np.stack([groups[c].to_numpy() for c in (*RANK, "size")], axis=1).reshape(-1, 5)


def _build(groups: pa.Table) -> pa.Table:
    digests, winners = _columns(groups)
    sizes, bits = build_perfect_hash(digests)
    order = np.argsort(find_slots(digests, sizes, bits))
    return pa.table({"shard": groups["shard"][:1], "levels": pa.array([sizes], pa.list_(pa.int64())),
                     "bits": [np.packbits(bits).tobytes()], "digests": [digests[order].tobytes()],
                     "winners": [winners[order].tobytes()]})


def _merge(index: pa.Table, groups: pa.Table) -> pa.Table:
    """All groups of a shard: those in the index, brought up to date, and new ones."""
    digests, winners = _columns(groups)
    if len(index):
        levels = index["levels"][0].as_py()
        bits = np.unpackbits(np.frombuffer(index["bits"][0].as_py(), np.uint8)).astype(bool)
        known = np.frombuffer(index["digests"][0].as_py(), np.uint64).reshape(-1, 4)
        best = np.frombuffer(index["winners"][0].as_py(), np.int64).reshape(-1, 5).copy()
        slots = find_slots(digests, levels, bits)
        repeat = (slots >= 0) & (known[slots] == digests).all(axis=1)
        at, new = slots[repeat], winners[repeat]
        best[at, 4] += new[:, 4]
        different = new[:, :4] != best[at, :4]
        column = different.argmax(axis=1)
        line = np.arange(len(new))
        better = different.any(axis=1) & (new[line, column] < best[at, column])
        best[at[better], :4] = new[better, :4]
        digests, winners = np.vstack([known, digests[~repeat]]), np.vstack([best, winners[~repeat]])
    data = digests.tobytes()
    return pa.table({"digest": pa.array([data[i:i + 32] for i in range(0, len(data), 32)], pa.binary()),
                     **{c: winners[:, i] for i, c in enumerate((*RANK, "size"))}})


def _groups(prints: DataFrame, shards: int) -> DataFrame:
    """One row per digest: the row that stays so far and the number of copies."""
    best = F.min(F.struct(*RANK)).alias("best")
    return (prints.groupBy("digest").agg(best, F.count("*").alias("size"))
            .select(F.pmod(F.xxhash64("digest"), F.lit(shards)).alias("shard"), "digest", "best.*", "size"))


def build_index(prints: DataFrame, shards: int) -> DataFrame:
    """One row per shard: its perfect hash, and per slot the digest and the row that stays."""
    return _groups(prints, shards).groupBy("shard").applyInArrow(_build, INDEX)


def match(index: DataFrame, prints: DataFrame, shards: int) -> DataFrame:
    """Groups over the indexed documents and ``prints`` together, one row per digest."""
    pairs = index.groupBy("shard").cogroup(_groups(prints, shards).groupBy("shard"))
    return pairs.applyInArrow(_merge, GROUP)


def exact_copies(docs: DataFrame) -> DataFrame:
    """Which documents repeat another one: doc_id, keep_id, group_size, kept, text_sha256.

    Ids grow with time, so the lower half of the id range is the history that the index is
    built from and the rest (null ids too) is matched against it. Every row gets a row back.
    Of equal texts one row is kept, also when rows share an id.
    """
    prints = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        digest().alias("digest"), (-F.char_length(F.coalesce("text", F.lit("")))).cast("long").alias("fewer"),
        F.isnull("doc_id").cast("long").alias("no_id"), F.coalesce("doc_id", F.lit(0)).cast("long").alias("id")),
        "digests")
    low, high, rows = prints.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    shards = rows // SHARD_ROWS + 1
    seen = F.col("doc_id") <= F.lit(None if low is None else (low + high) // 2)
    index = stored(build_index(prints.filter(seen), shards), "digest-index")
    groups = stored(match(index, prints.filter(~F.coalesce(seen, F.lit(False))), shards), "digest-groups")
    winners = groups.select("digest", F.when(F.col("no_id") == 0, F.col("id")).alias("keep_id"),
                            F.col("size").alias("group_size"), F.col("row").alias("kept_row"))
    return prints.join(winners, "digest").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("kept_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts.

    Rows that share the kept row's id and digest are equal texts too; one of them is taken.
    """
    kept = exact_copies(docs).filter("kept").select(F.col("doc_id").alias("__kept_id"),
                                                    F.unhex("text_sha256").alias("__kept_digest"))
    rows = docs.withColumn("__digest", digest())
    same = (F.col("__digest") == F.col("__kept_digest")) & F.col("doc_id").eqNullSafe(F.col("__kept_id"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["__digest"]).drop("__digest")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among the documents of a folder."""
    return exact_copies(read_table(spark, folder, "documents"))
