"""Near-duplicate documents by one-permutation MinHash, banded buckets and star-shaped candidates.

A document is the set of its word shingles, each a 64-bit hash. The hash range is cut into
bins; the lowest hash of a bin is one MinHash value, and an empty bin borrows from a bin chosen
by a fixed random order, the same for all documents (optimal densification). Documents whose
values agree on all rows of a band share a bucket. Documents with the same set are one node
from the start. In each bucket a star links one centre to the other members, so a bucket of n
nodes gives n - 1 candidates, not n * n. Every candidate is confirmed on the full sets.

The centre is the member that shares most buckets with others: of the many edited copies of a
text, the original is the one that resembles them all. Members that the first centre did not
link are tried against other centres of their bucket until a round finds no new link. The members
of buckets that still hold several components are then settled exactly, by a prefix filter: with
all shingles in one order, rare ones first, two sets that are similar enough share a shingle among
the first fifth or so of each. Texts that have only their boilerplate in common never meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.components import components
from salesmart.llm.tables import read_table, stored
from salesmart.llm.words import WordHashes, mixed, shingles, words_of

# Two sets with similarity 0.8 agree on a band of 8 rows with probability 0.17, and on none of
# 64 bands with probability 0.00001; sets with similarity 0.2 share a bucket in 1 of 6000 cases.
BANDS, ROWS = 64, 8
BIN_BITS = 9
SHINGLE_WORDS = 5
# Words in a shingle for whole documents: an edited word then changes two shingles, not five.
DOCUMENT_WORDS = 2
SIMILARITY_PERCENT = 80
# Bits of a set's parity: each is the number of members that fall on it, modulo two.
PARITY_BITS = 512
# Counters that shingles are hashed to, to tell frequent ones from rare ones. Sharing a counter costs time, not links.
COUNTERS = 1 << 16
# The sets that hold a shingle are dealt into parts of about this size, so that a frequent one is shared by many tasks.
PART_NODES = 500

# Per bin a fixed random order of all bins, in which an empty one looks for a value.
DONORS = np.argsort(np.random.default_rng(7).random((1 << BIN_BITS, 1 << BIN_BITS)), axis=1)
BORDERS = np.arange(1 << BIN_BITS, dtype=np.uint64) << np.uint64(64 - BIN_BITS)


def minhash(members: np.ndarray) -> np.ndarray:
    """One value per bin from the sorted distinct hashes of a non-empty set."""
    first = np.searchsorted(members, BORDERS)
    values = members[np.minimum(first, len(members) - 1)]
    filled = (first < len(members)) & (values >> np.uint64(64 - BIN_BITS) == BORDERS >> np.uint64(64 - BIN_BITS))
    if not filled.all():
        empty = np.flatnonzero(~filled)
        order = DONORS[empty]
        donor = order[np.arange(len(empty)), filled[order].argmax(axis=1)]
        # The bin's own number goes in, so that borrowed and own values don't look alike.
        values[empty] = mixed(values[donor] + BORDERS[empty] + np.uint64(1))
    return values


def bands(members: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key per band."""
    values = minhash(members)[:BANDS * ROWS].reshape(BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in range(ROWS):
        keys = mixed(keys + values[:, row])
    return keys.view(np.int64)


def _node(members: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(members.tobytes())).view(np.int64))


def _parity(members: np.ndarray) -> np.ndarray:
    """PARITY_BITS as 64-bit numbers. Two sets differ in at least as many members as their parities do in bits."""
    counts = np.bincount((members % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, node (the hash of the set; null for a text without words) and its buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sizes, nodes, keys = [], [], []
            for text in batch["text"]:
                members = shingles(hashes.of(words_of(text.as_py())), words)
                sizes.append(len(members))
                nodes.append(_node(members) if len(members) else None)
                keys.append(bands(members) if len(members) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "node", "buckets"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, node long, buckets array<long>")


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """node, members (the sorted shingle hashes) and their parity for each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = [shingles(hashes.of(words_of(text.as_py())), words) for text in batch["text"]]
            found = [x for x in found if len(x)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(_node, found), pa.int64()), pa.array([x.view(np.int64) for x in found], pa.list_(pa.int64())),
                 pa.array(map(_parity, found), pa.list_(pa.int64()))], ["node", "members", "parity"])

    return docs.select("text").mapInArrow(run, "node long, members array<long>, parity array<long>")


def _candidates(buckets: DataFrame, rank: Column, percent: int) -> DataFrame:
    """Pairs (a, b) of each bucket's highest-ranking node with its others, if their sizes allow a link.

    ``buckets`` has root, the component of a node so far. Nodes of one component need no more
    links, so each component of a bucket takes part with its highest-ranking node.
    """
    member = F.struct(rank.alias("rank"), F.col("node"), F.col("n"))
    members = buckets.groupBy("bucket", "root").agg(F.max(member).alias("m")).select("bucket", "root", "m.*")
    centre = F.max(F.struct("rank", "node", "n", "root")).alias("c")
    centres = stored(members.groupBy("bucket").agg(centre).select("bucket", "c"), "near-centres")
    return (members.join(centres, "bucket").filter("root <> c.root")
            .filter(100 * F.least("n", "c.n") >= percent * F.greatest("n", "c.n"))
            .select(F.col("node").alias("a"), F.col("c.node").alias("b"), F.col("root").alias("root_a"),
                    F.col("c.root").alias("root_b")).distinct())


def _frequencies(sets: DataFrame) -> np.ndarray:
    """How many shingles of ``sets`` fall on each counter."""
    counts = np.zeros(COUNTERS, np.int64)
    shingle = sets.select(F.explode("members").alias("shingle"))
    found = shingle.groupBy(F.pmod("shingle", F.lit(COUNTERS)).alias("counter")).agg(F.count("*").alias("n")).toPandas()
    counts[found["counter"].to_numpy(np.int64)] = found["n"]
    return counts


def _prefixes(sets: DataFrame, frequencies: np.ndarray, percent: int) -> DataFrame:
    """node, n, root, shingle and rest (the shingles from this one on) for the rarest shingles of each set.

    Of n shingles a similar set shares ``percent`` or more, so it shares one of the first n - that + 1.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rarest = []
            for members in batch["members"]:
                shingle = members.values.to_numpy()
                order = np.lexsort((shingle, frequencies[shingle & (COUNTERS - 1)]))
                rarest.append(shingle[order[:len(shingle) + percent * -len(shingle) // 100 + 1]])
            yield pa.RecordBatch.from_arrays([batch["node"], batch["n"], batch["root"], pa.array(rarest, pa.list_(pa.int64()))],
                                             ["node", "n", "root", "rarest"])

    found = sets.select("node", "n", "root", "members").mapInArrow(run, "node long, n long, root long, rarest array<long>")
    return found.select("node", "n", "root", F.posexplode("rarest").alias("place", "shingle")).select(
        "node", "n", "root", "shingle", (F.col("n") - F.col("place")).alias("rest"))


def untried_pairs(buckets: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that may be linked, among the nodes of buckets with several components.

    They share one of their rarest shingles, and neither their sizes nor that shingle's places nor their
    parities rule out a link. Nodes outside a shingle's largest component look for partners among all
    that have it, so the members of that component aren't paired with each other.
    """
    several = buckets.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
    nodes = stored(buckets.join(several, "bucket", "left_semi").select("node", "n", "root").distinct(), "near-mixed")
    unsettled = stored(sets.join(nodes, "node"), "near-unsettled")
    rare = stored(_prefixes(unsettled, _frequencies(unsettled), percent), "near-rare")

    sizes = rare.groupBy("shingle", "root").agg(F.count("*").alias("size"))
    shared = sizes.groupBy("shingle").agg(
        F.max(F.struct("size", "root")).alias("largest"), F.count("*").alias("roots"),
        F.ceil(F.sum("size") / PART_NODES).cast("int").alias("parts")).filter("roots > 1")
    members = stored(rare.join(shared.select("shingle", F.col("largest.root").alias("largest"), "parts"), "shingle"), "near-members")
    seekers = members.filter("root <> largest").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    others = members.withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    together = ((F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.part") == F.col("y.part"))
                & (F.col("x.root") != F.col("y.root"))
                # Two seekers meet twice.
                & ((F.col("y.root") == F.col("y.largest")) | (F.col("x.node") < F.col("y.node")))
                & (100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n"))
                # The first shingle that two sets share has all the others they share behind it.
                & ((100 + percent) * F.least("x.rest", "y.rest") >= percent * (F.col("x.n") + F.col("y.n"))))
    pairs = stored(seekers.alias("x").join(others.alias("y"), together).select(
        F.col("x.node").alias("a"), F.col("y.node").alias("b"), F.col("x.root").alias("root_a"), F.col("y.root").alias("root_b"),
        (F.col("x.n") + F.col("y.n")).alias("n")).distinct(), "near-pairs")

    parities = unsettled.select("node", "parity")
    differing = sum((F.bit_count(F.col("x.parity")[i].bitwiseXOR(F.col("y.parity")[i])) for i in range(PARITY_BITS // 64)),
                    F.lit(0))
    return (pairs.join(parities.alias("x"), F.col("a") == F.col("x.node")).join(parities.alias("y"), F.col("b") == F.col("y.node"))
            .filter((100 + percent) * differing <= (100 - percent) * F.col("n")).select("a", "b", "root_a", "root_b"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the components of those pairs whose full sets are similar enough."""
    one = sets.select(F.col("node").alias("a"), F.col("members").alias("of_a"))
    two = sets.select(F.col("node").alias("b"), F.col("members").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    either = F.size("of_a") + F.size("of_b") - shared
    return (pairs.join(one, "a").join(two, "b").filter(100 * shared >= percent * either)
            .select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))


def _merged(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` after joining the components that ``links`` connect."""
    joined = components(links).select(F.col("node").alias("root"), F.col("root").alias("lower"))
    return stored(roots.join(joined, "root", "left").select("node", F.coalesce("lower", "root").alias("root")), "near-roots")


def near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Groups of near-duplicates: doc_id, n_shingles, component_id, kept.

    Two documents are linked when their shingle sets share at least ``percent`` of their union.
    ``component_id`` is the smallest doc_id reachable over links and ``kept`` marks it. A text
    with fewer words than a shingle is one shingle; one without words is linked with nothing. Rows
    that share an id are compared by their texts like any others.
    """
    sketches = stored(_sketches(docs, words), "near-sketches")
    nodes = sketches.filter("node is not null").groupBy("node").agg(
        F.first("n_shingles").alias("n"), F.first("buckets").alias("buckets"))
    entries = nodes.select("node", "n", F.explode("buckets").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    buckets = stored(entries.join(shared, "bucket"), "near-buckets")
    company = stored(buckets.groupBy("node").agg(F.sum("size").alias("company")), "near-company")
    buckets = stored(buckets.drop("size").join(company, "node"), "near-buckets")

    # Only documents in some shared bucket are read again, one per set.
    readers = sketches.join(company, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("reader"))
    texts = docs.join(readers, F.col("doc_id").eqNullSafe(F.col("reader")), "left_semi")
    sets = stored(shingle_sets(texts, words).join(company, "node", "left_semi").dropDuplicates(["node"]), "near-sets")

    # Every node is a component at first; each round joins components, until one finds no link.
    roots, turn = company.select("node", F.col("node").alias("root")), 0
    while True:
        rank = F.xxhash64("node", "bucket", F.lit(turn)) if turn else F.col("company")
        pairs = _candidates(buckets.join(roots, "node"), rank, percent)
        found = stored(_confirmed(pairs, sets, percent), "near-links")
        if found.isEmpty():
            break
        roots = _merged(roots, found)
        turn += 1
    # That round tried one pair of each two components in a bucket at most; now all others that may be linked are tried.
    found = stored(_confirmed(untried_pairs(buckets.join(roots, "node"), sets, percent), sets, percent), "near-links")
    if not found.isEmpty():
        roots = _merged(roots, found)

    named = sketches.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = stored(named.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("lowest")), "near-lowest")
    component = F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("lowest"))
    return named.join(lowest, "root", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates."""
    kept = near_copies(docs, words).filter("kept").select(F.col("doc_id").alias("__kept_id"))
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("__kept_id")), "left_semi")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among the documents of a folder, on pairs of words."""
    return near_copies(read_table(spark, folder, "documents"), DOCUMENT_WORDS)
