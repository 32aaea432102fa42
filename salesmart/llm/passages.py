"""Removing passages that an earlier document holds already, by seed and extend.

A passage counts as repeated from a threshold of words on (``length``). Every run of that many
words contains one seed: of its short word runs, the one with the lowest hash (winnowing). Equal
runs choose equal seeds, so documents joined on their seeds miss no repeat, though only about one
word in sixteen begins a seed.

A seed match is then extended both ways. First at one go: a seed's reach is the text covered by
all runs that chose it, and where an earlier document has the same reach, all of it is repeated.
Only seeds on whose two sides the documents differ are extended word by word, run after run.
Matches that touch grow together into maximal repeats.

Documents are never paired with each other: each seed, reach and run is compared with the first
document that holds it, so a passage in a third of all documents costs as much as any other text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import read_table, stored
from salesmart.llm.words import WordHashes, mixed

# Words in a row from which a passage counts as repeated.
LENGTH = 50
# A seed has this share of them: longer seeds match by chance less often, shorter ones lie further apart.
SEED_SHARE = 0.4

# An odd factor, and what undoes it modulo 2 to the 64th.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)

# Runs travel as one number: the first word's place, then the number of runs from there on.
COUNT_BITS = 16
# Rows without an id count as later than all others.
NO_ID = (1 << 63) - 1


def tokens(text: str | None) -> list[bytes]:
    """Words as they stand: everything between the six ASCII white-space characters."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


class RunHashes:
    """Hashes of all runs of a given number of words, from running sums over powers of a factor."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def _powers(self, n: int) -> None:
        if n > len(self.up):
            n = max(n, 2 * len(self.up))
            self.up, self.down = (np.cumprod(np.r_[np.uint64(1), np.full(n - 1, f, np.uint64)]) for f in (FACTOR, INVERSE))

    def of(self, hashes: np.ndarray, sizes: tuple[int, ...]) -> list[np.ndarray]:
        n = len(hashes)
        self._powers(n + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * self.up[:n])])
        return [mixed((sums[size:] - sums[:-size]) * self.down[:n - size + 1]) for size in sizes]


def rightmost_lowest(values: np.ndarray, width: int) -> np.ndarray:
    """For each ``width`` neighbouring values the place of the lowest, the last one among equals."""
    best, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = best[:-step], best[step:]
        best, reach = np.where(values[right] <= values[left], right, left), reach + step
    return best


def seeds(hashes: np.ndarray, length: int, runs: RunHashes) -> tuple[np.ndarray, ...]:
    """Seeds of a text from its word hashes: at, count, seed and reach, and the hashes of all runs.

    The runs of ``length`` words that start at ``at`` and the next ``count`` - 1 places chose the
    seed; ``reach`` stands for all the words they cover.
    """
    if len(hashes) < length:
        none = np.zeros(0, np.uint64)
        return none.astype(np.int64), none.astype(np.int64), none, none, none
    size = max(1, int(length * SEED_SHARE))
    short, whole = runs.of(hashes, (size, length))
    chosen = rightmost_lowest(short, length - size + 1)
    at = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
    count = np.diff(np.r_[at, len(chosen)])
    reach = mixed(mixed(whole[at]) + whole[at + count - 1] + count.astype(np.uint64))
    return at, count, short[chosen[at]], reach, whole


def _batch(columns: dict[str, list[np.ndarray]], docs: list[tuple[int, int]], sizes: list[int]) -> pa.RecordBatch:
    """Rows of several documents, each repeated ``sizes`` times beside its own columns."""
    ids = np.repeat(np.array(docs, np.int64).reshape(-1, 2), sizes, axis=0)
    joined = {name: np.concatenate([np.zeros(0, np.int64), *(part.view(np.int64) for part in parts)])
              for name, parts in columns.items()}
    return pa.RecordBatch.from_pydict({"doc": ids[:, 0], "key": ids[:, 1], **joined})


def _seeds(texts: DataFrame, length: int) -> DataFrame:
    """One row per seed: doc, key, run (its place and count), seed and reach."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, runs = WordHashes(), RunHashes()
        for batch in batches:
            docs, sizes, columns = [], [], {"run": [], "seed": [], "reach": []}
            for doc, key, text in zip(batch["doc"].to_pylist(), batch["key"].to_pylist(), batch["text"]):
                at, count, seed, reach, _ = seeds(hashes.of(tokens(text.as_py())), length, runs)
                docs.append((doc, key))
                sizes.append(len(at))
                for name, values in zip(columns, ((at << COUNT_BITS) + count, seed, reach)):
                    columns[name].append(values)
            yield _batch(columns, docs, sizes)

    return texts.mapInArrow(run, "doc long, key long, run long, seed long, reach long")


def _runs(texts: DataFrame, length: int) -> DataFrame:
    """The single runs of the seeds that ``runs`` lists for each text: doc, key, run, seed and words (their hash)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, runs = WordHashes(), RunHashes()
        for batch in batches:
            docs, sizes, columns = [], [], {"run": [], "seed": [], "words": []}
            for doc, key, text, wanted in zip(batch["doc"].to_pylist(), batch["key"].to_pylist(), batch["text"], batch["runs"]):
                at, count, seed, _, whole = seeds(hashes.of(tokens(text.as_py())), length, runs)
                open_ = np.isin(at, wanted.values.to_numpy() >> COUNT_BITS)
                places = np.flatnonzero(np.repeat(open_, count))
                docs.append((doc, key))
                sizes.append(len(places))
                for name, values in zip(columns, ((places << COUNT_BITS) + 1, np.repeat(seed, count)[places], whole[places])):
                    columns[name].append(values)
            yield _batch(columns, docs, sizes)

    return texts.mapInArrow(run, "doc long, key long, run long, seed long, words long")


def _first(rows: DataFrame, *by: str) -> DataFrame:
    """The first document with each value; stored, so that a join can split frequent values."""
    return stored(rows.groupBy(*by).agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
                  .filter("first < last").select(*by, "first"), "passage-firsts")


def _per_document(rows: DataFrame) -> DataFrame:
    return rows.groupBy("doc", "key").agg(F.collect_list("run").alias("runs"))


def _texts(docs: DataFrame) -> DataFrame:
    """Texts by id and checksum, so that rows sharing an id are judged each for itself."""
    return docs.select(*_keys(), "text")


def _keys() -> tuple[Column, Column]:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.xxhash64("text").alias("key")


def repeated_runs(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Runs of ``length`` words that a document with a smaller id holds too: doc, key and run.

    ``run`` is a place in the text and a number of runs starting from there (``COUNT_BITS``).
    """
    texts = _texts(docs)
    found = stored(_seeds(texts, length), "passage-seeds")
    found = stored(found.join(_first(found, "seed").select("seed"), "seed"), "passage-shared-seeds")
    # Extended at one go: an earlier document has all that the seed reaches.
    reached = stored(found.join(_first(found, "seed", "reach"), ["seed", "reach"], "left")
                     .select("doc", "key", "run", (F.coalesce("first", "doc") < F.col("doc")).alias("repeated")),
                     "passage-reaches")
    # The others, among them the first document with each reach, are extended run by run.
    rest = _per_document(reached.filter("not repeated"))
    singles = stored(_runs(texts.join(rest, ["doc", "key"]), length), "passage-runs")
    extended = singles.join(_first(singles, "seed", "words"), ["seed", "words"]).filter("first < doc")
    return reached.filter("repeated").select("doc", "key", "run").unionByName(extended.select("doc", "key", "run"))


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Documents without the passages that a document with a smaller id holds too.

    Returns doc_id, n_words, n_removed, passages (start and n_words of each maximal repeat, in
    words) and kept_text, the other words joined by single spaces. Repeats are judged on the texts
    as given, not on what is left of them. A text without words gives an empty one. Rows that share
    an id don't remove each other's passages; rows without an id come after all others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, runs in zip(batch["doc_id"].to_pylist(), batch["text"], batch["runs"]):
                words = tokens(text.as_py())
                edges = np.zeros(len(words) + 1, np.int64)
                if runs.is_valid:
                    values = runs.values.to_numpy()
                    at = values >> COUNT_BITS
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + (values & ((1 << COUNT_BITS) - 1)) + length - 1, -1)
                covered = np.cumsum(edges[:-1]) > 0
                turns = np.flatnonzero(np.diff(np.r_[False, covered, False])).reshape(-1, 2)
                passages = [{"start": int(a), "n_words": int(b - a)} for a, b in turns]
                kept = [w for w, c in zip(words, covered) if not c] if len(turns) else words
                rows.append((doc, len(words), int(covered.sum()), passages, b" ".join(kept).decode("utf-8", "surrogatepass")))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)

    passage = pa.struct([("start", pa.int64()), ("n_words", pa.int64())])
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                        ("passages", pa.list_(passage)), ("kept_text", pa.string())])
    removed = _per_document(repeated_runs(docs, length))
    return _texts(docs).join(removed, ["doc", "key"], "left").select(
        F.when(F.col("doc") < NO_ID, F.col("doc")).alias("doc_id"), "text", "runs").mapInArrow(
        run, "doc_id long, n_words long, n_removed long, passages array<struct<start long, n_words long>>, kept_text string")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words left in each document of a folder, as counts and a digest."""
    kept = without_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "passages")
