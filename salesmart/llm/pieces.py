"""SentencePiece ids of texts, and texts back from ids, by a streaming Viterbi search.

A model of merged pairs gives every text exactly one segmentation in which each two neighbours
would stay apart if they were merged alone. The search goes through a text once. Each boundary
keeps the one piece that can end there, given the piece that ends where it starts. Only pieces
up to the longest one's length can reach back, so as soon as the paths from all boundaries
within that length meet, everything before is final and is committed.

No piece runs from a word into the next one's leading space, so all paths meet there. Words are
therefore searched one by one, and frequent ones are remembered.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.tables import read_table

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
# Words remembered per worker before the memory starts afresh.
REMEMBERED_WORDS = 1 << 19
# The same for what may follow a piece.
REMEMBERED_FOLLOWING = 1 << 9


class _After(dict):
    """For one piece: whether a next one stays apart from it when both are merged by rank."""

    def __init__(self, piece: str, scores: dict[str, float]):
        super().__init__()
        self.piece, self.scores = piece, scores

    def __missing__(self, following: str) -> bool:
        scores, parts = self.scores, list(self.piece + following)
        apart = self.piece + following not in scores
        while apart and len(parts) > 2:
            ranks = [scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            at = ranks.index(max(ranks))
            if ranks[at] == -np.inf:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        if len(self) >= REMEMBERED_FOLLOWING:
            self.clear()
        self[following] = apart = apart and parts == [self.piece, following]
        return apart


class _Neighbours(dict):
    """Piece to what is known about the pieces after it."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self.scores = scores

    def __missing__(self, piece: str) -> _After:
        after = self[piece] = _After(piece, self.scores)
        return after


class PieceCodec(dict):
    """Encoder and decoder for a byte-fallback model of merged pairs; as a dict, word to its packed ids."""

    def __init__(self, model: bytes):
        super().__init__()
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = source.get_piece_size()
        names = [source.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size)
                 if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i) or source.is_unused(i))]
        self.ids = {names[i]: i for i in plain}
        self.apart = _Neighbours({names[i]: source.get_score(i) for i in plain})
        self.longest = max(map(len, self.ids))
        bytes_at = {int(names[i][3:5], 16): i for i in range(size) if source.is_byte(i)}
        if len(bytes_at) != 256 or any(SPACE in name.lstrip(SPACE) for name in self.ids):
            raise ValueError("the model must have all byte pieces and none that spans words")
        self.byte_ids = [bytes_at[b] for b in range(256)]
        self.spelled = [b""] * size
        for name, i in self.ids.items():
            self.spelled[i] = name.replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            self.spelled[i] = bytes([b])

    def search(self, text: str) -> Iterator[str]:
        """Pieces of ``text``, committed as soon as later characters can't change them."""
        ids, apart, longest = self.ids, self.apart, self.longest
        # For each boundary since the last committed one: the piece that ends there, and what may follow it.
        done, last, after = 0, [""], [None]
        for end in range(1, len(text) + 1):
            # The first start that fits is the only one.
            for start in range(end - 1, max(done, end - longest) - 1, -1):
                piece = text[start:end]
                if piece in ids or start == end - 1:
                    follows = after[start - done]
                    if follows is None or follows[piece]:
                        last.append(piece)
                        after.append(apart[piece])
                        break
            if len(last) > 4 * longest:
                meet = self._meeting(last)
                yield from self._path(last, meet)
                done, last, after = done + meet, last[meet:], after[meet:]
        yield from self._path(last, len(last) - 1)

    def _meeting(self, last: list[str]) -> int:
        """Where the paths from all boundaries that a later piece can start at come together."""
        open_ends = set(range(len(last) - self.longest, len(last)))
        while len(open_ends) > 1:
            end = max(open_ends)
            open_ends.remove(end)
            open_ends.add(end - len(last[end]))
        return open_ends.pop()

    @staticmethod
    def _path(last: list[str], end: int) -> list[str]:
        found = []
        while end > 0:
            found.append(last[end])
            end -= len(last[end])
        return found[::-1]

    def __missing__(self, word: str) -> bytes:
        found = []
        for piece in self.search(word):
            if piece in self.ids:
                found.append(self.ids[piece])
            else:  # a character that the model doesn't know
                found.extend(self.byte_ids[b] for b in piece.encode("utf-8", "surrogatepass"))
        packed = np.array(found, np.int32).tobytes()
        if len(word) <= 64:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = packed
        return packed

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int32)
        # Words keep the spaces before them; the text starts with a space of its own.
        words = text.replace(" ", SPACE).split(SPACE)
        spaced = self._runs(words) if "" in words else map(SPACE.__add__, words)
        return np.frombuffer(b"".join(map(self.__getitem__, spaced)), np.int32)

    @staticmethod
    def _runs(words: list[str]) -> Iterator[str]:
        spaces = ""
        for word in words:
            spaces += SPACE
            if word:
                yield spaces + word
                spaces = ""
        if spaces:
            yield spaces

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.spelled.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


@functools.lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    """One codec per worker, so that later tasks know the words of earlier ones."""
    return PieceCodec(model)


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with ``ids``, ``n_ids`` and ``restored``.

    ``restored`` says whether decoding the ids gives the text again. It does unless the text holds
    the block character that stands for a space in pieces. A null or empty text has no ids. The
    model is read once and sent to the workers; it holds a vocabulary, not data.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    others = [c for c in docs.columns if c not in ("ids", "n_ids", "restored")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        for batch in batches:
            texts = [text.as_py() or "" for text in batch["text"]]
            found = [codec.encode(text) for text in texts]
            sizes = [len(ids) for ids in found]
            ids = pa.ListArray.from_arrays(np.cumsum([0, *sizes], dtype=np.int32),
                                           pa.array(np.concatenate([np.zeros(0, np.int32), *found])))
            restored = [codec.decode(ids) == text for ids, text in zip(found, texts, strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), ids, pa.array(sizes, pa.int32()),
                                              pa.array(restored, pa.bool_())], [*others, "ids", "n_ids", "restored"])

    schema = T.StructType([*docs.select(*others).schema, T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("n_ids", T.IntegerType()), T.StructField("restored", T.BooleanType())])
    return docs.select(*others).mapInArrow(run, schema)


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of every document: doc_id, ids, n_ids and restored."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode(docs, default_model()).drop("text")
