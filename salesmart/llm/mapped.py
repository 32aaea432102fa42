"""Arrays in the shared folder that workers map into memory."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
from pyarrow import fs


def save(folder: str, values: np.ndarray) -> str:
    """Write an array as plain bytes under a new name and return its address."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    name = uuid.uuid4().hex
    with store.open_output_stream(f"{path}/{name}") as out:
        out.write(np.ascontiguousarray(values).data)
    return f"{folder}/{name}"


def load(address: str, kind: type) -> np.ndarray:
    """Map an array; one that isn't on a file system of this machine is copied to a scratch file first.

    The scratch file has no name any more once it is mapped, so it goes with the worker.
    """
    store, path = fs.FileSystem.from_uri(address)
    if not store.get_file_info(path).size:
        return np.zeros(0, kind)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with tempfile.NamedTemporaryFile() as copy, store.open_input_stream(path) as source:
        shutil.copyfileobj(source, copy)
        copy.flush()
        os.fsync(copy.fileno())
        return np.memmap(copy.name, kind, "r")


def parts(keys: np.ndarray, borders: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Segments that hold some of the sorted ``keys``, and which; ``borders`` are the segments' first keys."""
    ends = [*np.searchsorted(keys, borders[1:]), len(keys)]
    start = 0
    for segment, end in enumerate(ends):
        if end > start:
            yield segment, slice(start, end)
        start = end


def find(keys: np.ndarray, borders: np.ndarray, segments: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Per sorted key its position in its segment, and whether it is there at all."""
    at, hit = np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    for segment, here in parts(keys, borders):
        held = segments[segment]
        if len(held):
            at[here] = np.minimum(np.searchsorted(held, keys[here]), len(held) - 1)
            hit[here] = held[at[here]] == keys[here]
    return at, hit


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sum of each one's counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts[order], first)
