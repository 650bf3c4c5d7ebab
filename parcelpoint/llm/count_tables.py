"""Tables from 64-bit keys to 64-bit counts, as sorted arrays in shared files that workers map into memory."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame

from parcelpoint.llm.texthash import mix
from parcelpoint.session import run_folder

ROWS = "part int, keys binary, counts binary"


def _planes(x: np.ndarray) -> bytes:
    """The first bytes of all numbers, then the second ones, and so on: sorted keys compress well so."""
    return x.view(np.uint8).reshape(len(x), x.itemsize).T.tobytes()


def _numbers(planes: bytes, dtype: str) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, dtype=np.uint8).reshape(size, -1).T).view(dtype).ravel()


def _write(folder: str, array: np.ndarray) -> str:
    """Write into a file of its own, so that a repeated or lost task never touches another's; its name ends in the numbers' type."""
    uri = f"{folder}/{uuid.uuid4().hex}.{array.dtype.str[1:]}"
    system, path = pafs.FileSystem.from_uri(uri)
    system.create_dir(path.rpartition("/")[0])
    with system.open_output_stream(path) as file:
        file.write(array.tobytes())
    return uri


@lru_cache(maxsize=4096)
def _mapped(uri: str) -> np.ndarray:
    """A file's numbers, mapped in place on a mounted folder, else through an unnamed local copy."""
    system, path = pafs.FileSystem.from_uri(uri)
    dtype = "<" + uri.rpartition(".")[2]
    if isinstance(system, pafs.LocalFileSystem):
        return np.memmap(path, dtype=dtype, mode="r")
    with tempfile.TemporaryFile() as copy, system.open_input_stream(path) as file:
        shutil.copyfileobj(file, copy, 1 << 22)
        copy.flush()
        return np.memmap(copy, dtype=dtype, mode="r")


def summed(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the sum of their counts, or with how often they occur."""
    order = None if counts is None else np.argsort(keys, kind="stable")
    keys = np.sort(keys) if order is None else keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, dtype=np.int64)
    if order is None:
        return keys[first], np.diff(np.append(first, len(keys)))
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def dealt(keys: np.ndarray, counts: np.ndarray, bits: int) -> Iterator[pd.DataFrame]:
    """Rows for `count_table`: the keys and counts of each of 2**bits parts."""
    part = (mix(keys) >> np.uint64(64 - bits)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    cut = np.searchsorted(part[order], np.arange((1 << bits) + 1))
    for p in range(1 << bits):
        at = order[cut[p] : cut[p + 1]]
        if len(at):
            yield pd.DataFrame({"part": [p], "keys": [_planes(keys[at])], "counts": [_planes(counts[at])]})


@dataclass(frozen=True)
class CountTable:
    """`parts`: by part, the files of its sorted keys and of their counts, and the number of keys.

    `few[c, n]`: how many keys whose last two bits are c have count n, for n up to 4.
    """

    bits: int
    parts: dict[int, tuple[str, str, int]]
    few: np.ndarray

    @cached_property
    def first(self) -> np.ndarray:
        return np.concatenate(([0], np.cumsum([self.parts.get(p, ("", "", 0))[2] for p in range(1 << self.bits)])))

    def __len__(self) -> int:
        return int(self.first[-1])

    def read(self, part: int) -> tuple[np.ndarray, np.ndarray]:
        keys, counts, _ = self.parts[part]
        return _mapped(keys), _mapped(counts)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each key within the table (-1 if it isn't there), and its count (then 0)."""
        number, count = np.full(len(keys), -1, dtype=np.int64), np.zeros(len(keys), dtype=np.int64)
        part = (mix(keys) >> np.uint64(64 - self.bits)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        cut = np.searchsorted(part[order], np.arange((1 << self.bits) + 1))
        for p in self.parts:
            at = order[cut[p] : cut[p + 1]]
            if len(at):
                held, counts = self.read(p)
                row = np.minimum(np.searchsorted(held, keys[at]), len(held) - 1)
                hit = held[row] == keys[at]
                number[at[hit]], count[at[hit]] = self.first[p] + row[hit], counts[row[hit]]
        return number, count


def count_table(rows: DataFrame, bits: int) -> CountTable:
    """Sum the counts of equal keys and keep each part in files of its own; only their names reach the driver."""
    folder = run_folder(rows.sparkSession, "counts")

    def merge(part: pd.DataFrame) -> pd.DataFrame:
        keys, counts = summed(*(np.concatenate([_numbers(x, t) for x in part[c]]) for c, t in (("keys", "<u8"), ("counts", "<i8"))))
        few = np.bincount(((keys & np.uint64(3)) * np.uint64(5) + (np.minimum(counts, 5) % 5).astype(np.uint64)).astype(np.int64), minlength=20)
        narrow = counts.astype("<u4") if counts.max(initial=0) < 1 << 32 else counts
        return pd.DataFrame({"part": [part["part"].iloc[0]], "keys": [_write(folder, keys)], "counts": [_write(folder, narrow)], "n": [len(keys)], "few": [few]})

    found = rows.groupBy("part").applyInPandas(merge, "part int, keys string, counts string, n long, few array<long>").collect()
    few = np.sum([r.few for r in found], axis=0).reshape(4, 5) if found else np.zeros((4, 5), dtype=np.int64)
    return CountTable(bits, {r.part: (r.keys, r.counts, r.n) for r in found}, few)
