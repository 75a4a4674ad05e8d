"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table under ``data_dir``, read through Spark so any store works."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class BoundedCache(dict):
    """``cache[key]`` computes and keeps missing values; the cache is emptied when it holds ``limit``.

    Lookups that hit stay in C, so ``map(cache.__getitem__, words)`` is a fast way through a text.
    """

    def __init__(self, compute: Callable, limit: int):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        value = self.compute(key)
        self.keep(key, value)
        return value

    def keep(self, key, value) -> None:
        if len(self) >= self.limit:
            self.clear()
        self[key] = value


def each_text(texts: pa.Array, at_once: int = 200) -> Iterator[str | None]:
    """The values of an Arrow column, of which only a few are Python strings at a time."""
    for low in range(0, len(texts), at_once):
        yield from texts.slice(low, at_once).to_pylist()


def int_lists(chunks: list[bytes]) -> pa.ListArray:
    """Little-endian 32-bit integers, one packed buffer per row, as an Arrow list column without a copy per value."""
    offsets = np.zeros(len(chunks) + 1, "int32")
    np.cumsum([len(c) // 4 for c in chunks], out=offsets[1:])
    values = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(chunks))])
    return pa.ListArray.from_arrays(pa.array(offsets), values)
