"""Texts as numbered words in packed chunks, the common ground of word statistics.

A chunk holds a few megabytes of text: its distinct words once, and the text as places in that list. So a word is
written, shuffled and looked up once for each chunk that uses it, however often it occurs. All words of a corpus are
numbered from 1 by falling count; 0 stands for words without a number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.connected import saved
from cohortkit.operators.sequencing import number_in_order

#: Where a text ends or breaks: no word holds this byte, which UTF-8 never uses.
BREAK = b"\xff"
CHUNK_BYTES = 24 << 20
MAX_WORDS = (1 << 32) - 1

CHUNKS = pa.schema([
    ("chunk", pa.int64()), ("ids", pa.list_(pa.int64())), ("learned", pa.list_(pa.bool_())), ("lengths", pa.binary()),
    ("words", pa.list_(pa.string())), ("counts", pa.list_(pa.int64())), ("tokens", pa.binary()),
])
NUMBERED = "chunk long, ids array<long>, learned array<boolean>, lengths binary, tokens binary"


def pack(values: np.ndarray) -> bytes:
    """An array of integers, compressed byte plane by byte plane, so that high bytes take hardly any room."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return len(values).to_bytes(8, "little") + (pa.compress(planes.tobytes(), codec="zstd", asbytes=True) if len(values) else b"")


def unpack(data: bytes, dtype: str) -> np.ndarray:
    """The array that ``pack`` compressed."""
    n, size = int.from_bytes(data[:8], "little"), np.dtype(dtype).itemsize
    if not n:
        return np.zeros(0, dtype)
    planes = np.frombuffer(pa.decompress(data[8:], n * size, codec="zstd", asbytes=True), np.uint8).reshape(size, n)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def pack_sorted(values: np.ndarray) -> bytes:
    """A sorted array of unsigned integers, packed as the steps between them."""
    return pack(np.diff(values, prepend=values.dtype.type(0)))


def unpack_sorted(data: bytes, dtype: str) -> np.ndarray:
    """The array that ``pack_sorted`` compressed."""
    return np.cumsum(unpack(data, dtype), dtype=dtype)


class _Places(dict):
    """Places of the words of one group in the chunk's list, which new words join."""

    def __init__(self, prefix: bytes, words: list[bytes]):
        super().__init__({BREAK: 0})
        self.prefix, self.words = prefix, words

    def __missing__(self, word: bytes) -> int:
        self[word] = place = len(self.words)
        self.words.append(self.prefix + word)
        return place


def chunks_of(docs: DataFrame, split: Callable[[bytes], list[bytes]], folder: str) -> DataFrame:
    """Texts of ``docs`` (``id``, ``learned``, ``prefix``, ``text``) as chunks, written below ``folder``.

    ``split`` turns a text into words and breaks; one more break follows each text. ``prefix`` goes before every
    word, so that groups have words of their own. ``counts`` has the occurrences of each word in learned texts; the
    first entry, the empty word, counts the breaks.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size = TaskContext.get().partitionId() << 32, 0
        words, places, texts = [b""], {}, []

        def chunk() -> pa.RecordBatch:
            ids, learned, tokens = zip(*texts)
            lengths = np.array([len(t) for t in tokens], np.uint32)
            tokens = np.concatenate(tokens)
            counts = np.bincount(tokens[np.repeat(np.array(learned), lengths)], minlength=len(words))
            row = [number, ids, learned, pack(lengths), pa.array(words, pa.binary()).cast(pa.string()), counts, pack(tokens)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, CHUNKS)], schema=CHUNKS)

        for batch in batches:
            for name, learned, prefix, text in zip(*(column.to_pylist() for column in batch.columns)):
                text = (text or "").encode()
                if prefix not in places:
                    places[prefix] = _Places(prefix.encode(), words)
                found = split(text)
                found.append(BREAK)
                texts.append((name, learned, np.fromiter(map(places[prefix].__getitem__, found), np.uint32, len(found))))
                size += len(text)
                if size >= CHUNK_BYTES:
                    yield chunk()
                    number, size = number + 1, 0
                    words, places, texts = [b""], {}, []
        if texts:
            yield chunk()

    rows = docs.select(F.col("id").cast("long"), "learned", "prefix", "text")
    schema = "chunk long, ids array<long>, learned array<boolean>, lengths binary, words array<string>, counts array<long>, tokens binary"
    return saved(rows.mapInArrow(chunks, schema), folder, "chunks")


def word_counts(chunks: DataFrame, folder: str) -> DataFrame:
    """(``word``, ``n``) over the learned texts of all chunks, written below ``folder``; the empty word counts the breaks."""
    each = chunks.select(F.explode(F.arrays_zip("words", "counts")).alias("w")).select("w.words", "w.counts").where("counts > 0")
    return saved(each.groupBy(F.col("words").alias("word")).agg(F.sum("counts").alias("n")), folder, "counts")


def number_words(counts: DataFrame, folder: str) -> DataFrame:
    """(``word``, ``n``, ``number``): numbers from 1, without gaps, the most frequent word first."""
    return number_in_order(counts.select("word", "n"), [F.desc("n"), F.asc("word")], f"{folder}/ordered")


def numbered(chunks: DataFrame, words: DataFrame) -> DataFrame:
    """Chunks (``NUMBERED``) whose ``tokens`` are the numbers of ``words`` instead of places in the chunk's own list."""

    def translate(chunk: pa.Table, numbers: pa.Table) -> pa.Table:
        row = chunk.slice(0, 1)
        tokens = unpack(row.column("tokens")[0].as_py(), "u4")
        table = np.zeros(int(tokens.max(initial=0)) + 1, np.uint32)
        places, values = numbers.column("place").to_numpy(), numbers.column("number").to_numpy()
        used = places < len(table)
        table[places[used]] = values[used]
        return row.set_column(row.schema.get_field_index("tokens"), "tokens", pa.array([pack(table[tokens])], pa.binary()))

    own = chunks.select(F.col("chunk").alias("its_chunk"), F.posexplode("words").alias("place", "word"))
    numbers = own.join(words.select("word", "number"), "word").select("its_chunk", "place", "number")
    packed = chunks.select("chunk", "ids", "learned", "lengths", "tokens")
    return packed.groupBy("chunk").cogroup(numbers.groupBy("its_chunk")).applyInArrow(translate, NUMBERED)
