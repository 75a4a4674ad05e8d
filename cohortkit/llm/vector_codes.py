"""Short codes for vectors: each part of a vector becomes the index of its nearest codebook entry.

Codebooks come from Lloyd's rounds over all vectors. Most entries soon stand still, so a round does little: a part
whose own entry has not moved still knows its exact distance, and compares only the entries that have moved. Other
parts look at all entries. All arithmetic is on integers, so results don't depend on how rows are spread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.connected import saved
from cohortkit.session import run_folder

#: Components are counted in steps of 1/4096; beyond this many steps squared distances might not fit 64 bits.
STEPS, MOST_STEPS = 4096, 1 << 25


def integer_vectors(table: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """(``id``, ``label``, ``vector``) of the rows that can be coded, components as ``floor(4096 * x)`` in 32 bits."""
    v = F.col(vector_col).cast("array<double>")
    good = F.forall(v, lambda x: F.coalesce(F.abs(x) < MOST_STEPS / STEPS, F.lit(False)))
    return table.where(good & (F.size(v) > 0)).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
        F.transform(v, lambda x: F.floor(x * STEPS).cast("int")).alias("vector"),
    )


def assign(part: np.ndarray, entries: np.ndarray, moved: np.ndarray, code: np.ndarray, distance: np.ndarray) -> None:
    """Bring ``code`` and ``distance`` of each row of ``part`` up to date with ``entries``; ties go to the lower index."""

    def nearest(rows: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        apart = np.stack([((part[rows] - entries[e]) ** 2).sum(axis=1) for e in among], 1)
        best = apart.argmin(axis=1)
        return among[best], apart[np.arange(len(rows)), best]

    stale = moved[code]
    rows = np.flatnonzero(stale)
    if len(rows):
        code[rows], distance[rows] = nearest(rows, np.arange(len(entries)))
    rows, active = np.flatnonzero(~stale), np.flatnonzero(moved)
    if len(rows) and len(active):
        found, apart = nearest(rows, active)
        closer = (apart < distance[rows]) | ((apart == distance[rows]) & (found < code[rows]))
        code[rows[closer]], distance[rows[closer]] = found[closer], apart[closer]


def _matrix(column: pa.Array, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1).astype(np.int64)


def _rows(matrix: np.ndarray, dtype: str) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix.astype(dtype)], pa.binary())


def encode_vectors(
    table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    parts: int = 8, entries: int = 16, rounds: int = 6,
) -> tuple[DataFrame, list[np.ndarray]]:
    """(``id``, ``label``, ``codes``, ``distances``) of each coded vector, and one codebook for each part.

    ``codes`` and ``distances`` (squared, exact) have an element for each part. A codebook starts as the vectors with
    the smallest ids, one for each id; a round assigns all parts and moves each entry to the mean of its parts,
    rounded down. Entries that nothing uses stay. Vectors that are null or empty, hold a null, a value that isn't
    finite or one of 8192 and more, or differ in length from the one with the smallest id have no code. Repeated rows
    count each time. If the length isn't a multiple of ``parts``, the first parts are one component longer.
    """
    spark = table.sparkSession
    folder = run_folder(spark, "vector_codes")
    vectors = saved(integer_vectors(table, id_col, vector_col, label_col), folder, "vectors")
    length = F.size("vector")
    first = vectors.groupBy("id").agg(F.min("vector").alias("vector")).orderBy("id").first()
    none = vectors.select("id", "label", F.array().cast("array<int>").alias("codes"), F.array().cast("array<long>").alias("distances")).limit(0)
    if first is None:
        return none, [np.zeros((0, 0), np.int64)] * parts
    size = len(first["vector"])
    vectors = vectors.where(length == size)
    start = vectors.groupBy("id").agg(F.min("vector").alias("vector")).orderBy("id").limit(entries).collect()
    cuts = np.cumsum([0, *(len(a) for a in np.array_split(np.arange(size), parts))])
    books = np.array([r["vector"] for r in start], np.int64)
    moved = np.ones((len(books), parts), bool)

    pack = F.arrow_udf(lambda v: pa.array([x.tobytes() for x in v.flatten().to_numpy().reshape(len(v), -1)], pa.binary()), "binary")
    zeros = lambda n: F.lit(bytearray(n * parts))
    state = vectors.select("id", "label", pack("vector").alias("vector"), zeros(2).alias("codes"), zeros(8).alias("distances"))

    def assigned(books: np.ndarray, moved: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    x, codes, distances = _matrix(batch["vector"], "<i4"), _matrix(batch["codes"], "<u2"), _matrix(batch["distances"], "<i8")
                    for p in range(parts):
                        part = slice(cuts[p], cuts[p + 1])
                        assign(x[:, part], books[:, part], moved[:, p], codes[:, p], distances[:, p])
                    yield batch.set_column(3, "codes", _rows(codes, "<u2")).set_column(4, "distances", _rows(distances, "<i8"))
        return run

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((len(books), size), np.int64), np.zeros((len(books), parts), np.int64)
        for batch in batches:
            if batch.num_rows:
                x, codes = _matrix(batch["vector"], "<i4"), _matrix(batch["codes"], "<u2")
                for p in range(parts):
                    np.add.at(total[:, cuts[p] : cuts[p + 1]], codes[:, p], x[:, cuts[p] : cuts[p + 1]])
                    count[:, p] += np.bincount(codes[:, p], minlength=len(books))
        values = np.concatenate([total.ravel(), count.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["place", "value"])

    for _ in range(rounds):
        before, state = state, state.mapInArrow(assigned(books, moved), state.schema).persist()
        added = state.mapInArrow(sums, "place long, value long").groupBy("place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
        values = np.array([int(r["value"]) for r in added.orderBy("place").collect()], object)
        before.unpersist()
        total, count = values[: books.size].reshape(books.shape), values[books.size :].reshape(moved.shape)
        new = books.copy()
        for p in range(parts):
            used = np.flatnonzero(count[:, p])
            new[used, cuts[p] : cuts[p + 1]] = total[used, cuts[p] : cuts[p + 1]] // count[used, p][:, None]
            moved[:, p] = (new[:, cuts[p] : cuts[p + 1]] != books[:, cuts[p] : cuts[p + 1]]).any(axis=1)
        books = new

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in assigned(books, moved)(batches):
            lists = [pa.array(list(_matrix(batch[name], kind)), pa.list_(to)) for name, kind, to in (("codes", "<u2", pa.int32()), ("distances", "<i8", pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], *lists], ["id", "label", "codes", "distances"])

    final = saved(state.mapInArrow(unpacked, none.schema), folder, "codes")
    state.unpersist()
    return final, [books[:, cuts[p] : cuts[p + 1]] for p in range(parts)]
