"""Nearest vectors by inner product, from balanced posting lists.

All vectors are kept in lists around centroids. The largest inner product becomes the smallest distance once
every vector gets one more component that brings it to the longest vector's length. A vector near the border of
several lists stands in each of them. Centroids are searched through a graph of their neighbours, held in
memory; a query reads the lists whose centroids are at most ``ratio`` times as far as the nearest one (or as the nearest one
usually is, since many equal vectors can fill several lists right beside a query).

Centroids, graph and ratio come from a sample of bounded size (:func:`fit`); the ratio is the least one that
finds the wanted share of the sample's own neighbours. Every vector is indexed. Long lists and many queries are dealt
out to several tasks by id.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.operators.connected import saved
from cohortkit.session import run_folder

LIST_ROWS = 200  # vectors for each centroid, without replicas
MOST_LISTS = 1 << 14
SAMPLE_PER_LIST = 8
LEAST_SAMPLE = 20_000
TASK_ROWS = 20_000  # of one or more lists in one task, at least
TASK_VALUES = 100_000 * 64  # components of the vectors, and of the queries, in one task
REGIONS = 24  # that small tables are cut into


@dataclass
class ListIndex:
    """What searching needs besides the lists: a few MB at most, whatever the number of vectors."""

    centroids: np.ndarray
    links: np.ndarray  # for each centroid, those near it
    length: float  # of the longest vector
    border: float  # a vector also joins lists up to this many times as far as its nearest
    replicas: int
    ratio: float = 1.0
    usual: float = 0.0  # distance of a query to its nearest centroid, as a median; nearer ones count as this far
    many: bool = False  # whether queries read more than a few lists

    def lifted(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Vectors with the component that turns inner products into distances; queries have none of it."""
        norms = np.zeros(len(vectors)) if query else np.maximum(0, self.length**2 - (vectors**2).sum(1))
        return np.concatenate([vectors, np.sqrt(norms)[:, None]], 1)

    def near(self, point: np.ndarray, ratio: float, steps: int = MOST_LISTS, floor: float = 0.0) -> list[tuple[float, int]]:
        """(distance, list) of centroids up to ``ratio`` times as far as the nearest, nearest first.

        Best first through the graph; the search ends after ``steps`` centroids, or when all it could go on from lie
        beyond the ratio.
        """
        start = np.arange(0, len(self.centroids), max(1, len(self.centroids) // 8))
        seen = np.zeros(len(self.centroids), bool)
        ahead: list[tuple[float, int]] = []
        found: list[tuple[float, int]] = []
        new, best = start, np.inf
        while True:
            seen[new] = True
            apart = np.sqrt(((self.centroids[new] - point) ** 2).sum(1))
            for item in zip(apart.tolist(), new.tolist()):
                heapq.heappush(ahead, item)
            best = min(best, ahead[0][0]) if ahead else best
            if not ahead or len(found) == steps or ahead[0][0] > max(ratio, 1.1) * max(best, floor):
                return [f for f in sorted(found + ahead) if f[0] <= ratio * max(best, floor)]
            found.append(heapq.heappop(ahead))
            new = self.links[found[-1][1]]
            new = new[~seen[new]]

    def read_by(self, queries: np.ndarray) -> list[np.ndarray]:
        """The lists that each query reads, in order of their numbers.

        Where queries read many lists, comparing them with all centroids at once is less work than the graph.
        """
        if not self.many:
            return [np.sort([c for _, c in self.near(q, self.ratio, floor=self.usual)]) for q in queries]
        apart = np.sqrt(_apart(queries, self.centroids))
        most = self.ratio * np.maximum(apart.min(1), self.usual)
        return [np.flatnonzero(row <= far) for row, far in zip(apart, most)]


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of ``a`` and ``b``."""
    return np.maximum(0, (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T)


def _halves(points: np.ndarray, rows: np.ndarray, lists: int, rng: np.random.Generator) -> Iterator[np.ndarray]:
    """Rows in ``lists`` groups of equal size: halved again and again across the line between two means."""
    if lists == 1 or len(rows) < 2:
        yield rows
        return
    own = points[rows]
    a, b = own[rng.choice(len(own), 2, replace=False)]
    for _ in range(4):
        side = own @ (b - a) > (b @ b - a @ a) / 2
        if side.all() or not side.any():
            break
        a, b = own[~side].mean(0), own[side].mean(0)
    order = np.argsort(own @ (b - a), kind="stable")
    cut = len(rows) * (lists // 2) // lists
    yield from _halves(points, rows[order[:cut]], lists // 2, rng)
    yield from _halves(points, rows[order[cut:]], lists - lists // 2, rng)


def fit(
    vectors: DataFrame, replicas: int = 4, border: float = 1.2, recall: float = 0.97, k: int = 20, seed: int = 0,
) -> ListIndex:
    """Centroids, their graph and the search ratio, from at most ``MOST_LISTS * SAMPLE_PER_LIST`` vectors.

    ``vectors`` has ``id`` and ``vector`` as :func:`usable` returns them, at least one row.
    """
    rows, length = vectors.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))).first()
    lists = min(MOST_LISTS, max(1, rows // LIST_ROWS))
    wanted = max(LEAST_SAMPLE, lists * SAMPLE_PER_LIST)
    share = min(1.0, 1.2 * wanted / rows)
    picked = vectors.where(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 20)) < share * (1 << 20)).limit(wanted)
    column = picked.select("vector").toArrow()["vector"]
    sample = _matrix(column, len(column[0]))
    rng = np.random.default_rng(seed)
    index = ListIndex(np.zeros((1, 1)), np.zeros((1, 0), int), float(np.sqrt(length)), border, replicas)
    points = index.lifted(sample)
    index.centroids = np.stack([points[g].mean(0) for g in _halves(points, np.arange(len(points)), min(lists, len(points)), rng) if len(g)])
    degree = min(24, len(index.centroids) - 1)
    near = [np.argsort(_apart(part, index.centroids), 1)[:, 1 : degree + 1] for part in np.array_split(index.centroids, -(-len(index.centroids) // 512))]
    # A few random links keep far parts of the graph connected.
    index.links = np.concatenate([np.concatenate(near), rng.integers(0, len(index.centroids), (len(index.centroids), 4))], 1)

    tried = rng.choice(len(sample), min(300, len(sample)), replace=False)
    queries = index.lifted(sample[tried], query=True)
    to_lists = np.sqrt(_apart(queries, index.centroids))
    nothing = 1e-6 * index.length  # rounding keeps equal points about this far apart
    index.usual = float(np.median(to_lists.min(1)))
    if index.usual <= nothing:
        # Most queries lie on a centroid, as many equal vectors do: the nearest other place gives the scale.
        index.usual = float(np.median(np.where(to_lists > nothing, to_lists, index.length).min(1)))
    needed = []
    for i, q in enumerate(tried):
        scores = sample @ sample[q]
        scores[q] = -np.inf
        for other in np.argsort(-scores)[: min(k, len(sample) - 1)]:
            own = [c for _, c in index.near(points[other], border, 4 * replicas)[:replicas]]
            needed.append(to_lists[i, own].min() / max(index.usual, to_lists[i].min()))
    # Below 1, a query far from all lists would not even read its nearest one.
    index.ratio = max(1.0, float(np.quantile(needed, recall))) + 1e-9 if needed else 1.0
    index.many = float((to_lists <= index.ratio * np.maximum(to_lists.min(1), index.usual)[:, None]).sum(1).mean()) > 16
    return index


def usable(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id`` and ``vector`` of rows that can take part.

    Left out: null ids; vectors that are null, empty, zero, or hold null or non-finite components; and vectors of
    another length than most.
    """
    rows = df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where("id is not null and size(vector) > 0")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = rows.where(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual["n"] if usual else 0))


def nearest(vectors: DataFrame, queries: DataFrame, index: ListIndex, k: int = 20) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id``, ``rank`` from 1, ``id`` and ``score``.

    Both frames are as :func:`usable` returns them. Scores are inner products in double precision; ties go to the
    smaller id, a query never finds its own id, and rows that repeat an id and vector count once.

    Lists with near numbers are near each other and are read for the same queries, so they form a region. A query goes to
    a region once, however many of its lists it reads. Regions and queries are both dealt out where they are too many for
    one task.
    """
    spark = vectors.sparkSession
    id_type, vector_type = (vectors.schema[c].dataType.simpleString() for c in ("id", "vector"))
    dims = index.centroids.shape[1] - 1
    most = max(1, TASK_VALUES // dims)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            own = [index.near(p, index.border, 4 * index.replicas)[: index.replicas] for p in index.lifted(_matrix(batch.column(1), dims))]
            rows = pa.array(np.repeat(np.arange(len(own)), [len(o) for o in own]))
            yield pa.RecordBatch.from_arrays(
                [*batch.take(rows).columns, pa.array([c for o in own for _, c in o], pa.int32())], ["id", "vector", "list"])

    posted = saved(vectors.mapInArrow(post, f"id {id_type}, vector {vector_type}, list int"), run_folder(spark, "lists"), "posted")
    sizes = np.zeros(len(index.centroids), int)
    for r in posted.groupBy("list").count().collect():  # MOST_LISTS rows at most
        sizes[r["list"]] = r["count"]
    rows = min(most, max(TASK_ROWS, int(sizes.sum()) // REGIONS))
    region = (np.cumsum(sizes) - sizes) // rows
    parts = np.maximum(1, np.bincount(region, sizes).astype(int) // rows)
    turns = -(-queries.count() // most) or 1

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, 256):
                batch = whole.slice(low, 256)
                own = index.read_by(index.lifted(_matrix(batch.column(1), dims), query=True))
                # The lists of one query, in order, are cut where the next region begins.
                cuts = [np.flatnonzero(np.diff(region[o], prepend=-1)) for o in own]
                lists = [part for o, c in zip(own, cuts) for part in np.split(o, c[1:])]
                sent = batch.take(pa.array(np.repeat(np.arange(len(own)), [len(c) for c in cuts])))
                yield pa.RecordBatch.from_arrays(
                    [*sent.columns, pa.array(lists, pa.list_(pa.int32())), pa.array([region[part[0]] for part in lists], pa.int32())],
                    ["id", "vector", "lists", "region"])

    places = spark.createDataFrame([(i, int(r), int(parts[r])) for i, r in enumerate(region)], "list int, region int, parts int")
    turn = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(turns)).cast("int")
    found = posted.join(F.broadcast(places), "list").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    found = found.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1)))).select("id", "vector", "list", "region", "part", "turn")
    asked = queries.mapInArrow(ask, f"id {id_type}, vector {vector_type}, lists array<int>, region int").withColumn("turn", turn)
    asked = asked.join(F.broadcast(places.select("region", "parts").distinct()), "region")
    asked = asked.select("id", "vector", "lists", "region", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "turn")

    def compare(found: pa.Table, asked: pa.Table) -> pa.Table:
        kind = found.schema.field("id").type
        best = [_best_of_region(found, asked.slice(low, 2048), dims, k, 1e-9 * index.length**2) for low in range(0, asked.num_rows, 2048)] if found.num_rows else []
        best = pd.concat(best) if best else pd.DataFrame({"query_id": [], "id": [], "score": []})
        return pa.Table.from_pandas(best, pa.schema([("query_id", kind), ("id", kind), ("score", pa.float64())]), preserve_index=False)

    keys = ["region", "part", "turn"]
    near = found.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(compare, f"query_id {id_type}, id {id_type}, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return near.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _matrix(column: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """A column of vectors as rows of doubles."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = pa.concat_arrays(flat.chunks) if isinstance(flat, pa.ChunkedArray) else flat
    return flat.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dims)


def _best_of_region(found: pa.Table, asked: pa.Table, dims: int, k: int, rounding: float) -> pd.DataFrame:
    """The ``k`` nearest rows of ``found`` for each query, each looked for in the lists that the query reads."""
    x, ids, lists = _matrix(found["vector"], dims), found["id"].to_numpy(), found["list"].to_numpy()
    q, own = _matrix(asked["vector"], dims), asked["id"].to_numpy()
    reads = asked["lists"].to_pylist()
    reader, read = np.repeat(np.arange(len(q)), [len(r) for r in reads]), np.concatenate(reads)
    least = np.full(len(q), -np.inf)  # no row below it can be among a query's nearest
    out = []
    for name in np.unique(read):
        rows, who = np.flatnonzero(lists == name), reader[read == name]
        if len(np.unique(ids[rows])) < len(rows):
            rows = rows[~pd.DataFrame(x[rows]).assign(id=ids[rows]).duplicated().to_numpy()]
        scores = np.where(own[who][:, None] == ids[rows], -np.inf, q[who] @ x[rows].T)
        if len(rows) > k:
            least[who] = np.maximum(least[who], np.partition(scores, -k, axis=1)[:, -k])
        # Matrix products may round equal vectors differently, so what is close is scored again, row by row.
        i, j = np.nonzero((scores >= least[who][:, None] - rounding) & (scores > -np.inf))
        i, j = who[i], rows[j]
        out.append(pd.DataFrame({"query_id": own[i], "id": ids[j], "score": np.einsum("ij,ij->i", q[i], x[j])}))
    best = pd.concat(out).drop_duplicates().sort_values(["query_id", "score", "id"], ascending=[True, False, True])
    return best[best.groupby("query_id").cumcount() < k]
