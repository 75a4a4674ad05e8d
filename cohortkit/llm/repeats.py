"""Removal of long strings that occur more than once anywhere in a corpus.

Every byte position starts a window of ``threshold`` bytes; windows that are equal to another one are the repeats.
Ordering all windows up to their threshold finds them, since equal windows come to stand together. That is a
radix sort by most significant digit, which stops at the threshold and drops a window as soon as it is alone:

1. The first digit is the window's anchor, the 16 bytes in it with the smallest hash. Neighbouring windows
   mostly share their anchor, so a run of them travels as one row (its anchor and a digest of all its bytes).
   Runs whose anchor occurs nowhere else are done, and so are runs that are equal as a whole.
2. Only where runs share an anchor but differ are their bytes fetched, one run of each kind. Their windows are
   then sorted through the remaining digits, ``DIGIT`` bytes at a time; groups left at the threshold are repeats.
   Around a very common anchor, each window becomes a row of its own instead, so no task holds all its runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.connected import saved
from cohortkit.session import run_folder

ANCHOR = 16
DIGIT = 100
CHUNK = 1 << 21  # windows looked at together
RUNS_PER_TASK = 8_000  # compared together; with more runs around one anchor, windows are grouped by their digests
ODD = [np.uint64(c) for c in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)]


def _words_at(data: bytes) -> np.ndarray:
    """The eight bytes from each position on, as integers."""
    return np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))


def _spread(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * ODD[2]
    return x ^ (x >> np.uint64(29))


def anchored_runs(data: bytes, threshold: int) -> Iterator[tuple[int, int, int, bytes]]:
    """Runs of neighbouring windows with one anchor: (first window, windows, anchor's hash, digest of the bytes)."""
    width = threshold - ANCHOR + 1
    for low in range(0, len(data) - threshold + 1, CHUNK):
        part = data[low : low + CHUNK + threshold - 1]
        eight = _words_at(part)
        hashes = _spread(eight[:-8] * ODD[0] ^ _spread(eight[8:] * ODD[1]))
        # Hash above, position below: the smallest value names the window's first smallest anchor.
        n = len(hashes)
        blocks = np.full(-(-n // width) * width, ~np.uint64(0))
        blocks[:n] = (hashes >> np.uint64(22) << np.uint64(22)) | np.arange(n, dtype=np.uint64)
        blocks = blocks.reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        anchors = (np.minimum(behind[: n - width + 1], ahead[width - 1 : n]) & np.uint64((1 << 22) - 1)).astype(np.int64)
        starts = np.concatenate(([0], np.flatnonzero(np.diff(anchors)) + 1))
        sizes = np.diff(np.append(starts, len(anchors)))
        keys = hashes[anchors[starts]].view(np.int64)
        for start, size, key in zip(starts.tolist(), sizes.tolist(), keys.tolist()):
            yield low + start, size, key, xxhash.xxh3_128_digest(part[start : start + size - 1 + threshold])


def shared_windows(runs: list[bytes], threshold: int, anchors=0, part=0, parts=1) -> list[np.ndarray]:
    """For each run of bytes, the windows (by number) that are equal to another window of the same anchor.

    With ``parts``, only windows whose first bytes fall to ``part`` are compared. These three are one number for
    all runs or one for each.
    """
    data = np.frombuffer(b"".join(runs), np.uint8)
    sizes = np.array([len(r) - threshold + 1 for r in runs])
    first = np.concatenate(([0], np.cumsum([len(r) for r in runs])[:-1]))
    at = np.repeat(first - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) + np.arange(sizes.sum())
    # Digits are compared by their hash: sums of bytes times powers of an odd number, brought to a common power.
    powers = np.full(len(data) + 1, ODD[0])
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_spread(data.astype(np.uint64) + ODD[1]) * powers[:-1])))
    each = lambda value, kind: np.repeat(np.broadcast_to(np.asarray(value, kind), len(runs)), sizes)
    label = each(anchors, np.int64).view(np.uint64)
    if np.max(parts) > 1:
        own = _spread(_words_at(data.tobytes())[at]) % each(parts, np.uint64) == each(part, np.uint64)
        at, label = at[own], label[own]
    for low in range(0, threshold, DIGIT):
        high = min(low + DIGIT, threshold)
        digit = (sums[at + high] - sums[at + low]) * powers[len(data) - at]
        label = _spread(label * ODD[1] + _spread(digit))
        ordered = np.sort(label)
        again = ordered[1:][ordered[1:] == ordered[:-1]]
        if not len(again):
            return [np.zeros(0, np.int64)] * len(runs)
        slot = lambda v: v >> np.uint64(42)
        table = np.zeros(1 << 22, bool)
        table[slot(again)] = True
        maybe = np.flatnonzero(table[slot(label)])
        found = np.searchsorted(again, label[maybe])
        stay = maybe[again[np.minimum(found, len(again) - 1)] == label[maybe]]
        at, label = at[stay], label[stay]
    at = np.sort(at)
    cuts = np.searchsorted(at, first[1:])
    return [found - start for found, start in zip(np.split(at, cuts), first.tolist())]


def window_digests(run: bytes, threshold: int) -> np.ndarray:
    """A 128-bit digest of each window of a run, as two integers."""
    view = memoryview(run)
    digests = [xxhash.xxh3_128_digest(view[i : i + threshold]) for i in range(len(run) - threshold + 1)]
    return np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)


def merge(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges in order, joined where they touch."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], stop))
        else:
            out.append((start, stop))
    return out


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: int = 400) -> DataFrame:
    """Cut every byte that a repeated string of ``threshold`` bytes covers, in all its places.

    Texts are taken as UTF-8 and matches never cross them. Returns ``id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed stretches) and ``kept`` (the other bytes) for every row; a null text counts as empty.
    A repeated row is a document like any other, so its text is found twice.
    """
    if threshold < 2 * ANCHOR:
        raise ValueError(f"threshold must be at least {2 * ANCHOR}")
    folder = run_folder(docs.sparkSession, "repeats")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("version"), text.cast("binary").alias("data"))
    place = f"id {docs.schema[id_col].dataType.simpleString()}, version long"

    def cut_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, *run) for i, d in enumerate(batch.column(2).to_pylist()) if len(d) >= threshold for run in anchored_runs(d, threshold)]
            if found:
                row, start, size, anchor, digest = zip(*found)
                own = batch.select([0, 1]).take(pa.array(row))
                more = [pa.array(start, pa.int32()), pa.array(size, pa.int32()), pa.array(anchor, pa.int64()), pa.array(digest, pa.binary())]
                yield pa.RecordBatch.from_arrays([*own.columns, *more], ["id", "version", "start", "size", "anchor", "digest"])

    runs = saved(rows.where(F.length("data") >= threshold).mapInArrow(cut_runs, place + ", start int, size int, anchor long, digest binary"), folder, "runs")
    kinds = runs.groupBy("anchor", "digest").agg(F.count("*").alias("n"), F.min_by(F.struct("id", "version", "start", "size"), F.struct("version", "start")).alias("at"))
    kinds = saved(kinds, folder, "kinds")

    # Runs that share an anchor with others but are the only one of their kind have to be looked at closely.
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
    crowded = F.col("kinds") > RUNS_PER_TASK
    few, many = mixed.agg(F.sum(F.when(~crowded, F.col("kinds"))), F.count_if(crowded)).first()
    same = lambda a, b: a["id"].eqNullSafe(b["id"]) & (a["version"] == b["version"])

    def fetched(anchors: DataFrame) -> DataFrame:
        """One run of each kind around these anchors, with its bytes."""
        wanted = kinds.join(anchors.select("anchor"), "anchor").select("at.*", "anchor", (F.col("n") == 1).alias("open"))
        wanted = wanted.groupBy("id", "version").agg(F.collect_list(F.struct("start", "size", "anchor", "open")).alias("runs"))
        once = rows.join(wanted, same(rows, wanted)).select(rows["id"], rows["version"], "data", F.explode("runs").alias("run"))
        return once.select("id", "version", "run.*", F.expr(f"substring(data, run.start + 1, run.size + {threshold - 1})").alias("data"))

    tasks = (few or 0) // RUNS_PER_TASK + 1
    dealt = fetched(mixed.where(~crowded)).withColumn("task", F.pmod(F.xxhash64("anchor"), F.lit(tasks)))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        # A repeated row brings its runs twice; they are the same place in the corpus for this comparison.
        group = group.drop_duplicates(["id", "version", "start"]).reset_index(drop=True)
        found = shared_windows(group["data"].tolist(), threshold, group["anchor"].to_numpy())
        out = []
        for i, windows in enumerate(found):
            if group["open"][i] and len(windows):
                edges = np.flatnonzero(np.diff(windows) != 1)
                low, high = windows[np.append(0, edges + 1)], windows[np.append(edges, len(windows) - 1)]
                out += [(i, a, b) for a, b in merge(list(zip(low.tolist(), (high + threshold).tolist())))]
        which, low, high = (np.array(c, np.int64) for c in (zip(*out) if out else ([], [], [])))
        at = group["start"].to_numpy()[which]
        return pd.DataFrame({"id": group["id"].to_numpy()[which], "version": group["version"].to_numpy()[which], "low": at + low, "high": at + high})

    def cut_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                found = [window_digests(d, threshold) for d in part.column(4).to_pylist()]
                own = part.select([0, 1, 2, 3, 5]).take(pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found])))
                offset, digests = np.concatenate([np.arange(len(f), dtype=np.int32) for f in found]), np.concatenate(found)
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(offset), pa.array(digests[:, 0]), pa.array(digests[:, 1])],
                    ["id", "version", "start", "open", "kind", "offset", "a", "b"])

    partly = dealt.groupBy("task").applyInPandas(compare, place + ", low int, high int")
    if many:
        crowd = fetched(mixed.where(crowded)).select("id", "version", "start", "open", "data", F.xxhash64("data").alias("kind"))
        windows = saved(crowd, folder, "crowd").mapInArrow(cut_windows, place + ", start int, open boolean, kind long, offset int, a long, b long")
        # A run holds no window twice, so a repeated one stands in runs of two kinds.
        again = windows.groupBy("a", "b").agg(F.min("kind").alias("least"), F.max("kind").alias("most")).where("least < most")
        # All windows of a run hold its anchor, so together they cover one stretch.
        ends = windows.where("open").join(again, ["a", "b"], "left_semi").groupBy("id", "version", "start").agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
        partly = partly.unionByName(ends.select("id", "version", F.expr("start + low").alias("low"), F.expr(f"start + high + {threshold}").alias("high")))
    wholly = runs.join(kinds.where("n > 1").select("anchor", "digest"), ["anchor", "digest"])
    wholly = wholly.select("id", "version", F.col("start").alias("low"), F.expr(f"start + size + {threshold - 1}").alias("high"))
    cuts = wholly.unionByName(partly).groupBy("id", "version").agg(F.collect_set(F.struct("low", "high")).alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, spans, kept = [], [], []
            for data, ranges in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                ranges = merge([(r["low"], r["high"]) for r in ranges or []])
                edges = [0, *(x for r in ranges for x in r), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append(len(data) - len(kept[-1]))
                spans.append(len(ranges))
            sizes = [k + r for k, r in zip(map(len, kept), removed)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in (sizes, removed, spans)), pa.array(kept, pa.binary())],
                ["id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    all_rows = rows.join(cuts, same(rows, cuts), "left").select(rows["id"], "data", "cuts")
    return all_rows.mapInArrow(cut, place.split(",")[0] + ", n_bytes long, n_removed long, n_spans long, kept binary")
