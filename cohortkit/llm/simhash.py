"""Near-duplicate texts by SimHash, with an exact search for fingerprints that differ in a few bits.

Meet in the middle: two fingerprints that differ in at most four bits have a value within two bits of both. So
each distinct fingerprint stands for all values within half the distance (2,081 of 64 bits), values are brought
together, and fingerprints that share one are linked.

The values aren't shuffled one by one. A value's bucket is a set of parities of its bits, so the bits to flip
tell how the bucket changes. A fingerprint is sent once to each bucket, and the bucket makes just those of its
values that belong there. More fingerprints give more buckets of about the same size, whatever the data. A bucket
is searched in slices, told apart by further parities, so few of its values are in memory at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.common import each_text
from cohortkit.operators.connected import components, saved
from cohortkit.session import run_folder

BITS = 64
VALUES_PER_BUCKET, VALUES_AT_ONCE = 8_000_000, 1_000_000
# One row of parity bits for each bit of a fingerprint: the low six name the bit, the others are spread by a hash.
MOST_PARITIES = 28
PARITIES = [i | (xxhash.xxh32_intdigest(bytes([i])) >> 10 << 6) for i in range(BITS)]


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of one text over its word shingles, as a signed 64-bit integer; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(g, 42) for g in grams], "<u8")
    ones = np.zeros(BITS, np.int64)
    for low in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[low : low + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle: int = 4) -> Column:
    """64-bit SimHash of a text column (A-Z in small letters, words split at ASCII white space).

    Texts shorter than a shingle count as one; a null text, like one without words, has fingerprint 0.
    """
    return F.arrow_udf(lambda texts: pa.array([fingerprint(t, shingle) for t in each_text(texts)], pa.int64()), "long")(text)


def _flips(radius: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Masks of up to ``radius`` bits, and how each one changes the bucket."""
    masks, moves = [], []
    for size in range(radius + 1):
        for chosen in combinations(range(BITS), size):
            masks.append(sum(1 << i for i in chosen))
            move = 0
            for i in chosen:
                move ^= PARITIES[i]
            moves.append(move & ((1 << bits) - 1))
    return np.array(masks, np.uint64), np.array(moves, np.int64)


def _bucket(values: np.ndarray, bits: int) -> np.ndarray:
    """The parities of 64-bit values."""
    out = np.zeros(len(values), np.int64)
    for j in range(bits):
        mask = np.uint64(sum(1 << i for i in range(BITS) if PARITIES[i] >> j & 1))
        out |= (np.bitwise_count(values & mask) & 1).astype(np.int64) << j
    return out


def _joined(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0 to n - 1 linked by (a, b), the smallest node each one can reach."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], least)
        np.minimum.at(new, label[b], least)
        while (new[new] != new).any():
            new = new[new]
        if (new == label).all():
            return label
        label = new


def _shared_values(values: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from every owner of a value that others have too to the smallest of these owners."""
    ordered = np.sort(values)
    shared = ordered[1:][ordered[1:] == ordered[:-1]]
    # A small table sets most other values aside before the exact comparison.
    slot = lambda v: (v * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)
    table = np.zeros(1 << 22, bool)
    table[slot(shared)] = True
    maybe = table[slot(values)]
    values, owners = values[maybe], owners[maybe]
    if not len(values):
        return owners, owners
    order = np.lexsort((owners, values))
    values, owners = values[order], owners[order]
    starts = np.concatenate(([True], values[1:] != values[:-1]))
    first = owners[np.maximum.accumulate(np.where(starts, np.arange(len(values)), 0))]
    linked = owners != first
    return owners[linked], first[linked]


def _links_in_bucket(max_bits: int, bits: int) -> Callable:
    def links(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        nodes = rows["print"].to_numpy()
        size = len(nodes) * len(_flips(max_bits // 2, 1)[0]) >> bits
        more = min(MOST_PARITIES - bits, (size // VALUES_AT_ONCE).bit_length())
        masks, moves = _flips(max_bits // 2, bits + more)
        flips = {move: masks[moves == move] for move in np.unique(moves).tolist()}
        # Nodes that need the same flips for a slice stand together.
        home = _bucket(nodes.view(np.uint64), bits + more)
        order = np.lexsort((nodes, home))
        nodes, home = nodes[order], home[order]
        prints = nodes.view(np.uint64)
        edges = np.flatnonzero(np.concatenate(([True], home[1:] != home[:-1])))
        runs = list(zip(home[edges].tolist(), edges.tolist(), [*edges[1:].tolist(), len(nodes)]))
        found = []
        for part in range(1 << more):
            here = int(key[0]) | part << bits
            chosen = [(low, high, flips[at ^ here]) for at, low, high in runs if at ^ here in flips]
            if chosen:
                values = np.concatenate([(prints[low:high, None] ^ f).ravel() for low, high, f in chosen])
                owners = np.concatenate([np.repeat(np.arange(low, high, dtype=np.int32), len(f)) for low, high, f in chosen])
                found.append(_shared_values(values, owners))
        a, b = (np.concatenate([np.zeros(0, np.int32), *side]) for side in (zip(*found) if found else ((), ())))
        reach = _joined(a, b, len(nodes))
        linked = reach != np.arange(len(nodes))
        return pd.DataFrame({"a": nodes[linked], "b": nodes[reach[linked]]})

    return links


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = 4,
) -> DataFrame:
    """(``id``, ``print``, ``component``) of every row: its fingerprint and the smallest id it is linked to.

    Fingerprints link at ``max_bits`` (an even number) or fewer differing bits, and links carry on. Rows with
    equal fingerprints are always together, texts without words too. A row with a null id belongs to its group
    but can't name it; a group without any id has the name null. Repeated rows keep their own result rows.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    spark = docs.sparkSession
    folder = run_folder(spark, "simhash")
    prints = saved(docs.select(F.col(id_col).cast("long").alias("id"), simhash(F.col(text_col), shingle).alias("print")), folder, "prints")
    nodes = saved(prints.groupBy("print").agg(F.min("id").alias("least")), folder, "nodes")
    values = nodes.count() * len(_flips(max_bits // 2, 1)[0])
    bits = min(24, max(6, (values // VALUES_PER_BUCKET).bit_length()))
    moves = np.unique(_flips(max_bits // 2, bits)[1]).tolist()
    own = F.lit(0)
    for j in range(bits):
        mask = sum(1 << i for i in range(BITS) if PARITIES[i] >> j & 1)
        parity = F.bit_count(F.col("print").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))) % 2
        own = own + parity * (1 << j)
    sent = nodes.select("print", own.cast("int").alias("own"))
    sent = sent.select("print", F.explode(F.transform(F.array(*map(F.lit, moves)), lambda m: F.col("own").bitwiseXOR(m))).alias("bucket"))
    links = sent.groupBy("bucket").applyInPandas(_links_in_bucket(max_bits, bits), "a long, b long")
    groups = components(spark, links)
    member = nodes.join(groups, nodes["print"] == groups["node"], "left").select("print", "least", F.coalesce("component", "print").alias("group"))
    names = member.groupBy("group").agg(F.min("least").alias("component"))
    named = member.join(names, "group").select("print", "component")
    return prints.join(named, "print", "left").select("id", "print", "component")
