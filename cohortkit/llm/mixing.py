"""Mixing sources to target weights, in blocks of equal length.

The words of each source form one long row, document after document, cut into blocks of ``block_words``. A
source gets a target by its weight, at most ``most_repeats`` times its size; what it can't take goes to the
others. Output shards then draw how many blocks they take from each source (a multinomial draw from what is left
of the targets, so the totals come out exactly), and each draw is turned into a block by a pseudorandom
permutation of the source's block numbers: within one pass no block comes twice. Joining those numbers with the
blocks gives the mixture. Only the table of sources, one row for each, and the counts of ``shards`` output
shards are on the driver.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.operators.connected import saved
from cohortkit.session import run_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SLOTS_PER_RANGE, SLOTS_PER_TASK = 1_000, 100_000
STRIPE = 1_000  # documents that one task puts in a row


@dataclass
class Mixture:
    """``documents``: id, size, source_size, target and taken for every row.

    ``pieces``: what fills the output, in place order ``shard, slot, first_word``: ``words`` words of document
    ``id`` from ``first_word`` on; ``round`` counts passes through the source.
    """

    documents: DataFrame
    pieces: DataFrame


def targets(sizes: list[int], weights: list[float], share: float, most_repeats: float) -> list[float]:
    """Words each source should give: ``share`` of all words by weight, none above ``most_repeats`` its size."""
    caps = [most_repeats * s for s in sizes]
    out, left, open_ = [0.0] * len(sizes), share * sum(sizes), set(range(len(sizes)))
    while open_:
        level = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * level >= caps[i]]
        for i in full or open_:
            out[i] = caps[i] if full else weights[i] * level
        left -= sum(caps[i] for i in full)
        open_ = open_ - set(full) if full else set()
    return out


def draw(slots: list[int], shards: int, seed: int) -> np.ndarray:
    """How many blocks each shard (row) takes from each source (column); every column adds up to its slots."""
    rng, left = np.random.default_rng(seed), np.array(slots, np.int64)
    out = np.zeros((shards, len(slots)), np.int64)
    for k in range(shards):
        room = -(-int(left.sum()) // (shards - k))
        while room:
            taken = np.minimum(rng.multinomial(room, left / left.sum()), left)
            out[k] += taken
            left -= taken
            room -= int(taken.sum())
    return out


def permuted(i: np.ndarray, n: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of 0 to n - 1 for each key: a four-round Feistel network, walked until below n."""
    half = np.maximum(1, np.ceil(np.log2(np.maximum(n, 2)) / 2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = i.astype(np.uint64), np.arange(len(i))
    while len(todo):
        x, h, m = out[todo], half[todo], mask[todo]
        left, right = x >> h, x & m
        for turn in range(4):
            mixed = (right + key[todo].astype(np.uint64) * np.uint64(0x9E3779B1) + np.uint64(turn + 1)) * np.uint64(0xC2B2AE3D27D4EB4F)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)) & m
        out[todo] = left << h | right
        todo = todo[out[todo] >= n[todo].astype(np.uint64)]
    return out.astype(np.int64)


def mix(
    docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
    weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most_repeats: int = 2, block_words: int = 1024,
    shards: int = 256, seed: int = 0,
) -> Mixture:
    """Mix the words of ``docs`` to weights. Sources in code-point order, null last, take ``weights`` in turn.

    A null text has no words; such rows, like empty ones, are in ``documents`` with nothing taken. Runs with the
    same rows and seed agree.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "mixing")
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD.pattern)), F.lit(0)).cast("long")
    sized = saved(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), words.alias("size")), folder, "sizes")
    found = sized.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("rows")).collect()
    found.sort(key=lambda r: (r["source"] is None, str(r["source"]).encode()))
    sizes = [r["words"] for r in found]
    goal = targets(sizes, [weights[i % len(weights)] for i in range(len(found))], share, most_repeats)
    takes = [min(int(g + 1e-6), most_repeats * s) for g, s in zip(goal, sizes)]
    per_round = [-(-s // block_words) for s in sizes]
    slots = [t // s * n + min(n, -(-(t % s) // block_words)) if s else 0 for t, s, n in zip(takes, sizes, per_round)]
    table = [
        (i, r["source"], s, float(g), t, n, max(1, r["rows"] // STRIPE))
        for i, (r, s, g, t, n) in enumerate(zip(found, sizes, goal, takes, per_round))
    ]
    kind = docs.schema[source_col].dataType.simpleString()
    sources = spark.createDataFrame(table, f"number int, name {kind}, source_size long, target double, takes long, blocks long, stripes long")

    # The place of each document in its source's row of words: summed within stripes, then over stripes.
    placed = sized.join(sources, sized["source"].eqNullSafe(sources["name"]))
    placed = placed.withColumn("stripe", F.pmod(F.xxhash64("id"), "stripes"))
    own = Window.partitionBy("number", "stripe").orderBy("id", "size").rowsBetween(Window.unboundedPreceding, -1)
    ahead = Window.partitionBy("number").orderBy("stripe").rowsBetween(Window.unboundedPreceding, -1)
    stripes = placed.groupBy("number", "stripe").agg(F.sum("size").alias("n"))
    stripes = stripes.select("number", "stripe", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("stripe_start"))
    placed = placed.withColumn("within", F.coalesce(F.sum("size").over(own), F.lit(0))).join(stripes, ["number", "stripe"])
    placed = placed.select("id", "number", "size", "source_size", "target", (F.col("stripe_start") + F.col("within")).alias("at"))
    placed = saved(placed, folder, "places")

    block = lambda c: F.floor(c / block_words)
    parts = placed.where("size > 0").withColumn("block", F.explode(F.sequence(block(F.col("at")), block(F.col("at") + F.col("size") - 1))))
    low = F.greatest(F.lit(0), F.col("at") - F.col("block") * block_words)
    high = F.least(F.lit(block_words), F.col("at") + F.col("size") - F.col("block") * block_words)
    parts = parts.select("id", "number", "at", "block", low.alias("low"), high.alias("high"))

    counts = draw(slots, shards, seed)
    first = np.cumsum(counts, axis=0) - counts
    drawn = [(k, i, int(first[k, i]), int(counts[k, i])) for k in range(shards) for i in range(len(found)) if counts[k, i]]
    drawn = spark.createDataFrame(drawn, "shard int, number int, first long, n long").join(sources, "number")
    # A shard's share grows with the corpus: short ranges are dealt out before they become rows.
    ranges = drawn.withColumn("low", F.explode(F.expr(f"sequence(first, first + n - 1, {SLOTS_PER_RANGE})")))
    ranges = ranges.repartition(1 + sum(slots) // SLOTS_PER_TASK, "number", "low")
    slot = ranges.withColumn("slot", F.explode(F.expr(f"sequence(low, least(low + {SLOTS_PER_RANGE}, first + n) - 1)"))).drop("low")
    slot = slot.withColumn("round", F.expr("slot div blocks")).withColumn("i", F.expr("slot % blocks"))
    # The last, short block of a source closes each round.
    full = F.expr(f"source_size div {block_words}")

    def choose(i: pa.Array, n: pa.Array, key: pa.Array) -> pa.Array:
        i, n, key = (a.to_numpy(zero_copy_only=False) for a in (i, n, key))
        out, inside = i.copy(), i < n
        out[inside] = permuted(i[inside], n[inside], key[inside])
        return pa.array(out, pa.int64())

    key = F.col("number") * 1_000 + F.col("round") + seed * 1_000_003
    chosen = F.arrow_udf(choose, "long")(F.col("i"), full, key.cast("long"))
    left = F.expr(f"least({block_words}, takes - round * source_size - i * {block_words})")
    slot = slot.select("shard", "number", "slot", "round", left.alias("take"), chosen.alias("block"))

    taken = F.least("high", "take") - F.col("low")
    pieces = parts.join(slot, ["number", "block"]).where(taken > 0).select(
        "shard", "number", "slot", "round", "id", "at",
        (F.col("block") * block_words + F.col("low") - F.col("at")).alias("first_word"), taken.alias("words"))
    pieces = saved(pieces, folder, "pieces")
    sums = pieces.groupBy("number", "at").agg(F.sum("words").alias("taken"))
    # Only one document with words starts at each place of a source.
    full_rows = placed.withColumn("start", F.when(F.col("size") > 0, F.col("at")))
    sums = sums.withColumnRenamed("number", "source_number").withColumnRenamed("at", "source_at")
    out = full_rows.join(sums, (F.col("number") == F.col("source_number")) & (F.col("start") == F.col("source_at")), "left")
    return Mixture(out.select("id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")), pieces)


def _cut(text: str, parts: list[dict]) -> str:
    """The taken words of one text with what stands between them; pieces that continue each other stay joined."""
    runs: list[list[int]] = []
    for p in sorted(parts, key=lambda p: (p["round"], p["first_word"])):
        if runs and runs[-1][0] == p["round"] and runs[-1][2] == p["first_word"]:
            runs[-1][2] += p["words"]
        else:
            runs.append([p["round"], p["first_word"], p["first_word"] + p["words"]])
    spans = [m.span() for m in WORD.finditer(text)]
    runs = [[r, a, min(b, len(spans))] for r, a, b in runs if a < len(spans)]
    return "\n".join(text if b - a == len(spans) else text[spans[a][0] : spans[b - 1][1]] for _, a, b in runs)


def taken_text(text: Column, pieces: Column) -> Column:
    """The part of a text that a mixture takes, repeats included; ``pieces`` lists ``round, first_word, words``."""
    return F.arrow_udf(lambda t, p: pa.array([_cut(*x) for x in zip(t.to_pylist(), p.to_pylist())], pa.string()), "string")(text, pieces)
