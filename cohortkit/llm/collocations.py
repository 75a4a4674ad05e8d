"""Phrases of two or three words that occur together more often than their parts suggest.

Phrases are counted in counting quotient filters. The numbers of a phrase's words are permuted: the first one, mixed
with a hash of the others, is the quotient, and the others are kept whole as the remainder. So no two phrases fall
together, a filter is a sorted list that compresses well, and the words can be read back from it. Each chunk of text
makes one filter; equal ranges of quotients are then merged, which adds up the counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.operators.connected import saved
from cohortkit.llm.word_chunks import BREAK, chunks_of, number_words, numbered, pack, pack_sorted, unpack, unpack_sorted, word_counts
from cohortkit.session import run_folder

#: Phrases that one merging task reads at most, on average, and words whose phrases are sorted at once.
PHRASES_PER_RANGE, WORDS_AT_ONCE = 2_000_000, 1_000_000
#: Small letters for A-Z, a space for a tab, a break for whatever ends a piece of text.
_TABLE = bytes(0xFF if c in b".,;:!?\n\v\f\r" else 0x20 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))
FILTER = "part int, quotients binary, remainders binary, counts binary"


def pieces(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text, with a break wherever punctuation or a line end parts them."""
    return text.translate(_TABLE).replace(BREAK, b" \xff ").split()


def _mixed(remainders: np.ndarray, bits: int) -> np.ndarray:
    """``bits`` well-spread bits of each remainder."""
    x = (remainders ^ (remainders >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x >> np.uint64(64 - bits)


def _sorted_filter(quotients: np.ndarray, remainders: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries in order, equal ones as one with their counts added up."""
    order = np.lexsort((remainders, quotients))
    quotients, remainders = quotients[order], remainders[order]
    starts = np.flatnonzero(np.concatenate(([True], (quotients[1:] != quotients[:-1]) | (remainders[1:] != remainders[:-1]))))
    return quotients[starts], remainders[starts], np.add.reduceat(counts[order], starts)


def phrase_filter(words: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted (quotients, remainders, counts) of the pairs and triples of neighbours that start before the last two numbers.

    0 parts phrases.
    """
    w = words.astype(np.uint64)
    first, second, third = w[:-2], w[1:-1], w[2:]
    pair = (first > 0) & (second > 0)
    triple = pair & (third > 0)
    firsts = np.concatenate([first[pair], first[triple]])
    if not len(firsts):
        return firsts, firsts, firsts
    remainders = np.concatenate([second[pair] << np.uint64(32), second[triple] << np.uint64(32) | third[triple]])
    return _sorted_filter(firsts ^ _mixed(remainders, bits), remainders, np.ones(len(firsts), np.uint64))


def count_phrases(texts: DataFrame, bits: int, parts: int, min_count: int) -> DataFrame:
    """(``a``, ``b``, ``c``, ``n``): pairs (``c`` is 0) and triples found ``min_count`` times in numbered texts.

    ``bits`` is the length of the largest number, ``parts`` how many ranges of quotients are merged apart.
    """

    def slices(chunks: pa.Array) -> Iterator[np.ndarray]:
        for chunk in chunks:
            words = np.append(unpack(chunk.as_py(), "u4"), np.zeros(2, np.uint32))
            for low in range(0, len(words) - 2, WORDS_AT_ONCE):
                yield words[low : low + WORDS_AT_ONCE + 2]

    def filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in slices(batch.column(0)):
                quotients, remainders, counts = phrase_filter(words, bits)
                part = (quotients * np.uint64(parts)) >> np.uint64(bits)
                cuts = np.flatnonzero(np.diff(part, prepend=np.uint64(parts))).tolist()
                rows = [
                    (int(part[low]), pack_sorted(quotients[low:high]), pack(remainders[low:high]), pack(counts[low:high]))
                    for low, high in zip(cuts, [*cuts[1:], len(part)])
                ]
                if rows:
                    kinds = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["part", "quotients", "remainders", "counts"])

    def merge(group: pa.Table) -> pa.Table:
        read = lambda name, how: np.concatenate([how(v.as_py(), "u8") for v in group.column(name)])
        entries = read("quotients", unpack_sorted), read("remainders", unpack), read("counts", unpack)
        quotients, remainders, counts = _sorted_filter(*entries)
        often = counts >= min_count
        quotients, remainders, counts = quotients[often], remainders[often], counts[often]
        columns = [quotients ^ _mixed(remainders, bits), remainders >> np.uint64(32), remainders & np.uint64(0xFFFFFFFF), counts]
        return pa.table({name: c.astype(np.int64) for name, c in zip("abcn", columns)})

    return texts.select("tokens").mapInArrow(filters, FILTER).groupBy("part").applyInArrow(merge, "a long, b long, c long, n long")


def collocations(
    docs: DataFrame, text_col: str = "text", group_col: str = "lang", no_group: str = "und",
    min_count: int = 10, covered_pct: int = 50, top: int = 2000,
) -> DataFrame:
    """The ``top`` phrases of each group: ``group``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Letters A-Z count as small ones; punctuation and line ends part phrases. ``a`` is how often the phrase occurs,
    ``l`` and ``r`` how often the two parts do at its weakest cut, ``n`` how many words the group has, and ``score``
    is a * a / (l * r) in millionths. A pair that lies in a triple at least ``covered_pct`` percent as frequent is
    left out. Null groups count as ``no_group``, null texts as empty; repeated rows count each time; other columns
    play no part. Words found fewer than ``min_count`` times can't be in a phrase, so they part phrases too.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "collocations")
    prefix = F.concat(F.coalesce(F.col(group_col).cast("string"), F.lit(no_group)), F.lit("\t"))
    rows = docs.select(F.lit(0).alias("id"), F.lit(True).alias("learned"), prefix.alias("prefix"), F.col(text_col).alias("text"))
    chunks = chunks_of(rows, pieces, folder)
    counts = word_counts(chunks, folder).where("word != ''")
    word = F.substring_index("word", "\t", -1)
    group = F.expr("left(word, length(word) - length(substring_index(word, '\t', -1)) - 1)")
    sizes = saved(counts.groupBy(group.alias("group")).agg(F.sum("n").alias("n")), folder, "sizes")
    words = saved(number_words(counts.where(F.col("n") >= min_count), folder), folder, "words")
    most, total = words.agg(F.max("number")).first()[0] or 1, sizes.agg(F.sum("n")).first()[0] or 0
    parts = max(1, 2 * total // PHRASES_PER_RANGE)
    found = saved(count_phrases(numbered(chunks, words), int(most).bit_length(), parts, min_count), folder, "phrases")

    named = words.select("number", group.alias("group"), word.alias("word"), F.col("n").alias("f"))
    as_ = lambda df, end: df.select(*(F.col(c).alias(c + end) for c in df.columns))
    pairs = found.where("c = 0").join(as_(named, "_a"), F.col("a") == F.col("number_a")).join(as_(named, "_b"), F.col("b") == F.col("number_b"))
    pairs = saved(pairs.select("a", "b", "n", F.col("group_a").alias("group"), "word_a", "word_b", "f_a", "f_b"), folder, "pairs")
    head, tail = as_(pairs, "_1"), as_(pairs, "_2")
    triples = found.where("c > 0").join(head, (F.col("a") == F.col("a_1")) & (F.col("b") == F.col("b_1")))
    triples = triples.join(tail, (F.col("b") == F.col("a_2")) & (F.col("c") == F.col("b_2")))

    def score(left: str, right: str) -> Column:
        n, left, right = (F.col(c).cast("decimal(14,0)") for c in ("n", left, right))
        return F.call_function("div", F.lit(1_000_000) * n * n, left * right)

    cut_1 = F.struct(score("f_a_1", "n_2").alias("score"), F.lit(1).alias("k"), F.col("f_a_1").alias("l"), F.col("n_2").alias("r"))
    cut_2 = F.struct(score("n_1", "f_b_2").alias("score"), F.lit(2).alias("k"), F.col("n_1").alias("l"), F.col("f_b_2").alias("r"))
    triples = triples.select(
        F.col("group_1").alias("group"), F.concat_ws(" ", "word_a_1", "word_a_2", "word_b_2").alias("phrase"), F.col("n").alias("a"),
        F.least(cut_1, cut_2).alias("cut"),
    ).select("group", "phrase", "a", "cut.l", "cut.r", "cut.score")
    longer = found.where("c > 0")
    longer = longer.select("a", "b", "n").unionByName(longer.select(F.col("b").alias("a"), F.col("c").alias("b"), "n"))
    longer = longer.groupBy("a", "b").agg(F.max("n").alias("longer"))
    free = pairs.join(longer, ["a", "b"], "left").where(F.coalesce(100 * F.col("longer") < covered_pct * F.col("n"), F.lit(True)))
    free = free.select("group", F.concat_ws(" ", "word_a", "word_b").alias("phrase"), F.col("n").alias("a"), F.col("f_a").alias("l"),
                       F.col("f_b").alias("r"), score("f_a", "f_b").alias("score"))
    best = free.unionByName(triples)
    # Ranking shares of a group first leaves few rows for the last task, however many phrases a group has.
    for shares in (4096, 64, 1):
        order = Window.partitionBy("group", F.pmod(F.xxhash64("phrase"), F.lit(shares))).orderBy(F.desc("score"), F.desc("a"), "phrase")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(sizes, "group").select("group", "rank", "phrase", "a", "l", "r", "n", "score")
