"""How likely texts are under a language model learned from the corpus: word pairs with Katz backoff.

A word's probability after another one comes from how often the two occur together, discounted by Good-Turing for
rare pairs. What the discounts free goes to all words never seen there, in proportion to their own probability, so
that the probabilities after each word add up to exactly one. A text follows the end of another text.

Pair counts are a table of sorted lists, split by first word; a very frequent first word is split further by the
second. To score texts, each chunk asks the table once for every different pair it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.connected import saved
from cohortkit.llm.word_chunks import chunks_of, number_words, numbered, pack, pack_sorted, unpack, unpack_sorted, word_counts
from cohortkit.session import run_folder

#: Pairs and words seen more often than this keep their whole count (Katz's choice).
MOST_DISCOUNTED = 5
_TABLE = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Words between ASCII white space, A-Z in small letters."""
    return text.translate(_TABLE).split()


def good_turing(types: list[int]) -> np.ndarray:
    """Factors for counts 0 to ``MOST_DISCOUNTED``; ``types[r]`` is how many things were seen r times.

    Counts whose factor would not lie between 0 and 1, as happens in small corpora, are left as they are.
    """
    k = MOST_DISCOUNTED
    factors = np.ones(k + 1)
    last = (k + 1) * types[k + 1] / types[1] if types[1] else 1
    for r in range(1, k + 1):
        if types[r] and last < 1:
            factor = ((r + 1) * types[r + 1] / (r * types[r]) - last) / (1 - last)
            factors[r] = factor if 0 < factor < 1 else 1
    return factors


class Unigrams:
    """Counts and probabilities of single words by number; number 0 stands for all unknown words.

    Numbers follow falling counts, so the first number of each count tells all. A corpus of N tokens has fewer than
    the square root of 2 N different counts.
    """

    def __init__(self, levels: list[tuple[int, int, int]], part_tokens: int):
        """``levels``: (first number, count, words with this count), by number; ``part_tokens``: see ``score_texts``."""
        first, counts, words = (np.array([start, *column], np.int64) for start, column in zip((0, 0, 0), list(zip(*levels)) or [()] * 3))
        self.first, self.counts, self.tokens, self.words = first, counts, int((counts * words).sum()), int(words.sum())
        self.parts, self.pieces = 1 + self.tokens // part_tokens, 1 + counts // part_tokens
        types = dict(zip(counts.tolist(), words.tolist()))
        kept = discounted(counts, good_turing([types.get(r, 0) for r in range(MOST_DISCOUNTED + 2)]))
        free = float(((counts - kept) * words).sum())
        total = self.tokens + (free == 0)
        self.chances = kept / total
        self.chances[0] = (free or 1) / total

    def level(self, numbers: np.ndarray) -> np.ndarray:
        """Where ``counts`` and ``chances`` hold the values of each number."""
        return np.searchsorted(self.first, numbers.astype(np.int64), "right") - 1


def discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Counts after the Good-Turing discount."""
    return counts * np.append(factors, 1.0)[np.minimum(counts, MOST_DISCOUNTED + 1)]


def split(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and second words of pairs."""
    return pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)


class Pairs:
    """The different pairs of one chunk, ordered by the part of the table that holds them, and the pair of each token.

    A first word has one part, or several if it is very frequent.
    """

    def __init__(self, row: dict, unigrams: Unigrams):
        self.tokens, lengths = unpack(row["tokens"], "u4"), unpack(row["lengths"], "u4")
        self.text = np.repeat(np.arange(len(lengths)), lengths)
        before = np.concatenate([self.tokens[-1:], self.tokens[:-1]]).astype(np.uint64)
        distinct, which = np.unique(before << np.uint64(32) | self.tokens, return_inverse=True)
        times = np.bincount(which[np.array(row["learned"], bool)[self.text]], minlength=len(distinct))
        first, second = split(distinct)
        mixed = lambda x: (x * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
        pieces = unigrams.pieces[unigrams.level(first)].astype(np.uint64)
        part = ((mixed(first) + mixed(second) % pieces) % np.uint64(unigrams.parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.part, self.pairs, self.times, self.which = part[order], distinct[order], times[order], place[which]

    def ranges(self) -> Iterator[tuple[int, slice]]:
        cuts = np.flatnonzero(np.diff(self.part, prepend=-1)).tolist()
        return ((int(self.part[low]), slice(low, high)) for low, high in zip(cuts, [*cuts[1:], len(self.part)]))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows))


PAIRS = pa.schema([("part", pa.int64()), ("chunk", pa.int64()), ("pairs", pa.binary()), ("times", pa.binary())])
ANSWERS = pa.schema([("part", pa.int64()), ("its_chunk", pa.int64()), ("times", pa.binary()), ("totals", pa.binary()), ("weights", pa.binary())])
PAIR_TABLE = "part long, pairs binary, times binary, types array<long>"


def count_pairs(texts: DataFrame, unigrams: Unigrams) -> DataFrame:
    """The table of pairs in learned texts, one row for each part; ``types`` is how many were seen 0, 1, 2 ... times."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            own = Pairs(row, unigrams)
            learned = own.times > 0
            own.part, own.pairs, own.times = own.part[learned], own.pairs[learned], own.times[learned]
            if len(own.part):
                yield _batch([(part, None, pack_sorted(own.pairs[r]), pack(own.times[r])) for part, r in own.ranges()], PAIRS)

    def merge(group: pa.Table) -> pa.Table:
        pairs = np.concatenate([unpack_sorted(v.as_py(), "u8") for v in group.column("pairs")])
        times = np.concatenate([unpack(v.as_py(), "i8") for v in group.column("times")])
        order = np.argsort(pairs, kind="stable")
        pairs = pairs[order]
        starts = np.flatnonzero(np.concatenate(([True], pairs[1:] != pairs[:-1])))
        times = np.add.reduceat(times[order], starts)
        types = np.bincount(np.minimum(times, MOST_DISCOUNTED + 2), minlength=MOST_DISCOUNTED + 3)[:-1]
        return pa.table({"part": [group.column("part")[0].as_py()], "pairs": [pack_sorted(pairs[starts])], "times": [pack(times)], "types": [types.tolist()]})

    rows = texts.mapInArrow(found, "part long, chunk long, pairs binary, times binary")
    return rows.groupBy("part").applyInArrow(merge, PAIR_TABLE)


def context_sums(pairs: np.ndarray, times: np.ndarray, unigrams: Unigrams, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each first word of sorted pairs: its number, what the discounts free, and the chances of the words seen after it."""
    first, second = split(pairs)
    starts = np.flatnonzero(np.concatenate(([True], first[1:] != first[:-1]))) if len(first) else np.zeros(0, np.int64)
    add = lambda values: np.add.reduceat(values, starts) if len(starts) else values
    return first[starts], add(times - discounted(times, factors)), add(unigrams.chances[unigrams.level(second)])


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", part_tokens: int = 4_000_000) -> DataFrame:
    """Learn from the rows where ``learn`` holds, and score all rows.

    Returns ``id``, ``learned``, ``n_tokens`` and ``n_known`` (tokens that learned texts hold), ``train_tokens``,
    ``base_score`` (words taken alone, each counted once more) and ``score``, both as log10 of the text's probability.
    Each text has one token more than words, for its end. Null texts are empty, a null ``learn`` is false, and
    repeated rows count each time. With nothing to learn from, all scores are 0. ``part_tokens`` is how many tokens'
    pairs one task counts; the pairs after a word found more often are split.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "language_model")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(learn, F.lit(False)).alias("learned"), F.lit("").alias("prefix"), F.col(text_col).alias("text"))
    chunks = chunks_of(rows, words_of, folder)
    words = saved(number_words(word_counts(chunks, folder), folder), folder, "words")
    levels = words.groupBy("n").agg(F.min("number").alias("first"), F.count("*").alias("words")).orderBy("first")
    unigrams = Unigrams([(r["first"], r["n"], r["words"]) for r in levels.collect()], part_tokens)
    texts = saved(numbered(chunks, words), folder, "texts")
    table = saved(count_pairs(texts, unigrams), folder, "pairs")
    types = table.agg(*(F.sum(F.get("types", F.lit(r))) for r in range(MOST_DISCOUNTED + 2))).first()
    factors = good_turing([n or 0 for n in types])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            first, free, seen = context_sums(unpack_sorted(row["pairs"], "u8"), unpack(row["times"], "i8"), unigrams, factors)
            shared = unigrams.pieces[unigrams.level(first)] > 1
            yield pa.RecordBatch.from_arrays([pa.array(first[shared].astype(np.int64)), pa.array(free[shared]), pa.array(seen[shared])], ["first", "free", "seen"])

    # Only first words in several parts need sums over parts: fewer of them than there are parts.
    shared = table.mapInArrow(sums, "first long, free double, seen double").groupBy("first").agg(F.sum("free"), F.sum("seen"))
    shared = {r[0]: (r[1], r[2]) for r in shared.collect()}

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            own = Pairs(row, unigrams)
            yield _batch([(part, row["chunk"], pack_sorted(own.pairs[r]), None) for part, r in own.ranges()], PAIRS)

    def answer(questions: pa.Table, stored: pa.Table) -> pa.Table:
        """For each chunk: how often each pair was seen, and for each first word its total and its backoff weight."""
        pairs, times = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        if stored.num_rows:
            pairs, times = unpack_sorted(stored.column("pairs")[0].as_py(), "u8"), unpack(stored.column("times")[0].as_py(), "i8")
        first, free, seen = context_sums(pairs, times, unigrams, factors)
        for i in np.flatnonzero(unigrams.pieces[unigrams.level(first)] > 1):
            free[i], seen[i] = shared[int(first[i])]
        added = free == 0  # nothing is discounted: one more token makes room for words not seen
        total = unigrams.counts[unigrams.level(first)] + added
        weight = (free + added) / total / np.maximum(1 - seen, unigrams.chances[0])
        pairs, times = np.append(pairs, np.uint64(2**64 - 1)), np.append(times, 0)
        first, total, weight = np.append(first, np.uint64(2**64 - 1)), np.append(total, 1), np.append(weight, 1.0)
        out = []
        for question in questions.select(["part", "chunk", "pairs"]).to_pylist():
            wanted = unpack_sorted(question["pairs"], "u8")
            at, contexts = np.searchsorted(pairs, wanted), np.unique(split(wanted)[0])
            where = np.searchsorted(first, contexts)
            where[first[where] != contexts] = len(first) - 1
            found = np.where(pairs[at] == wanted, times[at], 0)
            out.append((question["part"], question["chunk"], pack(found), pack(total[where]), pack(weight[where])))
        return pa.Table.from_batches([_batch(out, ANSWERS)] if out else [], ANSWERS)

    def scores(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        row, answers = chunk.slice(0, 1).to_pylist()[0], answers.sort_by("part").to_pylist()
        own = Pairs(row, unigrams)
        times, totals, weights = (np.concatenate([unpack(a[name], kind) for a in answers]) for name, kind in (("times", "i8"), ("totals", "i8"), ("weights", "f8")))
        first, second = split(own.pairs)
        context = np.cumsum((np.diff(first, prepend=first[:1]) != 0) | (np.diff(own.part, prepend=own.part[:1]) != 0))
        chance = np.where(times > 0, discounted(times, factors) / totals[context], weights[context] * unigrams.chances[unigrams.level(second)])
        counts = unigrams.counts[unigrams.level(own.tokens)]
        base = np.log10((counts + 1) / (unigrams.tokens + unigrams.words + 1))
        add = lambda values: np.bincount(own.text, values, len(row["ids"]))
        return pa.table({
            "id": pa.array(row["ids"], pa.int64()), "learned": row["learned"], "n_tokens": add(None), "n_known": add(counts > 0).astype(np.int64),
            "train_tokens": np.full(len(row["ids"]), unigrams.tokens), "base_score": add(base), "score": add(np.log10(chance)[own.which]),
        })

    questions = texts.mapInArrow(asked, "part long, chunk long, pairs binary, times binary").groupBy("part")
    answers = questions.cogroup(table.groupBy("part")).applyInArrow(answer, "part long, its_chunk long, times binary, totals binary, weights binary")
    schema = "id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return texts.groupBy("chunk").cogroup(answers.groupBy("its_chunk")).applyInArrow(scores, schema)
