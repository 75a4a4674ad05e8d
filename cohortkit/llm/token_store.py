"""Token ids of a corpus on disk, compressed by grammar and readable from any place.

Texts are encoded, sorted by document id, and cut into blocks. Each block is compressed by Re-Pair: the pairs
of neighbouring ids that occur most often become new symbols, again and again, until no pair is frequent. A
block keeps its rules (what each new symbol stands for), the expanded length of every rule, and the remaining
symbols. No rule crosses the end of a document, so one document expands without its neighbours.

On disk a store is a Parquet table with one row per block (``BLOCK_SCHEMA``); Spark commits whole files, so a
lost executor leaves no half-written shard.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortkit.llm.common import each_text, tokenizer_file

MAX_SYMBOLS = 1 << 16  # ids and rules together fit 16 bits
NO_PAIR = np.uint32(0xFFFFFFFF)
AT_ONCE = 1 << 16  # symbols looked up or opened together, so that a block needs little memory beside its ids

# shard, block: place in id order; before: ids of the shard ahead of the block; document_ids and lengths: one
# entry per document; rules: pairs of symbols; spans: expanded length of each rule; symbols: the packed text.
BLOCK_SCHEMA = (
    "shard int, block int, before long, tokens long, document_ids array<long>, lengths array<int>, "
    "first_rule int, rules binary, spans binary, symbols binary"
)


def pairs_of(seq: np.ndarray, end_id: int) -> np.ndarray:
    """Each symbol with the next one, as one integer; NO_PAIR behind the end of a document."""
    pairs = seq[:-1].astype(np.uint32)
    pairs <<= np.uint32(16)
    pairs |= seq[1:]
    pairs[seq[:-1] == end_id] = NO_PAIR
    return pairs


def compress(ids: np.ndarray, end_id: int, first_rule: int, min_count: int = 64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair over one block of 16-bit ids: (rules, expanded lengths of the rules, remaining symbols).

    Each pass replaces every pair at least 1/32 as frequent as the most frequent one, so a block takes a
    few passes instead of one for each rule. It stops when no pair occurs ``min_count`` times or 16 bits run out.
    """
    seq = ids.astype(np.uint16)
    rules = np.zeros((0, 2), np.uint16)
    spans = np.ones(first_rule, np.uint32)
    # A small hash table finds the chosen pairs in the text; of two in one slot the more frequent one stays.
    slot = lambda p: (p * np.uint32(0x9E3779B1)) >> np.uint32(14)
    while len(seq) > 1 and first_rule + len(rules) < MAX_SYMBOLS:
        pairs = pairs_of(seq, end_id)
        pairs.sort()
        starts = np.flatnonzero(np.concatenate(([True], pairs[1:] != pairs[:-1])))
        counts, values = np.diff(np.append(starts, len(pairs))), pairs[starts]
        del pairs, starts
        counts[values == NO_PAIR] = 0
        chosen = np.flatnonzero(counts >= max(min_count, counts.max() // 32))
        if not len(chosen):
            break
        chosen = chosen[np.argsort(-counts[chosen], kind="stable")][: MAX_SYMBOLS - first_rule - len(rules)]
        values = values[chosen]
        table = np.full(1 << 18, MAX_SYMBOLS - 1, np.uint16)
        table[slot(values[::-1])] = np.arange(len(values) - 1, -1, -1, dtype=np.uint16)
        values = values[table[slot(values)] == np.arange(len(values))]
        table[:] = MAX_SYMBOLS - 1
        table[slot(values)] = np.arange(len(values), dtype=np.uint16)
        keep = np.ones(len(seq), bool)
        for low in range(0, len(seq) - 1, AT_ONCE):
            pairs = pairs_of(seq[low : low + AT_ONCE + 1], end_id)
            which = table[slot(pairs)]
            at = np.flatnonzero(which != MAX_SYMBOLS - 1)
            at = at[values[which[at]] == pairs[at]]
            # Of overlapping finds every second one counts, from the left, also where one reaches in from the slice before.
            at = at[keep[low + at]]
            run = np.concatenate(([True], np.diff(at) != 1))[: len(at)]
            first = np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - first) % 2 == 0]
            seq[low + at] = (first_rule + len(rules) + which[at]).astype(np.uint16)
            keep[low + at + 1] = False
        seq = seq[keep]
        new = np.stack([values >> np.uint32(16), values & np.uint32(0xFFFF)], 1).astype(np.uint16)
        spans = np.concatenate([spans, spans[new[:, 0]] + spans[new[:, 1]]])
        rules = np.concatenate([rules, new])
    return rules, spans[first_rule:], seq


def expansions(rules: np.ndarray, first_rule: int) -> list[bytes]:
    """What every symbol stands for, as packed 16-bit ids; each rule builds on earlier ones."""
    out = [int(i).to_bytes(2, "little") for i in range(first_rule)]
    for left, right in rules.tolist():
        out.append(out[left] + out[right])
    return out


def opened(symbols: np.ndarray, stands_for: list[bytes]) -> np.ndarray:
    """The ids that a row of symbols stands for."""
    some = (symbols[low : low + AT_ONCE].tolist() for low in range(0, len(symbols), AT_ONCE))
    return np.frombuffer(b"".join(b"".join(map(stands_for.__getitem__, s)) for s in some), "<u2")


def read_ids(block: dict, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of one block, opening only the symbols that cover them."""
    first, symbols = block["first_rule"], np.frombuffer(block["symbols"], "<u2")
    spans = np.concatenate([np.ones(first, np.uint32), np.frombuffer(block["spans"], "<u4")])
    ends = np.cumsum(spans[symbols], dtype=np.int64)
    low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    stands_for = expansions(np.frombuffer(block["rules"], "<u2").reshape(-1, 2), first)
    ids = opened(symbols[low:high], stands_for)
    skipped = int(ends[low - 1]) if low else 0
    return ids[start - skipped : stop - skipped]


#: Parts of earlier texts are kept up to this size (some 60 MB with their ids); this much text is encoded together.
KNOWN_BYTES, BYTES_AT_ONCE = 4_000_000, 4_000_000
WORDS_AT_ONCE = 8_000  # given to the tokenizer in one call, which takes some 600 bytes for each until it returns
SMALL = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))  # the tokenizer ignores case
# Bytes of a text: 0 between parts, 1 letters, 2 other ASCII, 3 parts of other characters.
KINDS = np.array([0 if b in b" \n" else 3 if b > 127 else 1 if chr(b).isalpha() else 2 for b in range(256)], np.uint8)


def parts_of(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the parts of a text in small letters start and stop: encoded apart, they give the ids of the whole.

    A part ends at white space, and where ASCII letters and other ASCII meet, but for letters behind an apostrophe ('s).
    """
    kind = KINDS[data]
    before, after = np.append(np.uint8(0), kind[:-1]), kind
    cut = (before == 0) | (after == 0) | ((before + after == 3) & ((after == 2) | (np.append(np.uint8(0), data[:-1]) != ord("'"))))
    edges = np.flatnonzero(cut)
    stops = np.append(edges[1:], len(data))
    real = kind[edges] > 0
    return edges[real], stops[real]


def distinct(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[list[bytes], pa.Array]:
    """The different parts of a text, and for each part which of them it equals."""
    ends = np.append(0, np.cumsum(stops - starts))
    letters = data[KINDS[data] > 0]  # parts hold all but the white space
    parts = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
    coded = parts.dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices


class PartIds:
    """Ids of whole texts from a tokenizer that never joins words; each different part of a batch is encoded once."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        if self.tokenizer.get_vocab_size() >= MAX_SYMBOLS:
            raise ValueError("ids must fit 16 bits")
        self.ends = np.zeros(MAX_SYMBOLS, bool)  # ids that close a word
        self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.special = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[bytes, bytes] = {}

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u2")

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word, found in one call for all given, which takes much less time than a call for each.

        If some word has several parts of its own, the halves are tried apart until it is alone.
        """
        ids = self._encode(" ".join(words))
        stops = (np.flatnonzero(self.ends[ids]) + 1).tolist()
        packed = ids.tobytes()
        if len(stops) == len(words):
            return [packed[2 * start : 2 * stop] for start, stop in zip([0, *stops], stops)]
        if len(words) == 1:
            return [packed]
        half = len(words) // 2
        return self._encode_words(words[:half]) + self._encode_words(words[half:])

    def _learn(self, parts: list[bytes]) -> None:
        """Make sure that ``self.known`` holds the ids of all the given parts."""
        if sum(map(len, self.known)) > KNOWN_BYTES:
            self.known = {}
        new = {p: p.decode() for p in parts if p not in self.known}
        words = [p for p, text in new.items() if text.isalpha()]
        for low in range(0, len(words), WORDS_AT_ONCE):
            some = words[low : low + WORDS_AT_ONCE]
            self.known |= zip(some, self._encode_words([new.pop(p) for p in some]))
        self.known |= {p: self._encode(text).tobytes() for p, text in new.items()}

    def packed(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Little-endian 16-bit ids of each text."""
        some, size = [], 0
        for text in texts:
            text = unicodedata.normalize("NFC", text or "")
            some.append(None if self._as_whole(text) else text.encode())
            size += len(text)
            if some[-1] is None:
                yield from self._packed(some[:-1])
                yield self._encode(text).tobytes()
                some, size = [], 0
            elif size >= BYTES_AT_ONCE:
                yield from self._packed(some)
                some, size = [], 0
        yield from self._packed(some)

    def _packed(self, texts: list[bytes]) -> list[bytes]:
        data = np.frombuffer(b"\n".join(texts).translate(SMALL) + b"\n", np.uint8)
        starts, stops = parts_of(data)
        parts, which = distinct(data, starts, stops)
        self._learn(parts)
        ids = pa.array([self.known[p] for p in parts], pa.large_binary()).take(which)
        _, ends, packed = ids.buffers()
        all_ids = packed.to_pybytes() if packed else b""
        # A text's ids end with those of its last part.
        text_ends = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))
        cuts = np.frombuffer(ends, np.int64)[text_ends].tolist() if len(ids) else [0] * len(texts)
        return [all_ids[i:j] for i, j in zip([0, *cuts], cuts)]

    def _as_whole(self, text: str) -> bool:
        """Does the text hold a special token, or the one letter whose lower case ends in a mark? Both change what is near."""
        if "i\u0307" in text or "\u0130" in text:
            return True
        return any(token[0] in text and token in text.lower() for token in self.special)


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> PartIds:
    return PartIds(path)


def write_tokens(
    docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None,
    end_id: int = 1, block_tokens: int = 4_000_000,
) -> None:
    """Encode whole texts and write them to ``path`` in ascending document order, ``end_id`` after each text.

    A null text counts as empty. Repeated ids keep all their rows. ``tokenizer`` is a tokenizer file whose
    pieces never span white space; by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_tokenizer(tokenizer or tokenizer_file("word_bpe_49k.json"))
        first_rule, end = encoder.tokenizer.get_vocab_size(), np.array([end_id], "<u2").tobytes()
        shard, number, before = TaskContext.get().partitionId(), 0, 0
        names, parts, size = [], [], 0

        def block() -> pa.RecordBatch:
            ids, lengths = np.frombuffer(b"".join(parts), "<u2"), [len(p) // 2 for p in parts]
            parts.clear()
            rules, spans, symbols = compress(ids, end_id, first_rule)
            row = {
                "shard": shard, "block": number, "before": before, "tokens": len(ids), "document_ids": names,
                "lengths": lengths, "first_rule": first_rule, "rules": rules.astype("<u2").tobytes(),
                "spans": spans.astype("<u4").tobytes(), "symbols": symbols.astype("<u2").tobytes(),
            }
            return pa.RecordBatch.from_pylist([row], BLOCK_ARROW)

        for batch in batches:
            rows = zip(batch.column(0).to_pylist(), encoder.packed(each_text(batch.column(1))))
            for name, ids in rows:
                names.append(name)
                parts.append(ids + end)
                size += len(parts[-1]) // 2
                if size >= block_tokens:
                    yield block()
                    number, before = number + 1, before + size
                    names, parts, size = [], [], 0
        if parts:
            yield block()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.mode("overwrite").parquet(path)


BLOCK_ARROW = pa.schema([
    ("shard", pa.int32()), ("block", pa.int32()), ("before", pa.int64()), ("tokens", pa.int64()),
    ("document_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())), ("first_rule", pa.int32()),
    ("rules", pa.binary()), ("spans", pa.binary()), ("symbols", pa.binary()),
])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a store back: ``document_id``, ``start`` (ids of all documents before it) and its ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. Blocks are opened in parallel; only the totals of the
    shards (one row per written file) are summed in order.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    totals = blocks.groupBy("shard").agg(F.sum("tokens").alias("n"))
    ahead = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("shard", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("shard_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                stands_for = expansions(np.frombuffer(row["rules"], "<u2").reshape(-1, 2), row["first_rule"])
                ids = opened(np.frombuffer(row["symbols"], "<u2"), stands_for)
                starts = ends - lengths + row["shard_start"] + row["before"]
                for low in range(0, len(ends), 2000):
                    part = slice(low, low + 2000)
                    packed = [ids[e - n : e].astype("<u4").tobytes() for e, n in zip(ends[part].tolist(), lengths[part].tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row["document_ids"][part], pa.int64()), pa.array(starts[part]), pa.array(packed, pa.binary())],
                        ["document_id", "start", "ids"],
                    )

    return blocks.join(starts, "shard").mapInArrow(documents, "document_id long, start long, ids binary")
