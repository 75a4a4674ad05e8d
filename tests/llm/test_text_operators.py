"""Per-document operators against plain versions of the same rules, with odd rows among them."""

from __future__ import annotations

import os
import random
import re
import tempfile
import time
import tracemalloc
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortkit.llm import token_store
from cohortkit.llm.licences import evaluate, licence_scan
from cohortkit.llm.personal_data import KINDS, STRICT, find_personal_data, mask_personal_data
from cohortkit.llm.piece_encoding import round_trip
from cohortkit.llm.quality import fails_base, is_prose, text_quality
from cohortkit.llm.token_store import PartIds, compress, read_ids, read_tokens, write_tokens

rng = random.Random(5)
WORDS = ["the", "of", "and", "casa", "für", "naïve", "x1", "Hello,", "end.\nNext", "日本", "😀", "a--b", "12.5", "%%%"]
# Made-up rows: null, empty, blank and very long texts, repeated rows, ids that repeat or are missing.
TEXTS = [None, "", " ", "\n\n", "  two  spaces ", "▁▁ x", "<s></s><0x0A>", "<|endoftext|> a", "aaaaaaaaaaaaaaaaaaaa", "tab\there\r\n"]
TEXTS += [" ".join(rng.choices(WORDS, k=n)) for n in (1, 3, 19, 20, 50, 300, 30_000)]
DOCS = [*enumerate(TEXTS), (3, TEXTS[3]), (None, "no id"), (99, "x" * 50_000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "s", 0, "extra", 1) for i, t in DOCS]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, spans string, start int").repartition(3)


def test_pieces_equal_the_library(spark, docs):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    out = docs.select("text", round_trip(F.col("text")).alias("p")).collect()
    assert len(out) == len(DOCS)
    for r in out:
        ids = library.encode(r["text"] or "")
        assert r["p"]["ids"] == ids and r["p"]["decoded"] == (library.decode(ids) if ids else "")


@pytest.mark.parametrize("block_tokens", [500, 4_000_000])
def test_token_store_returns_every_id(spark, docs, block_tokens):
    path = tempfile.mkdtemp(prefix="tokens-") + "/store"
    write_tokens(docs, path, block_tokens=block_tokens)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = sorted((-1 if i is None else i, *_packed(library, t)) for i, t in DOCS)
    got = sorted((r["document_id"] if r["document_id"] is not None else -1, len(r["ids"]) // 4, zlib.crc32(r["ids"])) for r in read_tokens(spark, path).collect())
    assert got == want
    at = 0
    for r in sorted(read_tokens(spark, path).collect(), key=lambda r: r["start"]):
        assert r["start"] == at
        at += len(r["ids"]) // 4
    block = max(spark.read.parquet(path).collect(), key=lambda b: b["tokens"]).asDict()
    whole = read_ids(block, 0, block["tokens"])
    assert all((read_ids(block, a, a + 7) == whole[a : a + 7]).all() for a in range(0, block["tokens"] - 7, 97))


def test_known_words_take_a_small_part_of_the_tokenizers_time():
    random_words = random.Random(2)
    words = ["".join(random_words.choices("etaoinshrdlu", k=random_words.randint(2, 9))) for _ in range(5000)]
    texts = [" ".join(random_words.choices(words, k=500)) for _ in range(1000)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, encoder = Tokenizer.from_file(path), PartIds(path)
    assert [len(ids) // 2 for ids in encoder.packed(texts)] == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]

    def seconds(job):
        began = time.process_time()
        job()
        return time.process_time() - began

    whole = min(seconds(lambda: [library.encode_batch_fast([t], add_special_tokens=False) for t in texts]) for _ in range(3))
    assert min(seconds(lambda: list(encoder.packed(texts))) for _ in range(5)) < whole / 8


def _packed_block(ids, first_rule, min_count=64):
    rules, spans, symbols = compress(ids, 0, first_rule, min_count)
    packed = {"rules": rules.astype("<u2"), "spans": spans.astype("<u4"), "symbols": symbols.astype("<u2")}
    return {"first_rule": first_rule} | {name: values.tobytes() for name, values in packed.items()}


def test_blocks_are_packed_and_opened_in_little_memory():
    ids = np.minimum(np.random.default_rng(5).zipf(1.3, 1_000_000), 5000).astype("<u2")

    def bytes_an_id(job):
        tracemalloc.start()
        try:
            return job(), tracemalloc.get_traced_memory()[1] / len(ids)
        finally:
            tracemalloc.stop()

    block, packing = bytes_an_id(lambda: _packed_block(ids, 5001))
    opened, opening = bytes_an_id(lambda: read_ids(block, 0, len(ids)))
    assert (opened == ids).all()
    assert packing < 20 and opening < 20


def test_runs_of_one_id_are_packed_alike_in_slices(monkeypatch):
    ids = np.repeat(np.array([3, 1, 3, 0, 2, 3], "<u2"), [9, 1, 14, 2, 7, 30])
    whole = _packed_block(ids, 4, min_count=2)
    for size in range(1, 12):
        monkeypatch.setattr(token_store, "AT_ONCE", size)
        assert _packed_block(ids, 4, min_count=2) == whole
        assert (read_ids(whole, 0, len(ids)) == ids).all()


def test_the_tokenizer_gets_few_new_words_at_once(monkeypatch):
    letters = random.Random(3)
    text = " ".join("".join(letters.choices("etaoinshrdlu", k=9)) for _ in range(40_000))
    encoder = PartIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = encoder._encode(text).tobytes()
    sizes, encode = [], encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda part: sizes.append(len(part)) or encode(part))
    assert list(encoder.packed([text])) == [want]
    assert max(sizes) <= len(text) / 4


def _packed(library, text):
    ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
    return len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))


def test_quality_measures(spark, docs):
    for r in docs.select("text", text_quality(F.col("text")).alias("q")).collect():
        text, q = r["text"] or "", r["q"]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts: dict = {}
        for run in runs:
            counts[run] = counts.get(run, 0) + 1
        covered = {i + k for i, run in enumerate(runs) if counts[run] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert tuple(q)[:5] == want


def test_quality_keeps_prose_and_drops_noise(spark):
    prose = "It was the best of times, it was the worst of times, and a man in the street said that this is for all of us to see. " \
            "The rain came down on the old town by the river, with a wind that was as cold as the stone of its walls."
    noise = " ".join(w + "%%%" for w in prose.split()), prose.upper().replace(" ", "!! ")
    other = " ".join(["Era una notte buia e tempestosa; la pioggia cadeva sulla strada e il vento scuoteva le case."] * 2 + [f"voce{i:c}" for i in range(97, 180)])
    rows = [(prose, "en"), *((n, "en") for n in noise), (noise[0], None), (other, "it"), (other, None), (other, "en-GB")]
    df = spark.createDataFrame(rows, "text string, lang string").select(text_quality(F.col("text")).alias("q"), "lang")
    kept = df.select(~fails_base(F.col("q")) & is_prose(F.col("q"), F.col("lang"))).collect()
    assert [r[0] for r in kept] == [True, False, False, False, True, True, False]


def test_licences(spark):
    texts = ["Under the MIT-License. under the mit license", "CC BY-NC 4.0", None, "", "SPDX-License-Identifier: (MIT OR GPL-3.0-only) AND ISC\n", "submit license"]
    out = spark.createDataFrame([(t,) for t in texts], "text string").select(licence_scan(F.col("text")).alias("s")).collect()
    assert [[p["word"] for p in r["s"]["places"]] for r in out] == [[0, 4], [0], [], [], [], []]
    assert [r["s"]["labels"] for r in out] == [["mit"], ["cc-by-nc"], [], [], ["gpl-3", "isc", "mit"], []]
    assert evaluate("MIT OR GPL-3.0 AND X") == ({"mit", "gpl-3", "x"}, True)  # AND binds first
    assert evaluate("(MIT OR GPL-3.0) AND X") == ({"mit", "gpl-3", "x"}, False)
    assert evaluate("GPL-2.0 WITH Classpath-exception-2.0") == ({"gpl-2"}, False)
    exact = {"CC-BY-ND-4.0": ("cc-by-nd", False), "MITNFA": ("mitnfa", False), "CC-BY-4.0": ("cc-by", True), "Apache-1.1": ("apache-1.1", True),
             "LGPL-2.1-or-later": ("lgpl", False), "BSD-2-Clause": ("bsd", True), "BSD-3-Clause-No-Nuclear-License": ("bsd-3-clause-no-nuclear-license", False)}
    assert {i: evaluate(i) for i in exact} == {i: ({label}, allowed) for i, (label, allowed) in exact.items()}
    assert [evaluate(x) for x in ("", "MIT OR", "(MIT", "MIT)", "MIT ISC", "AND MIT")] == [None] * 6


def test_licence_tags_within_other_text(spark):
    texts = {
        "SPDX-License-Identifier: MIT - see LICENSE": ["MIT"],
        "/* SPDX-License-Identifier: (MIT OR ISC) AND BSD-3-Clause */ int x;": ["(MIT OR ISC) AND BSD-3-Clause"],
        "One line. SPDX-License-Identifier: ISC. And more. SPDX-License-Identifier: GPL-2.0+ or": ["ISC", "GPL-2.0+"],
        "SPDX-License-Identifier: MIT OR\nISC": ["MIT"],
        "SPDX-License-Identifier: MIT) (ISC": ["MIT"],
        "SPDX-License-Identifier: (MIT see LICENSE": [],
        "SPDX-License-Identifier:\nMIT": [],
    }
    out = spark.createDataFrame([(t,) for t in texts], "text string").select("text", licence_scan(F.col("text")).alias("s")).collect()
    assert {r["text"]: r["s"]["expressions"] for r in out} == texts
    assert out[0]["s"]["labels"] == ["mit"] and out[0]["s"]["open"] and out[0]["s"]["score"] > 0.9


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _counts(kind: str, hit: str) -> bool:
    digits = [int(c) for c in hit if c.isdigit()]
    doubled = [d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits))]
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in hit.split(".")),
            "card": 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]


def test_personal_data(spark, docs):
    # Made-up personal data: none of these belongs to anyone.
    parts = ["a.b@c.de", "x@y", "@", "1.2.3.4", "1.2.3.4.5.6", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (415) 555-0100",
             "😀", "é", "a@b.c_d@e.f", "a@b..c", "+", "007", "00000000000001.1.1.1", 'token = "f3ef4d6b2755a36d7d9c25bd72c4d5f67e06"']
    texts = [" ".join(rng.choices(parts, k=12)) for _ in range(300)] + ["".join(rng.choices(parts, k=9)) for _ in range(300)]
    df = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(1000 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    texts_by_id = dict(enumerate(texts, 1000)) | dict(DOCS)
    found = find_personal_data(df).collect()
    assert len(found) == df.count()
    for r in found:
        text = texts_by_id[r["id"]] or ""
        want = sorted((m.start(), KINDS.index(k), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text) if _counts(k, m[0]))
        assert [tuple(s) for s in r["base"]] == want, text
        assert {tuple(s) for s in r["spans"]} >= set(want)
    assert any(s["kind"] >= STRICT for r in found for s in r["spans"])
    one = spark.createDataFrame([("é a@b.de, 1.2.3.4!", 7, 1), (None, 8, 1), ("none", 9, 1)], "text string, doc_id long, found_0 int")
    assert sorted(map(tuple, mask_personal_data(one).collect()), key=str) == [("none", 9, 1), ("é <email>, <ip>!", 7, 1), (None, 8, 1)]
    assert find_personal_data(docs.limit(0)).isEmpty()


def test_personal_data_in_a_long_text_of_numbers(spark):
    # Made-up numbers: half a million of them, with one address in between.
    text = " ".join(str(n % 90) for n in range(300_000)) + " a@b.de " + " ".join(str(n % 90) for n in range(200_000))
    started = time.monotonic()
    found = find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [KINDS[s["kind"]] for s in found["base"]][:1] == ["email"] and time.monotonic() - started < 60


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for column in (round_trip, text_quality, licence_scan):
        assert none.select(column(F.col("text"))).isEmpty()
    path = tempfile.mkdtemp(prefix="tokens-") + "/store"
    write_tokens(none, path)
    assert read_tokens(spark, path).isEmpty()
