"""Pipeline stages on made-up documents whose ids repeat or are missing."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import sentencepiece

from cohortkit.llm import queries
from corpus_pipeline import STAGES, keep_one_of_each, mix_sources, run

DDL = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], DDL).repartition(3)


def test_one_row_stays_of_each_group(spark):
    rng = random.Random(3)
    a, b, c, d = (" ".join(str(rng.random()) for _ in range(60)) for _ in range(4))
    copies = [(None, a), (None, a), (9, b), (7, b), (None, b), (8, d)]
    for more, kept in (([], []), ([(7, c)], [(7, c)])):
        out = keep_one_of_each(spark, documents(spark, copies + more), "")
        assert out.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        found = [(r["doc_id"], r["text"]) for r in out.collect()]
        assert sorted(found, key=str) == sorted([(None, a), (7, b), (8, d), *kept], key=str)


def test_documents_get_only_their_own_words(spark):
    texts = [" ".join(f"{i}.{k}" for k in range(200 + 50 * i)) for i in range(8)]
    rows = [(None if i % 2 else 5, t) for i, t in enumerate(texts)] + [(None, texts[1])]
    out = [r["text"].split() for r in mix_sources(spark, documents(spark, rows), "").collect()]
    size = sum(len(t.split()) for _, t in rows)
    assert len(out) == len(rows) and sum(map(len, out)) == size * 3 // 2
    assert all(words.count(w) <= 2 for words in out for w in words[:3])


def test_stages_keep_extra_columns(spark):
    # Made-up columns with the names that stages might use for themselves.
    prose = "It was the best of times, it was the worst of times, and a man in the street said that this is for all of us to see. "
    names = ["row_key", "key_0", "first_0", "measures_0", "found_0", "pieces_0", "coded_0", "component", "id"]
    rows = [(i, prose + f"Call +1 (415) 555-0{i:03d} on day {i} of the year, or write to a{i}@b.org. " + " ".join(rng_words(i)), "en", "a", 1, *range(9)) for i in range(6)]
    docs = spark.createDataFrame(rows, f"{DDL}, " + ", ".join(f"{n} int" for n in names))
    for _, stage in STAGES:
        docs = stage(spark, docs, "")
        assert docs.columns[: 5 + len(names)] == ["doc_id", "text", "lang", "source", "n_chars", *names]
        found = docs.collect()
        assert len(found) == 6 and all(tuple(r[5:14]) == tuple(range(9)) for r in found)
    assert all("<phone>" in r["text"] and "<email>" in r["text"] for r in found)


def rng_words(seed: int) -> list[str]:
    return [random.Random(seed * 99 + k).choice(["the", "of", "and", "river", "stone", "old", "town"]) + "s" * k for k in range(25)]


def test_pipeline_on_odd_and_empty_tables(spark, sf0001, tmp_path):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    kept = run(spark, odd if os.path.isdir(odd) else sf0001)
    assert 0 < kept.count() and kept.columns == ["doc_id", "text", "lang", "source", "n_chars", "piece_ids"]
    spark.read.parquet(f"{sf0001}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert run(spark, str(tmp_path)).isEmpty()


def test_document_reports_state_what_the_library_does(spark, sf0001):
    """Digests, types and names of the whole-table reports, against the same values made without Spark."""
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    coder = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    pieces = queries.piece_round_trip(spark, sf0001)
    assert pieces.dtypes == [("doc_id", "bigint"), ("n_tokens", "bigint"), ("ids_sha256", "string"), ("decoded_sha256", "string")]
    for r in pieces.collect():
        ids = coder.encode(texts[r["doc_id"]])
        assert tuple(r)[1:] == (len(ids), sha(",".join(map(str, ids))), sha(coder.decode(ids) if ids else ""))

    from tokenizers import Tokenizer

    coder, at = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), 0
    for r in sorted(queries.token_file_round_trip(spark, sf0001).collect()):
        ids = [*coder.encode(texts[r["doc_id"]], add_special_tokens=False).ids, 1]
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (at, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)))
        at += len(ids)

    for r in queries.personal_data_report(spark, sf0001).collect():
        spans = [s for s in r["spans"].split(",") if s]
        base = [s for s in spans if s.split(":")[0] in ("email", "ip", "card", "phone")]
        assert r["base_sha256"] == sha(",".join(base)) and r["n_email"] + r["n_ip"] + r["n_card"] + r["n_phone"] == len(base)
    for job in (queries.simhash_groups, queries.quality_report, queries.licence_report, queries.source_mixture, queries.repeats_removed):
        assert sorted(r["doc_id"] for r in job(spark, sf0001).collect()) == sorted(texts)
