"""Phrases, language model scores and vector codes against plain versions of the same rules, with odd rows among them."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortkit.llm import collocations as phrases
from cohortkit.llm import queries
from cohortkit.llm.language_model import MOST_DISCOUNTED, good_turing, score_texts
from cohortkit.llm.vector_codes import encode_vectors
from cohortkit.llm.word_chunks import pack, pack_sorted, unpack, unpack_sorted

rng = random.Random(11)
# Made-up texts: null, empty, blank and long ones, repeated rows, missing ids and languages.
COMMON = ["New", "York", "city", "the", "of", "a", "é", "日本", "x\x00y", "ſ", "İ"]
TEXTS = [None, "", "  \n", "one", "New York.", *(" ".join(rng.choices(COMMON, k=n)).replace("the a", "the, a\tb\vc") for n in (5, 40, 40, 300, 6000))]
TEXTS += ["New York city of the a"] * 12
ROWS = [(i if i % 9 else None, t, (None, "en", "und", "d\te")[i % 4]) for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(*r, 1, "extra", 2) for r in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n long, word string, chunk int").repartition(3)


def plain_collocations(rows, min_count, top):
    counts, words = Counter(), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in (1, 2, 3):
                counts.update((lang, *found[i : i + size]) for i in range(len(found) - size + 1))
    out = []
    for (lang, *p), a in counts.items():
        if len(p) < 2 or a < min_count:
            continue
        if any(100 * c >= 50 * a for (g, *q), c in counts.items() if g == lang and len(q) == 3 > len(p) and c >= min_count and p in (q[:2], q[1:])):
            continue
        score, _, l, r = min((10**6 * a * a // (counts[(lang, *p[:k])] * counts[(lang, *p[k:])]), k, counts[(lang, *p[:k])], counts[(lang, *p[k:])]) for k in range(1, len(p)))
        out.append((lang, -score, -a, " ".join(p).encode(), l, r))
    out.sort()
    ranks = Counter()
    for lang, score, a, phrase, l, r in out:
        ranks[lang] += 1
        if ranks[lang] <= top:
            yield lang, ranks[lang], phrase.decode(), -a, l, r, words[lang], -score


@pytest.mark.parametrize("top,per_range", [(2000, 4_000_000), (7, 500)])
def test_collocations_equal_a_plain_count(docs, monkeypatch, top, per_range):
    monkeypatch.setattr(phrases, "PHRASES_PER_RANGE", per_range)
    got = phrases.collocations(docs, min_count=3, top=top)
    assert got.columns == ["group", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = sorted(plain_collocations(ROWS, 3, top))
    assert len(want) > 10 and sorted(map(tuple, got.collect())) == want


def plain_model(texts):
    """P(word | word before it), with None for unknown words, from tokenised texts."""
    ones = Counter(w for t in texts for w in t)
    twos = Counter(p for t in texts for p in zip(["</s>", *t], t))

    def kept(counts):
        types = Counter(counts.values())
        d = good_turing([types[r] for r in range(MOST_DISCOUNTED + 2)])
        return {key: n * (d[n] if n <= MOST_DISCOUNTED else 1) for key, n in counts.items()}

    one, two, total = kept(ones), kept(twos), sum(ones.values())
    free = total - sum(one.values())
    size = total + (free < 1e-9)
    alone = lambda w: one[w] / size if w in one else (free if free > 1e-9 else 1) / size

    def chance(before, w):
        after = [b for a, b in twos if a == before]
        if not after:
            return alone(w)
        free = ones[before] - sum(two[before, b] for b in after)
        size = ones[before] + (free < 1e-9)
        if (before, w) in twos:
            return two[before, w] / size
        return (free if free > 1e-9 else 1) / size * alone(w) / (1 - sum(map(alone, after)))

    return ones, chance


@pytest.mark.parametrize("part_tokens", [4_000_000, 40])
def test_scores_equal_a_plain_katz_model(docs, part_tokens):
    varied = [(i, " ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(80)), "en") for i in range(100, 130)]
    df = docs.select("doc_id", "text", "lang").unionByName(docs.sparkSession.createDataFrame(varied, "doc_id long, text string, lang string"))
    split = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")), "</s>"]
    rows = [*ROWS, *varied]
    learn = lambda i: i is not None and i % 3 != 0
    ones, chance = plain_model([split(t) for i, t, _ in rows if learn(i)])
    known = [*ones, None]
    for before in ("</s>", "w1", "w2", "new", "never seen"):
        assert math.isclose(sum(chance(before, w) for w in known), 1, rel_tol=1e-9)
    total = sum(ones.values())
    want = []
    for i, text, _ in rows:
        words = split(text)
        base = sum(math.log10((ones[w] + 1) / (total + len(ones) + 1)) for w in words)
        score = sum(math.log10(chance(a, b)) for a, b in zip(["</s>", *words], words)) if len(words) < 1000 else None
        want.append((i if i is not None else -1, learn(i), len(words), sum(w in ones for w in words), total, base, score))
    got = [(-1 if r["id"] is None else r["id"], *r[1:]) for r in score_texts(df, F.col("doc_id") % 3 != 0, part_tokens=part_tokens).collect()]
    assert len(got) == len(want)
    for g, w in zip(sorted(got, key=lambda r: r[:6]), sorted(want, key=lambda r: r[:6])):
        assert g[:5] == w[:5] and math.isclose(g[5], w[5], rel_tol=1e-9)
        assert w[6] is None or math.isclose(g[6], w[6], rel_tol=1e-9)


def plain_codes(rows, parts, entries, rounds):
    rows = [(i, label, [math.floor(4096 * x) for x in v]) for i, v, label in rows]
    size = len(rows[0][2]) // parts
    cut = lambda v, p: v[p * size : (p + 1) * size]
    least = {}
    for i, _, v in rows:
        least[i] = min(v, least.get(i, v))
    books = [[cut(least[i], p) for i in sorted(least)[:entries]] for p in range(parts)]
    near = lambda v, p: min((sum((a - b) ** 2 for a, b in zip(cut(v, p), e)), k) for k, e in enumerate(books[p]))
    for _ in range(rounds):
        for p in range(parts):
            own = [[] for _ in books[p]]
            for _, _, v in rows:
                own[near(v, p)[1]].append(cut(v, p))
            books[p] = [[sum(c) // len(vs) for c in zip(*vs)] if vs else e for e, vs in zip(books[p], own)]
    return sorted((i, str(label), *[near(v, p)[::-1] for p in range(parts)]) for i, label, v in rows), books


def test_vector_codes_equal_plain_rounds(spark):
    # Coarse values make ties and equal entries common.
    vectors = [(i, [rng.choice([-0.5, -0.0001, 0.0, 0.25, 0.5]) for _ in range(8)], rng.choice([None, 1, 2])) for i in range(400, 0, -1)]
    good = [*vectors, vectors[0], (1, [0.1] * 8, 1), *((500 + i, [0.25] * 8, 2) for i in range(150))]
    odd = [(0, None, 1), (-1, [None] * 8, 1), (-2, [float("nan")] * 8, 1), (-3, [math.inf] * 8, 1), (7, [0.5] * 4, 1), (-4, [], 1)]
    df = spark.createDataFrame([*good, *odd], "vec_id long, embedding array<double>, label int").withColumn("codes", F.lit("extra")).repartition(3)
    codes, books = encode_vectors(df, parts=4, entries=9, rounds=4)
    want, want_books = plain_codes(good, 4, 9, 4)
    assert sorted((r["id"], str(r["label"]), *zip(r["codes"], r["distances"])) for r in codes.collect()) == want
    assert [b.tolist() for b in books] == want_books
    few, _ = encode_vectors(df.where("vec_id < 3 and vec_id > 0"))
    assert few.count() == 3


def test_nothing_to_count(spark, docs):
    none = docs.limit(0)
    assert phrases.collocations(none).isEmpty() and score_texts(none, F.lit(True)).isEmpty()
    assert [r["score"] for r in score_texts(docs, F.lit(None).cast("boolean")).collect()] == [0.0] * len(ROWS)
    codes, books = encode_vectors(spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int"))
    assert codes.isEmpty() and len(books) == 8


def test_packed_arrays():
    for values in ([], [0], [5, 5, 2**32 - 1], list(range(0, 10**6, 7))):
        a = np.array(values, "u4")
        assert (unpack(pack(a), "u4") == a).all() and (unpack_sorted(pack_sorted(a), "u4") == a).all()


def test_whole_table_reports(spark, sf0001):
    found = queries.phrase_collocations(spark, sf0001)
    assert dict(found.dtypes) | {"rank": "int"} == {"lang": "string", "rank": "int", "phrase": "string", **dict.fromkeys(("a", "l", "r", "n", "score"), "bigint")}
    scored = queries.text_likelihoods(spark, sf0001).toPandas()
    assert len(scored) == 200 and scored.held_out.sum() in range(10, 50)
    held = scored[scored.held_out]
    assert held.score.sum() > held.base_score.sum()
    coded = queries.vector_code_report(spark, sf0001).toPandas()
    assert coded.code.str.fullmatch("(0[0-9a-f]){8}").all() and coded.codebooks_sha256.nunique() == 1
    assert coded.label_error.drop_duplicates().sum() == coded.error.sum()
