"""Operators over whole corpora against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import tempfile
import tracemalloc

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from cohortkit.llm import repeats, simhash
from cohortkit.operators.connected import components
from cohortkit.llm.mixing import draw, mix, permuted, targets
from cohortkit.llm import neighbours
from cohortkit.llm.neighbours import fit, nearest, usable
from cohortkit.llm.repeats import remove_repeats, shared_windows
from cohortkit.llm.simhash import fingerprint, near_duplicates
from cohortkit.llm.warc import normalise_archives, read_archives, write_archives

rng = random.Random(11)
DDL = "doc_id long, text string, source string, component string, size int"


def text_of(n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(n))


def rows_with_copies() -> list[tuple]:
    """Texts with near copies, exact copies, a shared passage, one very long text, nulls and repeated rows."""
    base = [text_of(rng.randint(5, 200)) for _ in range(40)]
    near = [b + " " + text_of(1) for b in base[:15]] + [base[0]] * 12
    passage = text_of(90)
    shared = [text_of(30) + passage + text_of(20) for _ in range(5)] + ["a" * 1500, passage * 2, text_of(9000), None, "", "  ", "one"]
    texts = [*base, *near, *shared]
    return [(i, t, rng.choice(["a", "é", None]), "x", 1) for i, t in enumerate(texts)]


ROWS = rows_with_copies()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DDL).repartition(4)


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(0, 60) if i != 30] + [(100, 7), (200, 200)]
    found = dict(map(tuple, components(spark, spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in (*range(1, 31), 100)} | {i: 31 for i in range(32, 61)}


def test_near_duplicates_match_all_pairs(docs):
    prints = {}
    for i, text, *_ in ROWS:
        w = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(w[k : k + 4]), 42) for k in range(max(1, len(w) - 3))] if w else []
        prints[i] = sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64)) if hashes else 0
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates(docs).collect()
    assert {r["id"]: (r["print"] % (1 << 64), r["component"]) for r in found} == {i: (p, root[i]) for i, p in prints.items()}
    assert near_duplicates(docs.limit(0)).isEmpty()


def test_a_full_bucket_of_fingerprints_takes_little_memory():
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 1 << 63, 200_000, dtype=np.uint64)
    near = prints[:300] ^ np.uint64(0b1001 << 20 | 0b11)
    rows = pd.DataFrame({"print": np.concatenate([prints, near]).view(np.int64)})
    pairs = set()
    tracemalloc.start()
    for bucket in range(64):
        found = simhash._links_in_bucket(4, 6)((bucket,), rows)
        pairs |= {frozenset(pair) for pair in zip(found["a"].tolist(), found["b"].tolist())}
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert pairs == {frozenset(pair) for pair in zip(prints[:300].tolist(), near.tolist())}
    assert peak < 80_000_000


def test_near_duplicates_link_through_rows_without_an_id(spark):
    # Shingles are single words here, so each bit of a fingerprint is that of most words.
    texts = ["k0 " * 9, "k0 " * 9, "unlike " * 9, "unlike " * 9]
    rows = spark.createDataFrame(list(zip([None, 4, None, None], texts)), "doc_id long, text string")
    assert {(r["id"], r["component"]) for r in near_duplicates(rows).collect()} == {(None, 4), (4, 4), (None, None)}
    chain = words_in_a_chain()
    rows = spark.createDataFrame(list(zip([1, None, 2], chain)), "doc_id long, text string")
    assert {(r["id"], r["component"]) for r in near_duplicates(rows, shingle=1).collect()} == {(1, 1), (None, 1), (2, 1)}


def words_in_a_chain() -> list[str]:
    """Three texts of which only neighbours have fingerprints that differ in at most four bits."""
    while True:
        words = [str(rng.random()) for _ in range(41)]
        found = [" ".join(words[:n]) for n in range(31, 42, 2)]
        prints = [fingerprint(t, 1) for t in found]
        apart = lambda i, j: (prints[i] ^ prints[j]).__abs__().bit_count() if prints[i] ^ prints[j] >= 0 else 64
        for i in range(4):
            if apart(i, i + 1) <= 4 and apart(i + 1, i + 2) <= 4 < apart(i, i + 2):
                return found[i : i + 3]


@pytest.mark.parametrize("threshold", [64, 400])
def test_repeats_match_all_windows(docs, threshold):
    data = {i: (t or "").encode() for i, t, *_ in ROWS}
    seen: dict[bytes, int] = {}
    for d in data.values():
        for k in range(len(d) - threshold + 1):
            seen[d[k : k + threshold]] = seen.get(d[k : k + threshold], 0) + 1
    for r in remove_repeats(docs, threshold=threshold).collect():
        d, end = data[r["id"]], 0
        cover = np.zeros(len(d) + 1, int)
        for k in range(len(d) - threshold + 1):
            if seen[d[k : k + threshold]] > 1:
                cover[max(k, end) : k + threshold] = 1
                end = k + threshold
        kept = bytes(np.frombuffer(d, np.uint8)[cover[:-1] == 0])
        spans = int((np.diff(np.concatenate(([0], cover))) == 1).sum())
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) == (len(d), len(d) - len(kept), spans, kept)
    assert remove_repeats(docs.limit(0)).isEmpty()


def test_windows_dealt_by_a_digit_are_the_same():
    runs = [text_of(40).encode() for _ in range(4)]
    runs += [runs[0][20:150] + b"x", b"y" + runs[1][5:]]
    whole = [set(w.tolist()) for w in shared_windows(runs, 100)]
    parts = [shared_windows(runs, 100, 0, p, 3) for p in range(3)]
    assert [set().union(*(set(p[i].tolist()) for p in parts)) for i in range(len(runs))] == whole and any(whole)


def test_no_task_holds_all_runs_of_a_common_anchor(spark, monkeypatch):
    passage, tail = text_of(12)[:60], text_of(30)
    # Different texts around one passage that is too short to be a repeat; only the first two go on alike.
    texts = [text_of(20) + passage + (tail if i < 2 else text_of(30)) for i in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(5, texts[5])], "doc_id long, text string")
    expected = {tuple(r) for r in remove_repeats(docs, threshold=100).select("id", "n_removed", "n_spans", "kept").collect()}
    assert {r[0] for r in expected if r[1]} == {0, 1, 5}
    compared = repeats.shared_windows

    def limited(runs, threshold, anchors, *more):
        assert np.unique(anchors, return_counts=True)[1].max() <= 20
        return compared(runs, threshold, anchors, *more)

    monkeypatch.setattr(repeats, "shared_windows", limited)
    monkeypatch.setattr(repeats, "RUNS_PER_TASK", 20)
    assert {tuple(r) for r in remove_repeats(docs, threshold=100).select("id", "n_removed", "n_spans", "kept").collect()} == expected


def test_mixture_reaches_its_targets(docs):
    # The first source stops at twice its size; the others share the rest one to two.
    assert targets([10, 100, 100], [3, 1, 2], 1.5, 2) == pytest.approx([20, 295 / 3, 590 / 3])
    assert (draw([5, 0, 90], 7, 1).sum(0) == [5, 0, 90]).all()
    for n in (1, 2, 7, 1000):
        assert sorted(permuted(np.arange(n), np.full(n, n), np.full(n, 3)).tolist()) == list(range(n))
    mixture = mix(docs, block_words=32, shards=5)
    rows = mixture.documents.collect()
    assert len(rows) == len(ROWS) and all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    for target in {r["target"] for r in rows}:
        assert abs(sum(r["taken"] for r in rows if r["target"] == target) - target) < 2
    again = {r["id"]: r["taken"] for r in mix(docs.repartition(2), block_words=32, shards=5).documents.collect()}
    assert again == {r["id"]: r["taken"] for r in rows}
    assert mixture.pieces.agg(F.sum("words")).first()[0] == sum(r["taken"] for r in rows)
    assert mix(docs.limit(0)).documents.isEmpty()


def test_archives_return_every_page(spark):
    body = "<p>é" + "x" * 120
    pages = [(1, "http://a/\n b", body), (2, None, body), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", "a\r\n\r\nb\n" * 50), (0, "u", body), (7, "u", "z" * 300_000)]
    folder = tempfile.mkdtemp(prefix="warc-")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), f"{folder}/whole")
    normalise_archives(spark, f"{folder}/whole", f"{folder}/records")
    found = {r["id"]: r for r in read_archives(spark, f"{folder}/records").collect()}
    assert sorted(found) == list(range(8))
    for i, _, html in pages:
        data, r = (html or "").encode(), found[i]
        assert (r["payload_bytes"], r["digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r["type"], r["refers_to"]) == (("revisit", 0) if i in (1, 2) else ("response", None))
        assert r["payload"] is None if i in (1, 2) else bytes(r["payload"]) == data


@pytest.mark.parametrize("others", [0, 150])
def test_nearest_of_equal_vectors(spark, others):
    rows = [(i, [1.0, 0.0]) for i in range(450)] + [(450 + i, [0.5, i / 300]) for i in range(others)]
    vectors = usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    index = fit(vectors)
    assert 1 <= index.ratio < 10
    found: dict = {}
    for r in nearest(vectors, vectors.where("id % 50 = 0"), index, k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["id"])
    assert len(found) == len(rows) // 50 and all(len(f) == 5 for f in found.values())
    assert found[0] == [1, 2, 3, 4, 5] and found[50] == [0, 1, 2, 3, 4]


def test_nearest_vectors(spark):
    numbers = np.random.default_rng(2)
    x = numbers.normal(size=(900, 8)).round(3)
    x[100:400] = x[100]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] * 8), (1004, [1.0]), (5, x[5].tolist())]
    vectors = usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert vectors.count() == 901
    found: dict = {}
    for r in nearest(vectors, vectors.where("id % 20 = 0"), fit(vectors), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["id"])
    hits = 0
    for q in range(0, 900, 20):
        scores = np.einsum("ij,j->i", x, x[q])
        scores[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(900), -scores))[:10].tolist()) & set(found[q]))
        assert len(found[q]) == 10
    assert hits >= 0.9 * 450
    assert found[100] == list(range(101, 111)) or x[100] @ x[100] < (x @ x[100]).max()


def test_short_walk_keeps_the_nearest_list_it_has_seen():
    index = neighbours.ListIndex(np.arange(1000.0)[:, None], (np.arange(1000)[:, None] + 60) % 1000, 1.0, 1.2, 4)
    assert index.near(np.array([60.0]), 1.2, steps=1) == [(0.0, 60)]


def test_nearest_when_lists_and_queries_are_dealt_out(spark, monkeypatch):
    x = np.random.default_rng(4).normal(size=(1500, 8))
    vectors = usable(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>"))
    queries, index = vectors.where("id % 5 = 0"), fit(vectors)
    whole = sorted(map(tuple, nearest(vectors, queries, index, k=7).collect()))
    monkeypatch.setattr(neighbours, "TASK_VALUES", 8 * 120)
    assert sorted(map(tuple, nearest(vectors, queries, index, k=7).collect())) == whole
    assert len(whole) == 300 * 7
