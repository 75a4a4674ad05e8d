"""Searches through the stored note index against searches of all notes."""

from __future__ import annotations

import random
import re

import pytest

from cohortkit.operators import note_index
from cohortkit.operators.note_index import candidate_blocks, required_letters, search_index, write_note_index
from cohortkit.operators.notes import search_notes
from cohortkit.sources.warehouse import read_table

PATTERNS = ("diab[eè]t", "infecci[oó]|febre", "no diab.t", "f.b", "(tos|febre) i", "zzz not there", "dolor", r"\bcor\b")


@pytest.fixture(scope="module")
def notes(spark, sf001):
    return read_table(spark, sf001, "clinical_reports")


@pytest.fixture(scope="module")
def stored(notes, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("notes") / "index")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(note_index, "NOTES_PER_BLOCK", 4)
        write_note_index(notes, path)
    return path


@pytest.mark.parametrize("pattern", PATTERNS)
@pytest.mark.parametrize("limit", [5, 100])
def test_index_returns_the_rows_of_a_full_search(spark, notes, stored, monkeypatch, pattern, limit):
    monkeypatch.setattr(note_index, "TRIES", (2, 9))
    got = search_index(spark, stored, pattern, limit=limit)
    assert got.collect() == search_notes(notes, pattern, limit=limit).collect()


def test_index_keeps_sections_types_and_negations(spark, notes, stored):
    rules = {"sections": ("ANTECED_PERS",), "types": ("INF_ALTA", "INF_URG"), "negation": "no diab"}
    assert search_index(spark, stored, "diab", **rules).collect() == search_notes(notes, "diab", **rules).collect()


def test_index_leaves_few_blocks(spark, notes, stored):
    text = notes.selectExpr("explode(sections.section_text) t").where("length(t) > 400").first()["t"].lower()
    every = candidate_blocks(spark, stored, "f.b").count()
    assert every == -(-notes.count() // 4)
    assert 1 <= candidate_blocks(spark, stored, re.escape(text[100:300])).count() < every / 2
    assert candidate_blocks(spark, stored, "zzz not there").isEmpty()


def test_required_letters():
    assert required_letters("diab[eè]t") == [{"dia", "iab"}]
    assert required_letters("infec+i|fe(x|y)bres") == [{"inf", "nfe", "fec"}, {"bre", "res"}]
    assert required_letters(r"a\.bc?d") == [{"a.b"}]
    assert required_letters("abc{0}d[]x]yz|abcd") is None
    assert [required_letters(p) for p in (r"\x41bcd", "(?i)ABC", r"\Qa|b\E", "", "ab|abc", "a.b.c")] == [None] * 6


def test_required_letters_are_in_every_hit():
    rng = random.Random(4)
    parts = ["a", "b", "ab", "abc", "[ab]", "(a|b)", "a?", "b*", "a+", "b{2}", ".", r"\.", "|", "(?:ab)?", "[^]a]"]
    for _ in range(4000):
        pattern = "".join(rng.choices(parts, k=6))
        letters = required_letters(pattern)
        text = "".join(rng.choices("abc.", k=12))
        if letters and re.search(pattern, text):
            assert any(all(gram in text for gram in own) for own in letters), pattern
