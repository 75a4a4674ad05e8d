"""Quality rules: does a text have the shape of running prose in a known language?

Two histograms of each text are compared with language references by Jensen-Shannon distance (0: equal, 1:
nothing shared): its character classes, and how often the most common words of a language occur. Short texts
give unreliable histograms, so each comparison has a least length below which it doesn't count against a text.
Four plain measures of size and repetition go with them.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortkit.llm.common import each_text

# Shares of character classes in running prose of the languages below: small letters, capitals, digits,
# white space, punctuation, other signs.
PROSE_CLASSES = (0.77, 0.03, 0.01, 0.165, 0.0245, 0.0005)

# The commonest words of each language with their share of running text, in per cent.
COMMON_WORDS = {
    "en": {"the": 6.2, "of": 3.1, "and": 2.8, "to": 2.6, "a": 2.3, "in": 2.0, "that": 1.1, "is": 1.0, "it": 0.9,
           "for": 0.9, "was": 0.8, "with": 0.7, "on": 0.7, "as": 0.7, "be": 0.6, "are": 0.5, "by": 0.5, "this": 0.5},
    "de": {"die": 3.3, "der": 3.2, "und": 2.8, "in": 1.7, "den": 1.1, "von": 1.0, "zu": 1.0, "das": 1.0, "mit": 0.9,
           "ist": 0.9, "des": 0.7, "sich": 0.7, "auf": 0.7, "für": 0.7, "im": 0.7, "dem": 0.7, "nicht": 0.6, "ein": 0.6},
    "fr": {"de": 4.6, "la": 2.9, "le": 2.3, "et": 2.2, "les": 1.9, "des": 1.6, "en": 1.2, "un": 1.1, "du": 1.1,
           "une": 1.0, "que": 0.9, "est": 0.9, "pour": 0.8, "qui": 0.8, "dans": 0.8, "par": 0.6, "sur": 0.6, "pas": 0.5},
    "es": {"de": 5.6, "la": 3.6, "que": 2.9, "el": 2.7, "en": 2.5, "y": 2.5, "a": 1.9, "los": 1.6, "se": 1.2,
           "del": 1.1, "las": 1.0, "un": 1.0, "por": 0.9, "con": 0.9, "no": 0.8, "una": 0.8, "su": 0.6, "es": 0.5},
}

SYMBOLS = b"#*$%&|<>"
PUNCTUATION = b".,;:!?'\"()-"
WINDOW = 8  # words in the runs that are looked for again


def _byte_classes() -> np.ndarray:
    """The class of each UTF-8 byte; 6 for bytes inside a character."""
    of = np.full(256, 5)
    of[list(range(97, 123)) + list(range(0xC0, 256))] = 0
    of[65:91], of[48:58], of[list(b" \t\n\r\v\f")], of[list(PUNCTUATION)] = 1, 2, 3, 4
    of[0x80:0xC0] = 6
    return of


BYTE_CLASSES = _byte_classes()


def divergence(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms that each sum to 1."""
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        total = np.nansum(p * np.log2(p / m)) + np.nansum(q * np.log2(q / m))
    return float(np.sqrt(max(0.0, total / 2)))


@lru_cache(maxsize=1)
def _references() -> tuple[dict[bytes, int], list[tuple[np.ndarray, np.ndarray]]]:
    """All common words with a number each, and for each language its words' numbers and shares (the rest last)."""
    words = sorted({w for table in COMMON_WORDS.values() for w in table})
    number = {w: i for i, w in enumerate(words)}
    tables = []
    for table in COMMON_WORDS.values():
        shares = np.array([*table.values(), 0.0]) / 100
        shares[-1] = 1 - shares.sum()
        tables.append((np.array([number[w] for w in table]), shares))
    return {w.encode(): i for w, i in number.items()}, tables


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a run of eight words which occurs twice or more in the text, the first time included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        runs = (runs ^ (runs >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + n]
    ordered = np.sort(runs)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    at = np.searchsorted(again, runs)
    starts = np.flatnonzero(again[np.minimum(at, len(again) - 1)] == runs)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int((np.cumsum(edges[:-1]) > 0).sum())


def measure(text: str | None) -> tuple:
    """All measures of one text; see :func:`text_quality`."""
    data = (text or "").encode()
    words = data.split()
    by_class = np.bincount(BYTE_CLASSES[np.frombuffer(data, np.uint8)], minlength=7)[:6] if data else np.zeros(6)
    seen: set[bytes] = set()
    repeats = 0
    for line in data.split(b"\n"):
        if line in seen:
            repeats += 1
        elif line and not line.isspace():
            seen.add(line)
    number, tables = _references()
    shape = divergence(by_class / by_class.sum(), np.array(PROSE_CLASSES)) if words else 1.0
    found = np.zeros(len(number))
    for w in data.lower().translate(None, PUNCTUATION).split():
        if (i := number.get(w)) is not None:
            found[i] += 1
    common = 1.0
    for own, shares in tables if words else ():
        p = np.append(found[own], 0.0) / len(words)
        p[-1] = max(0.0, 1 - p.sum())
        common = min(common, divergence(p / p.sum(), shares))
    in_words = int(by_class.sum() - by_class[3])
    n_symbols = len(data) - len(data.translate(None, SYMBOLS))
    return len(words), in_words, n_symbols, repeats, repeated_words(words), shape, common


FIELDS = [
    ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()),
    ("n_repeat_words", pa.int64()), ("class_distance", pa.float64()), ("word_distance", pa.float64()),
]


def text_quality(text: Column) -> Column:
    """Measures of a text column as a struct.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines with a word that
    equal an earlier line), ``n_repeat_words``, ``class_distance`` and ``word_distance`` (to the nearest
    language). A null text counts as empty; a text without words has distance 1.
    """

    def run(texts: pa.Array) -> pa.Array:
        columns = zip(*map(measure, each_text(texts))) if len(texts) else [[]] * len(FIELDS)
        return pa.StructArray.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, FIELDS)], [n for n, _ in FIELDS])

    return F.arrow_udf(run, ", ".join(f"{n} {'double' if t == pa.float64() else 'long'}" for n, t in FIELDS))(text)


def fails_base(q: Column, least_words: int = 20, most_repeated: int = 30) -> Column:
    """Too short, or more than ``most_repeated`` per cent of the words stand in repeated runs."""
    return (q["n_words"] < least_words) | (100 * q["n_repeat_words"] > most_repeated * q["n_words"])


def is_prose(
    q: Column, language: Column, class_limit: float = 0.2, class_words: int = 50, word_limit: float = 0.33, word_words: int = 80,
) -> Column:
    """Whether both histograms are near a language reference; each counts from its least number of words.

    A text in a language without a word list, or in none that is named, is judged by its character classes alone.
    """
    listed = F.coalesce(F.lower(F.substring(language, 1, 2)).isin(*COMMON_WORDS), F.lit(False))
    return ((q["n_words"] < class_words) | (q["class_distance"] <= class_limit)) & (
        ~listed | (q["n_words"] < word_words) | (q["word_distance"] <= word_limit)
    )
