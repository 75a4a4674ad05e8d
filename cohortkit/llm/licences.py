"""Licence scan: identifier tags and notice phrases in texts, and what licence expressions allow.

One Aho-Corasick pass over the words of a text finds the phrases of known licence notices and the words of the
identifier tag. Behind a tag, often with other text after it, stands an expression such as ``(MIT OR Apache-2.0) AND GPL-3.0-only WITH
Classpath-exception-2.0``; a shunting-yard parser reads it with the usual precedence (WITH, AND, OR).
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Notice phrases, as words in small letters, and the licence each one names.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl-3",
    "mozilla public license version 2": "mpl-2",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution 4 0": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
}
# Whole identifiers, in small letters, of licences that share a label; the first group is the label if there is one.
FAMILIES = {
    r"(apache-2)\.0": None, r"(mpl-2)\.0(?:-no-copyleft-exception)?": None, r"(cc0)-1\.0": None, r"bsd-[1-4]-clause": "bsd",
    r"(cc-by(?:-nc)?(?:-sa|-nd)?)-[1-4]\.[05](?:-[a-z]{2,3})?": None,
    r"(gpl-[1-3])\.0(?:-only|-or-later|\+)?": None, r"(agpl-[13])\.0(?:-only|-or-later|\+)?": None, r"(lgpl)-[23]\.[01](?:-only|-or-later|\+)?": None,
}
FAMILY = [(re.compile(pattern), label) for pattern, label in FAMILIES.items()]
#: Licences that allow changes and any use, without share-alike terms.
OPEN = frozenset({
    "mit", "mit-0", "apache-1.0", "apache-1.1", "apache-2", "cc-by", "bsd", "0bsd", "isc", "cc0", "unlicense", "zlib", "bsl-1.0",
    "ncsa", "python-2.0", "psf-2.0", "postgresql", "x11", "wtfpl", "artistic-2.0", "upl-1.0", "ecl-2.0", "afl-3.0", "unicode-dfs-2016",
})

TAG = "spdx license identifier"
TAG_START = re.compile(r"(?i)SPDX-License-Identifier:")
ATOM = re.compile(r"[()]|[A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9+])?")
PRECEDENCE = {"or": 1, "and": 2, "with": 3}
# Small letters and digits stay, capitals become small, other ASCII separates words.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def family(identifier: str) -> str:
    """The label of a licence identifier: that of its family, else its own name in small letters."""
    name = identifier.lower()
    return next((label or found[1] for pattern, label in FAMILY if (found := pattern.fullmatch(name))), name)


def evaluate(expression: str, allowed: frozenset[str] = OPEN) -> tuple[set[str], bool] | None:
    """Licences named in an expression, and whether ``allowed`` ones satisfy it; None if it is malformed."""
    values: list[tuple[set[str], bool]] = []
    waiting: list[str] = []

    def apply() -> None:
        operator, right, left = waiting.pop(), values.pop(), values.pop()
        if operator == "with":  # an exception adds rights and is no licence itself
            values.append(left)
        else:
            values.append((left[0] | right[0], left[1] or right[1] if operator == "or" else left[1] and right[1]))

    want_value = True
    for atom in ATOM.findall(expression):
        word = atom.lower()
        if atom == "(" and want_value:
            waiting.append(atom)
        elif atom == ")" and not want_value:
            while waiting and waiting[-1] != "(":
                apply()
            if not waiting:
                return None
            waiting.pop()
        elif word in PRECEDENCE and not want_value:
            while waiting and PRECEDENCE.get(waiting[-1], 0) >= PRECEDENCE[word]:
                apply()
            waiting.append(word)
            want_value = True
        elif atom not in "()" and word not in PRECEDENCE and want_value:
            label = family(atom)
            values.append(({label}, label in allowed))
            want_value = False
        else:
            return None
    if want_value or "(" in waiting:
        return None
    while waiting:
        apply()
    return values[0]


def leading_expression(text: str, at: int = 0) -> str:
    """The longest well-formed expression that starts the rest of the line from ``at`` on; empty without one.

    It ends before the first word or sign that can't continue it.
    """
    start, last, end, depth, want_value = None, at, at, 0, True
    for found in ATOM.finditer(text, at):
        atom, gap = found[0], text[last : found.start()]
        if "\n" in gap or "\r" in gap or start is not None and gap.strip():
            break
        start = found.start() if start is None else start
        if atom == "(" and want_value:
            depth += 1
        elif atom == ")" and not want_value and depth:
            depth -= 1
        elif atom not in "()" and (atom.lower() in PRECEDENCE) != want_value:
            want_value = not want_value
        else:
            break
        last = found.end()
        if not want_value and not depth:
            end = last
    return text[start:end] if end > at else ""


@lru_cache(maxsize=1)
def _matcher() -> ahocorasick.Automaton:
    matcher = ahocorasick.Automaton()
    for phrase in (*NOTICES, TAG):
        matcher.add_word(f" {phrase} ", phrase)
    matcher.make_automaton()
    return matcher


def scan(text: str | None) -> dict:
    """Notices, tags and their verdict in one text; see :func:`licence_scan`."""
    data = (text or "").encode()
    words = data.translate(WORD_BYTES).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    places, open_terms, at, before = [], [], 0, 0
    for end, phrase in _matcher().iter(line):
        before += line.count(" ", at, end)  # words that end ahead of the match's last space
        at = end
        if phrase != TAG:
            places.append({"phrase": phrase, "word": before - phrase.count(" ") - 1, "label": NOTICES[phrase]})
            open_terms.append(NOTICES[phrase] in OPEN)
        else:
            open_terms.append(None)
    labels, tags = {p["label"] for p in places}, []
    if None in open_terms:
        for tag in TAG_START.finditer(text):
            found = leading_expression(text, tag.end())
            if (value := evaluate(found)) is not None:
                tags.append(found)
                labels |= value[0]
                open_terms.append(value[1])
    terms = [t for t in open_terms if t is not None]
    # A tag is nearly certain, a notice phrase less so; several of them add up.
    doubt = 0.05 ** len(tags) * 0.2 ** len(places)
    return {"n_words": len(words), "places": places, "expressions": tags, "labels": sorted(labels),
            "open": all(terms) if terms else None, "score": 1.0 - doubt}


SCAN_TYPE = pa.struct([
    ("n_words", pa.int64()),
    ("places", pa.list_(pa.struct([("phrase", pa.string()), ("word", pa.int64()), ("label", pa.string())]))),
    ("expressions", pa.list_(pa.string())), ("labels", pa.list_(pa.string())), ("open", pa.bool_()), ("score", pa.float64()),
])


def licence_scan(text: Column) -> Column:
    """Licence notices in a text column, as a struct.

    ``n_words``; ``places`` (each notice phrase with its first word's number, from 0, and its label);
    ``expressions`` behind identifier tags; ``labels`` (distinct, sorted); ``open`` (whether every notice and
    expression allows open reuse; null without any); ``score`` (0 to 1, how sure it is that a licence is named).
    A null text counts as empty. An expression ends where the text behind it can't continue it; a tag without a
    well-formed one is ignored.
    """
    kind = ("n_words long, places array<struct<phrase: string, word: bigint, label: string>>, "
            "expressions array<string>, labels array<string>, open boolean, score double")
    return F.arrow_udf(lambda texts: pa.array([scan(t) for t in texts.to_pylist()], SCAN_TYPE), kind)(text)
