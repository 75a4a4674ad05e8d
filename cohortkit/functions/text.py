"""Text expressions: Unicode-aware trimming, note search predicates and snippets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode whitespace: (?U) makes \s the Unicode White_Space class (tabs, no-break
# spaces, ideographic spaces); \x1c-\x1f are the separator controls that Python's str.strip also removes.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c) -> Column:
    """Remove surrounding Unicode whitespace; ``trim`` alone removes only ASCII spaces."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def blank_to_null(c) -> Column:
    """Trim, and turn an empty result into NULL."""
    trimmed = strip_unicode(c)
    return F.when(trimmed == "", F.lit(None).cast("string")).otherwise(trimmed)


def search_text(c) -> Column:
    """The form of a note text that patterns are matched against: lower-cased, NULL read as empty."""
    return F.lower(F.coalesce(_col(c), F.lit("")))


def matches(c, pattern: str) -> Column:
    """Unanchored regular-expression search over the lower-cased text; never NULL."""
    return search_text(c).rlike(pattern)


def snippet(c, length: int = 1000) -> Column:
    """The first ``length`` characters of a text (NULL stays NULL)."""
    return F.substring(_col(c), 1, length)


def _any_of(tests: list[Column]) -> Column:
    cond = tests[0]
    for t in tests[1:]:
        cond = cond | t
    return cond


def contains_any(c, terms) -> Column:
    """Case-sensitive substring test against several terms; NULL text gives NULL, which no filter keeps.

    Left as plain ``contains`` tests so the filter reaches the Parquet scan.
    """
    return _any_of([_col(c).contains(t) for t in terms])


def starts_with_any(c, prefixes) -> Column:
    """Prefix test against several literal prefixes (a dot is a dot); NULL gives NULL, which no filter
    keeps. Plain ``startswith`` tests reach the Parquet scan as prefix filters."""
    return _any_of([_col(c).startswith(p) for p in prefixes])
