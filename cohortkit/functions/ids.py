"""Identifier coercion for hand-typed patient numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortkit.functions.text import strip_unicode

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def coerce_id(c, trimmed: bool = False) -> Column:
    """Read trimmed text as a decimal number and round it half to even into a BIGINT.

    ``12.0`` is 12, ``2.5`` is 2 and ``3.5`` is 4; text that is not a number, and numbers outside the
    BIGINT range, give NULL. The value goes through DECIMAL so that long ids keep every digit. Pass
    ``trimmed`` when the text has already lost its surrounding whitespace.
    """
    col = F.col(c) if isinstance(c, str) else c
    s = col if trimmed else strip_unicode(col)
    as_decimal = s.try_cast("decimal(38,18)")
    return F.when(s.rlike(_DECIMAL), F.bround(as_decimal, 0).try_cast("bigint"))
