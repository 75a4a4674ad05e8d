"""Date and time expressions: lenient parsing, calendar arithmetic and whole elapsed units."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortkit.functions.text import strip_unicode

# Accepted hand-typed date forms and their rewrite to year-month-day. Two-digit years 00-29 are 20xx and
# 30-99 are 19xx; the ISO form has two digits for month and day and may carry a real time of day, which is dropped.
DAYFIRST_FORMS = (
    (r"^(\d{1,2})/(\d{1,2})/([0-2]\d)$", "20$3-$2-$1"),
    (r"^(\d{1,2})/(\d{1,2})/([3-9]\d)$", "19$3-$2-$1"),
    (r"^(\d{1,2})/(\d{1,2})/(\d{4})$", "$3-$2-$1"),
    (r"^(\d{1,2})-(\d{1,2})-(\d{4})$", "$3-$2-$1"),
    (r"^(\d{4})-(\d{2})-(\d{2})(?:[ T](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?)?$", "$1-$2-$3"),
)
_ANY_DAYFIRST_FORM = "|".join(f"(?:{pattern})" for pattern, _ in DAYFIRST_FORMS)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value: datetime) -> Column:
    """A wall-clock timestamp literal (TIMESTAMP_NTZ), never shifted by a session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def date_lit(value: date) -> Column:
    return F.lit(value.strftime("%Y-%m-%d")).cast("date")


def _checked_date(y: Column, m: Column, d: Column) -> Column:
    """Build a date from parts, NULL when the parts name no real day (31 February)."""
    text = F.format_string("%04d-%02d-%02d", y, m, d)
    return F.try_to_date(text, "yyyy-MM-dd")


def parse_dayfirst_date(c, trimmed: bool = False) -> Column:
    """Parse a hand-typed day-first date.

    Accepts d/m/yy and d/m/yyyy (years 30-99 are 19xx, 00-29 are 20xx), d-m-yyyy and yyyy-mm-dd with an
    optional time, which is dropped. Blank text, impossible dates, three-digit years and anything else
    give NULL. Each accepted form is rewritten to year-month-day and parsed once; pass ``trimmed`` when
    the text has already lost its surrounding whitespace.
    """
    s = _col(c) if trimmed else strip_unicode(c)
    ymd = s
    for pattern, rewrite in DAYFIRST_FORMS:
        ymd = F.regexp_replace(ymd, pattern, rewrite)
    return F.when(s.rlike(_ANY_DAYFIRST_FORM), F.try_to_date(ymd, "yyyy-M-d"))


def parse_iso_prefix(c) -> Column:
    """The first 10 characters read as yyyy-MM-dd; NULL when they are not a real date."""
    return F.try_to_date(F.substring(_col(c), 1, 10), "yyyy-MM-dd")


def parse_dotted_date(c) -> Column:
    """day.month.year with one- or two-digit day and month and a four-digit year; otherwise NULL."""
    pattern = r"^(\d{1,2})\.(\d{1,2})\.(\d{4})$"
    s = _col(c)
    return F.when(
        F.coalesce(s.rlike(pattern), F.lit(False)),
        _checked_date(F.regexp_extract(s, pattern, 3).try_cast("int"),
                      F.regexp_extract(s, pattern, 2).try_cast("int"),
                      F.regexp_extract(s, pattern, 1).try_cast("int")),
    )


_UNIT_MICROS = {"SECOND": 1_000_000, "MINUTE": 60_000_000, "HOUR": 3_600_000_000, "DAY": 86_400_000_000}


def wall_clock_micros(c) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock timestamp, read from its own fields.

    Built from the date and the time-of-day fields, so no session time zone is involved: a TIMESTAMP_NTZ
    on a daylight-saving change day is measured as written.
    """
    t = _col(c)
    return (
        F.unix_date(F.to_date(t)).cast("long") * _UNIT_MICROS["DAY"]
        + F.hour(t).cast("long") * _UNIT_MICROS["HOUR"]
        + F.minute(t).cast("long") * _UNIT_MICROS["MINUTE"]
        + (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("long")
    )


def whole_units(unit: str, start, end) -> Column:
    """Signed whole ``unit`` (SECOND, MINUTE, HOUR or DAY of 24 hours) from start to end, truncated toward
    zero: 5:59 is 5 minutes, -2:00 is -2, and 23:00 to 01:00 is 0 days."""
    size = _UNIT_MICROS[unit.upper()]
    diff = wall_clock_micros(end) - wall_clock_micros(start)
    return ((diff - diff % size) / size).cast("long")


def age_years(birth, at) -> Column:
    """Completed years of age at ``at``: the year difference, less one before the birthday."""
    b, t = _col(birth), _col(at)
    before_birthday = (F.month(t) < F.month(b)) | ((F.month(t) == F.month(b)) & (F.dayofmonth(t) < F.dayofmonth(b)))
    return (F.year(t) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def day_offset(start, end) -> Column:
    """Signed calendar days from ``start`` to ``end`` (end minus start)."""
    return F.datediff(_col(end).cast("date"), _col(start).cast("date")).cast("int")


def time_of_day(c) -> Column:
    """Wall-clock time of a timestamp as HH:mm:ss text, read from its fields (no time-zone shift)."""
    t = _col(c)
    return F.when(t.isNotNull(), F.format_string("%02d:%02d:%02d", F.hour(t), F.minute(t), F.second(t)))


def split_wall_clock_text(c) -> tuple[Column, Column]:
    """Local date and HH:mm:ss time of an ISO timestamp written as text, offset ignored (no zone shift).

    ``2024-07-01T00:30:00+02:00`` gives 2024-07-01 and ``00:30:00``; text shorter than 19 characters
    (a bare date) gives its date and a NULL time.
    """
    t = _col(c)
    return parse_iso_prefix(t), F.when(F.length(t) >= 19, F.substring(t, 12, 8))


def month_start(c) -> Column:
    """First day of the month of a date or timestamp, as a DATE."""
    return F.trunc(_col(c).cast("date"), "month")

