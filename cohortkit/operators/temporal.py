"""Temporal filters and joins: periods, open intervals, anchor windows and per-label year windows.

Every join here has an equality on the patient key plus a range condition, so Spark plans a hash or
sort-merge join on the key with the range as a residual filter, never a nested loop.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.codesets import AS_OF
from cohortkit.functions.dates import ntz, wall_clock_micros


def effective_end(end_col: str = "end_date", as_of: datetime = AS_OF) -> Column:
    """The end of an interval, with a missing (still open) end replaced by ``as_of``."""
    return F.coalesce(F.col(end_col), ntz(as_of))


def half_open(col: str, lo: datetime, hi: datetime) -> Column:
    """``lo <= col < hi`` on the raw column, so the bounds reach the Parquet scan."""
    return (F.col(col) >= ntz(lo)) & (F.col(col) < ntz(hi))


def overlapping(start: str, end: str, lo: datetime, hi: datetime, as_of: datetime = AS_OF) -> Column:
    """Intervals of positive length touching ``[lo, hi]``; an open end runs to ``as_of``."""
    eff = effective_end(end, as_of)
    return (F.col(start) <= ntz(hi)) & (eff >= ntz(lo)) & (eff > F.col(start))


def trailing_days(col: str, days: int, as_of: datetime = AS_OF) -> Column:
    """Rows at or after midnight ``days`` days before the date of ``as_of``; no upper bound."""
    since = datetime.combine(as_of.date() - timedelta(days=days), datetime.min.time())
    return F.col(col) >= ntz(since)


def year_bounds(first_year: int, last_year: int) -> tuple[datetime, datetime]:
    """Half-open bounds covering an inclusive range of calendar years."""
    return datetime(first_year, 1, 1), datetime(last_year + 1, 1, 1)


def window_table(spark, windows: dict[str, tuple[int, int]], label_col: str) -> DataFrame:
    """A small table of (label, window start, window end) from inclusive year windows.

    Built from literals, so Spark knows its size and the plans that use it keep their size estimates.
    """
    rows = [
        F.struct(F.lit(label).alias(label_col), ntz(year_bounds(lo, hi)[0]).alias("_win_lo"),
                 ntz(year_bounds(lo, hi)[1]).alias("_win_hi"))
        for label, (lo, hi) in windows.items()
    ]
    return spark.range(1).select(F.inline(F.array(*rows)))


def label_window_join(
    cohort: DataFrame,
    events: DataFrame,
    windows: dict[str, tuple[int, int]],
    label_col: str,
    id_col: str,
    event_key: str,
    time_col: str,
) -> DataFrame:
    """Left-join each cohort member to the events inside its label's year window.

    Members whose label has no window are dropped; members with no event keep one row with NULL event
    columns. The window test is part of the join condition, so it never removes a member. The window
    table has one row per label, a size fixed by the parameters, so it is broadcast. Events are read
    once: cut to the union of all windows with literal bounds that reach the scan, then reduced to the
    cohort's patients with a semi join (which Spark may broadcast the cohort's keys into), so the LEFT
    join only meets the cohort's own events.
    """
    spark = cohort.sparkSession
    wins = F.broadcast(window_table(spark, windows, label_col))
    members = cohort.join(wins, label_col, "inner")
    lo = min(year_bounds(a, b)[0] for a, b in windows.values())
    hi = max(year_bounds(a, b)[1] for a, b in windows.values())
    keys = members.select(F.col(id_col).alias(event_key)).distinct()
    ev = events.where(half_open(time_col, lo, hi)).join(keys, event_key, "left_semi")
    cond = (
        (members[id_col] == ev[event_key])
        & (ev[time_col] >= members["_win_lo"])
        & (ev[time_col] < members["_win_hi"])
    )
    return members.join(ev, cond, "left").drop("_win_lo", "_win_hi")


def anchor_bounds(anchor_col: str, months_before: int, months_after: int) -> tuple[Column, Column]:
    """Midnight of anchor minus ``months_before`` and midnight after the day of anchor plus ``months_after``.

    Month shifts clamp to the month end (2024-08-31 minus 6 months is 2024-02-29); the months are added
    before the extra day.
    """
    anchor = F.col(anchor_col).cast("date")
    lo = F.add_months(anchor, -months_before).cast("timestamp_ntz")
    hi = F.date_add(F.add_months(anchor, months_after), 1).cast("timestamp_ntz")
    return lo, hi


def anchor_window_join(
    cases: DataFrame,
    events: DataFrame,
    anchor_col: str,
    id_col: str,
    event_key: str,
    time_col: str,
    months_before: int = 6,
    months_after: int = 6,
    prefilter_bounds: bool = True,
) -> DataFrame:
    """Inner band join of cases to their patient's events around each case's anchor date.

    With ``prefilter_bounds`` the overall window of all cases is computed first (a one-row aggregate)
    and applied to the events as literal bounds, so the scan skips row groups outside every window. The
    result is the same either way.
    """
    lo, hi = anchor_bounds(anchor_col, months_before, months_after)
    c = cases.withColumn("_lo", lo).withColumn("_hi", hi)
    ev = events
    if prefilter_bounds:
        bounds = c.agg(F.min("_lo").alias("lo"), F.max("_hi").alias("hi")).first()
        if bounds["lo"] is None:
            ev = ev.where(F.lit(False))
        else:
            ev = ev.where(half_open(time_col, bounds["lo"], bounds["hi"]))
    cond = (c[id_col] == ev[event_key]) & (ev[time_col] >= c["_lo"]) & (ev[time_col] < c["_hi"])
    return c.join(ev, cond, "inner").drop("_lo", "_hi")


def interval_exists_join(
    intervals: DataFrame, points: DataFrame, keys: list[str], time_col: str, start: str, end: str
) -> DataFrame:
    """Intervals holding at least one point of the same keys, both ends inclusive.

    A semi join with the range in its condition: an interval with many points is kept once, with no
    fan-out and no DISTINCT afterwards.
    """
    p = points.select(*[F.col(k).alias(f"_p_{k}") for k in keys], F.col(time_col).alias("_p_t"))
    cond = None
    for k in keys:
        term = intervals[k] == p[f"_p_{k}"]
        cond = term if cond is None else cond & term
    cond = cond & (p["_p_t"] >= intervals[start]) & (p["_p_t"] <= intervals[end])
    return intervals.join(p, cond, "left_semi")


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    time_col: str,
    start: str = "start_date",
    end: str = "end_date",
    as_of: datetime = AS_OF,
    how: str = "inner",
    bucket_unit: str = "month",
) -> DataFrame:
    """Attach point events to the intervals ``[start, end)`` of the same key; an open end runs to ``as_of``.

    The join key is the patient key plus a calendar bucket (``month`` by default, or ``year``, computed
    on dates so no time zone is involved): each interval is
    repeated once per bucket it spans and each point falls in one bucket, so a key with very many
    intervals and points is compared bucket by bucket instead of all points against all intervals. Every
    containing interval shares the point's bucket, so no match is lost, none is repeated, and an
    unmatched point of a left join keeps a single row. ``points`` and ``intervals`` must not share column
    names other than ``key``; the key is kept once.
    """
    eff = F.coalesce(F.col(end), ntz(as_of))
    first = F.trunc(F.col(start).cast("date"), bucket_unit)
    last = F.trunc(eff.cast("date"), bucket_unit)
    buckets = F.when(eff > F.col(start), F.sequence(first, last, F.expr(f"INTERVAL 1 {bucket_unit.upper()}")))
    iv = intervals.withColumnRenamed(key, "_iv_key").withColumn("_iv_bucket", F.explode_outer(buckets))
    iv = iv.where(F.col("_iv_bucket").isNotNull())
    pts = points.withColumn("_pt_bucket", F.trunc(F.col(time_col).cast("date"), bucket_unit))
    cond = (
        (pts[key] == iv["_iv_key"])
        & (pts["_pt_bucket"] == iv["_iv_bucket"])
        & (iv[start] <= pts[time_col])
        & (pts[time_col] < F.coalesce(iv[end], ntz(as_of)))
    )
    return pts.join(iv, cond, how).drop("_iv_key", "_iv_bucket", "_pt_bucket")


def lowest_before(df: DataFrame, key: str, time_col: str, value_col: str, spans: dict[str, timedelta]) -> DataFrame:
    """Add, for each named span, the key's lowest value at earlier times that lie at most that span before the row.

    Time is cut into periods as long as the longest span, and each row is also shown to the next period. So a key with
    a very long history is scanned period by period in different tasks, and every row still sees all it needs.
    """
    longest = max(spans.values()) // timedelta(microseconds=1)
    micros = wall_clock_micros(time_col)
    period = F.floor(micros / longest)
    rows = df.withColumn("_at", micros).withColumn("_shown", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("_period", period + F.col("_shown"))
    order = Window.partitionBy(key, "_period").orderBy("_at")
    lows = {name: F.min(value_col).over(order.rangeBetween(-(span // timedelta(microseconds=1)), -1)) for name, span in spans.items()}
    return rows.withColumns(lows).where("_shown = 0").drop("_at", "_shown", "_period")
