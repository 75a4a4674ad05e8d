"""Numbering rows within a group in a given order, without putting a whole group in one task.

A plain ``row_number() OVER (PARTITION BY g ORDER BY t)`` sorts each group inside a single task, so
one patient holding a large share of the rows becomes a straggler. Here the order's leading column is
cut into buckets (an hour, say): rows are numbered inside each (group, bucket), which spreads a
hot group over many tasks, and each bucket's offset is a running sum over the per-bucket counts, an
aggregate that Spark combines map-side and that has one row per bucket.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_groups(rows: DataFrame, per_group: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL, so rows whose group key is missing keep their group."""
    renamed = per_group.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys])
    return rows.join(renamed, same, how).drop(*[f"_of_{k}" for k in keys])


def number_within_groups(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    bucket: Column,
    out_col: str = "seq",
) -> DataFrame:
    """Add ``out_col``: 1, 2, ... per group in ``order_cols`` order.

    ``bucket`` must be monotone in the order (rows of a smaller bucket always sort first) and never
    NULL: map a NULL-last order's NULLs to a sentinel above every real bucket.
    """
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    prior = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(prior), F.lit(0))).drop("_n")
    inner = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
    numbered = b.withColumn("_rn", F.row_number().over(inner))
    joined = join_groups(numbered, offsets, [*group_cols, "_bucket"])
    return joined.select(*df.columns, (F.col("_offset") + F.col("_rn")).alias(out_col))


def number_in_order(df: DataFrame, order_cols: list[Column], path: str, out_col: str = "number") -> DataFrame:
    """Add ``out_col``: 1, 2, ... over the whole table in ``order_cols`` order.

    The table is sorted in ranges and written to ``path``; only the number of rows in each written part is summed up in
    one place.
    """
    place = F.monotonically_increasing_id()
    parts = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    parts = parts.select("*", F.shiftright(place, 33).alias("_part"), place.bitwiseAND((1 << 33) - 1).alias("_row"))
    parts.write.parquet(path)
    written = df.sparkSession.read.schema(parts.schema).parquet(path)
    ahead = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = written.groupBy("_part").agg(F.count("*").alias("_n")).select("_part", F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias("_start"))
    return written.join(F.broadcast(starts), "_part").select(*df.columns, (F.col("_start") + F.col("_row") + 1).alias(out_col))


# --- ordered scans split by time bucket -------------------------------------------------------------
#
# Each helper below computes, for every row, a function of the rows before it in its group's order (a
# running sum or maximum, a flag from the previous row and a count of flags). Rows carry a bucket column ``_b`` that is
# monotone in the order (the hour of the leading timestamp, ``hour_bucket``). The scan runs inside each
# (group, bucket), spreading a hot group over many tasks, and the part coming from earlier buckets is
# taken from per-bucket aggregates: one row per (group, bucket), scanned in bucket order per group.
# The order must be total (rows tied on every order column interchangeable): the helpers evaluate their
# input more than once, and Spark may order tied rows differently each time.

BUCKET_COL = "_b"

# Sentinel buckets for NULL timestamps, below and above every real hour.
_LOWEST_BUCKET = -(2**62)
_HIGHEST_BUCKET = 2**62


def hour_bucket(ts: str, nulls_last: bool = False) -> Column:
    """A scan bucket for the timestamp column ``ts``: whole hours since 1970-01-01.

    It is read from the timestamp's date and hour fields, so no time zone is involved, and it is
    monotone in ``ts``. NULL maps below every hour (where an ascending order puts NULLs, and a
    descending one puts them last), or above every hour with ``nulls_last``. A group's carry table has
    at most one row per hour, while a hot group's rows spread over one task per hour.
    """
    hours = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint") * 24 + F.hour(ts)
    return F.coalesce(hours, F.lit(_HIGHEST_BUCKET if nulls_last else _LOWEST_BUCKET))


_COMBINE = {
    "sum": lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)),
    "max": lambda a, b: F.greatest(a, b),
    "min": lambda a, b: F.least(a, b),
}
_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def running(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    value: Column,
    how: str,
    out: str,
    include_current: bool = True,
    range_on: str | None = None,
    descending: bool = False,
) -> DataFrame:
    """Add ``out``: the ``how`` (sum, max or min) of ``value`` over the group's rows up to this one.

    ``include_current`` False stops at the previous row. With ``range_on`` the frame is a RANGE over
    that column (rows tied on it are included together, as in SQL's default frame). ``descending`` scans
    buckets from the latest, for aggregates over the rows that follow in ascending order.
    """
    inner = Window.partitionBy(*group_cols, BUCKET_COL).orderBy(*order_cols)
    if range_on is not None:
        frame = Window.partitionBy(*group_cols, BUCKET_COL).orderBy(range_on).rangeBetween(
            Window.unboundedPreceding, Window.currentRow
        )
    else:
        frame = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow if include_current else -1)
    with_value = df.withColumn("_v", value)
    totals = with_value.groupBy(*group_cols, BUCKET_COL).agg(_AGG[how]("_v").alias("_t"))
    bucket_order = F.desc(BUCKET_COL) if descending else F.asc(BUCKET_COL)
    before = Window.partitionBy(*group_cols).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.withColumn("_before", _AGG[how]("_t").over(before)).drop("_t")
    scanned = with_value.withColumn("_within", _AGG[how]("_v").over(frame))
    joined = join_groups(scanned, carried, [*group_cols, BUCKET_COL])
    return joined.withColumn(out, _COMBINE[how](F.col("_within"), F.col("_before"))).drop("_v", "_within", "_before")


def chain_flags(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    order_key: Column,
    carry: str,
    needs: list[str],
    flag,
    out_flag: str,
    out_count: str,
    range_on: str | None = None,
) -> DataFrame:
    """Flag each row by comparing it with the previous row of its group, and count flags up to each row.

    ``flag(prev, get)`` returns a boolean from the previous row's ``carry`` value and this row's columns
    (``get(name)``; only the ``needs`` columns are available for a bucket's first row). The first row of
    a group is always flagged. ``out_count`` counts flags over the rows up to this one, or, with
    ``range_on``, over the rows whose ``range_on`` value is at most this one's (ties together).

    One pass: rows are flagged and counted inside each (group, bucket); a table with one row per
    (group, bucket) then carries the previous bucket's last ``carry`` value, flags each bucket's first
    row and sums the flags of earlier buckets, and is joined back once. Only that small table is
    scanned per group in bucket order.
    """
    inner = Window.partitionBy(*group_cols, BUCKET_COL).orderBy(*order_cols)
    if range_on is not None:
        counting = Window.partitionBy(*group_cols, BUCKET_COL).orderBy(range_on).rangeBetween(
            Window.unboundedPreceding, Window.currentRow
        )
    else:
        counting = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = df.withColumn("_rn", F.row_number().over(inner)).withColumn("_lag", F.lag(carry).over(inner))
    rows = rows.withColumn(
        "_inner_flag", F.when((F.col("_rn") > 1) & flag(F.col("_lag"), F.col), 1).otherwise(0)
    ).withColumn("_inner_count", F.sum("_inner_flag").over(counting))
    buckets = rows.groupBy(*group_cols, BUCKET_COL).agg(
        F.max_by(carry, order_key).alias("_last"),
        F.min_by(F.struct(*needs), order_key).alias("_first"),
        F.sum("_inner_flag").alias("_inner_total"),
    )
    by_bucket = Window.partitionBy(*group_cols).orderBy(BUCKET_COL)
    prev = F.lag("_last").over(by_bucket)
    buckets = buckets.withColumn("_prev", prev).withColumn(
        "_first_flag",
        F.when(F.col("_prev").isNull() | flag(F.col("_prev"), lambda name: F.col(f"_first.{name}")), 1).otherwise(0),
    )
    buckets = buckets.withColumn(
        "_offset",
        F.coalesce(
            F.sum(F.col("_first_flag") + F.col("_inner_total")).over(
                by_bucket.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select(*group_cols, BUCKET_COL, "_first_flag", "_offset")
    joined = join_groups(rows, buckets, [*group_cols, BUCKET_COL])
    return joined.withColumn(
        out_flag, F.when(F.col("_rn") == 1, F.col("_first_flag")).otherwise(F.col("_inner_flag")).cast("int")
    ).withColumn(
        out_count, (F.col("_offset") + F.col("_first_flag") + F.col("_inner_count")).cast("bigint")
    ).drop("_rn", "_lag", "_inner_flag", "_inner_count", "_first_flag", "_offset")
