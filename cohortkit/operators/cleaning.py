"""Cleaning of hand-kept cohort sheets and the cohort built from them.

Every step is a column expression or one aggregate. The only eager step is the search for empty
columns, which collects a single row of counts.
"""

from __future__ import annotations

import re
import unicodedata
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cohortkit.functions.dates import parse_dayfirst_date
from cohortkit.functions.ids import coerce_id
from cohortkit.functions.text import blank_to_null, strip_unicode
from cohortkit.schemas import struct_of


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename columns to plain words joined by ``_``; a name that is taken gets the next free number.

    Accented letters and signs that stand for letters become plain ones (``Nº`` is ``no``), punctuation and anything
    else outside ASCII is deleted, and a name of which nothing is left becomes ``column``.
    """
    names: list[str] = []
    for header in df.columns:
        letters = (ch for ch in unicodedata.normalize("NFKD", header) if ch.isascii())
        plain = "".join(ch for ch in letters if ch.isalnum() or ch.isspace() or ch == "_")
        name = re.sub(r"[\s_]+", "_", plain.strip().lower()) or "column"
        numbered = (f"{name}_{n}" for n in count(2))
        names.append(name if name not in names else next(c for c in numbered if c not in names))
    return df.toDF(*names)


def empty_columns(df: DataFrame) -> list[str]:
    """Columns that are NULL in every row, found with one aggregate over the table."""
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)]).first()
    return [c for i, c in enumerate(df.columns) if counts[f"c{i}"] == 0]


def drop_empty_columns(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Drop the columns NULL in every row; also return their names."""
    dropped = empty_columns(df)
    return df.drop(*dropped), dropped


def drop_empty_rows(df: DataFrame, ignore: tuple[str, ...] = ()) -> DataFrame:
    """Drop rows whose cells, other than ``ignore``, are all NULL (whitespace counts as a value)."""
    cols = [F.col(f"`{c}`") for c in df.columns if c not in ignore]
    return df.where(F.coalesce(*cols).isNotNull()) if cols else df


def trim_strings(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Strip surrounding Unicode whitespace from text columns."""
    targets = set(cols) if cols is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, StringType)
    }
    return df.select(*[strip_unicode(c).alias(c) if c in targets else F.col(f"`{c}`") for c in df.columns])


def clean_cohort(
    sheet: DataFrame,
    id_col: str = "sap",
    date_cols: tuple[str, ...] = ("date_of_birth", "data_donacio"),
    order_col: str = "fila",
) -> tuple[DataFrame, list[str]]:
    """Clean a raw cohort sheet: empty columns, empty rows, trimming, id and dates, in that order.

    Empty rows are judged before trimming, so a row of spaces stays (as empty strings). Returns the
    cleaned frame and the names of the columns dropped as empty.
    """
    df, dropped = drop_empty_columns(sheet)
    df = drop_empty_rows(df, ignore=(order_col,))
    df = trim_strings(df)
    out = []
    for c in df.columns:
        if c == id_col:
            out.append(coerce_id(c, trimmed=True).alias(c))
        elif c in date_cols:
            out.append(parse_dayfirst_date(c, trimmed=True).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out), dropped


def prepare_cohort(
    cleaned: DataFrame,
    id_col: str = "sap",
    label_col: str = "status",
    order_col: str = "fila",
    keep: tuple[str, ...] = ("date_of_birth",),
) -> DataFrame:
    """Status cohort: rows with an id, trimmed label (blank is NULL), first row per id in sheet order.

    The first row is chosen with ``min`` over a struct led by the order column, an aggregate that Spark
    combines map-side, so an id repeated on many rows does not gather them into one task.
    """
    rows = cleaned.where(F.col(id_col).isNotNull()).select(
        F.col(id_col), F.col(order_col), blank_to_null(label_col).alias(label_col), *[F.col(k) for k in keep]
    )
    first = rows.groupBy(id_col).agg(F.min(F.struct(order_col, label_col, *keep)).alias("_first"))
    return first.select(
        F.col(id_col),
        F.col(f"_first.{label_col}").alias(label_col),
        *[F.col(f"_first.{k}").alias(k) for k in keep],
        F.col(f"_first.{order_col}").alias(order_col),
    )


def duplicate_ids(cleaned: DataFrame, id_col: str = "sap", label_col: str = "status") -> DataFrame:
    """Ids that occur on more than one row: rows, surplus rows and distinct non-NULL labels."""
    return (
        cleaned.where(F.col(id_col).isNotNull())
        .groupBy(id_col)
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(label_col).alias("statuses"))
        .where(F.col("rows") > 1)
        .select(id_col, "rows", (F.col("rows") - 1).alias("surplus"), "statuses")
    )


def duplicate_count(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row: surplus rows over the key set (rows minus distinct keys)."""
    key = F.struct(*keys)
    return df.agg((F.count(F.lit(1)) - F.countDistinct(key)).alias("surplus"))


def profile_table(df: DataFrame, ignore_for_rows: tuple[str, ...] = ()) -> DataFrame:
    """Which columns hold values, without showing any value.

    ``filled`` counts cells that are not NULL and not blank after trimming; ``nonempty_rows`` counts rows
    with at least one such cell outside ``ignore_for_rows``. One aggregate, then an unpivot.
    """
    def filled(c: str):
        return F.col(f"`{c}`").isNotNull() & (strip_unicode(F.col(f"`{c}`").cast("string")) != "")

    row_cols = [c for c in df.columns if c not in ignore_for_rows]
    any_filled = F.lit(False)
    for c in row_cols:
        any_filled = any_filled | filled(c)
    aggs = [F.count(F.when(filled(c), 1)).alias(f"c{i}") for i, c in enumerate(df.columns)]
    aggs.append(F.count(F.when(any_filled, 1)).alias("nonempty_rows"))
    wide = df.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("filled")) for i, c in enumerate(df.columns)
    ])).alias("p")
    return wide.select(stack, "nonempty_rows").select(
        F.col("p.column_name").alias("column_name"),
        F.col("p.filled").alias("filled"),
        (F.col("p.filled") > 0).alias("populated"),
        F.col("nonempty_rows"),
    )


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per value (NULL as its own value), ranked most frequent first, ties by value, NULL last."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.desc("n"), F.asc_nulls_last(col))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def conform_columns(df: DataFrame, layout: str, renames: dict[str, str] | None = None) -> DataFrame:
    """Rename, order and type columns to a fixed layout (a DDL column list); absent columns become NULL.

    An empty result keeps the layout's columns, and a column missing from the input is filled with a
    typed NULL rather than failing.
    """
    renamed = df.withColumnsRenamed({k: v for k, v in (renames or {}).items() if k in df.columns})
    cols = []
    for field in struct_of(layout).fields:
        if field.name in renamed.columns:
            cols.append(F.col(f"`{field.name}`").cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return renamed.select(*cols)


def rename_identifiers(df: DataFrame, to_record_numbers: bool = True) -> DataFrame:
    """Switch key names between the two warehouse schemas: patient_ref/episode_ref and nhc/episode_sap."""
    mapping = {"patient_ref": "nhc", "episode_ref": "episode_sap"}
    if not to_record_numbers:
        mapping = {v: k for k, v in mapping.items()}
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})
