"""CSV and nested-JSON sources and sinks.

CSV options are spelled out because Spark's defaults differ from what a spreadsheet user expects:
quotes are doubled rather than backslash-escaped, and surrounding spaces are kept on write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from cohortkit.schemas import struct_of, table_schema
from cohortkit.session import run_folder

CSV_OPTIONS = {
    "header": "true",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
}

def read_csv(spark: SparkSession, path: str, schema: str, multi_line: bool = True) -> DataFrame:
    """Read a CSV file with a header and a declared schema (no inference: ``039`` stays text).

    ``multi_line`` allows quoted cells with line breaks; such files are read one file per task.
    """
    return (
        spark.read.schema(struct_of(schema))
        .options(**CSV_OPTIONS)
        .option("multiLine", "true" if multi_line else "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def write_csv(df: DataFrame, path: str, order_by: list[Column] | None = None) -> None:
    """Write ``df`` as CSV part files with a header and ISO dates, replacing what a previous run left at ``path``.

    With ``order_by`` the parts, read in name order, are sorted.
    """
    (df.orderBy(*order_by) if order_by else df).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_one_csv(df: DataFrame, path: str, order_by: list[Column]) -> None:
    """Write ``df`` as one sorted CSV file at ``path``, whatever its size.

    The rows are sorted and written in parallel; then the finished parts are joined, byte by byte, in name order.
    """
    spark = df.sparkSession
    folder = run_folder(spark, "csv_parts")
    df.orderBy(*order_by).write.options(**CSV_OPTIONS | {"header": "false"}).csv(f"{folder}/parts")
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    hadoop = jvm.org.apache.hadoop
    parts, target = hadoop.fs.Path(f"{folder}/parts"), hadoop.fs.Path(path)
    source = parts.getFileSystem(conf)
    out = target.getFileSystem(conf).create(target, True)
    try:
        out.write(bytearray((",".join(df.columns) + "\n").encode()))
        for name in sorted(f.getPath().toString() for f in source.listStatus(parts) if f.getPath().getName().startswith("part-")):
            part = source.open(hadoop.fs.Path(name))
            hadoop.io.IOUtils.copyBytes(part, out, 1 << 20, False)
            part.close()
    finally:
        out.close()


MALFORMED = "malformed_record"


def read_reports_json(
    spark: SparkSession, path: str, multi_line: bool = True, keep_malformed: bool = False
) -> DataFrame:
    """Read clinical notes from their nested JSON input format with the declared report schema.

    ``multi_line`` reads files holding a JSON array of report objects; set it off for JSON lines, which
    split across tasks. With ``keep_malformed`` a column of that name holds the text of records that can't be
    parsed; in an array that is all of the file from its start.
    """
    schema = table_schema("clinical_reports")
    if keep_malformed:
        schema = StructType([*schema.fields, StructField(MALFORMED, StringType())])
    return (
        spark.read.schema(schema).option("columnNameOfCorruptRecord", MALFORMED)
        .option("multiLine", "true" if multi_line else "false")
        .option("mode", "PERMISSIVE")
        .json(path)
    )


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet") -> None:
    """Write a table partitioned by ``partition_cols``, replacing only the partitions present in ``df``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .format(fmt)
        .save(path)
    )
