"""Structured Streaming jobs that keep output tables current as warehouse rows arrive.

Each job has a ``start_*`` function that starts the stream (any trigger) and returns the
``StreamingQuery``, and a function of ``(spark, data_dir)`` that runs the stream over the table files
present, waits for it, and returns the output table. Progress is checkpointed, and every sink is
idempotent per micro-batch, so a restart after a stop resumes without loss or duplicates.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, IntegerType

from cohortkit.codesets import AS_OF
from cohortkit.functions.dates import parse_iso_prefix
from cohortkit.operators.clinical import attach_episode_by_time
from cohortkit.operators.notes import latest_version_key
from cohortkit.operators.stays import movements_in_period, sessionize_stays, stay_metrics
from cohortkit.schemas import struct_of, table_schema
from cohortkit.session import run_folder
from cohortkit.sources.warehouse import read_table
from cohortkit.streaming.sinks import append_new_rows, merge_buckets, read_bucketed, read_touched


# State that grows with the table is kept on disk, not in memory.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ROW_DIGEST = "_digest"


def table_stream(
    spark: SparkSession, folder: str, table: str, file_pattern: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of one table arriving in ``folder``, with the table's declared schema.

    ``file_pattern`` selects the table's files among others in the folder (by default ``<table>.parquet``). What it selects
    may also be a folder of part files, as Spark writes a table.
    """
    reader = spark.readStream.schema(table_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The braces make any name a pattern, and a pattern may match nothing yet when the stream starts.
    return reader.parquet(f"{folder.rstrip('/')}/{{{file_pattern or f'{table}.parquet'}}}")


def _start(df: DataFrame, process, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(process).option("checkpointLocation", f"{checkpoint}/progress")
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


# --- labs -----------------------------------------------------------------------------------------


def start_incremental_lab_load(
    spark: SparkSession, folder: str, target: str, checkpoint: str, file_pattern: str | None = None,
    max_files_per_trigger: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Append arriving lab rows to a table partitioned by extraction year, each distinct row once.

    Late rows land in their extraction year's folder. A row loaded twice, in one batch or in two, is written once: the
    stream remembers a SHA-256 digest of every row it has let through, in a state store on the executors' disks that is
    saved with the checkpoint. So a batch reads nothing of the table, however large that has grown.
    """
    rows = table_stream(spark, folder, "labs", file_pattern, max_files_per_trigger).withColumn(
        "year", F.year("extrac_date").cast("int")
    )
    # Adding zero makes -0.0 and 0.0, which are equal, look the same.
    plain = [(F.col(f.name) + F.lit(0.0)).alias(f.name) if f.dataType == DoubleType() else F.col(f.name) for f in rows.schema]
    text = F.to_json(F.struct(*plain), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})  # by default microseconds are lost
    new = rows.withColumn(ROW_DIGEST, F.unhex(F.sha2(text, 256))).dropDuplicates([ROW_DIGEST]).drop(ROW_DIGEST)
    writer = new.writeStream.format("parquet").partitionBy("year").option("checkpointLocation", f"{checkpoint}/progress")
    usual = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKS_DB)
    try:
        return writer.trigger(**(trigger or {"availableNow": True})).start(target)
    finally:
        if usual is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, usual)


def incremental_lab_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lab table into a year-partitioned table and return what was written."""
    root = run_folder(spark, "incremental_lab_load")
    start_incremental_lab_load(spark, data_dir, f"{root}/labs", f"{root}/checkpoint").awaitTermination()
    return spark.read.schema(table_schema("labs").add("year", IntegerType())).parquet(f"{root}/labs")


# --- bedside records to episodes ------------------------------------------------------------------

VITALS_OUTPUT_DDL = (
    "patient_ref BIGINT, result_date TIMESTAMP_NTZ, rc_sap_ref STRING, result_num DOUBLE, result_txt STRING, "
    "episode_ref BIGINT, episode_type_ref STRING, result_year INT"
)


def start_stream_vitals_to_episodes(
    spark: SparkSession, folder: str, episodes: DataFrame, target: str, checkpoint: str,
    file_pattern: str | None = None, max_files_per_trigger: int | None = None, trigger: dict | None = None,
    as_of: datetime = AS_OF,
) -> StreamingQuery:
    """Place arriving bedside records in the episodes (a table) containing them, keeping orphans.

    Each batch is joined to the episode table by patient and time; the output keeps distinct rows,
    partitioned by the record's year, so a record arriving twice is stored once.
    """
    rc = table_stream(spark, folder, "rc", file_pattern, max_files_per_trigger)

    def process(batch: DataFrame, epoch_id: int) -> None:
        placed = attach_episode_by_time(episodes, batch, as_of).withColumn(
            "result_year", F.coalesce(F.year("result_date"), F.lit(0)).cast("int")
        )
        append_new_rows(placed, target, ["result_year"])

    return _start(rc, process, checkpoint, trigger)


def stream_vitals_to_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bedside records through the episode placement and return the output table."""
    root = run_folder(spark, "stream_vitals_to_episodes")
    start_stream_vitals_to_episodes(
        spark, data_dir, read_table(spark, data_dir, "episodes"), f"{root}/placed", f"{root}/checkpoint"
    ).awaitTermination()
    out = spark.read.schema(struct_of(VITALS_OUTPUT_DDL)).parquet(f"{root}/placed")
    return out.drop("result_year")


# --- ward stays -----------------------------------------------------------------------------------

WARD_STAY_DDL = (
    "patient_ref BIGINT, episode_ref BIGINT, stay_id BIGINT, ou_loc_ref STRING, admission_date TIMESTAMP_NTZ, "
    "discharge_date TIMESTAMP_NTZ, effective_discharge_date TIMESTAMP_NTZ, minutes_stay BIGINT, "
    "still_admitted STRING, num_movements BIGINT, num_units_visited BIGINT"
)


def start_streaming_ward_stays(
    spark: SparkSession, folder: str, target: str, checkpoint: str, units=("G7E", "G7W"),
    period=(datetime(2024, 1, 1), datetime(2024, 12, 31, 23, 59, 59)), year: int = 2024,
    file_pattern: str | None = None, max_files_per_trigger: int | None = None, trigger: dict | None = None,
    as_of: datetime = AS_OF, bucket_rows: int = 500_000,
) -> StreamingQuery:
    """Keep the ward-stay table equal to the batch stay metrics while movements arrive in any order.

    Each batch's kept movements are merged into a table of their own, bucketed by episode and marked with
    their epoch (a replay replaces them). Stays are rebuilt for the episodes the batch touches, from all
    their stored movements (only the touched buckets are read), and
    merged into the output keyed by episode: a late movement may merge, split or extend stays already
    written, and an episode's old stays are replaced as a whole.
    """
    moves = movements_in_period(table_stream(spark, folder, "movements", file_pattern, max_files_per_trigger),
                                period[0], period[1], as_of, units).where(F.col("place_ref").isNotNull())
    store = f"{checkpoint}/movements"
    movement_schema = table_schema("movements")
    stored_schema = table_schema("movements").add("epoch", "long")
    stay_schema = struct_of(WARD_STAY_DDL)

    def process(batch: DataFrame, epoch_id: int) -> None:
        arrived = batch.select(*movement_schema.fieldNames(), F.lit(epoch_id).cast("long").alias("epoch"))
        touched = batch.select("episode_ref").distinct()
        merge_buckets(spark, store, stored_schema, ["episode_ref"], touched,
                      lambda current: current.where(F.col("epoch") != epoch_id).unionByName(arrived),
                      f"{checkpoint}/staged_movements", epoch_id, bucket_rows)
        stored = read_touched(spark, store, stored_schema, ["episode_ref"], touched).drop("epoch")
        mine = stored.join(touched, "episode_ref", "left_semi")
        stays = stay_metrics(sessionize_stays(mine, units, period[0], period[1], as_of), year, units)
        fresh = stays.select(*stay_schema.fieldNames())

        def combine(current: DataFrame) -> DataFrame:
            return current.join(touched, "episode_ref", "left_anti").unionByName(fresh)

        merge_buckets(spark, target, stay_schema, ["episode_ref"], touched, combine, f"{checkpoint}/staging", epoch_id, bucket_rows)

    return _start(moves, process, checkpoint, trigger)


def streaming_ward_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the movements into the ward-stay table and return it."""
    root = run_folder(spark, "streaming_ward_stays")
    start_streaming_ward_stays(spark, data_dir, f"{root}/stays", f"{root}/checkpoint").awaitTermination()
    return read_bucketed(spark, f"{root}/stays", struct_of(WARD_STAY_DDL))


# --- latest report versions -----------------------------------------------------------------------

REPORT_VERSION_DDL = (
    "id STRING, version STRING, creation_date DATE, type STRING, patient_ref STRING, episode_ref STRING"
)


def latest_rows(rows: DataFrame) -> DataFrame:
    """One row per id: the highest integer version, non-integers lowest, ties to the larger text."""
    cols = ["id", "version", "creation_date", "type", "patient_ref", "episode_ref"]
    best = rows.groupBy("id").agg(F.max_by(F.struct(*cols), latest_version_key()).alias("_r"))
    return best.select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def start_report_version_upsert(
    spark: SparkSession, folder: str, target: str, checkpoint: str, file_pattern: str | None = None,
    max_files_per_trigger: int | None = None, trigger: dict | None = None, bucket_rows: int = 500_000,
) -> StreamingQuery:
    """Upsert arriving notes into a table holding each report's latest version, keyed by id.

    The merge keeps the later version whatever the arrival order, so an older version arriving late never
    replaces a newer one and repeats change nothing.
    """
    notes = table_stream(spark, folder, "clinical_reports", file_pattern, max_files_per_trigger).select(
        "id", "version", parse_iso_prefix("creation_date").alias("creation_date"), "type", "patient_ref", "episode_ref"
    )

    def process(batch: DataFrame, epoch_id: int) -> None:
        incoming = latest_rows(batch)

        def combine(current: DataFrame) -> DataFrame:
            return latest_rows(current.unionByName(incoming))

        merge_buckets(spark, target, struct_of(REPORT_VERSION_DDL), ["id"], incoming.select("id"), combine, f"{checkpoint}/staging", epoch_id, bucket_rows)

    return _start(notes, process, checkpoint, trigger)


def report_version_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the notes into the latest-version table and return it."""
    root = run_folder(spark, "report_version_upsert")
    start_report_version_upsert(spark, data_dir, f"{root}/latest", f"{root}/checkpoint").awaitTermination()
    return read_bucketed(spark, f"{root}/latest", struct_of(REPORT_VERSION_DDL))
