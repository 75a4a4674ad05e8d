"""Streaming jobs fed table files one at a time, in two waves, with a restart and a replayed batch.

The final output tables must equal the batch results over the whole input.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import tempfile

from pyspark.sql import functions as F
from cohortkit.plans.notes_sql import LATEST_REPORT_VERSIONS_SQL
from cohortkit.sources.warehouse import read_table
from cohortkit.streaming import jobs
from cohortkit.schemas import table_schema
from tests.conftest import rows_of


def split_table(spark, sf001, table, parts, seed=7):
    """Write the table shuffled into ``parts`` files and return their paths in a scrambled order."""
    folder = tempfile.mkdtemp(prefix=f"split-{table}-")
    read_table(spark, sf001, table).orderBy(F.rand(seed)).repartition(parts).write.mode("overwrite").parquet(
        f"{folder}/all"
    )
    files = sorted(glob.glob(f"{folder}/all/*.parquet"))
    return files[::-1]


def feed(files, folder):
    for f in files:
        shutil.copy(f, folder)


def run_waves(start, files, root):
    """Feed half the files, run to the end, stop; feed the rest and run again on the same checkpoint."""
    incoming = f"{root}/incoming"
    os.makedirs(incoming)
    half = len(files) // 2
    feed(files[:half], incoming)
    start(incoming).awaitTermination()
    feed(files[half:], incoming)
    start(incoming).awaitTermination()


def drop_last_commit(checkpoint):
    """Forget the last committed micro-batch, as after a crash between the sink write and the commit."""
    commits = sorted(glob.glob(f"{checkpoint}/progress/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_lab_load_writes_each_distinct_row_once(spark, sf001):
    root = tempfile.mkdtemp(prefix="labs-stream-")
    files = split_table(spark, sf001, "labs", 4)

    def start(incoming):
        return jobs.start_incremental_lab_load(
            spark, incoming, f"{root}/out", f"{root}/ckpt", file_pattern="*.parquet", max_files_per_trigger=1
        )

    run_waves(start, files, root)
    drop_last_commit(f"{root}/ckpt")
    start(f"{root}/incoming").awaitTermination()
    got = spark.read.parquet(f"{root}/out")
    labs = read_table(spark, sf001, "labs")
    expected = labs.distinct().withColumn("year", F.year("extrac_date").cast("int"))
    assert rows_of(got.select(*expected.columns)) == rows_of(expected)
    folders = [d for d in os.listdir(f"{root}/out") if not d.startswith((".", "_"))]
    assert folders and all(d.startswith("year=") for d in folders)


def test_lab_load_tells_nearly_equal_rows_apart(spark, tmp_path):
    t = dt.datetime(2024, 5, 1, 8, 30, 0, 7)
    row = (1, 2, t, t, t, "U", 3, "LAB1", "Test", 1.5, None, "mg", "G")
    rows = [row, row, (*row[:2], t + dt.timedelta(microseconds=1), *row[3:]), (*row[:9], 0.0, *row[10:]), (*row[:9], -0.0, *row[10:]),
            (*row[:9], float("nan"), *row[10:]), (*row[:9], None, "mg", None, "G"), (*row[:9], None, None, "mg", "G"), (*row[:9], None, "", "mg", "G")]
    labs = spark.createDataFrame(rows, table_schema("labs"))
    labs.repartition(3).write.parquet(f"{tmp_path}/in")
    jobs.start_incremental_lab_load(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/chk", file_pattern="*.parquet", max_files_per_trigger=1
    ).awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/out").count() == labs.distinct().count() == 7


def test_vitals_stream_equals_batch(spark, sf001):
    from cohortkit.plans.clinical import attach_episode_by_time

    root = tempfile.mkdtemp(prefix="vitals-stream-")
    files = split_table(spark, sf001, "rc", 4)
    episodes = read_table(spark, sf001, "episodes")

    def start(incoming):
        return jobs.start_stream_vitals_to_episodes(
            spark, incoming, episodes, f"{root}/out", f"{root}/ckpt", file_pattern="*.parquet", max_files_per_trigger=1
        )

    run_waves(start, files, root)
    got = spark.read.parquet(f"{root}/out").drop("result_year")
    expected = attach_episode_by_time(spark, sf001)
    assert rows_of(got.select(*expected.columns)) == rows_of(expected)


def test_vitals_stream_reads_a_table_kept_as_a_folder(spark, sf0001, tmp_path):
    from cohortkit.plans.clinical import attach_episode_by_time

    for table in ("rc", "episodes"):
        read_table(spark, sf0001, table).repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    got = jobs.stream_vitals_to_episodes(spark, str(tmp_path))
    assert rows_of(got) == rows_of(attach_episode_by_time(spark, sf0001)) != []
