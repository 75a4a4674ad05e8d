"""From raw documents to training text in five stages, each writing what the next one reads.

Every stage takes ``(spark, docs, data_dir)``; ``docs`` has the columns of ``documents``: ``doc_id``, ``text``,
``lang``, ``source`` and ``n_chars``. Columns beyond these pass through. Null texts count as empty, so the first
stage drops them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.common import read_corpus
from cohortkit.llm.mixing import mix, taken_text
from cohortkit.llm.personal_data import mask_personal_data as without_personal_data
from cohortkit.llm.piece_encoding import round_trip
from cohortkit.llm.quality import fails_base, is_prose, text_quality
from cohortkit.llm.simhash import near_duplicates
from cohortkit.operators.connected import saved
from cohortkit.session import run_folder


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with another text and its length."""
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def _free_names(docs: DataFrame, *names: str) -> list[str]:
    """Names for columns of our own that ``docs`` doesn't have."""
    taken = {c.lower() for c in docs.columns}
    return [next(free for n in range(len(taken) + 1) if (free := f"{name}_{n}") not in taken) for name in names]


def keep_prose(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, unchanged."""
    [measures] = _free_names(docs, "measures")
    measured, q = docs.withColumn(measures, text_quality(F.col("text"))), F.col(measures)
    return measured.where(~fails_base(q) & is_prose(q, F.col("lang"))).drop(measures)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near duplicates: that with the smallest id, or any if none has an id."""
    # Ids can repeat or be missing, so each row gets a key of its own.
    key, first = _free_names(docs, "key", "first")
    keyed = saved(docs.withColumn(key, F.monotonically_increasing_id()), run_folder(spark, "distinct"), "keyed")
    groups = near_duplicates(keyed, id_col=key).select(F.col("id").alias(first), "component")
    named = groups.join(keyed.select(key, "doc_id"), F.col(key) == F.col(first))
    chosen = named.groupBy("component").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", first)).alias("least")).select(f"least.{first}")
    return keyed.join(chosen, F.col(key) == F.col(first), "left_semi").drop(key)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return _with_text(without_personal_data(docs), F.col("text"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document that the mixture takes from, with the words taken, twice where it takes them twice."""
    # Ids can repeat or be missing; id, text and a number among equal rows name a row, the same in every run.
    key, its_key, pieces = _free_names(docs, "key", "its_key", "pieces")
    version = F.xxhash64("text")
    copy = F.row_number().over(Window.partitionBy("doc_id", "source", version).orderBy(F.lit(0)))
    keyed = docs.withColumn(key, F.struct("doc_id", "source", version.alias("version"), copy.alias("copy")))
    keyed = saved(keyed, run_folder(spark, "mixed"), "keyed")
    taken = mix(keyed, id_col=key).pieces.groupBy(F.col("id").alias(its_key)).agg(F.collect_list(F.struct("round", "first_word", "words")).alias(pieces))
    taken = keyed.join(taken, F.col(key) == F.col(its_key))
    return _with_text(taken, taken_text(F.col("text"), F.col(pieces))).drop(key, its_key, pieces)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their piece ids; ``text`` is what the ids decode to."""
    [coded] = _free_names(docs, "coded")
    coded_docs = docs.withColumn(coded, round_trip(F.col("text"))).withColumn("text", F.col(coded)["decoded"])
    return coded_docs.select(*docs.columns, F.col(coded)["ids"].alias("piece_ids" if "piece_ids" not in docs.columns else _free_names(docs, "piece_ids")[0]))


STAGES = [
    ("quality rules", keep_prose),
    ("near duplicates", keep_one_of_each),
    ("personal data", mask_personal_data),
    ("source mixing", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    folder = run_folder(spark, "corpus")
    docs = read_corpus(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = saved(stage(spark, docs, data_dir), folder, str(number))
    return docs
