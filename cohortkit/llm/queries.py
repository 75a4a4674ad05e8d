"""The corpus operators applied to whole tables with production settings, each ``job(spark, data_dir)``."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.collocations import collocations
from cohortkit.llm.common import read_corpus
from cohortkit.llm.language_model import score_texts
from cohortkit.llm.licences import licence_scan
from cohortkit.llm.mixing import mix
from cohortkit.llm.neighbours import fit, nearest, usable
from cohortkit.llm.personal_data import KINDS, STRICT, find_personal_data
from cohortkit.llm.piece_encoding import round_trip
from cohortkit.llm.quality import fails_base, is_prose, text_quality
from cohortkit.llm.repeats import remove_repeats
from cohortkit.llm.simhash import near_duplicates
from cohortkit.llm.token_store import read_tokens, write_tokens
from cohortkit.llm.vector_codes import encode_vectors
from cohortkit.llm.warc import normalise_archives, read_archives, write_archives
from cohortkit.session import run_folder


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the piece vocabulary and decode it: token count and digests of ids and text."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", round_trip(F.col("text")).alias("pieces"))
    ids = F.concat_ws(",", F.col("pieces.ids").cast("array<string>"))
    return docs.select(
        "doc_id", F.size("pieces.ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2(F.col("pieces.decoded"), 256).alias("decoded_sha256"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents as grammar-compressed shards, then read every document back."""
    path = run_folder(spark, "tokens")
    write_tokens(read_corpus(spark, data_dir, "documents"), path)
    return read_tokens(spark, path).select(
        F.col("document_id").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, repetition and prose measures of every document, and whether it is kept."""
    q = F.col("q")
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "lang", text_quality(F.col("text")).alias("q"))
    failed = fails_base(q)
    return docs.select("doc_id", "q.*", failed.alias("base_failed"), (~failed & is_prose(q, F.col("lang"))).alias("kept"))


#: The notices that every scan must count; others only add labels.
MAIN_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document: places of the main ones, all labels and a score."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", licence_scan(F.col("text")).alias("found"))
    main = F.filter("found.places", lambda p: p["phrase"].isin(*MAIN_NOTICES))
    docs = docs.select("doc_id", "found", main.alias("main"))
    return docs.select(
        "doc_id", "found.n_words", F.size("main").cast("long").alias("n_base"),
        F.array_min(F.col("main.word")).alias("first_word"), F.array_max(F.col("main.word")).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("main.label")), ",").alias("base_labels"),
        F.array_join("found.labels", ",").alias("labels"), "found.score", "found.expressions", "found.open",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates it belongs to."""
    return near_duplicates(read_corpus(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur more than once."""
    return remove_repeats(read_corpus(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mixture of all sources by weight takes."""
    return mix(read_corpus(spark, data_dir, "documents")).documents.withColumnRenamed("id", "doc_id")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, normalise the archives, and read the records back through their index."""
    folder = run_folder(spark, "archives")
    write_archives(read_corpus(spark, data_dir, "pages"), f"{folder}/whole")
    normalise_archives(spark, f"{folder}/whole", f"{folder}/records")
    digest = F.when(F.col("payload").isNotNull(), F.sha2("payload", 256)).otherwise(F.col("digest"))
    return read_archives(spark, f"{folder}/records").select(
        F.col("id").alias("page_id"), F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        digest.alias("payload_digest"), F.col("type").alias("record_type"), "refers_to",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings, among all, of every embedding whose id is divisible by 20."""
    vectors = usable(read_corpus(spark, data_dir, "embeddings"))
    queries = vectors.where("id % 20 = 0")
    if vectors.isEmpty():
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return nearest(vectors, queries, fit(vectors)).withColumnRenamed("id", "vec_id")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the strict kinds, a digest of their places, and all spans."""
    found = find_personal_data(read_corpus(spark, data_dir, "documents"))
    names = F.array(*map(F.lit, KINDS))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")
    of_kind = lambda i: F.size(F.filter("base", lambda s: s["kind"] == i)).cast("long")
    counts = [of_kind(i).alias(f"n_{k}") for i, k in enumerate(KINDS[:STRICT])]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(written("base"), 256).alias("base_sha256"), written("spans").alias("spans"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 most closely tied phrases of each language."""
    return collocations(read_corpus(spark, data_dir, "documents")).withColumnRenamed("group", "lang")


def vector_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings, their errors alone and by label, and a digest of the codebooks."""
    codes, books = encode_vectors(read_corpus(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda total, d: total + d)
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    rows = codes.select(F.col("id").alias("vec_id"), code.alias("code"), error.alias("error"), "label")
    labels = rows.groupBy(F.col("label").alias("its_label")).agg(F.sum("error").alias("label_error"))
    return rows.join(labels, F.col("label").eqNullSafe(F.col("its_label"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document under a language model that learns from six sevenths of them."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    return score_texts(read_corpus(spark, data_dir, "documents"), ~held_out).select(
        F.col("id").alias("doc_id"), (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score",
    )
