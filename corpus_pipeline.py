"""From raw documents to packed training sequences, in five stages.

Each stage works on all that the one before kept: poor texts go, repeated lines are taken out,
one document of each group of near-duplicates stays, documents that hold benchmark passages go,
and the rest is packed. Between stages the documents are a table in the cluster's shared folder,
so a lost executor repeats part of one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm import decontamination, line_dedup, near_duplicates, packing, quality, queries
from roadlake.session import run_dir

# Ids of documents to remove that are sent to every executor; more of them are joined by a shuffle.
BROADCAST_IDS = 500_000
# Words whose tokens a worker remembers. The stages before have filled the executors, so these are few.
REMEMBERED_WORDS = 250_000
# Documents that are handed to Python at once. Spark limits rows, not bytes, and both sides hold several copies of them.
BATCH_DOCUMENTS = 1_000


def _in_small_batches(spark: SparkSession) -> None:
    """Lower the session's limit on rows handed to Python at once, if it is higher."""
    limit = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(limit)) <= BATCH_DOCUMENTS:
        spark.conf.set(limit, BATCH_DOCUMENTS)


def _without(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """``docs`` whose ``doc_id`` is not among ``ids``, which are written once."""
    folder = run_dir(docs.sparkSession, name)
    ids.select("doc_id").distinct().write.parquet(folder)
    gone = docs.sparkSession.read.parquet(folder)
    return docs.join(F.broadcast(gone) if gone.count() <= BROADCAST_IDS else gone, "doc_id", "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely good than poor, by ratings of the label table."""
    _in_small_batches(spark)
    return docs.where(quality.reaching(queries.quality_model(spark, sf_dir), F.col("text")) >= 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that occur earlier; one that loses every line goes."""
    return line_dedup.dedup_lines(docs, keep_emptied=False).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 of 100 five-word shingles."""
    _in_small_batches(spark)
    return _without(docs, near_duplicates.near_duplicates(docs, percent=80).where("not kept"), "near-duplicates")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return _without(docs, decontamination.find_passages(docs, benchmark), "benchmark-leaks")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 4,096 tokens as pieces of documents with their token ids."""
    _in_small_batches(spark)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer, end_id=2, remembered=REMEMBERED_WORDS)


STAGES = [
    ("quality", keep_good),
    ("lines", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the document table; returns what the last one makes."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        folder = run_dir(spark, f"stage-{name}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return STAGES[-1][1](spark, docs, sf_dir)
