"""Jobs over the corpus tables: each takes (spark, data_dir) and returns its whole result.

They read whole tables, run one operator with production settings and derive compact columns
(counts, checksums, labels) from its output.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm import (
    decontamination,
    exact_copies,
    language,
    licenses,
    line_dedup,
    near_duplicates,
    near_vectors,
    packing,
    quality,
    resampling,
    samples,
    toxicity,
    vector_codes,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _fold(column: str, folds: int) -> Column:
    """A stable fold number from the id's decimal text."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def _joined(labels: Column) -> Column:
    """Distinct labels in order, with commas between."""
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the language column of folds 1 to 4 of 5.

    Fold 0 is held out, so accuracy can be measured there.
    """
    docs = _table(spark, data_dir, "documents")
    profiles = language.fit_profiles(docs.where(_fold("doc_id", 5) != 0))
    found = language.predict_languages(docs, profiles)
    return found.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and license wording of every document.

    The score is 1 if a template accepts part of the text, 0.5 if a license is only named.
    """
    found = licenses.scan_licenses(_table(spark, data_dir, "documents"))
    named, worded = F.col("mentions.label"), F.col("matches.label")
    return found.select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.first").alias("first_word"),
        F.array_max("mentions.first").alias("last_word"),
        _joined(named).alias("base_labels"),
        _joined(F.concat(named, worded)).alias("labels"),
        F.when(F.size("matches") > 0, 1.0).when(F.size("mentions") > 0, 0.5).otherwise(0.0).alias("score"),
    )


# Ratings per grade that the quality model is fitted on, at most.
RATINGS_PER_GRADE = 2000


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """A quality model of three grades: poor, good but toxic, and good, from the label table."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    graded = _table(spark, data_dir, "labels").select("doc_id", grade.alias("label"))
    return quality.fit_quality(samples.labelled_sample(_table(spark, data_dir, "documents"), graded, RATINGS_PER_GRADE), grades=3)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document, its chance to be better than poor, and whether it is kept."""
    return quality.rate_quality(_table(spark, data_dir, "documents"), quality_model(spark, data_dir))


# Training texts of each label for the toxicity network, at most.
TOXICITY_SAMPLE = 2000


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is toxic, learned from the labels of three folds of four.

    Fold 2 is held out, so the scores can be tested there.
    """
    docs = _table(spark, data_dir, "documents")
    known = _table(spark, data_dir, "labels").where(_fold("doc_id", 4) != 2).select("doc_id", F.col("toxic").alias("label"))
    share = known.agg(F.avg("label")).first()[0] or 0.0
    model = toxicity.fit_toxicity(samples.labelled_sample(docs, known, TOXICITY_SAMPLE), share)
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences, with a checksum of its ids.

    The tokenizer file is looked up in the folder that the environment variable TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer, end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 of 100 of their five-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), percent=85)


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.93, and each one's number of links."""
    return near_vectors.near_vectors(_table(spark, data_dir, "embeddings"), cosine=0.93)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item and how much of it agrees."""
    return decontamination.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document or line already has, word for word or nearly."""
    kept = line_dedup.dedup_lines(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "text", F.size(F.split("text", "\n")).alias("n_lines"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A draw of 5 of 100 documents whose words look like those of the benchmark, with every document's weight."""
    return resampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts; the one with the largest id stays."""
    found = exact_copies.exact_copies(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def coded_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """An eight-part code for every embedding, its error, and that of all embeddings of its label."""
    codes, books = vector_codes.encode_vectors(_table(spark, data_dir, "embeddings"))
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum(F.col("error").cast("decimal(38,0)")).cast("bigint").alias("label_error"))
    digits = F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error", F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256")
    )
