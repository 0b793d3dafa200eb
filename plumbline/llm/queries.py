"""Corpus jobs: each applies one operator with its production parameters to a whole table.

Every function takes a session and the folder that holds the tables as `<name>.parquet`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.llm import (centroids, decontamination, html_text, jaccard, licenses, line_chunks, pieces, preference, quality,
                           token_files, url_rules, warc)
from plumbline.llm.workers import table


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates and number of links of every document."""
    return jaccard.similar_texts(table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names or quotes, with their places."""
    return licenses.scan(table(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Web archives of all pages, written and read back."""
    return warc.archive_round_trip(table(spark, folder, "pages"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html_text.main_text(table(spark, folder, "pages"))


def unique_line_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the runs of lines that earlier documents contain."""
    return line_chunks.remove_repeated_chunks(table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    return url_rules.judge_pages(table(spark, folder, "pages"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items or edited copies of them."""
    return decontamination.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    return quality.judge(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents, written and read back."""
    return token_files.token_round_trip(
        table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Subword pieces of every document and the text they decode to."""
    return pieces.encode_and_decode(
        table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding, with a digest of its centroid."""
    found = centroids.cluster_vectors(table(spark, folder, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out, so their labels can tell how good the scores are."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    scores = preference.score(table(spark, folder, "documents"), table(spark, folder, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= preference.CUTOFF).cast("int").alias("predicted"))
