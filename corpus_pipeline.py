"""From raw documents to subword pieces: a training corpus in five stages.

Each stage takes the documents that the one before it kept. `run` writes every stage's result as
Parquet in the shared folder and reads it again, so a lost executor repeats one stage at most. Every row
is judged by its own text, also where rows share a doc_id or have none; rows equal in both count as one document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.llm import decontamination, jaccard, line_chunks, pieces, quality
from plumbline.llm.workers import table
from plumbline.operators.joins import materialize, small_side
from plumbline.session import share_package


def _by_row(docs: DataFrame) -> DataFrame:
    """`docs` with `_row`, which tells rows apart that share a doc_id or have none; those with the smallest id come first."""
    return docs.withColumn("_row", F.struct(
        F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash")))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """`docs` less the rows whose `_row` is in `dropped`."""
    gone = small_side(materialize(dropped.select(
        F.col("_row.id").alias("_id"), F.col("_row.text_hash").alias("_hash")).distinct()))
    same = F.col("_row.id").eqNullSafe(F.col("_id")) & (F.col("_row.text_hash") == F.col("_hash"))
    return docs.join(gone, same, "left_anti").drop("_row")


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rows = _by_row(docs)
    labels = rows.select("doc_id", "_row").join(table(spark, folder, "labels"), "doc_id").select("_row", "quality")
    return _without(rows, quality.judge(rows, labels, key="_row").where("not kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts less the runs of lines that earlier documents contain; documents of nothing else go."""
    cleaned = line_chunks.remove_repeated_chunks(docs)
    left = F.translate("text", quality.SPACE, "") != ""
    return cleaned.where((F.col("removed_lines") == 0) | left).withColumn(
        "n_chars", F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each class of near-duplicates the document with the smallest doc_id."""
    share_package(spark)
    rows = _by_row(docs)
    return _without(rows, jaccard.similar_texts(rows, key="_row").where("class_id <> _row"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark items."""
    rows = _by_row(docs)
    return _without(rows, decontamination.contaminated(rows, table(spark, folder, "benchmark"), key="_row"))


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Subword pieces of every document that is left, and the text they decode to."""
    share_package(spark)
    return pieces.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_similar),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("subword_pieces", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table `documents`."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
