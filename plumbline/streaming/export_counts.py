"""Model exports per project and ISO week, counted from the file register read as a stream.

Late rows (older exported_at than rows already seen) are never dropped: each batch stages its
partial counts per (project, week, file name), and the result sums all committed slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from plumbline.plans.runs import sources_of
from plumbline.session import fresh_dir
from plumbline.sources.schemas import SCHEMAS
from plumbline.streaming.staging import read_staged, stage_batch, stream_source

PARTIAL_SCHEMA = StructType([
    StructField("project_id", LongType()), StructField("week_start", TimestampType()),
    StructField("file_name", StringType()), StructField("exports", LongType()),
])


def week_start(ts: str | Column) -> Column:
    """Monday 00:00 UTC of the ISO week holding the timestamp, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_seconds(c) / 86400)
    monday = days - F.pmod(days + 3, F.lit(7))
    return F.timestamp_seconds(monday * 86400)


def weekly_export_counts(files: DataFrame) -> DataFrame:
    """The same counts over a static file register."""
    return files.groupBy("project_id", week_start("exported_at").alias("week_start")).agg(
        F.count(F.lit(1)).alias("exports"), F.count_distinct("file_name").alias("distinct_names"))


def weekly_export_counts_streaming(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                                   files_per_batch: int = 1) -> DataFrame:
    """Model exports and distinct model names per project and ISO week, from the file register as a stream."""
    sources_of(spark, source_dir)
    state = (state_dir or fresh_dir(spark, "export_counts_stream")).rstrip("/")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy("project_id", week_start("exported_at").alias("week_start"), "file_name").agg(
            F.count(F.lit(1)).alias("exports"))
        stage_batch(partial, f"{state}/partials", batch_id)

    stream = stream_source(spark, source_dir, "model_files", SCHEMAS["model_files"], files_per_batch)
    query = (stream.writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", f"{state}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    partials = read_staged(spark, f"{state}/partials", PARTIAL_SCHEMA)
    return partials.groupBy("project_id", "week_start").agg(
        F.sum("exports").cast("long").alias("exports"), F.count_distinct("file_name").alias("distinct_names"))
