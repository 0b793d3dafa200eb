"""Models whose next export came late or is still missing, from the file register read as a stream.

Rows may arrive late and in any order. Each batch stages its exports, and gaps are found between the exports of all
committed batches, so a late row that fills a gap takes its report back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plumbline.plans.audit import Audit
from plumbline.plans.runs import sources_of
from plumbline.session import fresh_dir
from plumbline.sources.schemas import SCHEMAS
from plumbline.streaming.staging import read_staged, stage_batch, stream_source

DAY_MICROS = 86_400_000_000


def overdue_exports(files: DataFrame, active_projects: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Exports whose next one came more than `max_gap_days` later, or hasn't come though the newest export is later than that.

    Exports without a name or time belong to no model's series; the newest export of any project tells the time.
    """
    now = files.agg(F.max("exported_at")).scalar()
    model = Window.partitionBy("project_id", "file_name").orderBy("exported_at", "file_id")
    exports = files.where("file_name is not null and exported_at is not null").join(
        active_projects.select("project_id"), "project_id", "left_semi").select("project_id", "file_name", "file_id", "exported_at").distinct()
    due = F.timestamp_micros(F.unix_micros("exported_at") + F.lit(max_gap_days * DAY_MICROS))
    series = exports.select("project_id", "file_name", "file_id", due.alias("due_at"), F.lead("exported_at").over(model).alias("arrived_at"))
    return series.where(F.coalesce(F.col("arrived_at"), now) > F.col("due_at"))


def overdue_exports_streaming(spark: SparkSession, source_dir: str, max_gap_days: int = 7, state_dir: str | None = None,
                              files_per_batch: int = 1) -> DataFrame:
    """Models whose next export is overdue or came late, once per gap, from the file register as a stream.

    With a `state_dir`, a later run goes on where this one stopped and reads new files only.
    """
    sources = sources_of(spark, source_dir)
    state = (state_dir or fresh_dir(spark, "overdue_exports_stream")).rstrip("/")
    schema = SCHEMAS["model_files"]
    stream = stream_source(spark, source_dir, "model_files", schema, files_per_batch)
    query = (stream.writeStream.foreachBatch(lambda batch, batch_id: stage_batch(batch, f"{state}/exports", batch_id))
             .option("checkpointLocation", f"{state}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return overdue_exports(read_staged(spark, f"{state}/exports", schema), Audit(sources).active_projects, max_gap_days)
