"""Runs of the audit: the weekly job, a single project, incremental and as-of runs, snapshots."""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from plumbline import rules
from plumbline.operators.joins import materialize, small_side
from plumbline.plans import scores
from plumbline.plans.audit import Audit, timestamp_literal
from plumbline.plans.attempts import read_latest, write_attempt
from plumbline.plans.history import RunHistory, merge_run
from plumbline.session import apply_audit_conf, fresh_dir, work_dir
from plumbline.sources.registry_files import newest_readable
from plumbline.sources.schemas import FILE_SCOPED, SCHEMAS, SHARED
from plumbline.sources.tables import Sources, load_sources

SCORECARD_SCHEMA = StructType(
    [StructField("datetime", TimestampNTZType()), StructField("project_id", LongType()),
     StructField("section", StringType())]
    + [StructField(c, LongType()) for c in scores.SCORECARD_COLUMNS[3:8]]
    + [StructField("correct_family", DoubleType())]
)

# Rows of one project in a snapshot file.
SNAPSHOT_FILE_ROWS = 5_000_000

# Finding tables written by every weekly run, so each score can be explained row by row
# (folder name -> audit table; family statuses keep the element's filtration and section).
FINDING_TABLES = {
    "rejected_projects": "rejected_projects",
    "coordinate_findings": "coordinate_findings",
    "link_workset_findings": "link_workset_findings",
    "duplicate_parameters": "duplicate_parameters",
    "export_view_findings": "export_view_findings",
    "level_findings": "level_findings",
    "levels_not_in_master": "levels_not_in_master",
    "level_name_mismatches": "level_name_mismatches",
    "duplicate_elevations": "duplicate_elevations",
    "parameter_origins": "parameter_origins",
    "unique_parameters": "unique_parameters",
    "family_statuses": "_family_statuses",
    "section_spine": "section_spine",
}


def sources_of(spark: SparkSession, source: str | Sources) -> Sources:
    """The sources in a folder of tables, or those given as they are."""
    apply_audit_conf(spark)
    return source if isinstance(source, Sources) else load_sources(spark, source)


def newest_export(src: Sources) -> datetime:
    row = src.model_files.agg(F.max("exported_at").cast("timestamp_ntz").alias("t")).first()
    return row["t"] if row and row["t"] is not None else datetime(1970, 1, 1)


def utc_literal(ts: datetime):
    """A timestamp literal for the UTC moment `ts` (naive values are UTC)."""
    return timestamp_literal(ts).cast("timestamp")


def run_stamp(ts: datetime) -> str:
    return ts.strftime("%Y%m%dT%H%M%S%f")


def utc_naive(ts: datetime) -> datetime:
    return ts.astimezone(timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def history_table(spark: SparkSession, source_dir: str | Sources, path: str | None = None) -> RunHistory:
    """The scorecard history that all runs over `source_dir` share, unless `path` names another."""
    if path is None and isinstance(source_dir, Sources):
        raise ValueError("sources without a folder need a history path")
    if path is not None:
        return RunHistory(spark, path, SCORECARD_SCHEMA)
    own = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return RunHistory(spark, work_dir(spark, "scorecard_history", own), SCORECARD_SCHEMA)


def restrict_files(src: Sources, files: DataFrame) -> Sources:
    """The sources with model_files cut to `files`; every file-scoped table follows through its file."""
    return src.with_tables(model_files=src.model_files.join(files.select("file_id").distinct(), "file_id", "left_semi"))


def weekly_scorecard(spark: SparkSession, source_dir: str | Sources, run_ts: datetime | None = None,
                     output_dir: str | None = None, history_path: str | None = None,
                     parallelism: int = 8) -> DataFrame:
    """The weekly audit: write every finding table of the run, merge the scorecard into history.

    Returns the scorecard rows of this run as committed to the history. Rerunning the same
    run_ts writes a new attempt of the run's finding folders (readers take the newest committed
    attempt) and replaces its history rows.
    """
    src = sources_of(spark, source_dir)
    audit = Audit(src, run_ts or newest_export(src))
    out = (output_dir or work_dir(spark, "weekly")).rstrip("/")
    stamp = run_stamp(audit.run_ts)
    audit.prepare()
    plans = {folder: getattr(audit, table) for folder, table in FINDING_TABLES.items()}

    def write(folder: str) -> str:
        return write_attempt(plans[folder], f"{out}/findings/{folder}/run={stamp}")

    # The finding tables are independent: write them as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        written = dict(zip(plans, pool.map(write, plans)))
    for folder, table in FINDING_TABLES.items():
        # Score from what was written: each finding is computed once and the scores explain it.
        audit.__dict__[table] = spark.read.schema(plans[folder].schema).parquet(written[folder])
    rows = scores.scorecard(audit)
    history = merge_run(history_table(spark, source_dir, history_path), rows, utc_naive(audit.run_ts))
    return history.where(F.col("datetime") == audit.run_ts_col)


def scorecard_history_merge(spark: SparkSession, source_dir: str, run_ts: datetime | None = None,
                            history_path: str | None = None, history: DataFrame | None = None) -> DataFrame:
    """Load one run's scorecard into the history table; the table after the load."""
    src = sources_of(spark, source_dir)
    audit = Audit(src, run_ts or newest_export(src))
    return merge_run(history_table(spark, source_dir, history_path), scores.scorecard(audit), utc_naive(audit.run_ts),
                     given=history)


def project_scorecard(spark: SparkSession, source_dir: str, project_name: str | None = None,
                      run_ts: datetime | None = None) -> DataFrame:
    """The scorecard rows of the one active, unrejected project with exactly this name.

    Only that project's files are read past the scan. Without a name, the active project with
    the smallest id is scored.
    """
    src = sources_of(spark, source_dir)
    run_ts = run_ts or newest_export(src)
    if project_name is None:
        first = Audit(src).active_projects.orderBy("project_id").select("name").first()
        project_name = first["name"] if first else ""
    named = src.projects.where(F.col("name") == project_name).groupBy("name").agg(
        F.count(F.lit(1)).alias("_n"), F.min("project_id").alias("project_id")).where(F.col("_n") == 1)
    target = named.select("project_id")
    files = src.model_files.join(target, "project_id", "left_semi")
    audit = Audit(restrict_files(src, files), run_ts)
    return scores.scorecard(audit).join(target, "project_id", "left_semi").select(*scores.SCORECARD_COLUMNS)


def changed_project_scorecard(spark: SparkSession, source_dir: str, since_ts: datetime | None = None,
                              run_ts: datetime | None = None, history_path: str | None = None) -> DataFrame:
    """Rescore only projects with a model exported after `since_ts` and merge them into history.

    Changed projects are scored on all of their files. Without `since_ts`, a week before run_ts.
    """
    src = sources_of(spark, source_dir)
    run_ts = run_ts or newest_export(src)
    since_ts = since_ts or (run_ts - timedelta(days=7))
    changed = src.model_files.where(F.col("exported_at") > utc_literal(since_ts)).select("project_id").distinct()
    files = src.model_files.join(changed, "project_id", "left_semi")
    audit = Audit(restrict_files(src, files), run_ts)
    rows = scores.scorecard(audit)
    merged = merge_run(history_table(spark, source_dir, history_path), rows, utc_naive(audit.run_ts), projects=changed)
    return (merged.where(F.col("datetime") == audit.run_ts_col).join(changed, "project_id", "left_semi")
            .select(*scores.SCORECARD_COLUMNS))


def latest_files(model_files: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Current export of each model name per project (by exported_at, then file_id)."""
    from pyspark.sql.window import Window

    files = model_files if as_of is None else model_files.where(F.col("exported_at") <= utc_literal(as_of))
    named = files.where(F.col("file_name").isNotNull())
    w = Window.partitionBy("project_id", "file_name").orderBy(F.col("exported_at").desc(), F.col("file_id").desc())
    latest = named.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
    return latest.unionByName(files.where(F.col("file_name").isNull()))


def scorecard_as_of(spark: SparkSession, source_dir: str | Sources, as_of: datetime | None = None) -> DataFrame:
    """The scorecard at a past moment: models exported by then, latest export of each name.

    Without `as_of`, one week before the newest export.
    """
    src = sources_of(spark, source_dir)
    as_of = as_of or (newest_export(src) - timedelta(days=7))
    audit = Audit(restrict_files(src, latest_files(src.model_files, as_of)), as_of)
    return scores.scorecard(audit)


def missed_weeks(history: DataFrame) -> list[datetime]:
    """Mondays of the weeks without a run between the first and the last run; one number per week is collected."""
    first_monday = datetime(1970, 1, 5)
    week = F.floor(F.datediff(F.col("datetime").cast("date"), F.lit(first_monday.date())) / 7)
    held = {r["week"] for r in history.where("datetime is not null").select(week.alias("week")).distinct().collect()}
    return [first_monday + timedelta(weeks=w) for w in range(min(held, default=0), max(held, default=0)) if w not in held]


def scorecard_history_backfill(spark: SparkSession, source_dir: str | Sources, history: DataFrame | None = None,
                               history_path: str | None = None, parallelism: int = 4) -> DataFrame:
    """The scorecard history with the weeks filled in which no audit ran; rows that it holds stay as they are.

    A missed week gets the scorecard as of its Monday. `history` is by default the table of that name
    beside the sources; it is taken over to `history_path`, or to a new folder. With `history_path`
    alone, the history there is completed in place.
    """
    src = sources_of(spark, source_dir)
    table = RunHistory(spark, history_path or fresh_dir(spark, "backfilled_history"), SCORECARD_SCHEMA)
    if history is None and history_path is None:
        history = spark.read.parquet(f"{source_dir}/scorecard_history.parquet")
    if history is not None:
        table.take_over(history)
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        list(pool.map(lambda monday: table.load(scorecard_as_of(spark, src, monday), monday), missed_weeks(table.read())))
    return table.read()


def scorecard_from_files(spark: SparkSession, source_dir: str, run_ts: datetime | None = None, output_dir: str | None = None,
                         history_path: str | None = None) -> DataFrame:
    """The weekly audit with the registries as delivered in the table `registry_files`.

    Takes the newest readable shared-parameter text and system-family workbook, everything else from the
    tables. Files that can't be read are listed under `unreadable_files` in the output folder.
    """
    src = sources_of(spark, source_dir)
    out = (output_dir or work_dir(spark, "weekly_from_files")).rstrip("/")
    files = spark.read.parquet(f"{source_dir}/registry_files.parquet")
    lines, broken_texts = newest_readable(files, "shared_parameters")
    cells, broken_books = newest_readable(files, "system_families")
    write_attempt(broken_texts.unionByName(broken_books), f"{out}/unreadable_files")
    book, sheet = rules.SYSTEM_FAMILY_BOOK
    delivered = src.with_tables(
        shared_parameter_lines=materialize(lines.select(F.col("row_no").cast("long").alias("line_no"), F.col("value").alias("line"))),
        workbook_cells=materialize(cells.select(F.lit(book).alias("book"), F.lit(sheet).alias("sheet"), "*")))
    return weekly_scorecard(spark, delivered, run_ts, out, history_table(spark, source_dir, history_path).path)


def _grouped_by_project(df: DataFrame) -> DataFrame:
    """Rows of a project together, in one task per SNAPSHOT_FILE_ROWS rows, so each writes one file."""
    sizes = df.groupBy(F.col("project_id").alias("_project")).agg(
        F.ceil(F.count("*") / SNAPSHOT_FILE_ROWS).alias("_files"))
    spread = df.join(small_side(materialize(sizes)), F.col("project_id").eqNullSafe(F.col("_project")))
    part = F.pmod(F.xxhash64(*df.columns), F.col("_files"))
    return spread.repartition("project_id", part).select(df.columns)


def source_snapshot(spark: SparkSession, source_dir: str, run_ts: datetime | None = None,
                    snapshot_root: str | None = None) -> DataFrame:
    """Land every source unchanged in a dated snapshot, partitioned by project; row counts per table.

    Project-scoped tables are written under `project_id=` folders (the project of their file,
    null when the file is unknown); shared tables are written whole. A rerun of the same
    run_ts writes a new attempt inside that run's folder only; the newest committed attempt
    is the snapshot.
    """
    src = sources_of(spark, source_dir)
    run_ts = run_ts or newest_export(src)
    root = f"{(snapshot_root or work_dir(spark, 'snapshots')).rstrip('/')}/run={run_stamp(run_ts)}"
    file_projects = src.model_files.select("file_id", "project_id").distinct()
    counts = []
    for name in src.names():
        df = src.table(name)
        path = f"{root}/{name}"
        if name in ("projects", "model_files"):
            back = spark.read.schema(df.schema).parquet(write_attempt(_grouped_by_project(df), path, ["project_id"]))
        elif name in FILE_SCOPED:
            tagged = df.join(file_projects, "file_id", "left").select(*df.columns, "project_id")
            back = spark.read.schema(tagged.schema).parquet(write_attempt(_grouped_by_project(tagged), path, ["project_id"]))
        else:
            assert name in SHARED
            back = spark.read.parquet(write_attempt(df, path)).withColumn("project_id", F.lit(None).cast("long"))
        counts.append(back.groupBy("project_id").agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), "project_id", "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def read_snapshot(spark: SparkSession, snapshot_root: str, run_ts: datetime, name: str) -> DataFrame | None:
    """One table of a run's snapshot: the newest committed attempt."""
    schema = SCHEMAS[name]
    if name in FILE_SCOPED:
        schema = StructType([*schema, StructField("project_id", LongType())])
    return read_latest(spark, f"{snapshot_root.rstrip('/')}/run={run_stamp(run_ts)}/{name}", schema)


def read_findings(spark: SparkSession, output_dir: str, run_ts: datetime, name: str) -> DataFrame | None:
    """One finding table of a weekly run: the newest committed attempt."""
    return read_latest(spark, f"{output_dir.rstrip('/')}/findings/{name}/run={run_stamp(run_ts)}")
