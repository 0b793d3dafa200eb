"""Entry points: each job reads the sources from a folder and returns one result table.

Every function takes a SparkSession and the folder holding the source tables
(`<folder>/<table>.parquet`), or, but for streaming jobs, ready `Sources` such as those with registries
read from files; optional arguments default to the weekly run's settings.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.plans import changes, reports, runs, scores, trends, worklists
from plumbline.operators.joins import materialize
from plumbline.plans.attempts import has_table, write_attempt
from plumbline.plans.audit import Audit, timestamp_literal
from plumbline.plans.section_model import file_section_model as _file_section_model
from plumbline.session import work_dir
from plumbline.sources import ingest
from plumbline.sources.registry_files import newest_readable
from plumbline.streaming import export_counts, overdue_exports, scorecard_stream


def audit_of(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> Audit:
    return Audit(runs.sources_of(spark, source_dir), run_ts)


def load_sources(spark: SparkSession, source_dir: str):
    return runs.sources_of(spark, source_dir)


# ---------------------------------------------------------------- extracts
def active_projects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Projects the audit covers: status present and not excluded from export."""
    return audit_of(spark, source_dir).active_projects


def project_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model files of active projects with their design section."""
    return audit_of(spark, source_dir).project_files


def file_sections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Design section of every model file from the codes in its name."""
    return audit_of(spark, source_dir).file_sections


def model_elements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed element instances of active projects with type, family and registry ids."""
    return audit_of(spark, source_dir).model_elements


def rendered_parameter_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """All parameter values as display text, type values inherited by each typed instance."""
    return audit_of(spark, source_dir).rendered_parameter_values


def named_parameter_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rendered values with the parameter name from the project's known-parameter list."""
    return audit_of(spark, source_dir).named_parameter_values


def element_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed elements with category name and the countable-model-element flag."""
    return audit_of(spark, source_dir).element_categories


def parameter_definitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parameter definitions of the models of active projects."""
    return audit_of(spark, source_dir).parameter_definitions


def parameter_origins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Origin class of every parameter definition."""
    return audit_of(spark, source_dir).parameter_origins


def unique_parameters(spark: SparkSession, source_dir: str) -> DataFrame:
    """One known-origin record per project and parameter id (column-wise minimum)."""
    return audit_of(spark, source_dir).unique_parameters


def family_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Family names that are another name of the project plus one character."""
    return audit_of(spark, source_dir).family_copies


def family_statuses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registry status class of the family of every typed element."""
    return audit_of(spark, source_dir).family_statuses


# ---------------------------------------------------------------- ingestion
def shared_parameter_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """GUID and name records of the shared-parameter registry text."""
    return ingest.shared_parameter_ingest(load_sources(spark, source_dir).shared_parameter_lines)


def system_family_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (type, family, section) rows of the system-family sheet."""
    return ingest.system_family_ingest(load_sources(spark, source_dir).workbook_cells)


def family_registry_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct family versions of the family registry."""
    return ingest.family_registry_ingest(load_sources(spark, source_dir).family_registry)


def family_registry_workbook(spark: SparkSession, source_dir: str, report_dir: str | None = None) -> DataFrame:
    """Family versions of the newest readable registry workbook, with whether the registry table has the same row.

    Files that can't be read and registry rows that the workbook lacks are written below `report_dir`.
    """
    src = load_sources(spark, source_dir)
    out = (report_dir or work_dir(spark, "registry_workbook")).rstrip("/")
    cells, broken = newest_readable(spark.read.parquet(f"{source_dir}/registry_files.parquet"), "family_registry")
    delivered = ingest.family_registry_workbook_ingest(cells.select(F.lit("").alias("book"), F.lit("").alias("sheet"), "*"), "", "")
    compared = materialize(ingest.compare_registries(delivered, src.family_registry))
    write_attempt(broken, f"{out}/unreadable_files")
    write_attempt(compared.where("not in_delivered").drop("in_delivered", "in_registry"), f"{out}/missing_rows")
    return compared.where("in_delivered").drop("in_delivered")


def project_assignment_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct rows of the project distribution sheet."""
    return ingest.project_assignment_ingest(load_sources(spark, source_dir).workbook_cells)


def family_scope_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Family scope rows of the seven section sheets, placeholders dropped."""
    return ingest.family_scope_ingest(load_sources(spark, source_dir).workbook_cells)


# ---------------------------------------------------------------- checks
def coordinate_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Base points of every model compared with the master file's base point."""
    return audit_of(spark, source_dir).coordinate_findings


def section_spine(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """The (project, section) rows every scorecard must have."""
    return audit_of(spark, source_dir, run_ts).section_spine


def link_workset_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Linked models and whether their workset makes them count in the model."""
    return audit_of(spark, source_dir).link_workset_findings


def duplicate_parameters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parameter names defined more than once in a model."""
    return audit_of(spark, source_dir).duplicate_parameters


def export_view_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing, duplicated or cropped export views per model file."""
    return audit_of(spark, source_dir).export_view_findings


def level_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """All levels with elevation in millimetres and the three level flags."""
    return audit_of(spark, source_dir).level_findings


def levels_not_in_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Levels whose name is not among the master file's levels."""
    return audit_of(spark, source_dir).levels_not_in_master


def duplicate_elevations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Working models with two or more levels at one elevation."""
    return audit_of(spark, source_dir).duplicate_elevations


def level_name_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Levels whose name states another elevation than the real one."""
    return audit_of(spark, source_dir).level_name_mismatches


def rejected_projects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active projects the audit cannot score, with every reason that applies."""
    return audit_of(spark, source_dir).rejected_projects


# ---------------------------------------------------------------- scores
def score_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deviating base-point rows per project and section."""
    return scores.score_coordinates(audit_of(spark, source_dir))


def score_link_worksets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Models with a linked model on a counted workset, per project and section."""
    return scores.score_link_worksets(audit_of(spark, source_dir))


def score_nonstandard_parameters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Models charged with a non-standard parameter, per project and section."""
    return scores.score_nonstandard_parameters(audit_of(spark, source_dir))


def score_parameters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The parameter error count of the scorecard."""
    return scores.score_parameters(audit_of(spark, source_dir))


def score_export_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Models with a missing, duplicated or cropped export view."""
    return scores.score_export_views(audit_of(spark, source_dir))


def score_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """The level error count of the scorecard."""
    return scores.score_levels(audit_of(spark, source_dir))


def score_families(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of distinct model families that are approved or system families."""
    return scores.score_families(audit_of(spark, source_dir))


def scorecard(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """The scorecard of every scored project and section, computed without writing anything."""
    return scores.scorecard(audit_of(spark, source_dir, run_ts))



# ---------------------------------------------------------------- runs
weekly_scorecard = runs.weekly_scorecard
scorecard_streaming = scorecard_stream.scorecard_streaming
weekly_export_counts_streaming = export_counts.weekly_export_counts_streaming
overdue_exports_streaming = overdue_exports.overdue_exports_streaming
project_scorecard = runs.project_scorecard
scorecard_history_merge = runs.scorecard_history_merge
scorecard_history_backfill = runs.scorecard_history_backfill
scorecard_from_files = runs.scorecard_from_files
changed_project_scorecard = runs.changed_project_scorecard
scorecard_as_of = runs.scorecard_as_of
source_snapshot = runs.source_snapshot


# ---------------------------------------------------------------- reports
def parameter_usage_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rendered value rows per parameter definition, to find defined-but-unused parameters."""
    return reports.parameter_usage_counts(audit_of(spark, source_dir))


def master_file_presence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Master files, master base points and master levels per active project."""
    return reports.master_file_presence(audit_of(spark, source_dir))


def latest_model_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current export of each model name per project."""
    return reports.latest_model_versions(load_sources(spark, source_dir))


def model_version_deltas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Element and value row changes of each re-export against the previous export."""
    return reports.model_version_deltas(load_sources(spark, source_dir))


def stale_models(spark: SparkSession, source_dir: str, run_ts: datetime | None = None,
                 max_age_days: int = 28) -> DataFrame:
    """Current models of active projects not re-exported within `max_age_days` before the run."""
    src = load_sources(spark, source_dir)
    return reports.stale_models(Audit(src), run_ts or runs.newest_export(src), max_age_days)


def scorecard_week_over_week(spark: SparkSession, source_dir: str, run_ts: datetime | None = None,
                             history: DataFrame | None = None) -> DataFrame:
    """Each scorecard measure against the previous run.

    The previous run is the latest before `run_ts` in `history`, by default the table of that name
    beside the sources. Without an earlier run, the scorecard as of a week before is taken; both
    sides then count the latest export of each model only.
    """
    src = load_sources(spark, source_dir)
    run_ts = run_ts or runs.newest_export(src)
    if history is None and has_table(spark, source_dir, "scorecard_history"):
        history = spark.read.parquet(f"{source_dir}/scorecard_history.parquet")
    if history is not None:
        earlier = history.where(F.col("datetime") < timestamp_literal(runs.utc_naive(run_ts)))
        last = earlier.agg(F.max("datetime").alias("t")).first()["t"]
        if last is not None:
            previous = earlier.where(F.col("datetime") == timestamp_literal(last)).distinct()
            return reports.week_over_week(scores.scorecard(Audit(src, run_ts)), previous)
    return reports.week_over_week(runs.scorecard_as_of(spark, source_dir, run_ts),
                                  runs.scorecard_as_of(spark, source_dir, run_ts - timedelta(days=7)))


def registry_drift(spark: SparkSession, source_dir: str, old_ts: datetime | None = None,
                   new_ts: datetime | None = None) -> DataFrame:
    """Family versions that came, went or changed name or status between two registry snapshots."""
    snapshots = spark.read.parquet(f"{source_dir}/family_registry_snapshots.parquet")
    at = lambda ts: None if ts is None else runs.utc_literal(ts)
    return reports.registry_drift(snapshots, at(old_ts), at(new_ts))


def registry_score_impact(spark: SparkSession, source_dir: str, old_ts: datetime | None = None,
                          new_ts: datetime | None = None) -> DataFrame:
    """Change of each section's family score that comes from the registry alone, between two snapshots of it."""
    snapshots = spark.read.parquet(f"{source_dir}/family_registry_snapshots.parquet")
    at = lambda ts: None if ts is None else runs.utc_literal(ts)
    return reports.registry_score_impact(load_sources(spark, source_dir), snapshots, at(old_ts), at(new_ts))


def finding_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Findings of re-exported models that are new, fixed or remaining against the previous export."""
    return reports.finding_changes(audit_of(spark, source_dir))


def error_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unbroken runs with errors of each kind per project and section, over the scorecard history."""
    return reports.error_episodes(spark.read.parquet(f"{source_dir}/scorecard_history.parquet"))


def level_grid_by_section(spark: SparkSession, source_dir: str) -> DataFrame:
    """Levels of working models that the master lacks, grouped by section and elevation."""
    return reports.level_grid_by_section(audit_of(spark, source_dir).levels_not_in_master)


def project_section_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files, names, elements and last export per project and section."""
    return reports.project_section_matrix(audit_of(spark, source_dir))


def finding_counts_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Findings of each kind per model file."""
    return reports.finding_counts_by_file(audit_of(spark, source_dir))


def family_usage_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Portfolio-wide use of each family version and its status class."""
    return reports.family_usage_inventory(audit_of(spark, source_dir))


def family_version_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Models on an outdated family version with the newest approved version."""
    return reports.family_version_gaps(audit_of(spark, source_dir))


def unused_registry_families(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approved registry families no model of an active project uses."""
    return reports.unused_registry_families(audit_of(spark, source_dir))


def problem_families_by_project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Families that lower the family score, per project and section."""
    return reports.problem_families_by_project(audit_of(spark, source_dir))


def shared_parameter_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """GUIDs listed twice and names given to several GUIDs in the registry."""
    return reports.shared_parameter_conflicts(audit_of(spark, source_dir))


def parameter_guid_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shared parameters whose GUID and name disagree with the registry."""
    return reports.parameter_guid_mismatches(audit_of(spark, source_dir))


def similar_parameter_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parameter names in one model differing only by case, spaces or trailing digits."""
    return reports.similar_parameter_names(audit_of(spark, source_dir))


def family_name_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Family names of a project equal after normalising case, separators and copy numbers."""
    return reports.family_name_near_duplicates(audit_of(spark, source_dir))


def parameter_fill_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of counted elements per category carrying a filled value of each parameter."""
    return reports.parameter_fill_rates(audit_of(spark, source_dir))


def approx_parameter_fill_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill rates from approximate distinct counts."""
    return reports.approx_parameter_fill_rates(audit_of(spark, source_dir))


def approx_family_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Family score from approximate distinct counts of family keys."""
    return reports.approx_family_share(audit_of(spark, source_dir))


def top_values_per_parameter(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five most frequent values of each named parameter per project."""
    return reports.top_values_per_parameter(audit_of(spark, source_dir))


def coordinate_deviations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coordinate differences of working base points from the master base point."""
    return reports.coordinate_deviations(audit_of(spark, source_dir))


def level_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """How consistently the models place each level name of a project."""
    return reports.level_consistency(audit_of(spark, source_dir))


def level_elevation_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Levels off the project's typical storey grid."""
    return reports.level_elevation_outliers(audit_of(spark, source_dir))


def dangling_references(spark: SparkSession, source_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Rows pointing to missing files, types, families, categories, elements or parameters.

    The failing rows of each check are written under `quarantine_dir` (default: a new folder
    below the shared checkpoint folder).
    """
    from plumbline.session import fresh_dir

    return reports.dangling_references(load_sources(spark, source_dir),
                                       quarantine_dir or fresh_dir(spark, "quarantine"))


def repeated_source_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exactly repeated rows and identity conflicts in each source."""
    return reports.repeated_source_rows(load_sources(spark, source_dir))


def workset_element_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Elements and value rows per model and workset."""
    return reports.workset_element_counts(audit_of(spark, source_dir))


def category_element_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed elements per project, section and category, counted and not counted."""
    return reports.category_element_counts(audit_of(spark, source_dir))


def scorecard_by_region(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Scorecard rolled up by region and housing class of the distribution sheet."""
    return reports.scorecard_by_region(audit_of(spark, source_dir, run_ts))


def scorecard_cube(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Scorecard totals by region, housing class and section, with all subtotals."""
    return reports.scorecard_cube(audit_of(spark, source_dir, run_ts))


def section_owner_scorecard(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Scorecard rows with the party responsible for the section."""
    return reports.section_owner_scorecard(audit_of(spark, source_dir, run_ts))


def project_health_ranking(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """The ten projects with the most audit errors."""
    return reports.project_health_ranking(audit_of(spark, source_dir, run_ts))


def family_scope_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scoped families that no model of the section uses."""
    return reports.family_scope_gaps(audit_of(spark, source_dir))


def linked_model_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Models each model reaches through chains of links, with the shortest chain length."""
    return reports.linked_model_reach(audit_of(spark, source_dir))


def category_roots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top-level category of every category."""
    return reports.category_roots(load_sources(spark, source_dir))


def family_copy_roots(spark: SparkSession, source_dir: str) -> DataFrame:
    """The original a copied family name descends from."""
    return reports.family_copy_roots(audit_of(spark, source_dir))


def approx_similar_family_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Similar family-name pairs within a project by character trigram overlap."""
    from plumbline.operators.similarity import similar_names

    names = audit_of(spark, source_dir).model_elements.select("project_id", "family_name")
    return similar_names(names, ["project_id"], "family_name")


def file_section_model(spark: SparkSession, source_dir: str, seed: int = 7) -> DataFrame:
    """Section predicted from name and content for every model file."""
    return _file_section_model(load_sources(spark, source_dir), seed)


def element_parameter_matrix(spark: SparkSession, source_dir: str, category_name: str | None = None) -> DataFrame:
    """One row per counted element of a category (default: the largest), one column per parameter name."""
    return reports.element_parameter_matrix(audit_of(spark, source_dir), category_name)


def element_parameter_matrices(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write a table per category with a column per parameter name, for review tools; the list of these tables.

    They are written under `output_dir` (default: a new folder below the shared checkpoint folder).
    """
    from plumbline.session import fresh_dir

    return reports.element_parameter_matrices(audit_of(spark, source_dir), output_dir or fresh_dir(spark, "element_parameters"))


# ---------------------------------------------------------------- changes and trends
def model_content_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Elements that each re-export of a model added, removed or changed, for reviewers to look at."""
    return changes.model_content_diff(audit_of(spark, source_dir))


def numeric_value_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numeric parameters whose values moved as a whole between two exports, as wrong units and bulk edits do."""
    return changes.numeric_value_drift(load_sources(spark, source_dir))


def family_status_at_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Family statuses by the registry of the day on which each model was exported."""
    snapshots = spark.read.parquet(f"{source_dir}/family_registry_snapshots.parquet")
    return changes.family_status_at_export(audit_of(spark, source_dir), snapshots)


def link_cycles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links that close circles between models, by circle."""
    return reports.link_cycles(audit_of(spark, source_dir))


def expected_parameters(spark: SparkSession, source_dir: str, min_share: float = 0.9) -> DataFrame:
    """Elements that lack a parameter which nearly all elements of their category have filled."""
    return reports.expected_parameters(audit_of(spark, source_dir), min_share)


def score_shift_points(spark: SparkSession, source_dir: str, min_runs: int = 3) -> DataFrame:
    """Runs after which the errors of a project's section settled at another level."""
    return trends.score_shift_points(spark.read.parquet(f"{source_dir}/scorecard_history.parquet"), min_runs)


def portfolio_quality_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Errors of the whole portfolio per run and section; projects that a run withheld count with their latest scores."""
    history = spark.read.parquet(f"{source_dir}/scorecard_history.parquet")
    return trends.portfolio_quality_trend(history, audit_of(spark, source_dir).active_projects)


# ---------------------------------------------------------------- work lists
def open_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Findings still open in current models, who is responsible, and since which export they have stood."""
    return worklists.open_findings(audit_of(spark, source_dir))


def undelivered_sections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sections that a team is assigned to but that have no model yet."""
    return worklists.undelivered_sections(audit_of(spark, source_dir))


def family_replacement_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The approved registry family that should replace each family lowering a model's family score."""
    return worklists.family_replacement_plan(audit_of(spark, source_dir))


def parameter_migration_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-standard parameters of every model and the registered parameters that should take over their values."""
    return worklists.parameter_migration_plan(audit_of(spark, source_dir))
