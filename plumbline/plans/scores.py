"""Per project and section scores, and the scorecard that joins them onto the section spine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline import rules
from plumbline.functions.values import round2
from plumbline.plans.audit import Audit

SCORECARD_COLUMNS = (
    "datetime", "project_id", "section", "errors_coordinates", "errors_levels", "errors_navisworks",
    "errors_ws_links", "errors_checking_parameters", "correct_family",
)
KEY = ["project_id", "section"]


def _on_spine(audit: Audit, measure: DataFrame, column: str, fill=0) -> DataFrame:
    spine = audit.section_spine.select(*KEY)
    out = spine.join(measure, KEY, "left")
    return out.select(*KEY, F.coalesce(F.col(column), F.lit(fill)).alias(column))


def score_coordinates(audit: Audit) -> DataFrame:
    m = (audit.coordinate_findings.where(F.col("presence_of_errors") == rules.ERRORS_PRESENT)
         .groupBy(*KEY).agg(F.count(F.lit(1)).alias("errors_coordinates")))
    return _on_spine(audit, m, "errors_coordinates")


def score_link_worksets(audit: Audit) -> DataFrame:
    m = (audit.link_workset_findings.where(F.col("status") == rules.LINK_COUNTED)
         .groupBy(*KEY).agg(F.count_distinct("file_id").alias("errors_ws_links")))
    return _on_spine(audit, m, "errors_ws_links")


def _nonstandard(audit: Audit) -> DataFrame:
    charged = audit.unique_parameters.where(F.col("origin").isin(list(rules.NON_STANDARD_ORIGINS))).select(
        "project_id", "file_id")
    files = audit.scored_files.select("project_id", "file_id", "section")
    return (charged.join(files, ["project_id", "file_id"]).groupBy(*KEY)
            .agg(F.count_distinct("file_id").alias("nonstandard_files")))


def score_nonstandard_parameters(audit: Audit) -> DataFrame:
    return _on_spine(audit, _nonstandard(audit), "nonstandard_files")


def score_parameters(audit: Audit) -> DataFrame:
    files = audit.scored_files.select("project_id", "file_id", "section")
    dup = (audit.duplicate_parameters.where(F.col("fact_verification")).select("project_id", "file_id")
           .join(files, ["project_id", "file_id"]).groupBy(*KEY)
           .agg(F.count_distinct("file_id").alias("_dup_files")))
    out = audit.section_spine.select(*KEY).join(_nonstandard(audit), KEY, "left").join(dup, KEY, "left")
    total = F.coalesce(F.col("nonstandard_files"), F.lit(0)) + F.coalesce(F.col("_dup_files"), F.lit(0))
    return out.select(*KEY, total.cast("long").alias("errors_checking_parameters"))


def score_export_views(audit: Audit) -> DataFrame:
    v = audit.export_view_findings.where(F.col("type_error").isin(list(rules.VIEW_ERRORS)))
    per_kind = v.groupBy(*KEY, "type_error").agg(F.count_distinct("file_id").alias("_files"))
    m = per_kind.groupBy(*KEY).agg(F.sum("_files").alias("errors_navisworks"))
    return _on_spine(audit, m, "errors_navisworks")


def score_levels(audit: Audit) -> DataFrame:
    missing = audit.levels_not_in_master.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_missing"))
    wrong = audit.level_name_mismatches.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_wrong"))
    dup = audit.duplicate_elevations.groupBy(*KEY).agg(F.count_distinct("message").alias("_dup"))
    out = audit.section_spine.select(*KEY)
    for m in (missing, wrong, dup):
        out = out.join(m, KEY, "left")
    total = sum((F.coalesce(F.col(c), F.lit(0)) for c in ("_missing", "_wrong", "_dup")), F.lit(0))
    return out.select(*KEY, total.cast("long").alias("errors_levels"))


def family_share_counts(audit: Audit) -> DataFrame:
    """Exact distinct family keys in the numerator and denominator of each project and section.

    Rows are first reduced to one per (project, section, key) with map-side aggregation, so a
    section holding most elements is spread over the shuffle by its keys.
    """
    rows = audit._family_score_rows
    st = F.col("status_family")
    per_key = rows.groupBy(*KEY, "family_unique_key").agg(
        F.bool_or(st.isin(list(rules.FAMILY_SCORE_GOOD))).alias("_num"),
        F.bool_or(~st.isin(list(rules.FAMILY_SCORE_IGNORED))).alias("_den"))
    return per_key.groupBy(*KEY).agg(
        F.count_if("_num").alias("numerator"), F.count_if("_den").alias("denominator"))


def score_families(audit: Audit) -> DataFrame:
    c = family_share_counts(audit)
    share = F.coalesce(round2(F.try_divide(F.col("numerator").cast("double"), F.col("denominator"))), F.lit(0.0))
    m = c.select(*KEY, share.alias("correct_family"))
    return _on_spine(audit, m, "correct_family", fill=0.0)


def scorecard(audit: Audit) -> DataFrame:
    """The nine-column scorecard: one row per spine row, absent measures scored 0."""
    out = audit.section_spine
    for part in (score_coordinates(audit), score_levels(audit), score_export_views(audit),
                 score_link_worksets(audit), score_parameters(audit), score_families(audit)):
        out = out.join(part, KEY, "left")
    return out.select(
        "datetime", "project_id", "section",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in SCORECARD_COLUMNS[3:8]],
        F.coalesce(F.col("correct_family"), F.lit(0.0)).cast("double").alias("correct_family"),
    )
