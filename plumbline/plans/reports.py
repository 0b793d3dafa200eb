"""Reports built on the audit: drill-downs, inventories, registry checks and data-quality views.

Each function takes an `Audit` (or `Sources`) and returns a lazy DataFrame. Counting reports
over parameter values aggregate before the type-to-instance inheritance: a type value counts
once per instance of its type, so counts are multiplied instead of rows being copied.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plumbline import rules
from plumbline.functions.values import render_value, round2
from plumbline.operators.copies import suffix_chains
from plumbline.operators.graph import chain_roots, cyclic_groups, reachability
from plumbline.operators.joins import materialize, small_side
from plumbline.plans import scores
from plumbline.plans.attempts import write_attempt
from plumbline.plans.audit import Audit
from plumbline.sources import ingest
from plumbline.sources.schemas import FILE_SCOPED, IDENTITY_COLUMNS
from plumbline.sources.tables import Sources

KEY = ["project_id", "section"]
FILL_KEY = ["project_id", "category_name", "parameter_name"]
# Number of hash buckets a top-k ranking is first split into, so no single task ranks a whole group.
TOP_K_BUCKETS = 64
# Short rows that one task can sort in memory.
SORTED_ROWS = 4_000_000


def _blank(c: Column) -> Column:
    """True for null or white-space-only text."""
    return c.isNull() | (F.regexp_replace(c, r"^\s+|\s+$", "") == "")


# ---------------------------------------------------------------------------- value counts
def value_row_counts(audit: Audit, row_filter: Column | None = None,
                     by_value: bool = False) -> DataFrame:
    """Rendered value rows per (project, file, parameter[, value]) without materializing inheritance.

    Columns: project_id, file_id, parameter_id, [value,] value_rows, filled_rows.
    """
    keep = row_filter if row_filter is not None else F.lit(True)
    group = ["file_id", "parameter_id"] + (["value"] if by_value else [])

    def counted(df: DataFrame, extra: list[str]) -> DataFrame:
        v = df.where(keep).withColumn("value", render_value())
        return v.groupBy(*extra, *group).agg(
            F.count(F.lit(1)).alias("value_rows"),
            F.count_if(~_blank(F.col("value"))).alias("filled_rows"))

    inst = counted(audit.src.instance_values.join(audit._file_keys.select("file_id"), "file_id", "left_semi"), [])
    per_type = counted(audit.src.type_values, ["element_id"]).withColumnRenamed("element_id", "type_id")
    instances_per_type = audit._typed_instances.groupBy("file_id", "type_id").agg(F.count(F.lit(1)).alias("_k"))
    inherited = (per_type.join(instances_per_type, ["file_id", "type_id"])
                 .select(*group, (F.col("value_rows") * F.col("_k")).alias("value_rows"),
                         (F.col("filled_rows") * F.col("_k")).alias("filled_rows")))
    total = inst.unionByName(inherited).groupBy(*group).agg(
        F.sum("value_rows").alias("value_rows"), F.sum("filled_rows").alias("filled_rows"))
    return total.join(audit._file_keys.select("file_id", "project_id"), "file_id")


def parameter_usage_counts(audit: Audit) -> DataFrame:
    defs = audit.parameter_definitions.groupBy("project_id", "file_id", "parameter_id").agg(
        F.min("parameter_name").alias("parameter_name"))
    counts = value_row_counts(audit).select("file_id", "parameter_id", "value_rows", "filled_rows")
    out = defs.join(counts, ["file_id", "parameter_id"], "left")
    return out.select("project_id", "file_id", "parameter_id", "parameter_name",
                      F.coalesce("value_rows", F.lit(0)).cast("long").alias("value_rows"),
                      F.coalesce("filled_rows", F.lit(0)).cast("long").alias("filled_rows"))


def top_values_per_parameter(audit: Audit, k: int = 5) -> DataFrame:
    counts = value_row_counts(audit, by_value=True).where(F.col("value").isNotNull())
    named = counts.join(audit._unique_names, ["project_id", "parameter_id"]).where(
        F.col("parameter_name").isNotNull())
    per_value = named.groupBy("project_id", "parameter_name", "value").agg(F.sum("value_rows").alias("rows"))
    totals = per_value.groupBy("project_id", "parameter_name").agg(F.sum("rows").alias("_all"))
    order = [F.col("rows").desc(), F.col("value").asc()]
    bucket = F.pmod(F.xxhash64("value"), F.lit(TOP_K_BUCKETS))
    local = Window.partitionBy("project_id", "parameter_name", "_b").orderBy(*order)
    candidates = (per_value.withColumn("_b", bucket).withColumn("_r", F.row_number().over(local))
                  .where(F.col("_r") <= k).drop("_r", "_b"))
    final = Window.partitionBy("project_id", "parameter_name").orderBy(*order)
    ranked = candidates.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)
    return ranked.join(totals, ["project_id", "parameter_name"]).select(
        "project_id", "parameter_name", F.col("rank").cast("int"), "value", F.col("rows").cast("long"),
        (F.col("rows") / F.col("_all")).alias("share"))


def workset_element_counts(audit: Audit) -> DataFrame:
    is_ws = F.col("parameter_id") == rules.WORKSET_PARAMETER_ID
    inst = audit._instance_raw().where(is_ws)
    typ = audit._type_raw().where(is_ws)
    v = audit._render(inst, typ, audit._typed_instances)
    return v.groupBy("project_id", "file_id", F.col("value").alias("workset")).agg(
        F.count_distinct("element_id").alias("elements"), F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------------------- projects and files
def master_file_presence(audit: Audit) -> DataFrame:
    files = audit.project_files.where(F.col("section") == rules.MASTER_SECTION).groupBy("project_id").agg(
        F.count(F.lit(1)).alias("master_files"))
    points = audit.coordinate_findings.where(F.col("type_file") == rules.MASTER_FILE).groupBy("project_id").agg(
        F.count(F.lit(1)).alias("master_base_points"))
    levels = audit._level_rows.where(F.col("section") == rules.MASTER_SECTION).groupBy("project_id").agg(
        F.count(F.lit(1)).alias("master_levels"))
    out = audit.active_projects.select("project_id")
    for m in (files, points, levels):
        out = out.join(m, "project_id", "left")
    out = out.fillna(0, ["master_files", "master_base_points", "master_levels"])
    return out.select("project_id", F.col("master_files").cast("long"), F.col("master_base_points").cast("long"),
                      (F.col("master_base_points") == 1).alias("coordinate_check_on"),
                      F.col("master_levels").cast("long"))


def _ordered_versions(model_files: DataFrame) -> DataFrame:
    named = model_files.where(F.col("file_name").isNotNull())
    w = Window.partitionBy("project_id", "file_name").orderBy("exported_at", "file_id")
    return named.withColumn("_prev", F.lag("file_id").over(w)).withColumn("_next", F.lead("file_id").over(w))


def latest_model_versions(src: Sources) -> DataFrame:
    v = _ordered_versions(src.model_files)
    versions = v.groupBy("project_id", "file_name").agg(F.count(F.lit(1)).alias("versions"))
    latest = v.where(F.col("_next").isNull())
    return latest.join(versions, ["project_id", "file_name"]).select(
        "project_id", "file_name", "file_id", "exported_at", "versions", F.col("_prev").alias("previous_file_id"))


def model_version_deltas(src: Sources) -> DataFrame:
    v = _ordered_versions(src.model_files).where(F.col("_prev").isNotNull())
    elements = src.element_instances.groupBy("file_id").agg(F.count_distinct("element_id").alias("elements"))
    values = src.instance_values.groupBy("file_id").agg(F.count(F.lit(1)).alias("value_rows"))
    stats = src.model_files.select("file_id").join(elements, "file_id", "left").join(values, "file_id", "left").fillna(
        0, ["elements", "value_rows"])
    prev = stats.select(F.col("file_id").alias("_prev"), F.col("elements").alias("prev_elements"),
                        F.col("value_rows").alias("prev_value_rows"))
    out = v.join(stats, "file_id").join(prev, "_prev")
    return out.select(
        "project_id", "file_name", "file_id", F.col("_prev").alias("prev_file_id"),
        F.col("elements").cast("long"), F.col("prev_elements").cast("long"),
        (F.col("elements") - F.col("prev_elements")).cast("long").alias("delta_elements"),
        F.col("value_rows").cast("long"), F.col("prev_value_rows").cast("long"),
        (F.col("value_rows") - F.col("prev_value_rows")).cast("long").alias("delta_value_rows"))


def stale_models(audit: Audit, run_ts: datetime, max_age_days: int = 28) -> DataFrame:
    from plumbline.plans.runs import utc_literal

    latest = latest_model_versions(audit.src).join(audit.active_projects.select("project_id"), "project_id",
                                                   "left_semi")
    run = utc_literal(run_ts)
    micros = F.unix_micros(run) - F.unix_micros(F.col("exported_at"))
    limit_micros = max_age_days * 86_400_000_000
    stale = latest.where(micros > limit_micros)
    sections = audit.file_sections.select("file_id", "section")
    return stale.join(sections, "file_id").select(
        "project_id", "file_id", "file_name", "section", "exported_at",
        F.floor(micros / F.lit(86_400_000_000)).cast("long").alias("age_days"))


def project_section_matrix(audit: Audit) -> DataFrame:
    files = audit._files
    per_file = audit.src.element_instances.groupBy("file_id").agg(F.count(F.lit(1)).alias("_elements"))
    f = files.join(per_file, "file_id", "left")
    return f.groupBy("project_id", "section").agg(
        F.count(F.lit(1)).alias("files"), F.count_distinct("file_name").alias("distinct_names"),
        F.coalesce(F.sum("_elements"), F.lit(0)).cast("long").alias("elements"),
        F.max("exported_at").alias("last_export"))


def finding_counts_by_file(audit: Audit) -> DataFrame:
    def per_file(df: DataFrame, name: str, cond: Column | None = None) -> DataFrame:
        d = df if cond is None else df.where(cond)
        return d.groupBy("file_id").agg(F.count(F.lit(1)).alias(name))

    parts = [
        per_file(audit.coordinate_findings, "coordinate_errors", F.col("presence_of_errors") == rules.ERRORS_PRESENT),
        per_file(audit.link_workset_findings, "link_errors", F.col("status") == rules.LINK_COUNTED),
        audit.export_view_findings.groupBy("file_id").agg(F.max("type_error").alias("view_error")),
        per_file(audit.levels_not_in_master, "levels_missing"),
        per_file(audit.level_name_mismatches, "level_mismatches"),
        per_file(audit.duplicate_elevations, "duplicate_elevations"),
        per_file(audit.duplicate_parameters, "duplicate_parameter_names", F.col("fact_verification")),
    ]
    out = audit.scored_files.select("project_id", "file_id", "section")
    for p in parts:
        out = out.join(p, "file_id", "left")
    counts = ["coordinate_errors", "link_errors", "levels_missing", "level_mismatches", "duplicate_elevations",
              "duplicate_parameter_names"]
    return out.select("project_id", "file_id", "section",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts[:2]],
                      F.coalesce(F.col("view_error"), F.lit("")).alias("view_error"),
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts[2:]])


# ---------------------------------------------------------------------------- families
def distinct_findings(audit: Audit) -> DataFrame:
    """(_file, check, subject) of every finding, once per file; the subject is what the finding is about."""
    found = [
        ("level_missing", audit.levels_not_in_master, "name"),
        ("level_mismatch", audit.level_name_mismatches, "name"),
        ("duplicate_elevation", audit.duplicate_elevations, "benchmark"),
        ("link_workset", audit.link_workset_findings.where(F.col("status") == rules.LINK_COUNTED), "type_name"),
        ("duplicate_parameter", audit.duplicate_parameters.where("fact_verification"), "parameter_name"),
        ("export_view", audit.export_view_findings.where("type_error <> ''"), "type_error"),
        ("coordinates", audit.coordinate_findings.where(F.col("presence_of_errors") == rules.ERRORS_PRESENT), None),
    ]
    return materialize(reduce(DataFrame.unionByName, [
        rows.select(F.col("file_id").alias("_file"), F.lit(check).alias("check"),
                    (F.col(subject).cast("string") if subject else F.lit("")).alias("subject")).distinct()
        for check, rows, subject in found]))


def finding_changes(audit: Audit) -> DataFrame:
    """Distinct findings of every re-exported model that are new, fixed or remaining since its previous export."""
    findings = distinct_findings(audit)
    versions = _ordered_versions(audit.src.model_files).where(F.col("_prev").isNotNull()).select(
        "project_id", "file_name", "file_id", F.col("_prev").alias("prev_file_id"))
    versions = small_side(materialize(versions))
    sides = [versions.join(findings, F.col(file) == F.col("_file")).withColumn("_new", F.lit(file == "file_id"))
             for file in ("file_id", "prev_file_id")]
    keys = [*versions.columns, "check", "subject"]
    change = F.when(~F.bool_or("_new"), "fixed").when(F.bool_and("_new"), "new").otherwise("remaining")
    return sides[0].unionByName(sides[1]).groupBy(keys).agg(change.alias("change"))


def family_usage_inventory(audit: Audit) -> DataFrame:
    fs = audit.family_statuses
    return fs.groupBy("family_unique_key", "status_family").agg(
        F.min("family_name").alias("family_name"), F.min("family_id").alias("family_id"),
        F.min("family_version_id").alias("family_version_id"), F.count(F.lit(1)).alias("instances"),
        F.count_distinct("file_id").alias("files"), F.count_distinct("project_id").alias("projects"))


def family_version_gaps(audit: Audit) -> DataFrame:
    reg = audit.family_registry
    used = reg.groupBy("family_id", "family_version_id").agg(F.min("version_num").alias("used_version_num"))
    latest = reg.where(F.col("status") == rules.REGISTRY_APPROVED).groupBy("family_id").agg(
        F.max("version_num").alias("latest_version_num"))
    gaps = audit.family_statuses.where(F.col("status_family") == rules.FAMILY_OUTDATED).groupBy(
        "project_id", "file_id", "family_id", "family_version_id").agg(
        F.min("family_name").alias("family_name"), F.count(F.lit(1)).alias("instances"))
    out = gaps.join(used, ["family_id", "family_version_id"], "left").join(latest, "family_id", "left")
    return out.select("project_id", "file_id", "family_id", "family_version_id", "family_name",
                      "used_version_num", "latest_version_num", "instances")


def unused_registry_families(audit: Audit) -> DataFrame:
    reg = audit.family_registry
    approved = reg.where(F.col("status") == rules.REGISTRY_APPROVED).select("family_id").distinct()
    used = audit.model_elements.where(F.col("family_id").isNotNull()).select("family_id").distinct()
    fams = reg.join(approved, "family_id", "left_semi").join(used, "family_id", "left_anti")
    best = fams.groupBy("family_id").agg(
        F.min(F.struct(F.col("version_num").isNull().alias("_vn"), (-F.col("version_num")).alias("_v"),
                       F.col("family_name").isNull().alias("_nn"), F.col("family_name").alias("_n"))).alias("_best"),
        F.count_distinct("family_version_id").alias("versions"))
    return best.select("family_id", F.col("_best._n").alias("family_name"), "versions")


def problem_families_by_project(audit: Audit) -> DataFrame:
    rows = audit._family_score_rows.join(audit.rejected_projects.select("project_id"), "project_id", "left_anti")
    st = F.col("status_family")
    bad = rows.where(~st.isin(list(rules.FAMILY_SCORE_IGNORED)) & ~st.isin(list(rules.FAMILY_SCORE_GOOD)))
    return bad.groupBy("project_id", "section", "family_unique_key", "status_family").agg(
        F.count(F.lit(1)).alias("instances"), F.count_distinct("file_id").alias("files"))


def family_name_near_duplicates(audit: Audit) -> DataFrame:
    names = audit.model_elements.where(F.col("family_name").isNotNull()).groupBy("project_id", "family_name").agg(
        F.count(F.lit(1)).alias("_rows"))
    norm = F.lower(F.col("family_name"))
    norm = F.regexp_replace(norm, "[_-]", " ")
    norm = F.trim(F.regexp_replace(norm, r"\s+", " "))
    norm = F.regexp_replace(norm, r" *[0-9]+$", "")
    grouped = names.withColumn("norm", norm).groupBy("project_id", "norm").agg(
        F.count(F.lit(1)).alias("names"), F.array_sort(F.collect_list("family_name")).alias("_l"),
        F.sum("_rows").alias("instances"))
    return grouped.where(F.col("names") >= 2).select(
        "project_id", "norm", "names", F.array_join("_l", " | ").alias("name_list"), "instances")


def family_copy_roots(audit: Audit) -> DataFrame:
    chains = suffix_chains(audit.model_elements.select("project_id", "family_name"), ["project_id"])
    return chains.where(F.col("steps") >= 1).select("project_id", "family_name", "root", "steps")


def family_scope_gaps(audit: Audit) -> DataFrame:
    scope = ingest.family_scope_ingest(audit.src.workbook_cells).select("section", "family_name").distinct()
    sections = audit.project_files.where(F.col("section").isNotNull()).select("project_id", "section").distinct()
    used = (audit.model_elements.join(audit._file_keys.select("file_id", "section"), "file_id")
            .where(F.col("family_name").isNotNull()).select("project_id", "section", "family_name").distinct())
    return sections.join(scope, "section").join(used, ["project_id", "section", "family_name"], "left_anti").select(
        "project_id", "section", "family_name")


# ---------------------------------------------------------------------------- parameters
def shared_parameter_conflicts(audit: Audit) -> DataFrame:
    reg = audit.shared_parameters
    by_guid = reg.where(F.col("guid").isNotNull()).groupBy("guid").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct("name").alias("variants")).where(F.col("entries") > 1)
    by_name = reg.where(F.col("name").isNotNull()).groupBy("name").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct("guid").alias("variants")).where(F.col("variants") > 1)
    return by_guid.select(F.lit("guid").alias("kind"), F.col("guid").alias("item"), "entries", "variants").unionByName(
        by_name.select(F.lit("name").alias("kind"), F.col("name").alias("item"), "entries", "variants"))


def parameter_guid_mismatches(audit: Audit) -> DataFrame:
    reg = audit.shared_parameters.where(F.col("name").isNotNull() & F.col("guid").isNotNull())
    pairs = reg.select("guid", F.col("name").alias("parameter_name")).distinct().withColumn("_pair", F.lit(True))
    guids = reg.select("guid").distinct().withColumn("_guid_known", F.lit(True))
    names = reg.groupBy(F.col("name").alias("parameter_name")).agg(F.count_distinct("guid").alias("_name_guids"))
    d = audit.parameter_definitions.where(F.col("from_shared") == 1)
    d = (d.join(guids, "guid", "left").join(pairs, ["guid", "parameter_name"], "left")
         .join(names, "parameter_name", "left"))
    known = F.coalesce(F.col("_guid_known"), F.lit(False))
    renamed = d.where(known & F.col("_pair").isNull()).withColumn("kind", F.lit("guid_renamed"))
    other = d.where(~known & F.col("_name_guids").isNotNull()).withColumn("kind", F.lit("name_other_guid"))
    out = renamed.unionByName(other)
    return out.select("project_id", "file_id", "parameter_id", "parameter_name", "guid", "kind",
                      F.coalesce(F.col("_name_guids"), F.lit(0)).cast("long").alias("registry_guids"))


def similar_parameter_names(audit: Audit) -> DataFrame:
    d = audit.parameter_definitions.where(F.col("parameter_name").isNotNull()).select(
        "project_id", "file_id", "parameter_name").distinct()
    norm = F.trim(F.regexp_replace(F.lower("parameter_name"), r"\s+", " "))
    norm = F.regexp_replace(norm, r"[ _]*[0-9]+$", "")
    g = d.withColumn("norm", norm).groupBy("project_id", "file_id", "norm").agg(
        F.count(F.lit(1)).alias("names"), F.array_sort(F.collect_list("parameter_name")).alias("_l"))
    return g.where(F.col("names") >= 2).select("project_id", "file_id", "norm", "names",
                                               F.array_join("_l", " | ").alias("name_list"))


def _counted_elements(audit: Audit) -> DataFrame:
    """Counted elements by project and category, with all their types and `type_id` if there is just one."""
    typed = audit._typed_instances.join(audit._categories, "category_id", "left")
    per_element = typed.groupBy("file_id", "element_id").agg(
        F.collect_set("type_id").alias("types"),
        F.collect_set(F.when(F.col("_counted"), F.struct("project_id", "category_name"))).alias("_in"))
    return materialize(per_element.select(
        "file_id", "element_id", "types", F.when(F.size("types") == 1, F.get("types", 0)).alias("type_id"),
        F.explode("_in").alias("_in")).select("*", "_in.*").drop("_in"))


def _named_fills(audit: Audit, rows: DataFrame) -> DataFrame:
    """Whether each value row is filled, under its parameter's name."""
    names = audit._unique_names.where(F.col("parameter_name").isNotNull())
    return rows.withColumn("filled", ~_blank(render_value())).join(names, ["project_id", "parameter_id"]).select(
        "file_id", "element_id", "parameter_name", "filled")


def _type_fills(audit: Audit) -> DataFrame:
    """(file_id, type_id, parameter_name, filled) of every type."""
    fills = _named_fills(audit, audit._type_raw()).withColumnRenamed("element_id", "type_id")
    return small_side(materialize(fills.groupBy("file_id", "type_id", "parameter_name").agg(F.bool_or("filled").alias("filled"))))


def _fill_rates(elements: DataFrame, filled: DataFrame) -> DataFrame:
    per_category = elements.groupBy(F.col("project_id").alias("_p"), F.col("category_name").alias("_c")).agg(F.count("*").alias("elements"))
    rate = F.least(F.lit(1.0), F.col("filled") / F.col("elements"))
    same = (F.col("project_id") == F.col("_p")) & F.col("category_name").eqNullSafe(F.col("_c"))
    return filled.join(per_category, same).select(
        "project_id", "category_name", "parameter_name", "elements", F.col("filled").cast("long"), rate.alias("fill_rate"))


def _fills(audit: Audit, elements: DataFrame, per_element: bool) -> tuple[DataFrame, DataFrame]:
    """How many elements have a name filled by their type, and the values set on elements themselves.

    Names that a type fills count once per element of the type; only values set on elements
    themselves are looked at one by one. The few elements with several types take part there.
    Of those values, `filled` are the ones whose name the type leaves open, so both parts add up. They come one
    by one, or one `per_element` and name.
    """
    types = _type_fills(audit)
    per_type = elements.where(F.col("type_id").isNotNull()).groupBy("project_id", "category_name", "file_id", "type_id").agg(
        F.count("*").alias("_n"))
    inherited = per_type.join(types, ["file_id", "type_id"]).groupBy(*FILL_KEY).agg(
        F.sum(F.when(F.col("filled"), F.col("_n")).otherwise(0)).alias("filled"))
    several = elements.where(F.col("type_id").isNull()).select("file_id", "element_id", F.explode("types").alias("type_id"))
    own = _named_fills(audit, audit._instance_raw()).unionByName(
        several.join(types, ["file_id", "type_id"]).select("file_id", "element_id", "parameter_name", "filled"))
    if per_element:
        own = own.groupBy("file_id", "element_id", "parameter_name").agg(F.bool_or("filled").alias("filled"))
    by_type = types.where("filled").withColumnRenamed("filled", "_by_type")
    own = own.join(elements.drop("types"), ["file_id", "element_id"]).join(by_type, ["file_id", "type_id", "parameter_name"], "left")
    return inherited, own.select(*FILL_KEY, "file_id", "element_id", (F.col("filled") & F.col("_by_type").isNull()).alias("filled"))


def parameter_fill_rates(audit: Audit) -> DataFrame:
    """Share of counted elements with a filled value, by category and parameter name."""
    elements = _counted_elements(audit)
    inherited, own = _fills(audit, elements, per_element=True)
    own = own.groupBy(*FILL_KEY).agg(F.count_if("filled").alias("filled"))
    return _fill_rates(elements, inherited.unionByName(own).groupBy(*FILL_KEY).agg(F.sum("filled").alias("filled")))


def expected_parameters(audit: Audit, min_share: float = 0.9) -> DataFrame:
    """Elements without a filled value of a parameter that `min_share` of their category's elements have filled.

    Each element's filled names are taken from the expected ones of its category, so there is one row per element and
    not one per element and expected name.
    """
    rates = parameter_fill_rates(audit).where(F.col("fill_rate") >= min_share)
    expected = materialize(rates.groupBy(F.col("project_id").alias("_p"), F.col("category_name").alias("_c")).agg(
        F.map_from_entries(F.collect_list(F.struct("parameter_name", "fill_rate"))).alias("_rates")))
    elements = _counted_elements(audit).join(
        small_side(expected), (F.col("project_id") == F.col("_p")) & F.col("category_name").eqNullSafe(F.col("_c")))
    by_type = _type_fills(audit).where("filled").groupBy("file_id", "type_id").agg(F.collect_set("parameter_name").alias("_names"))
    inherited = elements.select("file_id", "element_id", F.explode("types").alias("type_id")).join(
        by_type, ["file_id", "type_id"]).groupBy("file_id", "element_id").agg(F.flatten(F.collect_list("_names")).alias("_inherited"))
    own = _named_fills(audit, audit._instance_raw()).where("filled").groupBy("file_id", "element_id").agg(F.collect_set("parameter_name").alias("_own"))
    none = F.array().cast("array<string>")
    missing = F.array_except(F.array_except(F.map_keys("_rates"), F.coalesce("_own", none)), F.coalesce("_inherited", none))
    return elements.join(own, ["file_id", "element_id"], "left").join(inherited, ["file_id", "element_id"], "left").select(
        "project_id", "file_id", "element_id", "category_name", "_rates", F.explode(missing).alias("parameter_name")).withColumn(
        "fill_rate", F.col("_rates")[F.col("parameter_name")]).drop("_rates")


def approx_parameter_fill_rates(audit: Audit, lg_config_k: int = 14) -> DataFrame:
    """Fill rates with the elements that carry a value themselves counted by one sketch per category and name.

    No value is grouped by element, and sketches are not copied for every name of a type.
    """
    elements = _counted_elements(audit)
    inherited, own = _fills(audit, elements, per_element=False)
    element = F.when(F.col("filled"), F.xxhash64("file_id", "element_id"))
    own = own.groupBy(*FILL_KEY).agg(F.hll_sketch_estimate(F.hll_sketch_agg(element, F.lit(lg_config_k))).alias("filled"))
    return _fill_rates(elements, inherited.unionByName(own).groupBy(*FILL_KEY).agg(F.sum("filled").alias("filled")))


def approx_family_share(audit: Audit, lg_config_k: int = 21) -> DataFrame:
    """Family score from HyperLogLog sketches of family keys (small counts stay exact)."""
    rows = audit._family_score_rows
    st = F.col("status_family")
    num = F.when(st.isin(list(rules.FAMILY_SCORE_GOOD)), F.col("family_unique_key"))
    den = F.when(~st.isin(list(rules.FAMILY_SCORE_IGNORED)), F.col("family_unique_key"))
    est = rows.groupBy(*KEY).agg(
        F.hll_sketch_agg(num, lg_config_k).alias("_n"), F.hll_sketch_agg(den, lg_config_k).alias("_d"))
    est = est.select(*KEY, F.hll_sketch_estimate("_n").alias("numerator"),
                     F.hll_sketch_estimate("_d").alias("denominator"))
    out = audit.section_spine.select(*KEY).join(est, KEY, "left").fillna(0, ["numerator", "denominator"])
    share = F.when(F.col("denominator") > 0, F.least(F.lit(1.0), F.col("numerator") / F.col("denominator"))) \
        .otherwise(F.lit(0.0))
    return out.select(*KEY, F.col("numerator").cast("long"), F.col("denominator").cast("long"),
                      share.alias("correct_family"))


# ---------------------------------------------------------------------------- geometry
def coordinate_deviations(audit: Audit) -> DataFrame:
    cf = audit.coordinate_findings
    coords = [out for out, _ in rules.BASE_POINT_COORDINATES]
    master = cf.where(F.col("type_file") == rules.MASTER_FILE)
    single = master.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("_n"), *[F.max(c).alias(f"_m_{c}") for c in coords]).where(F.col("_n") == 1)
    working = cf.where(F.col("type_file") == rules.WORKING_FILE).join(single, "project_id")
    diffs = [(F.col(c) - F.col(f"_m_{c}")).alias(f"d_{c}") for c in coords]
    out = working.select("project_id", "file_id", "element_id", "section", *diffs, "presence_of_errors")
    max_abs = F.greatest(*[F.abs(F.col(f"d_{c}")) for c in coords])
    return out.select("project_id", "file_id", "element_id", "section", *[f"d_{c}" for c in coords],
                      max_abs.alias("max_abs"), "presence_of_errors")


def level_consistency(audit: Audit) -> DataFrame:
    lv = audit.level_findings.where(F.col("name").isNotNull())
    master = F.col("type_file") == rules.MASTER_FILE
    return lv.groupBy("project_id", "name").agg(
        F.count_distinct("file_id").alias("files"),
        F.count_distinct(F.when(F.col("type_file") == rules.WORKING_FILE, F.col("file_id"))).alias("working_files"),
        F.count_distinct("benchmark").alias("distinct_elevations"),
        F.min("benchmark").alias("min_mm"), F.max("benchmark").alias("max_mm"),
        F.min(F.when(master, F.col("benchmark"))).alias("master_mm"),
        F.bool_or(master).alias("in_master"))


def level_elevation_outliers(audit: Audit, tolerance: float = 0.15, same_level_mm: int = 300) -> DataFrame:
    """Levels off the project's storey grid.

    Elevations at most `same_level_mm` above the next lower one belong to the same storey, as
    structure and finish do. The storey height is the median gap between storeys, and the grid
    lies where most levels are (their mean phase). A level is an outlier when it is more than
    `tolerance` storeys away from the grid. Projects with one storey have no grid and no outliers.
    """
    lv = audit.level_findings.where(F.col("benchmark").isNotNull())
    w = Window.partitionBy("project_id").orderBy("benchmark")
    below = F.col("benchmark") - F.lag("benchmark").over(w)
    storeys = lv.select("project_id", "benchmark").distinct().withColumn("_below", below).where(
        F.col("_below").isNull() | (F.col("_below") > same_level_mm))
    height = storeys.withColumn("_gap", below).groupBy("project_id").agg(F.percentile("_gap", 0.5).alias("storey_height_mm"))
    turn = 2 * F.pi() * F.col("benchmark") / F.col("storey_height_mm")
    phase = lv.join(height, "project_id").groupBy("project_id", "storey_height_mm").agg(
        (F.atan2(F.avg(F.sin(turn)), F.avg(F.cos(turn))) / (2 * F.pi())).alias("_phase"))
    place = F.col("benchmark") / F.col("storey_height_mm") - F.col("_phase")
    off = F.abs(place - F.rint(place))
    return lv.join(phase, "project_id", "left").select(
        "project_id", "file_id", "section", "element_id", "name", "benchmark", "storey_height_mm",
        (off * F.col("storey_height_mm")).alias("grid_offset_mm"),
        F.coalesce(off > tolerance, F.lit(False)).alias("is_outlier"))


# ---------------------------------------------------------------------------- sources
def dangling_references(src: Sources, quarantine_dir: str) -> DataFrame:
    """Rows pointing to a file, type, family, category, element or parameter that does not exist.

    For each check the table's distinct keys are looked up first, so only keys are shuffled and the rows themselves meet
    just the few keys that are missing. Failing rows are written under `<quarantine_dir>/<table>`, in one folder per
    check, and counted from there.
    """
    types = src.element_types.select("file_id", "type_id")
    definitions = ("parameter", src.parameter_defs.select("file_id", "parameter_id"), F.lit(True))
    further = {
        "element_instances": [
            ("type", types, F.col("type_id") != -1),
            ("family", src.loaded_families.select("file_id", "revit_family_id"), F.col("revit_family_id").isNotNull()),
            ("category", src.categories.select("category_id"), F.col("category_id").isNotNull())],
        "instance_values": [("element", src.element_instances.select("file_id", "element_id"), F.lit(True)), definitions],
        "type_values": [("type_value", types.withColumnRenamed("type_id", "element_id"), F.lit(True)), definitions],
    }
    files = src.model_files.select("file_id", "project_id").distinct()
    counts = []
    for table in FILE_SCOPED:
        rows = tagged = src.table(table)
        failed = []
        for check, known, applies in [("file", files.select("file_id"), F.lit(True)), *further.get(table, [])]:
            incomplete = reduce(Column.__or__, [F.col(c).isNull() for c in known.columns])
            keys = rows.where(applies & ~incomplete).select(*known.columns).distinct()
            missing = small_side(materialize(keys.join(known, known.columns, "left_anti"))).withColumn(f"_{check}", F.lit(True))
            tagged = tagged.join(missing, known.columns, "left")
            failed.append(F.when(applies & (incomplete | F.col(f"_{check}").isNotNull()), check))
        failing = tagged.select(*rows.columns, F.explode(F.array_compact(F.array(*failed))).alias("check")).join(
            files, "file_id", "left")
        folder = write_attempt(failing, f"{quarantine_dir.rstrip('/')}/{table}", ["check"])
        counts.append(rows.sparkSession.read.schema(failing.schema).parquet(folder).select("check", "project_id"))
    return reduce(DataFrame.union, counts).groupBy("check", "project_id").agg(F.count("*").alias("failing_rows"))


def repeated_source_rows(src: Sources) -> DataFrame:
    """Exact repeats and identity conflicts per source, from one shuffle of each table.

    Only the identifying columns and a hash of the others are moved. Rows of one identity are equal if
    their hashes are; an identity with a second hash is a conflict.
    """
    parts = []
    for name in src.names():
        df = src.table(name)
        ident = list(IDENTITY_COLUMNS[name])
        others = [c for c in df.columns if c not in ident]
        # A hash skips nulls, so their places are hashed too.
        rows = df.select(*ident, F.xxhash64(*others, *[F.col(c).isNull() for c in others]).alias("_hash"))
        tasks = df.count() // SORTED_ROWS
        if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
            rows = rows.repartition(tasks, *ident)
        same_identity = Window.partitionBy(*ident).orderBy("_hash")
        rows = rows.select(
            F.coalesce(F.col("_hash") != F.lag("_hash").over(same_identity), F.lit(True)).alias("_new"),
            F.dense_rank().over(same_identity).alias("_variant"))
        parts.append(rows.agg(
            F.count("*").alias("rows"), F.count_if("_new").alias("distinct_rows"),
            F.count_if(F.col("_new") & (F.col("_variant") == 2)).alias("key_conflicts"),
        ).select(F.lit(name).alias("table_name"), "rows", "distinct_rows",
                 (F.col("rows") - F.col("distinct_rows")).alias("repeated"), "key_conflicts"))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------------------- structure
def category_element_counts(audit: Audit) -> DataFrame:
    e = audit._elements.join(audit._file_keys.select("file_id", "section"), "file_id")
    per_element = e.groupBy("project_id", "section", "category_name", "file_id", "element_id").agg(
        F.bool_or("filtration").alias("_counted"))
    counts = per_element.groupBy("project_id", "section", "category_name").agg(
        F.count(F.lit(1)).alias("elements"), F.count_if("_counted").alias("counted"))
    families = (e.where(F.col("family_name").isNotNull()).select("project_id", "section", "category_name",
                                                                  "family_name").distinct()
                .groupBy("project_id", "section", "category_name").agg(F.count(F.lit(1)).alias("families")))
    keys = ["project_id", "section", "category_name"]
    fam = families.select(*[F.col(k).alias(f"_f_{k}") for k in keys], "families")
    cond = None
    for k in keys:
        c = counts[k].eqNullSafe(fam[f"_f_{k}"])
        cond = c if cond is None else cond & c
    out = counts.join(fam, cond, "left")
    return out.select("project_id", "section", "category_name", F.col("elements").cast("long"),
                      F.col("counted").cast("long"), F.coalesce("families", F.lit(0)).cast("long").alias("families"))


def category_roots(src: Sources) -> DataFrame:
    cats = src.categories
    roots = chain_roots(cats, node="category_id", parent="parent_id")
    names = cats.select(F.col("category_id").alias("root"), F.col("category_name").alias("root_name"))
    return roots.join(names, "root", "left").select(
        "category_id", F.col("root").alias("root_category_id"), "root_name", "depth")


def _links_between_models(audit: Audit) -> DataFrame:
    """Distinct (project_id, src, dst): the model `src` links the model `dst` of the same project."""
    links = audit._link_elements.where(F.col("type_name").isNotNull()).select(
        "project_id", F.col("file_id").alias("src"), F.col("type_name").alias("_target"))
    targets = audit.project_files.where(F.col("file_name").isNotNull()).select(
        "project_id", F.col("file_id").alias("dst"),
        F.concat(F.col("file_name"), F.lit(rules.LINK_FILE_SUFFIX)).alias("_target"))
    return links.join(targets, ["project_id", "_target"]).select("project_id", "src", "dst").distinct()


def linked_model_reach(audit: Audit) -> DataFrame:
    reach = reachability(_links_between_models(audit), scope=["project_id"], src="src", dst="dst")
    return reach.select("project_id", F.col("src").alias("file_id"), F.col("dst").alias("reached_file_id"), "hops")


def link_cycles(audit: Audit) -> DataFrame:
    """Links between models that reach each other through links, by group of such models."""
    links = materialize(_links_between_models(audit))
    groups = materialize(cyclic_groups(links))
    models = groups.groupBy("component").agg(F.count("*").alias("models"))
    ends = lambda side: small_side(groups.select(F.col("node").alias(side), F.col("component").alias(f"_{side}")))
    return links.join(ends("src"), "src").join(ends("dst"), "dst").where("_src = _dst").join(
        models, F.col("_src") == F.col("component")).select(
        "project_id", F.col("component").alias("cycle_id"), F.col("src").alias("file_id"), F.col("dst").alias("linked_file_id"), "models")


MATRIX_KEYS = ["project_id", "file_id", "element_id", "category_name"]


def _matrix_values(audit: Audit, elements: DataFrame) -> DataFrame:
    """(category_name, file_id, element_id, parameter_name, value) of the elements' named parameters."""
    return audit.named_parameter_values.where(F.col("parameter_name").isNotNull()).select(
        "file_id", "element_id", "parameter_name", "value").join(
        elements.select("file_id", "element_id", "category_name").distinct(), ["file_id", "element_id"])


def _matrix(elements: DataFrame, values: DataFrame, names: list[str]) -> DataFrame:
    """A row per element and a column per parameter name; names that differ only in case from an earlier one or a key get a number."""
    columns = _unique_columns(names, MATRIX_KEYS)
    wide = values.groupBy("file_id", "element_id").pivot("parameter_name", names).agg(F.min("value")) if names else \
        values.select("file_id", "element_id").distinct()
    return elements.join(wide.toDF("file_id", "element_id", *columns), ["file_id", "element_id"], "left").select(
        *MATRIX_KEYS, *[F.col(f"`{c.replace('`', '``')}`") for c in columns])


def element_parameter_matrix(audit: Audit, category_name: str | None = None) -> DataFrame:
    """One row per counted element of a category, one column per parameter name (smallest value when several).

    Without a category, the one with the most elements. Columns are the names found in the category.
    """
    elements = _counted_elements(audit).select(*MATRIX_KEYS)
    if category_name is None:
        largest = elements.where(F.col("category_name").isNotNull()).groupBy("category_name").count().orderBy(
            F.desc("count"), "category_name").first()
        category_name = largest["category_name"] if largest else ""
    elements = elements.where(F.col("category_name") == category_name)
    values = materialize(_matrix_values(audit, elements))
    return _matrix(elements, values, sorted(r["parameter_name"] for r in values.select("parameter_name").distinct().collect()))


def element_parameter_matrices(audit: Audit, output_dir: str, parallelism: int = 4) -> DataFrame:
    """Write the matrix of every category with counted elements; the list of these tables with their sizes.

    The values are read once and laid out by category, so each table reads its own part only. A category without a
    name has a table too.
    """
    spark = audit.src.model_files.sparkSession
    elements, values = _counted_elements(audit).select(*MATRIX_KEYS), f"{output_dir}/values"
    long = _matrix_values(audit, elements).withColumn("_category", F.xxhash64("category_name"))
    long.write.partitionBy("_category").parquet(values)
    long = spark.read.schema(long.schema).parquet(values)
    names: dict[str | None, list[str]] = {r["category_name"]: [] for r in elements.select("category_name").distinct().collect()}
    for r in long.select("category_name", "parameter_name").distinct().orderBy("parameter_name").collect():
        names[r["category_name"]].append(r["parameter_name"])

    def write(item: tuple[int, str | None]) -> tuple[str | None, str, int]:
        number, category = item
        path, own = f"{output_dir}/category={number}", F.col("category_name").eqNullSafe(F.lit(category))
        of_category = long.where((F.col("_category") == F.xxhash64(F.lit(category).cast("string"))) & own)
        _matrix(elements.where(own), of_category, names[category]).write.parquet(path)
        return category, path, len(names[category])

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        written = list(pool.map(write, enumerate(sorted(names, key=lambda c: (c is not None, c)))))
    tables = spark.createDataFrame(written, "_name string, path string, parameters int")
    return elements.groupBy("category_name").agg(F.count("*").alias("elements")).join(
        F.broadcast(tables), F.col("category_name").eqNullSafe(F.col("_name"))).select("category_name", "elements", "parameters", "path")


def _unique_columns(names: list[str], taken: list[str]) -> list[str]:
    """The names, numbered where they equal another column but for case."""
    seen, out = {t.lower() for t in taken}, []
    for name in names:
        column, n = name, 1
        while column.lower() in seen:
            n += 1
            column = f"{name} ({n})"
        seen.add(column.lower())
        out.append(column)
    return out


# ---------------------------------------------------------------------------- scorecard roll-ups
def _assignment_match(audit: Audit) -> DataFrame:
    """Per project, the distribution-sheet row of its short name with the smallest pm_code."""
    rows = ingest.project_assignment_ingest(audit.src.workbook_cells)
    token = F.element_at(F.split(F.trim(F.col("name")), r"\s+"), -1)
    projects = audit.src.projects.select("project_id", F.concat(F.lit(rules.SHORT_NAME_PREFIX), token).alias(
        "short_name"))
    matched = projects.join(rows, "short_name")
    cols = [c for c in rows.columns if c != "short_name"]
    best = matched.groupBy("project_id").agg(
        F.min(F.struct(F.col("pm_code").isNull().alias("_null"), *[F.col(c) for c in ["pm_code"] +
                                                                     [c for c in cols if c != "pm_code"]])).alias(
            "_m"))
    return best.select("project_id", *[F.col(f"_m.{c}").alias(c) for c in cols])


def scorecard_by_region(audit: Audit) -> DataFrame:
    card = scores.scorecard(audit)
    m = _assignment_match(audit).select("project_id", "region", "housing_class")
    out = card.join(m, "project_id", "left")
    errors = list(scores.SCORECARD_COLUMNS[3:8])
    return out.groupBy("region", "housing_class", "section").agg(
        F.count_distinct("project_id").alias("projects"),
        *[F.sum(c).cast("long").alias(c) for c in errors],
        F.avg("correct_family").alias("correct_family_avg"))


def scorecard_cube(audit: Audit) -> DataFrame:
    """Scorecard totals for every combination of region, housing class and section, subtotals included, in one pass.

    `totals_over` lists the dimensions that a row sums over, so a subtotal differs from the row of projects without a
    region or class, where the dimension is null too.
    """
    dimensions = ["region", "housing_class", "section"]
    match = _assignment_match(audit).select("project_id", "region", "housing_class")
    over = F.array_compact(F.array(*[F.when(F.grouping(d) == 1, F.lit(d)) for d in dimensions]))
    return scores.scorecard(audit).join(match, "project_id", "left").cube(*dimensions).agg(
        over.alias("totals_over"), F.count_distinct("project_id").alias("projects"),
        *[F.sum(c).cast("long").alias(c) for c in scores.SCORECARD_COLUMNS[3:8]],
        F.avg("correct_family").alias("correct_family_avg"))


def section_owner_scorecard(audit: Audit) -> DataFrame:
    card = scores.scorecard(audit)
    m = _assignment_match(audit)
    out = card.join(m, "project_id", "left")
    owner = F.lit(None).cast("string")
    for section, column in rules.SECTION_OWNER_COLUMNS:
        owner = F.when(F.col("section") == section, F.col(column)).otherwise(owner)
    total = sum((F.col(c) for c in scores.SCORECARD_COLUMNS[3:8]), F.lit(0))
    return out.select("project_id", "section", owner.alias("owner"), "coordinator",
                      total.cast("long").alias("total_errors"), "correct_family")


def project_health_ranking(audit: Audit, top: int = 10) -> DataFrame:
    card = scores.scorecard(audit)
    total = sum((F.col(c) for c in scores.SCORECARD_COLUMNS[3:8]), F.lit(0))
    rows = card.select("project_id", "section", total.alias("_t"))
    per = rows.groupBy("project_id").agg(
        F.sum("_t").cast("long").alias("total_errors"), F.count(F.lit(1)).alias("sections"),
        F.min(F.struct((-F.col("_t")).alias("_neg"), F.col("section").alias("_s"))).alias("_w"))
    best = per.orderBy(F.col("total_errors").desc(), F.col("project_id").asc()).limit(top)
    w = Window.orderBy(F.col("total_errors").desc(), F.col("project_id").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "project_id", "total_errors",
                       F.col("sections").cast("long"), F.col("_w._s").alias("worst_section"))


def week_over_week(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Each scorecard measure of `current` next to `previous`, with the change (null when new)."""
    measures = list(scores.SCORECARD_COLUMNS[3:])
    prev = previous.select("project_id", "section", F.col("datetime").alias("previous_datetime"),
                           *[F.col(c).alias(f"_p_{c}") for c in measures])
    out = current.join(prev, ["project_id", "section"], "full")
    return out.select(
        "project_id", "section", "datetime", "previous_datetime",
        *[F.col(c) for c in measures],
        *[(F.col(c) - F.col(f"_p_{c}")).alias(f"delta_{c}") for c in measures])


def registry_at(snapshots: DataFrame, ts: Column | None, newest: bool) -> DataFrame:
    """The distinct registry rows of the snapshot at `ts`, by default the newest or the oldest one."""
    end = (F.max if newest else F.min)("snapshot_at")
    moment = snapshots.agg(end.alias("_end")).select((F.col("_end") if ts is None else ts).alias("_at"))
    return snapshots.join(F.broadcast(moment), F.col("snapshot_at") == F.col("_at")).drop("snapshot_at", "_at").distinct()


def registry_score_impact(src: Sources, snapshots: DataFrame, old_ts: Column | None = None,
                          new_ts: Column | None = None) -> DataFrame:
    """Family scores of the same models against two snapshots of the family registry."""
    registry = lambda ts, newest: materialize(registry_at(snapshots, ts, newest).select(src.family_registry.columns))
    audit = Audit(src.with_tables(family_registry=registry(old_ts, False)))
    old = scores.score_families(audit).withColumnRenamed("correct_family", "correct_family_old")
    new = scores.score_families(audit.with_registry(registry(new_ts, True))).withColumnRenamed("correct_family", "correct_family_new")
    change = round2(F.col("correct_family_new") - F.col("correct_family_old"))
    return old.join(new, KEY).select(*KEY, "correct_family_old", "correct_family_new", change.alias("change"))


def registry_drift(snapshots: DataFrame, old_ts: Column | None = None, new_ts: Column | None = None) -> DataFrame:
    """Compare two snapshots of the family registry by (family_id, family_version_id).

    By default the earliest and the latest. A pair counts as changed if its name or status differs.
    """
    at = lambda ts, end: (
        registry_at(snapshots, ts, end == "new")
        .select("family_id", "family_version_id", F.col("family_name").alias(f"{end}_name"), F.col("status").alias(f"{end}_status"),
                F.lit(True).alias(f"_{end}")).distinct())
    both = at(old_ts, "old").join(at(new_ts, "new"), ["family_id", "family_version_id"], "full")
    change = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
              .when(~(F.col("old_name").eqNullSafe(F.col("new_name")) & F.col("old_status").eqNullSafe(F.col("new_status"))), "changed"))
    return both.withColumn("change", change).where("change is not null").select(
        "family_id", "family_version_id", "change", "old_name", "new_name", "old_status", "new_status")


def error_episodes(history: DataFrame) -> DataFrame:
    """Longest sequences of consecutive runs of a project's section with errors of one kind."""
    measures = ["errors_coordinates", "errors_levels", "errors_navisworks", "errors_ws_links", "errors_checking_parameters"]
    series = Window.partitionBy("project_id", "section").orderBy("datetime")
    rows = history.select("datetime", "project_id", "section", *measures).distinct().withColumns({
        "_run": F.row_number().over(series), "_last": F.max("datetime").over(Window.partitionBy("project_id", "section"))})
    long = rows.select("datetime", "project_id", "section", "_run", "_last", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures])).alias("_m")).select("*", "_m.*")
    # Runs with errors that follow each other keep the same distance to their rank among such runs.
    ranked = long.where("value > 0").withColumn("_episode", F.col("_run") - F.row_number().over(
        Window.partitionBy("project_id", "section", "measure").orderBy("datetime")))
    return ranked.groupBy("project_id", "section", "measure", "_episode").agg(
        F.min("datetime").alias("opened_at"), F.max("datetime").alias("last_at"), F.count("*").alias("runs"),
        F.max("value").alias("peak"), F.max(F.col("datetime") == F.col("_last")).alias("is_open")).drop("_episode")


def level_grid_by_section(missing_levels: DataFrame) -> DataFrame:
    """Levels that the master lacks by project, section and elevation: models and level names."""
    working = missing_levels.where(~F.col("section").eqNullSafe(F.lit("РФ")))
    return working.groupBy("project_id", "section", "benchmark").agg(
        F.count_distinct("file_id").alias("models"),
        F.array_join(F.array_sort(F.collect_set("name")), "; ").alias("names"))
