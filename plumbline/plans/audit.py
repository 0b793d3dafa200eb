"""The audit of all projects as one lazy DataFrame graph.

`Audit` holds the sources of one run and exposes every intermediate table as a property:
the extracts (active projects, their files and elements, rendered parameter values), the
enrichments (sections, categories, parameter origins, family classes), the finding tables of
each check, the rejected projects and the scores. Nothing is computed until a table is read
or written; tables used by several checks are built once per `Audit`.

Scale notes. The parameter values are the largest input and the type-to-instance inheritance
multiplies them further. The checks read only a handful of parameter names, two anchor values
and parameter 5, so `audit_values` narrows instance and type values to those rows before the
inheritance join, and parameter usage is computed from distinct (file, parameter) pairs with
map-side aggregation. Lookup tables (files, registries, categories, the known-parameter list)
are broadcast only after their size is checked. Every grouping is keyed by project or finer.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline import rules
from plumbline.functions.values import (
    file_kind,
    is_decimal,
    not_in_keep_null,
    parse_decimal,
    render_value,
    round2,
    round_half_even,
    section_of,
    text_or_empty,
)
from plumbline.operators.copies import flag_suffix_copies
from plumbline.operators.eav import inherit_attributes, pivot_attributes
from plumbline.operators.joins import materialize, small_side
from plumbline.sources import ingest
from plumbline.sources.tables import Sources

VALUE_COLUMNS = ("value_int", "value_str", "value_double", "data_value_type", "as_value_str")
CHECKED_NAMES = tuple(
    [name for _, name in rules.BASE_POINT_COORDINATES]
    + [rules.LEVEL_NAME, rules.LEVEL_ELEVATION, rules.VIEW_NAME, rules.VIEW_CROP]
)
ANCHOR_VALUES = (rules.BASE_POINT_ANCHOR, rules.LEVEL_ANCHOR)


def timestamp_literal(ts: datetime) -> Column:
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


class Audit:
    """All tables of one audit run over `sources`, scored at `run_ts`."""

    def __init__(self, sources: Sources, run_ts: datetime | None = None, instance_usage: DataFrame | None = None):
        """`instance_usage`, when given, replaces the distinct (file_id, parameter_id) pairs of
        instance values; a streaming run passes the pairs it has staged so far."""
        self.src = sources
        self._run_ts = run_ts
        self._instance_usage = instance_usage

    # ------------------------------------------------------------------ run time
    @cached_property
    def run_ts(self) -> datetime:
        """The run's timestamp; without one, the moment of the newest model export."""
        if self._run_ts is not None:
            return self._run_ts
        row = self.src.model_files.agg(F.max("exported_at").cast("timestamp_ntz").alias("t")).first()
        return row["t"] if row and row["t"] is not None else datetime(1970, 1, 1)

    @property
    def run_ts_col(self) -> Column:
        return timestamp_literal(self.run_ts)

    def with_registry(self, family_registry: DataFrame) -> "Audit":
        """The audit of the same models against another family registry.

        Tables built so far are shared, but for those that depend on the registry.
        """
        other = Audit(self.src.with_tables(family_registry=family_registry), self._run_ts, self._instance_usage)
        dependent = ("src", "family_registry", "_family_statuses", "family_statuses", "_family_score_rows")
        other.__dict__.update({name: table for name, table in self.__dict__.items() if name not in dependent})
        return other

    def write_model_tables(self, parallelism: int = 2) -> "Audit":
        """Write the tables that `with_values` takes over, independent ones as concurrent Spark jobs."""
        self._file_keys
        tables = {
            "_files": lambda: self._files,
            "_link_elements": lambda: self._link_elements,
            "parameter_definitions": lambda: self.parameter_definitions,
            "_model_rejections": lambda: self._model_rejections,
        }

        def write(names: list[str]) -> None:
            with ThreadPoolExecutor(max_workers=parallelism) as pool:
                self.__dict__.update(zip(names, pool.map(lambda name: materialize(tables[name]()), names)))

        self._used_types
        write(list(tables))
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            list(pool.map(lambda name: getattr(self, name), ["_link_keys", "_wanted_ids", "used_parameters", "_registered_guids"]))
        self._value_candidates
        # The family score asks which statuses a family has in a section, not how many elements have them.
        tables["_family_score_rows"] = lambda: self._family_score_rows.select(
            "project_id", "section", "family_unique_key", "status_family").distinct()
        tables["_values_but_in_place"] = lambda: self._values_but_in_place
        write(["_family_score_rows", "_values_but_in_place"])
        return self

    def with_values(self, instance_values: DataFrame, instance_usage: DataFrame, projects: list[int] | None = None) -> "Audit":
        """The audit of the same models with these instance values, for some projects or all.

        This audit must have no instance values of its own and have its model tables written. They are not
        computed again; only what the values decide is. `instance_values` are `value_candidates`.
        """
        of_projects = (lambda t: t) if projects is None else lambda t: t.where(F.col("project_id").isin(projects))
        other = Audit(self.src.with_tables(instance_values=instance_values), self._run_ts, instance_usage)
        shared = other.__dict__
        shared.update({name: of_projects(getattr(self, name)) for name in (
            "_files", "_file_keys", "_link_elements", "parameter_definitions", "_model_rejections", "_used_types", "_wanted_ids")})
        shared.update({name: getattr(self, name) for name in ("_categories", "_link_keys", "_registered_guids", "family_registry")})
        usage = instance_usage.join(other._file_keys.select("file_id", "project_id"), "file_id").select("project_id", "parameter_id")
        shared["used_parameters"] = usage.unionByName(of_projects(self.used_parameters)).distinct()
        shared["_unique_names"] = other.unique_parameters.select("project_id", "parameter_id", "parameter_name")
        inherited = self._value_candidates
        # Only marks of in-place families among the values change a family's status.
        if other._instance_raw().where(F.col("parameter_id") == rules.IN_PLACE_PARAMETER_ID).isEmpty():
            shared["_family_score_rows"] = of_projects(self._family_score_rows)
            inherited = self._values_but_in_place
        own = other._instance_raw().withColumn("value", render_value())
        shared["_value_candidates"] = other._readable(own).unionByName(of_projects(inherited))
        shared["audit_values"] = materialize(other.audit_values)
        with ThreadPoolExecutor(max_workers=2) as pool:
            list(pool.map(lambda name: getattr(other, name), ["_base_points", "_level_rows"]))
        shared["section_spine"] = materialize(other.section_spine)
        return other

    def prepare(self, parallelism: int = 4) -> "Audit":
        """Build the shared intermediates now, independent ones as concurrent Spark jobs.

        Small stages rarely fill a cluster: parameter usage and the narrowed values are scanned side
        by side, then the base-point, level and family-status tables.
        """
        self._file_keys
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            list(pool.map(lambda name: getattr(self, name), ["_link_keys", "_used_types", "_wanted_ids"]))
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            list(pool.map(lambda name: getattr(self, name), ["used_parameters", "_value_candidates"]))
        self._unique_names
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            list(pool.map(lambda name: getattr(self, name), ["_base_points", "_level_rows", "_family_statuses"]))
        self.rejected_projects
        return self

    # ------------------------------------------------------------------ projects and files
    @cached_property
    def active_projects(self) -> DataFrame:
        """Projects the audit covers: a status that is present and not the excluded one."""
        p = self.src.projects
        return p.where(F.col("status").isNotNull() & (F.col("status") != rules.EXCLUDED_STATUS)).select(
            "project_id", "name")

    @cached_property
    def file_sections(self) -> DataFrame:
        """Every model file with the design section its name encodes (null for a null name)."""
        return self.src.model_files.select("file_id", "file_name", section_of("file_name").alias("section"))

    @cached_property
    def _files(self) -> DataFrame:
        """Files of active projects with section and export time; one row per model file."""
        files = self.src.model_files.join(self.active_projects.select("project_id"), "project_id", "left_semi")
        return files.select("project_id", "file_id", "file_name", section_of("file_name").alias("section"),
                            "exported_at")

    @cached_property
    def project_files(self) -> DataFrame:
        """Model files of active projects with their section."""
        return self._files.select("project_id", "file_id", "file_name", "section")

    @cached_property
    def _file_keys(self) -> DataFrame:
        """file_id -> project_id and section of active files, checked small enough to broadcast."""
        return small_side(self._files.select("file_id", "project_id", "section"))

    # ------------------------------------------------------------------ elements
    @cached_property
    def _instances(self) -> DataFrame:
        """Element instances of active files, with project_id."""
        return self.src.element_instances.join(self._file_keys.select("file_id", "project_id"), "file_id")

    @cached_property
    def _typed_instances(self) -> DataFrame:
        return self._instances.where(F.col("type_id") != -1)

    @cached_property
    def model_elements(self) -> DataFrame:
        """Typed instances of active projects with type name, family name and registry ids; repeats kept."""
        types = self.src.element_types.select("file_id", "type_id", "type_name", "family_name")
        fams = self.src.loaded_families.select("file_id", "revit_family_id", "family_id", "family_version_id")
        joined = self._typed_instances.join(types, ["file_id", "type_id"], "left").join(
            fams, ["file_id", "revit_family_id"], "left")
        return joined.select("project_id", "file_id", "element_id", "category_id", "type_name", "family_name",
                             "family_id", "family_version_id")

    @cached_property
    def _categories(self) -> DataFrame:
        c = self.src.categories
        counted = (
            (F.col("upload") == rules.COUNTED_UPLOAD)
            & (F.col("reassigned_category") == rules.COUNTED_REASSIGNED)
            & (F.col("category_type") == rules.COUNTED_CATEGORY_TYPE)
            & F.col("parent_id").isNull()
        )
        return small_side(c.select("category_id", "category_name", F.coalesce(counted, F.lit(False)).alias("_counted")))

    @cached_property
    def _elements(self) -> DataFrame:
        """model_elements rows with category name and the countable-model-element flag."""
        e = self.model_elements.join(self._categories, "category_id", "left")
        return e.withColumn("filtration", F.coalesce(F.col("_counted"), F.lit(False))).drop("_counted")

    @cached_property
    def element_categories(self) -> DataFrame:
        """Typed elements with category name and whether they count as model elements."""
        return self._elements.select("project_id", "file_id", "element_id", "category_id", "category_name",
                                     "family_name", "filtration")

    # ------------------------------------------------------------------ parameter values
    def _instance_raw(self) -> DataFrame:
        return self.src.instance_values.join(self._file_keys.select("file_id", "project_id"), "file_id")

    def _type_raw(self) -> DataFrame:
        return self.src.type_values.join(self._file_keys.select("file_id", "project_id"), "file_id")

    def _render(self, instance_rows: DataFrame, type_rows: DataFrame, typed_instances: DataFrame) -> DataFrame:
        """Instance rows plus type rows inherited by each typed instance, with the display value."""
        cols = ["project_id", "file_id", "element_id", "parameter_id", *VALUE_COLUMNS]
        extra = [c for c in instance_rows.columns if c not in cols and c not in ("file_id",)]
        inherited = inherit_attributes(
            typed_instances.select("file_id", "element_id", "type_id"),
            type_rows.select(*cols, *extra).drop("project_id"),
        ).join(self._file_keys.select("file_id", "project_id"), "file_id")
        rows = instance_rows.select(*cols, *extra).unionByName(inherited.select(*cols, *extra))
        return rows.select("project_id", "file_id", "element_id", "parameter_id", *extra,
                           render_value().alias("value"))

    @cached_property
    def rendered_parameter_values(self) -> DataFrame:
        """All instance values plus type values inherited by each typed instance, as display text."""
        return self._render(self._instance_raw(), self._type_raw(), self._typed_instances)

    @cached_property
    def named_parameter_values(self) -> DataFrame:
        """Rendered values with the name the project's known-parameter list gives their id."""
        names = self._unique_names.select("project_id", "parameter_id", "parameter_name")
        return self.rendered_parameter_values.join(names, ["project_id", "parameter_id"], "left")

    @cached_property
    def _used_types(self) -> DataFrame:
        """Types that some typed instance uses, with their family name; far fewer rows than elements."""
        used = self._typed_instances.select("project_id", "file_id", "type_id").distinct()
        types = self.src.element_types.select("file_id", "type_id", "family_name")
        return materialize(used.join(types, ["file_id", "type_id"], "left"))

    @cached_property
    def used_parameters(self) -> DataFrame:
        """(project_id, parameter_id) pairs that occur in some rendered value row."""
        inst = (self._instance_usage if self._instance_usage is not None
                else self.src.instance_values.select("file_id", "parameter_id").distinct())
        typ = (self.src.type_values.select("file_id", "element_id", "parameter_id")
               .join(self._used_types.select("file_id", F.col("type_id").alias("element_id")),
                     ["file_id", "element_id"], "left_semi")
               .select("file_id", "parameter_id").distinct())
        pairs = inst.unionByName(typ).join(self._file_keys.select("file_id", "project_id"), "file_id")
        return materialize(pairs.select("project_id", "parameter_id").distinct())

    # ------------------------------------------------------------------ parameter definitions
    @cached_property
    def shared_parameters(self) -> DataFrame:
        """GUID and name records of the shared-parameter registry."""
        return ingest.shared_parameter_ingest(self.src.shared_parameter_lines)

    @cached_property
    def parameter_definitions(self) -> DataFrame:
        """Parameter definitions of the files of active projects, with their project."""
        d = self.src.parameter_defs.join(self._file_keys.select("file_id", "project_id"), "file_id")
        return d.select("project_id", "file_id", "parameter_id", "parameter_name", "from_shared", "guid")

    @cached_property
    def _registered_guids(self) -> DataFrame:
        return small_side(
            self.shared_parameters.where(F.col("name").isNotNull())
            .select(F.col("guid").alias("_reg_guid"), F.lit(True).alias("registered")))

    @cached_property
    def parameter_origins(self) -> DataFrame:
        """Origin class of each definition: project, system, registered, unregistered or unknown."""
        registry = self._registered_guids
        used = self.used_parameters.withColumn("used", F.lit(True))
        d = (self.parameter_definitions
             .join(registry, F.col("guid") == F.col("_reg_guid"), "left")
             .join(used, ["project_id", "parameter_id"], "left"))
        shared = F.coalesce(F.col("from_shared"), F.lit(0))
        pid, guid = F.col("parameter_id"), F.col("guid")
        reg = F.coalesce(F.col("registered"), F.lit(False))
        is_used = F.coalesce(F.col("used"), F.lit(False))
        sys_max = rules.SYSTEM_PARAMETER_MAX_ID
        origin = (
            F.when(~is_used, rules.ORIGIN_UNKNOWN)
            .when((shared == 0) & (pid > sys_max) & (guid == "0") & ~reg, rules.ORIGIN_PROJECT)
            .when((shared == 0) & (pid <= sys_max) & (guid == "0") & ~reg, rules.ORIGIN_SYSTEM)
            .when((shared == 1) & (pid > sys_max) & guid.isNotNull() & (guid != "0") & reg, rules.ORIGIN_REGISTERED)
            .when((shared == 1) & (pid > sys_max) & (guid.isNull() | ((guid != "0") & ~reg)),
                  rules.ORIGIN_UNREGISTERED)
            .otherwise(rules.ORIGIN_UNKNOWN)
        )
        return d.select("project_id", "file_id", "parameter_id", "parameter_name", shared.alias("from_shared"),
                        "guid", origin.alias("origin"))

    @cached_property
    def unique_parameters(self) -> DataFrame:
        """One known-origin record per project and parameter id, each column its own minimum."""
        known = self.parameter_origins.where(F.col("origin") != rules.ORIGIN_UNKNOWN)
        return materialize(known.groupBy("project_id", "parameter_id").agg(
            F.min("file_id").alias("file_id"), F.min("parameter_name").alias("parameter_name"),
            F.min("from_shared").alias("from_shared"), F.min("guid").alias("guid"), F.min("origin").alias("origin")))

    @cached_property
    def _unique_names(self) -> DataFrame:
        return small_side(self.unique_parameters.select("project_id", "parameter_id", "parameter_name"))

    # ------------------------------------------------------------------ narrowed values for the checks
    @cached_property
    def _wanted_ids(self) -> DataFrame:
        """Parameter ids of each project that some definition names as a checked name or the workset.

        Decided from the definitions alone, so the value scan does not wait for parameter usage.
        """
        d = self.parameter_definitions.where(F.col("parameter_name").isin([*CHECKED_NAMES, rules.WORKSET_NAME]))
        return small_side(materialize(d.groupBy("project_id", "parameter_id").agg(
            F.bool_or(F.col("parameter_name") != rules.WORKSET_NAME).alias("_checked"),
            F.bool_or(F.col("parameter_name") == rules.WORKSET_NAME).alias("_workset"))))

    @cached_property
    def _link_keys(self) -> DataFrame:
        return small_side(materialize(self._link_elements.select("file_id", "element_id").distinct()
                                      .withColumn("_link", F.lit(True))))

    def _coarse(self, rows: DataFrame) -> DataFrame:
        """Raw value rows a check may read: checked or workset ids, parameter 5, anchor texts."""
        anchor = F.col("value_str").isin(list(ANCHOR_VALUES)) | F.col("as_value_str").isin(list(ANCHOR_VALUES))
        tagged = rows.join(self._wanted_ids, ["project_id", "parameter_id"], "left")
        keep = (F.coalesce(F.col("_checked"), F.lit(False)) | F.coalesce(F.col("_workset"), F.lit(False))
                | (F.col("parameter_id") == rules.IN_PLACE_PARAMETER_ID) | anchor)
        return tagged.where(keep).drop("_checked", "_workset")

    def _link_filter(self, rows: DataFrame) -> DataFrame:
        """Drop workset-only rows of elements that are not linked models."""
        tagged = rows.join(self._wanted_ids, ["project_id", "parameter_id"], "left").join(
            self._link_keys, ["file_id", "element_id"], "left")
        anchor = F.col("value_str").isin(list(ANCHOR_VALUES)) | F.col("as_value_str").isin(list(ANCHOR_VALUES))
        keep = (F.coalesce(F.col("_checked"), F.lit(False))
                | (F.coalesce(F.col("_workset"), F.lit(False)) & F.coalesce(F.col("_link"), F.lit(False)))
                | (F.col("parameter_id") == rules.IN_PLACE_PARAMETER_ID) | anchor)
        return tagged.where(keep).drop("_checked", "_workset", "_link")

    def value_candidates(self, instance_values: DataFrame) -> DataFrame:
        """Instance value rows that some check may read, decided from static tables only.

        Used both for the narrowed values of a batch run and for staging streamed values.
        """
        rows = instance_values.join(self._file_keys.select("file_id", "project_id"), "file_id")
        return self._link_filter(self._coarse(rows)).select(*instance_values.columns)

    @cached_property
    def _value_candidates(self) -> DataFrame:
        """Rendered value rows a check may read, narrowed before the inheritance join and written once."""
        inst = self._link_filter(self._coarse(self._instance_raw()))
        # The narrowed type values are few: written first and broadcast by their real size, the
        # inheritance join then needs no shuffle of the instance table.
        types = small_side(materialize(self._coarse(self._type_raw())))
        rendered = self._render(inst, types, self._typed_instances)
        return materialize(self._readable(rendered))

    @cached_property
    def _values_but_in_place(self) -> DataFrame:
        """The value candidates without the marks of in-place families, which nearly every element may inherit."""
        rows = self._value_candidates.join(self._wanted_ids, ["project_id", "parameter_id"], "left")
        other_use = F.col("_checked").isNotNull() | F.coalesce(F.col("value").isin(list(ANCHOR_VALUES)), F.lit(False))
        return rows.where((F.col("parameter_id") != rules.IN_PLACE_PARAMETER_ID) | other_use).drop("_checked", "_workset")

    def _readable(self, rendered: DataFrame) -> DataFrame:
        """Rendered rows that a check may read by their display value."""
        rows = self._link_filter(rendered.withColumn("value_str", F.col("value"))
                                 .withColumn("as_value_str", F.lit(None).cast("string")))
        return rows.select("project_id", "file_id", "element_id", "parameter_id", "value")

    @cached_property
    def audit_values(self) -> DataFrame:
        """The named value rows the checks read: checked names, anchor values, parameter 5 and the
        worksets of linked models. Names come from the project's known-parameter list."""
        named = self._value_candidates.join(self._unique_names, ["project_id", "parameter_id"], "left").join(
            self._link_keys, ["file_id", "element_id"], "left")
        name = F.col("parameter_name")
        exact = (name.isin(list(CHECKED_NAMES)) | (F.col("parameter_id") == rules.IN_PLACE_PARAMETER_ID)
                 | F.col("value").isin(list(ANCHOR_VALUES))
                 | ((name == rules.WORKSET_NAME) & F.coalesce(F.col("_link"), F.lit(False))))
        return named.where(exact).drop("_link")

    # ------------------------------------------------------------------ base points
    @cached_property
    def _base_points(self) -> DataFrame:
        """Every anchored base point of active projects with raw and rounded coordinates."""
        attrs = {f"_{out}": name for out, name in rules.BASE_POINT_COORDINATES}
        points = pivot_attributes(self.audit_values, ["project_id", "file_id", "element_id"],
                                  F.col("value") == rules.BASE_POINT_ANCHOR, attrs)
        cols = [F.col("project_id"), F.col("file_id"), F.col("element_id")]
        bad = F.lit(False)
        for out, _ in rules.BASE_POINT_COORDINATES:
            raw = F.col(f"_{out}")
            cols.append(round2(parse_decimal(raw)).alias(out))
            bad = bad | (F.col(f"_{out}_present") & (raw.isNull() | ~F.coalesce(is_decimal(raw), F.lit(False))))
        cols.append(bad.alias("_bad"))
        pts = points.select(*cols).join(self._file_keys.select("file_id", "section"), "file_id")
        return materialize(pts.withColumn("type_file", file_kind()))

    @cached_property
    def _coordinate_rows(self) -> DataFrame:
        coords = [out for out, _ in rules.BASE_POINT_COORDINATES]
        pts = self._base_points
        master = F.col("type_file") == rules.MASTER_FILE
        baseline = pts.groupBy("project_id").agg(
            F.count_if(master).alias("_masters"),
            *[F.max(F.when(master, F.col(c))).alias(f"_m_{c}") for c in coords])
        differs = F.lit(False)
        for c in coords:
            differs = differs | F.coalesce(F.col(c) != F.col(f"_m_{c}"), F.lit(True))
        status = F.when((F.col("_masters") == 1) & differs, rules.ERRORS_PRESENT).otherwise(rules.ERRORS_ABSENT)
        return pts.join(baseline, "project_id", "left").select(
            "project_id", "file_id", "element_id", "section", *coords, "type_file",
            status.alias("presence_of_errors"))

    @cached_property
    def coordinate_findings(self) -> DataFrame:
        """Base points compared with the project's single master base point; rejected projects left out."""
        return self._coordinate_rows.join(self.rejected_projects.select("project_id").distinct(),
                                          "project_id", "left_anti")

    # ------------------------------------------------------------------ levels
    @cached_property
    def _level_base(self) -> DataFrame:
        attrs = {"name": rules.LEVEL_NAME, "_elevation": rules.LEVEL_ELEVATION}
        lv = pivot_attributes(self.audit_values, ["project_id", "file_id", "element_id"],
                              F.col("value") == rules.LEVEL_ANCHOR, attrs)
        feet_text = F.regexp_replace(F.col("_elevation"), ",", ".")
        feet = parse_decimal(feet_text)
        files = self._files.select("file_id", "file_name", "section")
        return lv.select(
            "project_id", "file_id", "element_id", "name",
            round_half_even(feet * rules.FEET_TO_MM).alias("benchmark"),
            (F.col("_elevation").isNotNull() & ~F.coalesce(is_decimal(feet_text), F.lit(False))).alias("_bad_elevation"),
        ).join(files, "file_id")

    @cached_property
    def _level_rows(self) -> DataFrame:
        """Level rows with the three flags and the name check, for all active projects."""
        lv = self._level_base
        master_names = (lv.where(F.col("section") == rules.MASTER_SECTION).where(F.col("name").isNotNull())
                        .select("project_id", "name").distinct().withColumn("_in_master", F.lit(True)))
        lv = lv.join(master_names, ["project_id", "name"], "left").withColumn(
            "_in_master", F.coalesce(F.col("_in_master"), F.lit(False)))
        working = ~F.col("section").eqNullSafe(rules.MASTER_SECTION) & F.col("benchmark").isNotNull()
        dup = (lv.where(working).groupBy("file_id", "benchmark")
               .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
               .select("file_id", "benchmark", F.lit(True).alias("_dup")))
        lv = lv.join(dup, ["file_id", "benchmark"], "left")
        prefixed = F.lit(False)
        for prefix in rules.LEVEL_CHECKED_PREFIXES:
            prefixed = prefixed | F.col("name").startswith(prefix)
        token_text = F.regexp_replace(F.split_part(F.col("name"), F.lit("_"), F.lit(2)), ",", ".")
        n = F.rint(parse_decimal(token_text) * 1000)
        bm = F.col("benchmark")
        checked = F.col("_in_master") & F.coalesce(prefixed, F.lit(False))
        verdict = (
            F.when(~checked | bm.isNull() | (bm == 0) | n.isNull(), F.lit(None).cast("string"))
            .when(n / 1000 == bm, rules.LEVEL_NAME_IN_MM)
            .when(bm > n, rules.LEVEL_ABOVE_NAME)
            .when(bm < n, rules.LEVEL_BELOW_NAME)
        )
        message = F.concat(F.lit(rules.DUPLICATE_ELEVATION_MESSAGE[0]), text_or_empty("file_name"),
                           F.lit(rules.DUPLICATE_ELEVATION_MESSAGE[1]), bm.cast("string"))
        return materialize(lv.select(
            "project_id", "file_id", "file_name", "section", "element_id", "name", "benchmark",
            file_kind().alias("type_file"),
            (~F.col("_in_master")).alias("_not_in_master"),
            F.when(F.col("_dup"), message).alias("_dup_message"),
            verdict.alias("_verdict"),
            "_bad_elevation",
            (checked & ~F.coalesce(is_decimal(token_text), F.lit(False))).alias("_bad_token"),
        ))

    @cached_property
    def _level_rows_scored(self) -> DataFrame:
        return self._level_rows.join(self.rejected_projects.select("project_id").distinct(), "project_id", "left_anti")

    @cached_property
    def levels_not_in_master(self) -> DataFrame:
        """Level rows whose name no master-file level of the project carries."""
        return self._level_rows.where(F.col("_not_in_master")).select(
            "project_id", "file_id", "section", "element_id", "name", "benchmark")

    @cached_property
    def duplicate_elevations(self) -> DataFrame:
        """Working files with two or more levels at one elevation, with the message the scorecard counts."""
        lv = self._level_rows.where(F.col("_dup_message").isNotNull())
        return lv.groupBy("project_id", "file_id", "section", "benchmark").agg(
            F.count(F.lit(1)).alias("level_count"), F.first("_dup_message").alias("message"))

    @cached_property
    def level_name_mismatches(self) -> DataFrame:
        """Master-named levels whose name states another elevation than their own."""
        return self._level_rows_scored.where(F.col("_verdict").isNotNull()).select(
            "project_id", "file_id", "section", "element_id", "name", "benchmark",
            F.col("_verdict").alias("verdict"))

    @cached_property
    def level_findings(self) -> DataFrame:
        """All level rows of scored projects with the three level flags."""
        lv = self._level_rows_scored
        return lv.select(
            "project_id", "file_id", "file_name", "section", "element_id", "name", "benchmark", "type_file",
            F.when(F.col("_not_in_master"), F.lit(rules.LEVEL_NOT_IN_MASTER)).otherwise(F.lit(""))
            .alias("levels_not_corresponding_bf"),
            F.coalesce(F.col("_dup_message"), F.lit("")).alias("duplicate_levels"),
            F.coalesce(F.col("_verdict"), F.lit("")).alias("examination_level_and_benchmark"),
        )

    # ------------------------------------------------------------------ export views
    @cached_property
    def export_view_findings(self) -> DataFrame:
        """Per scored file, its coordination export views and whether one is missing, duplicated or cropped."""
        is_view = (F.col("parameter_name") == rules.VIEW_NAME) & F.lower(F.col("value")).contains(rules.VIEW_MARK)
        views = pivot_attributes(self.audit_values, ["file_id", "element_id"], is_view,
                                 {"borders_3d_view": rules.VIEW_CROP}, anchor_col="navis")
        files = self.scored_files.select("project_id", "file_id", "section")
        rows = files.join(views.select("file_id", "element_id", "navis", "borders_3d_view"), "file_id", "left")
        per_file = rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("_rows"))
        rows = rows.join(per_file, "file_id")
        error = (
            F.when(F.col("_rows") > 1, rules.VIEW_DUPLICATE)
            .when(F.col("element_id").isNull(), rules.VIEW_MISSING)
            .when(F.col("borders_3d_view") == rules.VIEW_CROPPED, rules.VIEW_CROP_ON)
            .otherwise("")
        )
        return rows.select("project_id", "file_id", "section", "element_id", "navis", "borders_3d_view",
                           error.alias("type_error"))

    # ------------------------------------------------------------------ linked models
    @cached_property
    def _link_elements(self) -> DataFrame:
        """Elements of the link category with their type name; the category is filtered before the join."""
        links = self._categories.where(F.col("category_name") == rules.LINK_CATEGORY).select("category_id")
        types = self.src.element_types.select("file_id", "type_id", "type_name")
        return self._typed_instances.join(links, "category_id").join(types, ["file_id", "type_id"], "left").select(
            "project_id", "file_id", "element_id", "type_name")

    @cached_property
    def link_workset_findings(self) -> DataFrame:
        """Linked models with their workset and whether it makes them count in the model."""
        values = self.audit_values.where(F.col("parameter_name") == rules.WORKSET_NAME).select(
            "file_id", "element_id", "value")
        links = self._link_elements.join(values, ["file_id", "element_id"], "left")
        links = links.join(self._file_keys.select("file_id", "section"), "file_id")
        fine = F.col("value").isNull()
        for marker in rules.LINK_WORKSET_MARKERS:
            fine = fine | F.col("value").contains(marker)
        status = F.when(fine, rules.LINK_NOT_COUNTED).otherwise(rules.LINK_COUNTED)
        return links.select("project_id", "file_id", "section", "element_id", "type_name", "value",
                            status.alias("status")).distinct()

    # ------------------------------------------------------------------ duplicate parameters
    @cached_property
    def duplicate_parameters(self) -> DataFrame:
        """Known-origin parameter names defined more than once in a file."""
        known = self.parameter_origins.where(
            (F.col("origin") != rules.ORIGIN_UNKNOWN) & F.col("parameter_name").isNotNull())
        grouped = known.groupBy("project_id", "file_id", "parameter_name").agg(
            F.count(F.lit(1)).alias("parameter_count"),
            F.array_sort(F.collect_list(F.struct("parameter_id", "origin"))).alias("_o"),
            F.bool_or(F.col("origin").contains(rules.USER_ORIGIN_MARK)).alias("fact_verification"),
        ).where(F.col("parameter_count") > 1)
        return grouped.select("project_id", "file_id", "parameter_name", "parameter_count",
                              F.array_join(F.transform("_o", lambda x: x["origin"]), ", ").alias("type_parameters"),
                              "fact_verification")

    # ------------------------------------------------------------------ families
    @cached_property
    def family_registry(self) -> DataFrame:
        """Distinct family versions of the registry."""
        return ingest.family_registry_ingest(self.src.family_registry)

    @cached_property
    def system_families(self) -> DataFrame:
        """Distinct rows of the system-family sheet."""
        return ingest.system_family_ingest(self.src.workbook_cells)

    @cached_property
    def family_copies(self) -> DataFrame:
        """Distinct family names per project with whether they are a copy of another name."""
        return flag_suffix_copies(self._used_types, ["project_id"])

    @cached_property
    def _family_statuses(self) -> DataFrame:
        """family_statuses rows with the element's filtration and section."""
        return self.family_status_rows(self.family_registry)

    def family_status_rows(self, reg: DataFrame, registry_of: DataFrame | None = None) -> DataFrame:
        """Family statuses by the distinct registry rows `reg`, with the element's filtration and section.

        With `registry_of` (file_id, registry_at), each file is judged by the rows of `reg` that have its registry_at.
        """
        at = [] if registry_of is None else ["registry_at"]
        exact = small_side(reg.select(*[F.col(c).alias("_ra") for c in at], F.col("family_name").alias("_rn"), F.col("family_id").alias("_rf"),
                                      F.col("family_version_id").alias("_rv"), F.col("status").alias("_exact")))
        st = F.col("status")
        by_name = small_side(reg.where(F.col("family_name").isNotNull()).groupBy(*at, "family_name").agg(
            F.bool_or(st.isNull() | (st != rules.REGISTRY_EDITING)).alias("_name_active"),
            F.bool_or(st == rules.REGISTRY_EDITING).alias("_name_editing")))
        by_ids = small_side(reg.where(F.col("family_name").isNotNull())
                            .select(*at, "family_id", "family_version_id").distinct().withColumn("_ids_known", F.lit(True)))
        system = small_side(self.system_families.where(F.col("family_name").isNotNull())
                            .select("family_name").distinct().withColumn("_system", F.lit(True)))
        in_place = self.audit_values.where(F.col("parameter_id") == rules.IN_PLACE_PARAMETER_ID).select(
            "file_id", "element_id", F.col("value").alias("_p5"))
        e = self._elements.join(self._file_keys.select("file_id", "section"), "file_id")
        same = F.col("family_name").eqNullSafe(F.col("_rn")) & (F.col("family_id") == F.col("_rf")) & (
            F.col("family_version_id") == F.col("_rv"))
        if registry_of is not None:
            e = e.join(small_side(registry_of), "file_id")
            same = same & (F.col("registry_at") == F.col("_ra"))
        e = e.join(exact, same, "left")
        e = e.join(in_place, ["file_id", "element_id"], "left")
        e = e.join(by_name, [*at, "family_name"], "left").join(by_ids, [*at, "family_id", "family_version_id"], "left")
        # One row per distinct family name: written first and broadcast by size, so a family used
        # by most elements does not skew a shuffle of the elements on its name.
        copies = small_side(materialize(self.family_copies))
        e = e.join(system, "family_name", "left").join(copies, ["project_id", "family_name"], "left")
        ex = F.col("_exact")
        status = F.when(ex == rules.EXACT_STATUS_CLASSES[0][0], rules.EXACT_STATUS_CLASSES[0][1])
        for reg_status, family_class in rules.EXACT_STATUS_CLASSES[1:]:
            status = status.when(ex == reg_status, family_class)
        status = (
            status.when(F.col("_name_active"), rules.FAMILY_UNREGISTERED)
            .when(F.col("_system"), rules.FAMILY_SYSTEM)
            .when(F.col("_p5") == rules.IN_PLACE_TRUE, rules.FAMILY_IN_PLACE)
            .when(F.col("is_copy"), rules.FAMILY_COPY)
            .when(F.col("_ids_known"), rules.FAMILY_RENAMED)
            .when(F.col("_name_editing"), rules.FAMILY_EXCLUDED)
            .otherwise(rules.FAMILY_UNKNOWN)
        )
        key = F.concat_ws("_", text_or_empty("family_name"), text_or_empty("family_id"),
                          text_or_empty("family_version_id"))
        return e.select("project_id", "file_id", "element_id", "family_name", "family_id", "family_version_id",
                        status.alias("status_family"), key.alias("family_unique_key"), "filtration", "section", *at)

    @cached_property
    def family_statuses(self) -> DataFrame:
        """Status class and family key of every typed element's family."""
        return self._family_statuses.drop("filtration", "section")

    @cached_property
    def _family_score_rows(self) -> DataFrame:
        """Family status rows that the family score counts."""
        fs = self._family_statuses
        return fs.where(
            F.col("filtration")
            & not_in_keep_null("section", rules.FAMILY_SCORE_SKIPPED_SECTIONS)
            & not_in_keep_null("family_name", rules.FAMILY_SCORE_SKIPPED_FAMILIES)
        )

    # ------------------------------------------------------------------ rejections and the spine
    @cached_property
    def _model_rejections(self) -> DataFrame:
        """Reasons for a rejection that the models show without their parameter values."""
        active = self.active_projects
        names = self.src.projects.where(F.col("name").isNotNull()).groupBy("name").agg(
            F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        reasons = [
            active.join(names, "name", "left_semi").select("project_id", F.lit("duplicate_name").alias("reason")),
            self._files.where(F.col("file_name").isNull()).select("project_id", F.lit("null_file_name")),
            self._used_types.where(F.col("family_name").isNull()).select("project_id", F.lit("null_family_name")),
        ]
        return reasons[0].unionByName(reasons[1].toDF("project_id", "reason")).unionByName(reasons[2].toDF("project_id", "reason"))

    @cached_property
    def rejected_projects(self) -> DataFrame:
        """Active projects that cannot be scored, one row per reason."""
        reasons = [
            self._model_rejections,
            self._base_points.where(F.col("_bad")).select("project_id", F.lit("bad_coordinate")),
            self._level_rows.where(F.col("_bad_elevation")).select("project_id", F.lit("bad_elevation")),
            self._level_rows.where(F.col("_bad_token")).select("project_id", F.lit("bad_level_token")),
        ]
        out = reasons[0]
        for r in reasons[1:]:
            out = out.unionByName(r.toDF("project_id", "reason"))
        return materialize(out.distinct())

    @cached_property
    def scored_files(self) -> DataFrame:
        """Files of active projects that are not rejected."""
        return self._files.join(self.rejected_projects.select("project_id").distinct(), "project_id", "left_anti")

    @cached_property
    def section_spine(self) -> DataFrame:
        """The (project, section) rows every scorecard has, stamped with the run time."""
        return (self.scored_files.where(F.col("section").isNotNull()).select("project_id", "section").distinct()
                .withColumn("datetime", self.run_ts_col))
