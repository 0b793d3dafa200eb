"""Registries that arrive as text or workbooks, turned into tables.

The shared-parameter registry is a tab-separated text file; the system-family list, the project
distribution sheet and the family scope sheets are workbooks. Both arrive here in long form
(`shared_parameter_lines`, `workbook_cells`), whichever reader produced them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline import rules

_EDGE_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"


def shared_parameter_ingest(lines: DataFrame) -> DataFrame:
    """GUID and name of every PARAM record; a GUID listed twice stays twice."""
    fields = F.split(F.regexp_replace("line", _EDGE_SPACE, ""), "\t")
    return (
        lines.select("line_no", fields.alias("_f"))
        .where(F.get("_f", 0) == rules.REGISTRY_PARAM_RECORD)
        .select("line_no", F.get("_f", 1).alias("guid"), F.get("_f", 2).alias("name"))
    )


def sheet_rows(cells: DataFrame, book: str, sheet: str, columns: Sequence[tuple[str, str]],
               empty_is_null: bool = False) -> DataFrame:
    """One row per sheet row, with the cells under the given headers as columns."""
    value = F.col("value")
    if empty_is_null:
        value = F.when(value != "", value)
    picked = cells.where((F.col("book") == book) & (F.col("sheet") == sheet))
    return picked.groupBy("row_no").agg(
        *[F.max(F.when(F.col("col_name") == header, value)).alias(out) for header, out in columns]
    )


def system_family_ingest(cells: DataFrame) -> DataFrame:
    """Distinct (type, family, section) rows of the system-family sheet."""
    book, sheet = rules.SYSTEM_FAMILY_BOOK
    rows = sheet_rows(cells, book, sheet, rules.SYSTEM_FAMILY_COLUMNS, empty_is_null=True)
    return rows.select("type_name", "family_name", "section").distinct()


def project_assignment_ingest(cells: DataFrame) -> DataFrame:
    """Distinct rows of the project distribution sheet: attributes and section owners."""
    book, sheet = rules.ASSIGNMENT_BOOK
    rows = sheet_rows(cells, book, sheet, rules.ASSIGNMENT_COLUMNS)
    return rows.select([out for _, out in rules.ASSIGNMENT_COLUMNS]).distinct()


def family_scope_ingest(cells: DataFrame) -> DataFrame:
    """(project element, family, section) rows of the per-section scope sheets, placeholders dropped."""
    sheets = {s + rules.SCOPE_SHEET_SUFFIX: s for s in rules.SCOPE_SECTIONS}
    picked = cells.where((F.col("book") == rules.SCOPE_BOOK) & F.col("sheet").isin(list(sheets)))
    section = F.lit(None).cast("string")
    for sheet, sec in sheets.items():
        section = F.when(F.col("sheet") == sheet, F.lit(sec)).otherwise(section)
    rows = picked.groupBy("sheet", "row_no").agg(
        F.max(F.when(F.col("col_name") == rules.SCOPE_ELEMENT_COLUMN, F.col("value"))).alias("project_element"),
        F.max(F.when(F.col("col_name") == rules.SCOPE_FAMILY_COLUMN, F.col("value"))).alias("family_name"),
    )
    return rows.where(
        F.col("family_name").isNotNull() & ~F.col("family_name").isin(list(rules.SCOPE_PLACEHOLDERS))
    ).select("project_element", "family_name", section.alias("section"))


def family_registry_ingest(registry: DataFrame) -> DataFrame:
    """Distinct family versions over all seven columns."""
    return registry.distinct()


def family_registry_workbook_ingest(cells: DataFrame, book: str, sheet: str) -> DataFrame:
    """Distinct family versions from a registry export workbook.

    The result has the family registry's columns and types, so it can stand in for, or be
    compared with, the registry read from the database. Blank cells are null, as are ids and numbers
    that aren't whole; rows of nulls are left out.
    """
    rows = cells.where((F.col("book") == book) & (F.col("sheet") == sheet)).groupBy("row_no").agg(
        *[F.max(F.when((F.col("col_name") == header) & (F.col("value") != ""), F.col("value"))).alias(out)
          for header, out in rules.FAMILY_REGISTRY_BOOK_COLUMNS])

    def whole(column: str, kind: str) -> Column:
        number = F.trim(column).try_cast("decimal(38,18)")
        return F.when(number == F.floor(number), number).try_cast(kind).alias(column)

    typed = rows.select(whole("family_id", "long"), whole("family_version_id", "long"), "family_name",
                        whole("version_num", "int"), "status", "functional_type", "functional_subtype")
    return typed.distinct().dropna("all")


def compare_registries(delivered: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct rows of either table with `in_delivered` and `in_registry`; nulls are equal."""
    columns = registry.columns
    both = delivered.select(*columns, F.lit(True).alias("_delivered")).unionByName(
        registry.select(*columns, F.lit(False).alias("_delivered")))
    return both.groupBy(columns).agg(F.bool_or("_delivered").alias("in_delivered"), F.bool_or(~F.col("_delivered")).alias("in_registry"))
