"""Declared schemas of the audit's sources; every reader applies them instead of inferring."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


VALUE_FIELDS = (
    ("element_id", LongType()),
    ("parameter_id", LongType()),
    ("file_id", LongType()),
    ("value_int", LongType()),
    ("value_str", StringType()),
    ("value_double", DoubleType()),
    ("data_value_type", IntegerType()),
    ("as_value_str", StringType()),
)

SCHEMAS: dict[str, StructType] = {
    "projects": _schema(("project_id", LongType()), ("name", StringType()), ("status", StringType())),
    "model_files": _schema(
        ("file_id", LongType()), ("project_id", LongType()), ("file_name", StringType()),
        ("exported_at", TimestampType()),
    ),
    "element_instances": _schema(
        ("file_id", LongType()), ("element_id", LongType()), ("type_id", LongType()),
        ("category_id", LongType()), ("revit_family_id", LongType()),
    ),
    "element_types": _schema(
        ("file_id", LongType()), ("type_id", LongType()), ("type_name", StringType()),
        ("family_name", StringType()),
    ),
    "loaded_families": _schema(
        ("file_id", LongType()), ("revit_family_id", LongType()), ("family_id", LongType()),
        ("family_version_id", LongType()),
    ),
    "instance_values": _schema(*VALUE_FIELDS),
    "type_values": _schema(*VALUE_FIELDS),
    "parameter_defs": _schema(
        ("parameter_id", LongType()), ("file_id", LongType()), ("parameter_name", StringType()),
        ("from_shared", IntegerType()), ("guid", StringType()),
    ),
    "categories": _schema(
        ("category_id", LongType()), ("built_in_category", StringType()), ("category_name", StringType()),
        ("category_type", StringType()), ("reassigned_category", StringType()), ("parent_id", LongType()),
        ("upload", IntegerType()),
    ),
    "family_registry": _schema(
        ("family_id", LongType()), ("family_version_id", LongType()), ("family_name", StringType()),
        ("version_num", IntegerType()), ("status", StringType()), ("functional_type", StringType()),
        ("functional_subtype", StringType()),
    ),
    "shared_parameter_lines": _schema(("line_no", LongType()), ("line", StringType())),
    "workbook_cells": _schema(
        ("book", StringType()), ("sheet", StringType()), ("row_no", IntegerType()),
        ("col_name", StringType()), ("value", StringType()),
    ),
}

# Columns that identify a row of each source; repeated identities should be exact copies.
IDENTITY_COLUMNS: dict[str, tuple[str, ...]] = {
    "projects": ("project_id",),
    "model_files": ("file_id",),
    "element_instances": ("element_id", "file_id"),
    "element_types": ("file_id", "type_id"),
    "loaded_families": ("file_id", "revit_family_id"),
    "instance_values": ("element_id", "file_id", "parameter_id"),
    "type_values": ("element_id", "file_id", "parameter_id"),
    "parameter_defs": ("file_id", "parameter_id"),
    "categories": ("category_id",),
    "family_registry": ("family_id", "family_version_id"),
    "shared_parameter_lines": ("line_no",),
    "workbook_cells": ("book", "col_name", "row_no", "sheet"),
}

# Sources scoped to one project through their file_id.
FILE_SCOPED = (
    "element_instances", "element_types", "loaded_families", "instance_values", "type_values",
    "parameter_defs",
)
# Sources shared by all projects.
SHARED = ("categories", "family_registry", "shared_parameter_lines", "workbook_cells")
SOURCE_NAMES = tuple(SCHEMAS)
