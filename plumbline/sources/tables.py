"""Reading the sources into DataFrames with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession

from plumbline.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class Sources:
    """The twelve source tables of one audit run."""

    projects: DataFrame
    model_files: DataFrame
    element_instances: DataFrame
    element_types: DataFrame
    loaded_families: DataFrame
    instance_values: DataFrame
    type_values: DataFrame
    parameter_defs: DataFrame
    categories: DataFrame
    family_registry: DataFrame
    shared_parameter_lines: DataFrame
    workbook_cells: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def names(self) -> tuple[str, ...]:
        return tuple(f.name for f in fields(self))

    def with_tables(self, **tables: DataFrame) -> "Sources":
        return replace(self, **tables)


def read_table(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One source table from `<source_dir>/<name>.<fmt>` with its declared schema."""
    path = f"{source_dir.rstrip('/')}/{name}.{fmt}"
    return spark.read.schema(SCHEMAS[name]).format(fmt).load(path)


def load_sources(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> Sources:
    """All sources from one folder holding `<name>.parquet` for every table."""
    return Sources(**{name: read_table(spark, source_dir, name, fmt) for name in SCHEMAS})


def read_jdbc_sources(spark: SparkSession, url: str, tables: dict[str, str] | None = None,
                      properties: dict | None = None, partition_column: str | None = "file_id",
                      num_partitions: int = 64, bounds: tuple[int, int] | None = None,
                      local: Sources | None = None) -> Sources:
    """Sources read from a database over JDBC.

    `tables` maps our table names to database relations (default: the same names). Large
    file-scoped tables are read in parallel ranges of `partition_column` when `bounds` is given;
    the result is cast to the declared schema so the audit sees the same types as from files.
    Tables not in the database (the registry text and workbook cells) come from `local`.
    """
    tables = tables or {name: name for name in SCHEMAS if name not in ("shared_parameter_lines", "workbook_cells")}
    props = dict(properties or {})
    loaded: dict[str, DataFrame] = {}
    for name, relation in tables.items():
        schema = SCHEMAS[name]
        reader = spark.read.format("jdbc").option("url", url).option("dbtable", relation)
        for key, value in props.items():
            reader = reader.option(key, value)
        if bounds and partition_column in schema.fieldNames():
            reader = (reader.option("partitionColumn", partition_column)
                      .option("lowerBound", bounds[0]).option("upperBound", bounds[1])
                      .option("numPartitions", num_partitions))
        df = reader.load()
        lowered = {c.lower(): c for c in df.columns}
        loaded[name] = df.select([df[lowered[f.name.lower()]].cast(f.dataType).alias(f.name) for f in schema])
    for name in SCHEMAS:
        if name not in loaded:
            if local is None:
                raise ValueError(f"table {name} is not in the database; pass it in `local`")
            loaded[name] = local.table(name)
    return Sources(**loaded)
