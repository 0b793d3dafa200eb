"""Joins against tables whose size is checked before they are broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

# Most memory that a lookup table may take on every executor.
BROADCAST_BYTE_LIMIT = 128 * 1024 * 1024
# Per row of a hash table: header and pointers, and 8 bytes for each column.
ROW_BYTES, COLUMN_BYTES = 32, 8
# Attribute of a written table with the memory that its rows take.
MEASURED = "_measured_bytes"


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of the optimized plan, without running a job.

    Scans report their file sizes; filters and aggregates without column statistics keep their
    child's size, and joins multiply their inputs, so the estimate errs on the large side. Derived
    lookup tables are therefore written first (`materialize`), after which the estimate is the
    real size of their files.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _row_bytes(df: DataFrame) -> Column:
    """Memory that a row takes in a hash table: its width, texts at full length."""
    texts = [F.coalesce(F.octet_length(F.col(f"`{f.name}`").cast("string")), F.lit(0))
             for f in df.schema if f.dataType.typeName() in ("string", "binary", "array", "map", "struct")]
    return sum(texts, F.lit(ROW_BYTES + COLUMN_BYTES * len(df.columns)).cast("long"))


def small_side(df: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark a lookup table for broadcast when it takes at most `max_bytes` of memory.

    Columnar files can be many times smaller than their rows, so the rows are measured too. That happens while a table
    is written (`materialize`); a table that may be small and is not written yet is written here, so it is computed
    once. Beyond the limit the table is returned unmarked and joins fall back to a shuffle join.
    """
    if estimated_bytes(df) > max_bytes:
        return df
    written = df if MEASURED in df.__dict__ else materialize(df)
    return F.broadcast(written) if written.__dict__[MEASURED] <= max_bytes else written


def materialize(df: DataFrame, codec: str | None = None) -> DataFrame:
    """Write a reused intermediate as Parquet under the shared checkpoint folder and read it back.

    Later plans start from the written files (one pass to write, column pruning and filter
    pushdown when read), so a table that feeds several checks is computed once, and a lost
    executor re-reads it instead of recomputing its lineage. `codec` is a Parquet compression other than the session's.
    """
    from plumbline.session import fresh_dir

    spark = df.sparkSession
    path = fresh_dir(spark, "intermediate")
    size = Observation()
    df.observe(size, F.sum(_row_bytes(df)).alias("bytes")).write.parquet(path, compression=codec)
    written = spark.read.schema(df.schema).parquet(path)
    written.__dict__[MEASURED] = size.get["bytes"] or 0
    return written
