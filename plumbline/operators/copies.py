"""Names that descend from other names by appended characters (copies such as Дверь1)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def suffix_chains(names: DataFrame, scope: Sequence[str], name_col: str = "family_name") -> DataFrame:
    """For each distinct name, how far it shortens into other names of its scope.

    Starting at a name, the last character is removed while the shortened text is itself a
    name of the same scope. Returns scope, name, `root` (last name reached) and `steps`
    (removals; 0 when the name is not a copy). All prefixes of a name are tested in one
    equi-join against the distinct names, so the work is linear in the total name length.
    """
    distinct = names.select(*scope, F.col(name_col).alias("_name")).where(F.col("_name").isNotNull()).distinct()
    prefixes = (
        distinct.withColumn("_len", F.length("_name"))
        .withColumn("_plen", F.explode(F.sequence(F.lit(0), F.greatest(F.col("_len") - 1, F.lit(0)))))
        .where(F.col("_len") > 0)
        .withColumn("_prefix", F.expr("substring(_name, 1, _plen)"))
    )
    known = distinct.select(*scope, F.col("_name").alias("_prefix"), F.lit(True).alias("_known"))
    tested = prefixes.join(known, [*scope, "_prefix"], "left")
    per_name = tested.groupBy(*scope, "_name", "_len").agg(
        F.max(F.when(F.col("_known").isNull(), F.col("_plen"))).alias("_gap")
    )
    gap = F.coalesce(F.col("_gap"), F.lit(-1))
    steps = F.when(F.col("_len") > 0, F.col("_len") - 1 - gap).otherwise(F.lit(0))
    out = per_name.select(
        *scope,
        F.col("_name").alias(name_col),
        F.expr("substring(_name, 1, greatest(coalesce(_gap, -1) + 1, 0))").alias("root"),
        steps.cast("int").alias("steps"),
    )
    empty = distinct.where(F.length("_name") == 0).select(
        *scope, F.col("_name").alias(name_col), F.col("_name").alias("root"), F.lit(0).alias("steps"))
    return out.unionByName(empty)


def flag_suffix_copies(names: DataFrame, scope: Sequence[str], name_col: str = "family_name") -> DataFrame:
    """Distinct names with `is_copy`: the name minus its last character is a name of its scope."""
    distinct = names.select(*scope, name_col).where(F.col(name_col).isNotNull()).distinct()
    shorter = distinct.select(*scope, F.col(name_col).alias("_short"), F.lit(True).alias("_hit"))
    cut = F.expr(f"substring({name_col}, 1, length({name_col}) - 1)")
    flagged = distinct.withColumn("_short", F.when(F.length(name_col) > 0, cut)).join(shorter, [*scope, "_short"], "left")
    return flagged.select(*scope, name_col, F.coalesce(F.col("_hit"), F.lit(False)).alias("is_copy"))
