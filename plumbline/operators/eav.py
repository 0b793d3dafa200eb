"""Entity-attribute-value operators: type-to-instance inheritance and anchored pivots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def inherit_attributes(instances: DataFrame, type_values: DataFrame, keys: Sequence[str] = ("file_id",),
                       type_key: str = "type_id", value_key: str = "element_id") -> DataFrame:
    """Copy type values to every instance of the type.

    `instances` has `keys`, `element_id` and `type_key`; `type_values` has `keys` and
    `value_key` holding the type id. Each output row is a type value under the instance's
    element_id; repeated instances or values multiply, as in a relational join.
    """
    inst = instances.select(*keys, F.col("element_id").alias("_instance_id"), F.col(type_key).alias("_type_id"))
    tv = type_values.withColumnRenamed(value_key, "_type_id")
    joined = inst.join(tv, [*keys, "_type_id"], "inner")
    return joined.drop("_type_id").withColumnRenamed("_instance_id", value_key)


def pivot_attributes(values: DataFrame, keys: Sequence[str], anchor: Column,
                     attributes: Mapping[str, str], name_col: str = "parameter_name",
                     value_col: str = "value", anchor_col: str | None = None) -> DataFrame:
    """Turn attribute rows of anchored entities into columns.

    An entity (one `keys` value) is anchored by each of its rows matching `anchor`. For each
    anchor row the output has one row per combination of the entity's rows named by
    `attributes` (output column -> attribute name); an attribute without rows gives null, and
    repeated rows multiply. `<column>_present` tells a missing attribute from a null value.
    The work is one aggregation by entity, so no entity's rows are ever joined pairwise.
    """
    name = F.col(name_col)
    value = F.col(value_col)
    wanted = anchor | name.isin(list(attributes.values()))
    aggs = [F.collect_list(F.when(anchor, F.struct(value.alias("v")))).alias("_anchor")]
    for out, attr in attributes.items():
        aggs.append(F.collect_list(F.when(name == attr, F.struct(value.alias("v")))).alias(f"_attr_{out}"))
    grouped = values.filter(wanted).groupBy(*keys).agg(*aggs).filter(F.size("_anchor") > 0)
    rows = grouped.withColumn("_anchor", F.explode("_anchor"))
    for out in attributes:
        rows = rows.withColumn(f"_attr_{out}", F.explode_outer(f"_attr_{out}"))
    cols = [F.col(k) for k in keys]
    if anchor_col:
        cols.append(F.col("_anchor.v").alias(anchor_col))
    for out in attributes:
        cols.append(F.col(f"_attr_{out}.v").alias(out))
        cols.append(F.col(f"_attr_{out}").isNotNull().alias(f"{out}_present"))
    return rows.select(*cols)
