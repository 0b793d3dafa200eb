"""Broadcasts are bounded by the memory of the rows, not by the size of their files."""

from pyspark.sql import functions as F

from plumbline.operators.joins import estimated_bytes, materialize, small_side


def test_many_rows_in_a_small_file_are_not_broadcast(spark):
    rows = materialize(spark.range(300_000).select(F.lit(7).alias("k"), F.lit("x").alias("v")))
    limit = 4_000_000
    assert estimated_bytes(rows) < limit
    hinted = lambda df: "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()
    assert not hinted(small_side(rows, limit)) and hinted(small_side(rows.limit(10), limit))
    assert spark.createDataFrame([(7,)], "k int").join(small_side(rows, limit), "k").count() == 300_000
