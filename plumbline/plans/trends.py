"""Trends in the scorecard history."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plumbline.operators.joins import materialize, small_side

ERRORS = ("errors_coordinates", "errors_levels", "errors_navisworks", "errors_ws_links", "errors_checking_parameters")
PENALTY = 3.0   # of a further level, in noise variances times the logarithm of the number of runs
SAME = 1e-9     # relative difference below which costs are equal


def level_starts(values: np.ndarray, min_runs: int) -> list[int]:
    """Where each level starts when the series is cut so that squared deviations and the penalty are least.

    Levels last `min_runs` at least. Of equal costs fewer levels win, then the earlier cut. Solved from the end: the
    best way to cut the rest of the series after each run.
    """
    n = len(values)
    noise = float(np.mean(np.diff(values) ** 2)) / 2 if n > 1 else 0.0
    penalty = PENALTY * noise * math.log(n) if n else 0.0
    centred = values - values.mean() if n else values
    sums, squares = np.concatenate([[0], np.cumsum(centred)]), np.concatenate([[0], np.cumsum(centred ** 2)])
    best: dict[int, tuple[float, int, int]] = {n: (0.0, 0, n)}  # cost, levels, end of the first level
    for start in range(n - 1, -1, -1):
        for end in [n] if n - start < 2 * min_runs else [*range(start + min_runs, n - min_runs + 1), n]:
            if end - start < min(min_runs, n) or end not in best:
                continue
            total = sums[end] - sums[start]
            cost = max(0.0, squares[end] - squares[start] - total ** 2 / (end - start)) + penalty + best[end][0]
            found = (cost, best[end][1] + 1, end)
            if start not in best:
                best[start] = found
                continue
            known = best[start]
            if abs(cost - known[0]) <= SAME * max(cost, known[0]):
                best[start] = min(known, found, key=lambda b: b[1:])
            elif cost < known[0]:
                best[start] = found
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = best[at][2]
    return starts


def score_shift_points(history: DataFrame, min_runs: int = 3) -> DataFrame:
    """Runs from which on the errors of a project's section settled at another level, with the levels before and after.

    A task cuts one section's series, which has a value per run; a level counts if its runs differ more than the noise.
    """
    total = sum((F.col(c) for c in ERRORS), F.lit(0)).cast("double")
    series = history.select("project_id", "section", "datetime", *ERRORS, "correct_family").distinct().select("project_id", "section", "datetime", total.alias("x"))
    kinds = {f.name: f.dataType.simpleString() for f in history.schema}

    def cut(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["datetime", "x"])
        values = group["x"].to_numpy()
        starts = level_starts(values, min_runs)
        levels = [float(part.mean()) for part in np.split(values, starts[1:])]
        return pd.DataFrame({"project_id": group["project_id"].iloc[0], "section": group["section"].iloc[0],
                             "shifted_at": group["datetime"].to_numpy()[starts[1:]], "level_before": levels[:-1], "level_after": levels[1:]})

    return series.groupBy("project_id", "section").applyInPandas(
        cut, f"project_id {kinds['project_id']}, section string, shifted_at {kinds['datetime']}, level_before double, level_after double")


def portfolio_quality_trend(history: DataFrame, active_projects: DataFrame) -> DataFrame:
    """Errors of the whole portfolio per run and section, each project with its latest scorecard row until then.

    A row counts from its run until the project's next one, so a section's totals change by the difference between a
    row and the one before it. The differences are summed per run first; the running totals then take one row per run
    and section, however many projects there are. Family shares are summed as decimals, which leaves no rounding behind.
    """
    share = F.col("correct_family").cast("decimal(28,18)")
    measures = {**{c: F.col(c) for c in ERRORS}, "_share": share, "_shares": share.isNotNull().cast("long")}
    rows = history.join(small_side(active_projects.select("project_id").distinct()), "project_id", "left_semi").groupBy(
        "datetime", "project_id", "section").agg(F.max(F.struct(*ERRORS, "correct_family")).alias("_row")).select(
        "datetime", "project_id", "section", "_row.*")
    series = Window.partitionBy("project_id", "section").orderBy("datetime")
    filled = rows.select("datetime", "project_id", "section", *[F.coalesce(c, F.lit(0)).alias(name) for name, c in measures.items()])
    steps = filled.select("datetime", "section", (F.row_number().over(series) == 1).cast("long").alias("_first"),
                          *[(F.col(c) - F.coalesce(F.lag(c).over(series), F.lit(0))).alias(c) for c in measures])
    changes = steps.groupBy("datetime", "section").agg(
        F.count(F.lit(1)).alias("_own"), F.sum("_first").alias("_first"), *[F.sum(c).alias(c) for c in measures])
    runs = materialize(changes)
    grid = runs.select("section").distinct().withColumn("_runs", runs.agg(F.collect_set("datetime")).scalar()).select(
        F.explode("_runs").alias("datetime"), "section")
    total = Window.partitionBy("section").orderBy("datetime")
    summed = grid.alias("g").join(runs.alias("r"), (F.col("g.datetime") == F.col("r.datetime")) & F.col("g.section").eqNullSafe(
        F.col("r.section")), "left").select("g.*", F.coalesce("_own", F.lit(0)).alias("_own"), "_first", *measures)
    summed = summed.select("datetime", "section", "_own", *[F.sum(c).over(total).alias(c) for c in ("_first", *measures)])
    return summed.where("_first > 0").select(
        "datetime", "section", F.col("_first").alias("projects"), (F.col("_first") - F.col("_own")).alias("carried"),
        *[F.col(c).cast("long").alias(c) for c in ERRORS],
        F.when(F.col("_shares") > 0, F.col("_share").cast("double") / F.col("_shares")).alias("correct_family_avg"))
