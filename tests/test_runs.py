"""Runs: history loads, snapshots, single-project, as-of and streaming runs."""

import tempfile
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from plumbline import jobs
from plumbline.plans import runs, scores
from plumbline.plans.audit import Audit
from plumbline.sources.tables import Sources
from plumbline.streaming.export_counts import weekly_export_counts
from tests.builders import P_IN_PLACE, integer
from tests.test_golden import RUN, golden


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_history_merge_is_idempotent(spark, sf001):
    path = tempfile.mkdtemp(prefix="history-")
    ts = datetime(2027, 1, 4)
    other = [(datetime(2026, 12, 28), 1, "АР", 1, 2, 3, 4, 5, 0.5)] * 2
    seed = spark.createDataFrame(other + [(ts, 99, "АР", 0, 0, 0, 0, 0, 0.0)], runs.SCORECARD_SCHEMA)
    first = _rows(jobs.scorecard_history_merge(spark, sf001, ts, history_path=path, history=seed))
    second = _rows(jobs.scorecard_history_merge(spark, sf001, ts, history_path=path))
    card = _rows(jobs.scorecard(spark, sf001, ts))
    assert first == second
    assert sorted(card + [tuple(r) for r in other]) == first


def _history(spark, path=None):
    return runs.history_table(spark, "sources", path or tempfile.mkdtemp(prefix="history-"))


def _run(spark, ts, *values):
    return spark.createDataFrame([(ts, v, "АР", 1, 0, 0, 0, 0, 1.0) for v in values], runs.SCORECARD_SCHEMA)


def test_history_ignores_uncommitted_load(spark):
    import os

    table, ts = _history(spark), datetime(2027, 1, 4)
    table.load(_run(spark, ts, 1), ts)
    # A load stopped half way: a newer folder without _SUCCESS.
    stopped = f"{table.path}/run={runs.run_stamp(ts)}/attempt={10**19}-{'0' * 32}"
    _run(spark, ts, 2, 3, 4).write.parquet(stopped)
    os.remove(f"{stopped}/_SUCCESS")
    assert [r["project_id"] for r in table.read().collect()] == [1]
    table.load(_run(spark, ts, 5, 5), ts)
    assert [r["project_id"] for r in table.read().collect()] == [5, 5]


def test_overlapping_loads_lose_nothing(spark):
    path = tempfile.mkdtemp(prefix="history-")
    first, second = _history(spark, path), _history(spark, path)
    a, b = datetime(2026, 12, 28), datetime(2027, 1, 4)
    rows = first.read().unionByName(_run(spark, a, 1))  # read before the other load has begun
    second.load(_run(spark, b, 2), b)
    first.load(rows, a)
    assert sorted(r["project_id"] for r in first.read().collect()) == [1, 2]


def test_weekly_and_incremental_runs_share_the_history(spark, sf001):
    ts = datetime(2027, 1, 4)
    weekly = _rows(jobs.weekly_scorecard(spark, sf001, ts, output_dir=tempfile.mkdtemp(prefix="weekly-")))
    jobs.changed_project_scorecard(spark, sf001, datetime(2026, 12, 1), ts)
    assert [r for r in _rows(runs.history_table(spark, sf001).read()) if r[0] == ts] == weekly


def test_project_scorecard_matches_weekly(spark, sf001):
    ts = datetime(2027, 1, 4)
    weekly = jobs.scorecard(spark, sf001, ts)
    projects = spark.read.parquet(f"{sf001}/projects.parquet").collect()
    for p in projects:
        got = _rows(jobs.project_scorecard(spark, sf001, p["name"], ts))
        names = [q["name"] for q in projects]
        if names.count(p["name"]) > 1:
            assert got == []
        else:
            assert got == _rows(weekly.where(F.col("project_id") == p["project_id"]))
    assert _rows(jobs.project_scorecard(spark, sf001, "нет такого проекта", ts)) == []


def test_as_of_after_all_exports_equals_weekly(spark, sf001):
    files = pq.read_table(f"{sf001}/model_files.parquet").to_pandas()
    newest = files["exported_at"].max().to_pydatetime().replace(tzinfo=None) + timedelta(days=1)
    assert files.groupby(["project_id", "file_name"]).size().max() == 1
    assert _rows(jobs.scorecard_as_of(spark, sf001, newest)) == _rows(jobs.scorecard(spark, sf001, newest))


def test_changed_projects_only(spark, sf001):
    ts = datetime(2027, 1, 4)
    since = datetime(2026, 12, 1)
    files = pq.read_table(f"{sf001}/model_files.parquet").to_pandas()
    changed = set(files[files["exported_at"].dt.tz_localize(None) > since]["project_id"])
    got = _rows(jobs.changed_project_scorecard(spark, sf001, since, ts, history_path=tempfile.mkdtemp()))
    weekly = _rows(jobs.scorecard(spark, sf001, ts))
    assert got == [r for r in weekly if r[1] in changed]


def test_snapshot_counts(spark, sf001):
    root = tempfile.mkdtemp(prefix="snap-")
    counts = jobs.source_snapshot(spark, sf001, datetime(2027, 1, 4), snapshot_root=root)
    again = jobs.source_snapshot(spark, sf001, datetime(2027, 1, 4), snapshot_root=root)
    assert _rows(counts) == _rows(again)
    projects = runs.read_snapshot(spark, root, datetime(2027, 1, 4), "instance_values")
    assert projects.count() == pq.read_metadata(f"{sf001}/instance_values.parquet").num_rows
    totals = {r["table_name"]: r["n"] for r in counts.groupBy("table_name").agg(F.sum("rows").alias("n")).collect()}
    for name, n in totals.items():
        assert n == pq.read_metadata(f"{sf001}/{name}.parquet").num_rows


def test_streaming_scorecard_equals_batch(spark, sf001):
    ts = datetime(2027, 1, 4)
    streamed = _rows(jobs.scorecard_streaming(spark, sf001, ts, state_dir=tempfile.mkdtemp()))
    assert streamed == _rows(jobs.scorecard(spark, sf001, ts))


def test_streaming_restart_does_not_double_count(spark, sf001):
    state = tempfile.mkdtemp()
    first = _rows(jobs.weekly_export_counts_streaming(spark, sf001, state_dir=state))
    again = _rows(jobs.weekly_export_counts_streaming(spark, sf001, state_dir=state))
    batch = _rows(weekly_export_counts(spark.read.parquet(f"{sf001}/model_files.parquet")))
    assert first == again == batch
    assert all(r[1].weekday() == 0 for r in first)


def test_streaming_scorecard_over_many_batches(spark, sf001):
    import os
    import shutil

    import pyarrow.parquet as pq_

    folder = tempfile.mkdtemp(prefix="src-")
    for f in os.listdir(sf001):
        if f.endswith(".parquet") and f != "instance_values.parquet":
            shutil.copy(os.path.join(sf001, f), os.path.join(folder, f))
    table = pq_.read_table(f"{sf001}/instance_values.parquet")
    os.makedirs(f"{folder}/instance_values.parquet")
    step = (table.num_rows + 3) // 4
    # Late and reordered arrival: the slices are written in reverse order.
    for i, start in enumerate(reversed(range(0, table.num_rows, step))):
        pq_.write_table(table.slice(start, step), f"{folder}/instance_values.parquet/part-{i}.parquet")
    ts = datetime(2027, 1, 4)
    state = tempfile.mkdtemp()
    streamed = _rows(jobs.scorecard_streaming(spark, folder, ts, state_dir=state, refresh_every=2))
    assert streamed == _rows(jobs.scorecard(spark, sf001, ts))
    assert _rows(jobs.scorecard_streaming(spark, folder, ts, state_dir=state)) == streamed


def test_weekly_run_resumes_after_a_stop(spark, sf001):
    import os

    out = tempfile.mkdtemp(prefix="weekly-stop-")
    ts = datetime(2027, 1, 4)
    stamp = runs.run_stamp(ts)
    card = _rows(jobs.scorecard(spark, sf001, ts))
    # A stopped earlier attempt: a finding folder and a history version without _SUCCESS.
    junk = spark.createDataFrame([(1, "duplicate_name")] * 5, "project_id long, reason string")
    junk.write.parquet(f"{out}/findings/rejected_projects/run={stamp}/attempt={0:020d}-{'0' * 32}")
    os.remove(f"{out}/findings/rejected_projects/run={stamp}/attempt={0:020d}-{'0' * 32}/_SUCCESS")
    partial = spark.createDataFrame([(ts, 1, "АР", 9, 9, 9, 9, 9, 0.1)] * 3, runs.SCORECARD_SCHEMA)
    stopped = f"{out}/history/run={stamp}/attempt={0:020d}-{'0' * 32}"
    partial.write.parquet(stopped)
    os.remove(f"{stopped}/_SUCCESS")
    assert _rows(jobs.weekly_scorecard(spark, sf001, ts, output_dir=out, history_path=f"{out}/history")) == card
    assert _rows(runs.history_table(spark, sf001, f"{out}/history").read()) == card
    assert _rows(runs.read_findings(spark, out, ts, "rejected_projects")) == _rows(jobs.rejected_projects(spark, sf001))


def test_incremental_run_keeps_other_projects_rows(spark, sf001):
    path = tempfile.mkdtemp(prefix="history-")
    ts = datetime(2027, 1, 4)
    full = _rows(jobs.scorecard_history_merge(spark, sf001, ts, history_path=path))
    jobs.changed_project_scorecard(spark, sf001, datetime(2026, 1, 1), ts, history_path=path)
    assert _rows(runs.history_table(spark, sf001, path).read()) == full


def test_streaming_scorecard_follows_its_source(spark, sf001):
    import os
    import shutil

    folder, ts = tempfile.mkdtemp(prefix="src-"), datetime(2027, 1, 4)
    for f in os.listdir(sf001):
        if f.endswith(".parquet"):
            shutil.copyfile(os.path.join(sf001, f), os.path.join(folder, f))
    state = tempfile.mkdtemp()
    first = _rows(jobs.scorecard_streaming(spark, folder, ts, state_dir=state))
    values = pq.read_table(f"{sf001}/instance_values.parquet")
    pq.write_table(values.slice(0, 0), f"{folder}/instance_values.parquet")
    with pytest.raises(ValueError, match="has changed"):
        jobs.scorecard_streaming(spark, folder, ts, state_dir=state)
    spark.catalog.refreshByPath(folder)
    emptied = _rows(jobs.scorecard_streaming(spark, folder, ts))
    assert emptied == _rows(jobs.scorecard(spark, folder, ts)) != first


def test_refreshes_read_no_model_table_again(spark):
    src = golden(spark)
    none = src.instance_values.limit(0)
    models = Audit(src.with_tables(instance_values=none), RUN, none.select("file_id", "parameter_id")).write_model_tables()
    models.src = Sources(**dict.fromkeys(src.names()))  # any use of a source table would fail now
    pairs = src.instance_values.select("file_id", "parameter_id").distinct()
    refreshed = models.with_values(models.value_candidates(src.instance_values), pairs, [1])
    assert _rows(scores.scorecard(refreshed)) == _rows(scores.scorecard(Audit(src, RUN)))


def test_every_refresh_covers_its_batches(spark):
    src, folder, state = golden(spark), tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp()
    hatch = src.element_instances.where("file_id = 12 and type_id = 6").first()["element_id"]
    slices = [src.instance_values.where("file_id = 11"), src.instance_values.where("file_id <> 11"),
              spark.createDataFrame([integer(12, hatch, P_IN_PLACE, 1)], src.instance_values.schema)]
    for name in src.names():
        for part in slices if name == "instance_values" else [src.table(name)]:
            part.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
    last = _rows(jobs.scorecard_streaming(spark, folder, RUN, state_dir=state))
    values = src.instance_values.limit(0)
    for version, part in enumerate(slices, start=1):
        values = values.unionByName(part)
        expected = _rows(scores.scorecard(Audit(src.with_tables(instance_values=values), RUN)))
        assert _rows(spark.read.parquet(f"{state}/scorecard/v={version}")) == expected
    assert last == expected
