"""Registries from a table of files, registry snapshots, missed weeks and changed findings.

All registries, scores and broken files here are made up for the tests.
"""

import tempfile
from datetime import datetime, timedelta

from plumbline import jobs
from plumbline.plans import reports, runs, scores
from plumbline.plans.audit import Audit
from plumbline.sources.ingest import compare_registries, family_registry_workbook_ingest
from plumbline.sources.registry_files import newest_readable
from tests.conftest import data_dir
from tests.test_files import write_xlsx
from tests.test_golden import RUN, golden

FILES = "path string, kind string, modified_at timestamp, content binary"
AT = datetime(2026, 1, 5)


def _xlsx(sheets):
    with tempfile.NamedTemporaryFile(suffix=".xlsx") as f:
        write_xlsx(f.name, sheets)
        return f.read()


def test_newest_readable_file_counts(spark):
    book = _xlsx({"B": [["x", "y"], ["1", None]], "A": [["x"], ["9"]]})
    text = "a\r\nb".encode("utf-16-le")
    files = spark.createDataFrame([
        ("a", "family_registry", AT, _xlsx({"B": [["x"], ["old"]]})), ("b", "family_registry", AT, book),
        ("c", "family_registry", AT + timedelta(1), book[:len(book) // 2]),
        ("d", "shared_parameters", AT, text), ("e", "shared_parameters", AT + timedelta(1), text[:-1]),
        ("f", "shared_parameters", AT + timedelta(2), None)], FILES)
    cells, broken = newest_readable(files, "family_registry")
    assert sorted(map(tuple, cells.collect())) == [(2, "x", "1"), (2, "y", None)]
    assert [(r["path"], r["modified_at"]) for r in broken.collect()] == [("c", AT + timedelta(1))]
    lines, broken = newest_readable(files, "shared_parameters")
    assert sorted(map(tuple, lines.collect())) == [(1, None, "a\r"), (2, None, "b")]
    assert {r["path"] for r in broken.collect()} == {"e", "f"}
    assert newest_readable(files, "system_families")[0].count() == 0


def test_registry_workbook_values_and_comparison(spark):
    header = ["Имя семейства", "Id семейства", "Id версии", "Номер версии", "Комментарий"]
    rows = [["Дверь ", "1", "11.0", "2", "x"], ["Окно", "2.5", "b", "", None], [None, None, "", None, "only a comment"]]
    cells = [("b", "s", r, h, v) for r, row in enumerate(rows, start=2) for h, v in zip(header, row, strict=True)]
    got = family_registry_workbook_ingest(
        spark.createDataFrame(cells, "book string, sheet string, row_no int, col_name string, value string"), "b", "s")
    registry = spark.createDataFrame([(1, 11, "Дверь ", 2, None, None, None), (3, 1, "Люк", 1, None, None, None)], got.schema)
    marks = {r["family_name"]: (r["family_id"], r["family_version_id"], r["in_delivered"], r["in_registry"])
             for r in compare_registries(got, registry).collect()}
    assert marks == {"Дверь ": (1, 11, True, True), "Окно": (None, None, True, False), "Люк": (3, 1, False, True)}


def test_missed_weeks_are_filled_and_other_rows_stay(spark):
    run = lambda day: (day, 1, "АР", 1, 0, 0, 0, 0, 0.5)
    old = [run(RUN - timedelta(weeks=1)), run(RUN - timedelta(weeks=1)), run(RUN + timedelta(weeks=2))]
    history = spark.createDataFrame(old, runs.SCORECARD_SCHEMA)
    missed = runs.missed_weeks(history)
    assert len(missed) == 2 and all(d.weekday() == 0 and d.time() == datetime.min.time() for d in missed)
    folder = tempfile.mkdtemp(prefix="history-")
    rows = sorted(map(tuple, runs.scorecard_history_backfill(spark, golden(spark), history, folder).collect()))
    wanted = old + [tuple(r) for d in missed for r in runs.scorecard_as_of(spark, golden(spark), d).collect()]
    assert len(rows) > len(old) and rows == sorted(wanted)
    assert sorted(map(tuple, runs.scorecard_history_backfill(spark, golden(spark), history_path=folder).collect())) == rows
    assert runs.missed_weeks(history.limit(0)) == []


def test_registry_score_impact(spark):
    src = golden(spark)
    snapshot = lambda rows, at: rows.selectExpr(f"timestamp'{at}' AS snapshot_at", "*")
    forbidden = src.family_registry.selectExpr(*["'Запрещено' AS status" if c == "status" else c for c in src.family_registry.columns])
    both = snapshot(forbidden, "2026-01-05").union(snapshot(src.family_registry, "2026-01-12"))
    got = {(r["project_id"], r["section"]): r for r in reports.registry_score_impact(src, both).collect()}
    now = {(r["project_id"], r["section"]): r["correct_family"] for r in scores.score_families(Audit(src, RUN)).collect()}
    before = {(r["project_id"], r["section"]): r["correct_family"] for r in scores.score_families(
        Audit(src.with_tables(family_registry=forbidden), RUN)).collect()}
    assert {k: (r["correct_family_old"], r["correct_family_new"]) for k, r in got.items()} == {k: (before[k], now[k]) for k in now}
    assert any(r["change"] for r in got.values())
    assert all(r["change"] == round(now[k] - before[k], 2) for k, r in got.items())


def test_finding_changes_match_the_findings_of_both_exports(spark):
    folder = data_dir("sf0.001")  # holds re-exported models
    got = {tuple(r)[2:] for r in jobs.finding_changes(spark, folder).collect()}
    audit = jobs.audit_of(spark, folder)
    found = {}
    for check, rows, subject in [
        ("level_missing", audit.levels_not_in_master, "name"), ("level_mismatch", audit.level_name_mismatches, "name"),
        ("duplicate_elevation", audit.duplicate_elevations, "benchmark"),
        ("link_workset", audit.link_workset_findings.where("status = 'Учитывается'"), "type_name"),
        ("duplicate_parameter", audit.duplicate_parameters.where("fact_verification"), "parameter_name"),
        ("export_view", audit.export_view_findings.where("type_error <> ''"), "type_error"),
        ("coordinates", audit.coordinate_findings.where("presence_of_errors = 'Присутствуют'").selectExpr("*", "'' AS s"), "s"),
    ]:
        for r in rows.collect():
            value = r[subject]
            found.setdefault(r["file_id"], set()).add((check, None if value is None else str(value)))
    expected = set()
    for v in reports.model_version_deltas(audit.src).collect():
        new, old = found.get(v["file_id"], set()), found.get(v["prev_file_id"], set())
        expected |= {(v["file_id"], v["prev_file_id"], *f, "remaining" if f in new & old else "new" if f in new else "fixed")
                     for f in new | old}
    assert got == expected and got
