"""Reports without a SQL statement, checked against brute-force versions."""

import re
import tempfile
from collections import deque
from datetime import datetime
from itertools import combinations

import pytest

from plumbline import jobs
from plumbline.operators.graph import chain_roots, reachability
from plumbline.plans import reports, runs, scores
from plumbline.plans.audit import Audit
from plumbline.plans.section_model import held_out_accuracy
from plumbline.sources.tables import load_sources
from tests.builders import CAT_BASE, CAT_LEVELS, CAT_WALLS, P_CATEGORY, P_FACADE, P_NS, SourceBuilder, text, workbook
from tests.test_golden import RUN, golden


def _bfs(edges):
    adj = {}
    for s, d in edges:
        adj.setdefault(s, set()).add(d)
    out = {}
    for start in adj:
        seen = {}
        q = deque((n, 1) for n in adj[start])
        while q:
            n, h = q.popleft()
            if n in seen:
                continue
            seen[n] = h
            q.extend((m, h + 1) for m in adj.get(n, ()))
        for n, h in seen.items():
            out[(start, n)] = h
    return out


def test_reachability_matches_bfs(spark):
    edges = [(1, 2), (2, 3), (3, 1), (3, 4), (5, 5), (6, 7), (7, 8), (2, 4), (4, 4)]
    df = spark.createDataFrame([(0, s, d) for s, d in edges], "project_id long, src long, dst long")
    got = {(r["src"], r["dst"]): r["hops"] for r in reachability(df, ["project_id"]).collect()}
    assert got == _bfs(edges)


def test_linked_model_reach_matches_bfs(spark, sf001):
    got = {(r["file_id"], r["reached_file_id"]): r["hops"] for r in jobs.linked_model_reach(spark, sf001).collect()}
    files = {(r["project_id"], r["file_name"]): r["file_id"]
             for r in jobs.project_files(spark, sf001).collect() if r["file_name"]}
    by_name = {}
    for (p, name), fid in files.items():
        by_name.setdefault((p, name + ".rvt"), []).append(fid)
    edges = set()
    for r in jobs.audit_of(spark, sf001)._link_elements.collect():
        for target in by_name.get((r["project_id"], r["type_name"]), []):
            edges.add((r["file_id"], target))
    assert got == _bfs(edges)


def test_category_roots_follow_parents_and_stop_at_cycles(spark):
    # Made-up categories: a chain, a dangling parent and a cycle.
    rows = [(1, None, "a"), (2, 1, "b"), (3, 2, "c"), (4, 99, "d"), (5, 6, "e"), (6, 5, "f"), (7, 5, "g")]
    df = spark.createDataFrame(rows, "category_id long, parent_id long, category_name string")
    got = {r["category_id"]: (r["root"], r["depth"]) for r in chain_roots(df, "category_id", "parent_id").collect()}
    assert got == {1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (4, 0), 5: (None, None), 6: (None, None), 7: (None, None)}


def test_category_roots_on_data(spark, sf001):
    cats = {r["category_id"]: r["parent_id"] for r in load_sources(spark, sf001).categories.collect()}
    got = {r["category_id"]: (r["root_category_id"], r["depth"]) for r in jobs.category_roots(spark, sf001).collect()}
    for cid in cats:
        cur, depth, seen = cid, 0, {cid}
        while cats.get(cur) is not None and cats[cur] in cats:
            cur, depth = cats[cur], depth + 1
            if cur in seen:
                cur, depth = None, None
                break
            seen.add(cur)
        assert got[cid] == (cur, depth)


def test_family_copy_roots_match_brute_force(spark, sf001):
    names = {}
    for r in jobs.model_elements(spark, sf001).select("project_id", "family_name").distinct().collect():
        if r["family_name"] is not None:
            names.setdefault(r["project_id"], set()).add(r["family_name"])
    expected = {}
    for p, ns in names.items():
        for n in ns:
            cur, steps = n, 0
            while len(cur) > 0 and cur[:-1] in ns:
                cur, steps = cur[:-1], steps + 1
            if steps:
                expected[(p, n)] = (cur, steps)
    got = {(r["project_id"], r["family_name"]): (r["root"], r["steps"])
           for r in jobs.family_copy_roots(spark, sf001).collect()}
    assert got == expected


def _trigrams(name):
    s = name.lower()
    return {s} if len(s) < 3 else {s[i:i + 3] for i in range(len(s) - 2)}


def test_approx_fill_rates_close_to_exact(spark, sf001):
    exact = {(r[0], r[1], r[2]): (r[3], r[4], r[5]) for r in jobs.parameter_fill_rates(spark, sf001).collect()}
    approx = {(r[0], r[1], r[2]): (r[3], r[4], r[5]) for r in jobs.approx_parameter_fill_rates(spark, sf001).collect()}
    assert set(exact) == set(approx)

    def close(a, b, tol):
        return a == b or abs(a - b) <= tol * max(abs(b), 1e-12)

    within5 = sum(all(close(a, e, 0.05) for a, e in zip(approx[k], exact[k])) for k in exact)
    assert within5 >= 0.95 * len(exact)
    assert all(all(close(a, e, 0.10) for a, e in zip(approx[k], exact[k])) for k in exact)


def test_approx_family_share_close_to_exact(spark, sf001):
    from plumbline.plans import scores

    audit = jobs.audit_of(spark, sf001)
    exact = {(r[0], r[1]): (r["numerator"], r["denominator"]) for r in scores.family_share_counts(audit).collect()}
    for r in jobs.approx_family_share(spark, sf001).collect():
        num, den = exact.get((r["project_id"], r["section"]), (0, 0))
        for est, true in ((r["numerator"], num), (r["denominator"], den)):
            assert est == true if true < 1000 else abs(est - true) <= 0.03 * true
        share = num / den if den else 0.0
        assert 0.0 <= r["correct_family"] <= 1.0 and abs(r["correct_family"] - share) <= 0.05


@pytest.mark.parametrize("scale", ["sf0.1"])
def test_section_model_held_out(spark, scale):
    import os

    src = load_sources(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale))
    acc = held_out_accuracy(src)
    assert acc is None or acc >= 0.9
    pred = jobs.file_section_model(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale))
    rows = pred.collect()
    assert len(rows) == src.model_files.count()
    assert all(0.0 <= r["confidence"] <= 1.0 for r in rows)


def _card(spark, *rows):
    return spark.createDataFrame(rows, runs.SCORECARD_SCHEMA)


def test_week_over_week_compares_with_the_last_run(spark, sf001):
    ts = datetime(2027, 1, 4)
    now = sorted(tuple(r) for r in jobs.scorecard(spark, sf001, ts).collect())
    assert now
    before = [(datetime(2026, 12, 28), *r[1:]) for r in now]
    changed = (*before[0][:3], before[0][3] + 2, *before[0][4:])
    history = _card(spark, *[(datetime(2026, 12, 21), *r[1:3], 50, 50, 50, 50, 50, 0.0) for r in now], changed, changed, *before[1:],
                    *[(ts, *r[1:3], 70, 70, 70, 70, 70, 0.0) for r in now])
    rows = jobs.scorecard_week_over_week(spark, sf001, ts, history).collect()
    assert len(rows) == len(now) and {r["previous_datetime"] for r in rows} == {datetime(2026, 12, 28)}
    deltas = {(r["project_id"], r["section"]): [r[f"delta_{c}"] for c in scores.SCORECARD_COLUMNS[3:]] for r in rows}
    assert deltas.pop((changed[1], changed[2])) == [-2, 0, 0, 0, 0, 0]
    assert all(not any(x or 0 for x in d) for d in deltas.values())


def test_registry_drift_between_snapshots(spark):
    a, b, c = (datetime(2026, 1, d) for d in (5, 12, 19))
    rows = [(a, 1, 1, "Дверь", "Разрешено"), (a, 1, 1, "Дверь", "Разрешено"), (c, 1, 1, "Дверь", "Архив"),
            (a, 2, 1, "Окно", None), (c, 2, 1, "Окно", None), (a, 3, 1, "Стол", "Архив"), (c, 4, 1, "Стул", None),
            (b, 5, 1, "Шкаф", None)]
    snapshots = spark.createDataFrame(rows, "snapshot_at timestamp, family_id long, family_version_id long, family_name string, status string")
    found = sorted(tuple(r) for r in reports.registry_drift(snapshots).collect())
    assert found == [(1, 1, "changed", "Дверь", "Дверь", "Разрешено", "Архив"), (3, 1, "removed", "Стол", None, "Архив", None),
                     (4, 1, "added", None, "Стул", None, None)]


def test_error_episodes_pass_over_missing_runs(spark):
    day = lambda d: datetime(2026, 1, d)
    values = {1: 2, 8: 5, 15: 0, 22: 1}  # the other measures stay at 0
    rows = [(day(d), 1, "АР", v, 0, 0, 0, 0, 1.0) for d, v in values.items()]
    history = _card(spark, *rows, rows[0], (day(12), 2, "АР", 0, 0, 0, 0, 0, 1.0))
    found = sorted(tuple(r) for r in reports.error_episodes(history).collect())
    assert found == [(1, "АР", "errors_coordinates", day(1), day(8), 2, 5, False),
                     (1, "АР", "errors_coordinates", day(22), day(22), 1, 1, True)]


def test_level_grid_groups_by_elevation(spark):
    rows = [(1, 10, "АР", 1, "АР_+3.000", 3000), (1, 10, "АР", 2, "АР_+3.000", 3000), (1, 11, "АР", 3, "АР_+3,000", 3000),
            (1, 12, None, 4, None, None), (1, 13, "РФ", 5, "РФ_0", 0)]
    levels = spark.createDataFrame(rows, "project_id long, file_id long, section string, element_id long, name string, benchmark long")
    assert {tuple(r) for r in reports.level_grid_by_section(levels).collect()} == {
        (1, "АР", 3000, 2, "АР_+3,000; АР_+3.000"), (1, None, None, 1, "")}


def test_element_matrix_of_a_category(spark):
    b = SourceBuilder()
    b.project(1, "Дом")
    b.file(11, 1, "Дом_АР")
    b.rows["parameter_defs"] += [(100, 11, "Марка", 0, "0"), (101, 11, "МАРКА", 0, "0"), (102, 11, "Element_ID", 0, "0")]
    first = b.typed(11, 1, "Дверь", instance_values=[
        lambda e: text(11, e, 100, "б"), lambda e: text(11, e, 100, "а"), lambda e: text(11, e, 101, "в"), lambda e: text(11, e, 102, "г")])
    second = b.typed(11, 1, "Дверь")
    m = jobs.element_parameter_matrix(spark, b.sources(spark))
    assert m.columns == ["project_id", "file_id", "element_id", "category_name", "Element_ID (2)", "МАРКА", "Марка (2)"]
    assert sorted(tuple(r) for r in m.collect()) == [
        (1, 11, first, "Стены", "г", "в", "а"), (1, 11, second, "Стены", None, None, None)]


def test_element_matrices_of_all_categories(spark, sf001, tmp_path):
    elements = jobs.element_categories(spark, sf001).where("filtration").select("category_name", "file_id", "element_id").distinct()
    counts = {r["category_name"]: r["count"] for r in elements.groupBy("category_name").count().collect()}
    tables = jobs.element_parameter_matrices(spark, sf001, str(tmp_path / "out")).collect()
    assert {r["category_name"]: r["elements"] for r in tables} == counts
    largest = max(tables, key=lambda r: (r["elements"], r["category_name"]))
    for r in tables:
        table = spark.read.parquet(r["path"])
        assert len(table.columns) == 4 + r["parameters"] and {x["category_name"] for x in table.select("category_name").collect()} == {r["category_name"]}
    one = jobs.element_parameter_matrix(spark, sf001, largest["category_name"])
    assert sorted(map(str, one.collect())) == sorted(map(str, spark.read.parquet(largest["path"]).select(
        [f"`{c}`" for c in one.columns]).collect()))


def test_fill_rates_of_values_set_on_types_and_elements(spark):
    b = SourceBuilder()
    b.project(1, "Дом")
    b.file(11, 1, "Дом_АР")
    b.rows["parameter_defs"].append((100, 11, "Марка", 0, "0"))
    mark = lambda value: [lambda e: text(11, e, 100, value)]
    b.rows["type_values"] += [text(11, 1, 100, "Д1"), text(11, 1, 100, "")]
    for values in ((), mark(""), mark("Д2")):  # filled by their type
        b.typed(11, 1, "Дверь", instance_values=values)
    b.typed(11, 2, "Окно", instance_values=mark("О1"))
    b.typed(11, 2, "Окно", instance_values=mark(" "))
    b.typed(11, 2, "Окно")
    both = b.typed(11, 2, "Окно")  # a second row of the element names the filled type
    b.rows["element_instances"].append((11, both, 1, CAT_WALLS, None))
    sources = b.sources(spark)
    for job in (jobs.parameter_fill_rates, jobs.approx_parameter_fill_rates):
        assert [tuple(r) for r in job(spark, sources).collect()] == [(1, "Стены", "Марка", 7, 5, 5 / 7)]


def test_level_off_the_storey_grid(spark):
    b = SourceBuilder()
    b.project(1, "Дом")
    b.file(10, 1, "Дом_РФ")
    b.file(11, 1, "Дом_КЖ")
    for storey in range(6):
        b.level(10, f"Этаж {storey}", storey * 3000 / 304.8)
        b.level(11, f"Плита {storey}", (storey * 3000 - 50) / 304.8)
    b.level(11, "Площадка", 7400 / 304.8)
    rows = jobs.level_elevation_outliers(spark, b.sources(spark)).collect()
    assert len(rows) == 13 and {r["storey_height_mm"] for r in rows} == {3000}
    assert [r["name"] for r in rows if r["is_outlier"]] == ["Площадка"]


def test_every_reason_for_rejection(spark):
    b = SourceBuilder()
    for p, name in enumerate(["Дом", "Дом", "А", "Б", "В", "Г", "Д", "Е"], start=1):
        b.project(p, name)
        b.file(10 * p, p, None if p == 3 else f"{name}{p}_РФ")
    b.typed(40, 1, None, type_name="Тип")
    b.base_point(80, 0, 0, 0, 0)
    b.untyped(50, CAT_BASE, lambda e: [text(50, e, P_CATEGORY, "Базовая точка проекта"), text(50, e, P_NS, "север")])
    b.untyped(60, CAT_LEVELS, lambda e: [text(60, e, P_CATEGORY, "Уровень"), text(60, e, P_FACADE, "верх")])
    b.level(70, "АР_+первый", 0)
    b.level(80, "АР_+0.000", 0)
    assert sorted(tuple(r) for r in jobs.rejected_projects(spark, b.sources(spark)).collect()) == [
        (1, "duplicate_name"), (2, "duplicate_name"), (3, "null_file_name"), (4, "null_family_name"),
        (5, "bad_coordinate"), (6, "bad_elevation"), (7, "bad_level_token")]


def test_dangling_references_by_check(spark):
    b = SourceBuilder()
    b.project(1, "Дом")
    b.file(11, 1, "Дом_АР")
    good = b.typed(11, 1, "Дверь")
    b.rows["element_instances"] += [(99, 1, -1, CAT_WALLS, None), (11, 2, 77, CAT_WALLS, None), (11, 3, -1, -5, None),
                                    (11, 4, -1, CAT_WALLS, 555), (11, 5, 78, -5, None)]
    b.rows["instance_values"] += [text(11, 999, P_CATEGORY, "x"), text(11, good, 12345, "x"), text(11, good, 12345, "x")]
    b.rows["type_values"].append(text(11, 88, P_CATEGORY, "x"))
    folder = tempfile.mkdtemp(prefix="quarantine-")
    found = {(r["check"], r["project_id"]): r["failing_rows"]
             for r in jobs.dangling_references(spark, b.sources(spark), folder).collect()}
    assert found == {("file", None): 1, ("type", 1): 2, ("category", 1): 2, ("family", 1): 1, ("element", 1): 1,
                     ("parameter", 1): 2, ("type_value", 1): 1}


def test_fill_rates_of_names_that_types_leave_blank(spark):
    b = SourceBuilder()
    b.project(1, "Дом")
    b.file(11, 1, "Дом_АР")
    b.rows["parameter_defs"].append((100, 11, "Марка", 0, "0"))
    b.rows["type_values"].append(text(11, 1, 100, ""))
    b.typed(11, 1, "Дверь", instance_values=[lambda e: text(11, e, 100, "Д1")])
    b.typed(11, 1, "Дверь")
    sources = b.sources(spark)
    for job in (jobs.parameter_fill_rates, jobs.approx_parameter_fill_rates):
        assert [tuple(r) for r in job(spark, sources).collect()] == [(1, "Стены", "Марка", 2, 1, 0.5)]


def test_reference_check_looks_up_missing_keys_only(spark, monkeypatch):
    b = SourceBuilder()
    b.project(1, "Дом")
    b.file(11, 1, "Дом_АР")
    for _ in range(5):
        b.typed(11, 1, "Дверь", instance_values=[lambda e: text(11, e, P_CATEGORY, "x")])
    b.rows["instance_values"] += [text(11, 999, P_CATEGORY, "x"), text(11, 999, P_CATEGORY, "y"), text(11, None, P_CATEGORY, "x")]
    looked_up = []
    monkeypatch.setattr(reports, "small_side", lambda df: looked_up.append(df.count()) or df)
    found = jobs.dangling_references(spark, b.sources(spark), tempfile.mkdtemp(prefix="quarantine-")).collect()
    assert [tuple(r) for r in found] == [("element", 1, 3)]
    assert sum(looked_up) == 1


def _shuffled_columns(df):
    """Names of the columns that the plan's exchanges move."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return set(re.findall(r"(\w+)#\d+", " ".join(re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan))))


def test_repeated_rows_with_nulls_and_conflicts(spark):
    b = SourceBuilder()
    value = lambda element, number, other: (element, 5, 11, number, None, None, other, None)
    b.rows["instance_values"] += [value(1, 7, None), value(1, 7, None), value(1, None, 7), value(2, 7, None), value(2, 7, None),
                                  value(None, 7, None), value(None, 8, None), value(None, 9, None)]
    report = jobs.repeated_source_rows(spark, b.sources(spark))
    found = {r["table_name"]: tuple(r)[1:] for r in report.collect()}
    assert found["instance_values"] == (8, 6, 2, 2) and found["type_values"] == (0, 0, 0, 0)
    moved = _shuffled_columns(report)
    assert "parameter_id" in moved and not moved & {"value_str", "as_value_str", "value_double"}


def test_reports_of_the_worked_project(spark):
    owners = workbook("Распределение по проектам", "Сводная таблица", ["Краткое наименование", "АР", "Координатор"],
                      [["ПДом1", "Бюро А", "К"]])
    sources = golden(spark)
    sources = sources.with_tables(workbook_cells=sources.workbook_cells.union(
        spark.createDataFrame(owners, sources.workbook_cells.schema)))
    audit = Audit(sources, RUN)
    gaps = [tuple(r) for r in reports.family_version_gaps(audit).collect()]
    assert gaps == [(1, 11, 2, 1, "Окно", 1, None, 1)]
    moved = {r["file_id"]: tuple(r)[4:9] for r in reports.coordinate_deviations(audit).collect()}
    assert moved == {11: (0, 0, 0, 0, 0), 12: (pytest.approx(0.01), 0, 0, 0, pytest.approx(0.01)), 13: (0, 0, 0, None, 0)}
    assert {(r["section"], r["owner"], r["total_errors"]) for r in reports.section_owner_scorecard(audit).collect()} == {
        ("РФ", None, 2), ("АР", "Бюро А", 8), ("КР", None, 4)}
    assert {tuple(r)[1:] for r in reports.problem_families_by_project(audit).collect()} == {
        ("АР", "Окно_2_1", "Обновить версию семейства", 1, 1), ("АР", "Дверь1__", "Семейство задублировано", 1, 1),
        ("КР", "Дверь_9_9", "Семейство незарегистрированное", 1, 1), ("КР", "Проём_1_1", "Семейство переименованное", 1, 1)}
