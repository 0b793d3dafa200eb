"""Work lists, overdue exports and portfolio totals on small sources. All rows are made up for the tests."""

import tempfile
from datetime import datetime, timedelta

from plumbline import jobs
from plumbline.plans import trends
from plumbline.plans.runs import SCORECARD_SCHEMA
from plumbline.sources.schemas import SCHEMAS
from tests.builders import SourceBuilder, registry_lines, text, workbook

DAYS = [datetime(2026, 1, 5, 12) + timedelta(weeks=k) for k in range(6)]
SHEET = ("Распределение по проектам", "Сводная таблица", ["Краткое наименование", "Ответственный", "АР", "КР", "ОВ", "Код проекта ПМ"])


def project_with_levels(levels_by_export):
    """A master with level "Этаж 1" and a model exported once for each given list of level names."""
    b = SourceBuilder()
    b.project(1, "Дом 7")
    b.file(10, 1, "Дом_РФ", DAYS[0])
    b.level(10, "Этаж 1", 0)
    for k, names in enumerate(levels_by_export):
        b.file(11 + k, 1, "Дом_АР", DAYS[k])
        for n, name in enumerate(names):
            b.level(11 + k, name, 10 * n)
    b.rows["workbook_cells"] = workbook(*SHEET, [("П7", "Координатор", "Бюро А", " ", "Бюро В", "1")])
    return b


def test_open_findings_count_from_their_return(spark):
    b = project_with_levels([["Старый", "Вернулся", "Исправлен"], ["Старый", "Исправлен"], ["Старый", "Вернулся", "Новый"],
                             ["Старый", "Вернулся"]])
    rows = jobs.open_findings(spark, b.sources(spark)).where("check = 'level_missing'").collect()
    assert {r["subject"]: (r["file_id"], r["exports"], r["open_since"]) for r in rows} == {
        "Старый": (14, 4, DAYS[0]), "Вернулся": (14, 2, DAYS[2])}
    assert {(r["section"], r["owner"], r["coordinator"]) for r in rows} == {("АР", "Бюро А", "Координатор")}


def test_open_findings_agree_with_the_changes_of_the_last_export(spark):
    sources = project_with_levels([["А", "Б"], ["Б", "В"]]).sources(spark)
    key = ["file_id", "check", "subject"]
    changed = {tuple(r) for r in jobs.finding_changes(spark, sources).where("change <> 'fixed'").select(key).collect()}
    found = {tuple(r) for r in jobs.open_findings(spark, sources).where("file_id = 12").select(key).collect()}
    assert found == changed and found


def test_undelivered_sections(spark):
    b = project_with_levels([["Этаж 1"]])
    assert [tuple(r) for r in jobs.undelivered_sections(spark, b.sources(spark)).collect()] == [(1, "ОВ", "Бюро В", "Координатор")]
    b.rows["projects"] = [(1, "Дом 7", None)]
    assert jobs.undelivered_sections(spark, b.sources(spark)).collect() == []


def test_families_are_replaced_by_id_then_name_then_root(spark):
    b = project_with_levels([["Этаж 1"]])
    b.typed(11, 1, "Окно старое", ids=(5, 50), revit_family_id=101)
    b.typed(11, 2, "Дверь", ids=(None, None), revit_family_id=102)
    b.typed(11, 3, "Дверь1", revit_family_id=103)
    b.typed(11, 4, "Чужое", revit_family_id=104)
    b.typed(11, 4, "Чужое", revit_family_id=104)
    columns = SCHEMAS["family_registry"].fieldNames()
    version = lambda **v: tuple(v.get(c) for c in columns)
    b.rows["family_registry"] = [
        version(family_id=5, family_version_id=50, family_name="Окно старое", version_num=1, status="Устарело"),
        version(family_id=5, family_version_id=52, family_name="Окно новое", version_num=3, status="Разрешено"),
        version(family_id=5, family_version_id=51, family_name="Окно новое", version_num=2, status="Разрешено"),
        version(family_id=5, family_version_id=53, family_name="Окно новое", version_num=4, status="Запрещено"),
        version(family_id=6, family_version_id=60, family_name="Дверь", version_num=None, status="Разрешено"),
    ]
    rows = jobs.family_replacement_plan(spark, b.sources(spark)).collect()
    assert {r["family_name"]: (r["instances"], r["matched_by"], r["new_family_name"], r["new_family_version_id"]) for r in rows} == {
        "Окно старое": (1, "id", "Окно новое", 52), "Дверь": (1, "name", "Дверь", 60), "Дверь1": (1, "copy", "Дверь", 60),
        "Чужое": (2, None, None, None)}


def test_parameters_move_to_the_only_registered_one_of_their_name(spark):
    b = project_with_levels([["Этаж 1"]])
    b.rows["parameter_defs"] += [(900, 11, "Марка", 0, "0"), (901, 11, "Цвет", 0, "0"), (902, 11, "Масса", 0, "0"), (903, 11, "Марка", 1, "g1")]
    for value in ("М1", " ", None):
        b.typed(11, 1, "Дверь", instance_values=[lambda e, v=value: text(11, e, 900, v), lambda e: text(11, e, 901, "к")])
    b.rows["type_values"] = [text(11, 1, 902, "5")]
    b.rows["shared_parameter_lines"] = registry_lines([("g1", "Марка"), ("g2", "Цвет"), ("g3", "Цвет")])
    rows = jobs.parameter_migration_plan(spark, b.sources(spark)).collect()
    assert {r["parameter_id"]: (r["filled_elements"], r["candidates"], r["target_guid"], r["target_present"]) for r in rows} == {
        900: (1, 1, "g1", True), 901: (3, 2, None, False), 902: (3, 0, None, False)}


def test_overdue_exports_are_reported_once_and_taken_back(spark):
    folder, state = tempfile.mkdtemp(prefix="register-"), tempfile.mkdtemp(prefix="state-")
    b = SourceBuilder()
    b.project(1, "Дом")
    b.project(2, "Склад", status=None)
    for name, table in b.sources(spark).__dict__.items():
        if name in SCHEMAS and name != "model_files":
            table.write.parquet(f"{folder}/{name}.parquet")

    def arrive(*rows):
        spark.createDataFrame(rows, SCHEMAS["model_files"]).coalesce(1).write.mode("append").parquet(f"{folder}/model_files.parquet")
        found = [sorted((r["file_id"], r["arrived_at"]) for r in jobs.overdue_exports_streaming(spark, folder, state_dir=state).collect())
                 for _ in range(2)]
        assert found[0] == found[1]
        return found[0]

    assert arrive((1, 1, "А", DAYS[0]), (2, 1, None, DAYS[0])) == []
    assert arrive((3, 1, "Б", DAYS[1])) == []
    assert arrive((4, 2, "В", DAYS[2]), (4, 2, "В", DAYS[2])) == [(1, None)]
    assert arrive((5, 1, "А", DAYS[3])) == [(1, DAYS[3]), (3, None)]
    assert arrive((6, 1, "А", DAYS[1])) == [(3, None), (6, DAYS[3])]
    assert arrive((7, 1, "А", DAYS[2])) == [(3, None)]


def test_portfolio_totals_carry_withheld_projects(spark):
    row = lambda k, project, errors, share: (DAYS[k], project, "АР", errors, 0, 0, 0, 1, share)
    rows = [row(0, 1, 5, 0.1), row(0, 2, 7, 0.2), row(1, 1, 3, 0.3), row(3, 1, 4, None), row(3, 2, 0, 0.7), row(2, 9, 99, 1.0)]
    projects = spark.createDataFrame([(1,), (2,)], "project_id long")
    history = spark.createDataFrame([*rows, *rows[::-1]], SCORECARD_SCHEMA)
    found = trends.portfolio_quality_trend(history, projects).orderBy("datetime").select(
        "datetime", "projects", "carried", "errors_coordinates", "errors_checking_parameters", "correct_family_avg").collect()
    assert [tuple(r)[:5] for r in found] == [(DAYS[0], 2, 0, 12, 2), (DAYS[1], 2, 1, 10, 2), (DAYS[3], 2, 0, 4, 2)]
    assert [round(r[5], 12) for r in found] == [0.15, 0.25, 0.7]
    assert trends.portfolio_quality_trend(history.limit(0), projects).collect() == []


def test_score_cube_holds_the_totals_of_every_level(spark, sf001):
    cube = jobs.scorecard_cube(spark, sf001).collect()
    errors = ["errors_coordinates", "errors_levels", "errors_navisworks", "errors_ws_links", "errors_checking_parameters"]
    place = ["region", "housing_class", "section"]
    leaves = {tuple(r[c] for c in place + errors) for r in cube if r["totals_over"] == []}
    assert leaves == {tuple(r[c] for c in place + errors) for r in jobs.scorecard_by_region(spark, sf001).collect()}
    for r in cube:
        kept = [i for i, c in enumerate(place) if c not in r["totals_over"]]
        assert all(r[c] is None for c in r["totals_over"])
        below = [leaf for leaf in leaves if all(leaf[i] == r[place[i]] for i in kept)]
        assert [r[c] for c in errors] == [sum(leaf[3 + k] for leaf in below) for k in range(len(errors))]
    assert sum(r["totals_over"] == place for r in cube) == 1
