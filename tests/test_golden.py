"""A small project worked out by hand, checked end to end."""

from datetime import datetime

import pytest

from plumbline.plans import scores
from plumbline.plans.audit import Audit
from tests.builders import CAT_LINKS, P_IN_PLACE, P_WORKSET, SourceBuilder, integer, registry_lines, text, workbook

RUN = datetime(2026, 1, 12, 0, 0)


def golden(spark):
    b = SourceBuilder()
    b.project(1, "Дом1")
    b.project(2, "Дом2", "Не выгружать")
    names = {10: "Дом1_РФ", 11: "Дом1_АР", 12: "Дом1-АИ", 13: "Дом1_КЖ"}
    for fid, name in names.items():
        b.file(fid, 1, name)
    b.file(20, 2, "Дом2_АР")
    b.typed(20, 1, "Дверь")
    # Base points: file 11 rounds to the master, file 12 differs, file 13 lacks the angle.
    b.base_point(10, 100, 200, 0, 0)
    b.base_point(11, 100.004, 200, 0, 0)
    b.base_point(12, 100.01, 200, 0, 0)
    b.base_point(13, 100, 200, 0, None)
    # Levels, elevation in feet.
    for fid, name, feet in [(10, "АР_+0.000", 0), (10, "АР_+3.048", 10), (10, "КР_+6096", 20),
                            (11, "АР_+0.000", 0), (11, "АР_+3.048", 10.5), (12, "АР_+3.048", 10),
                            (12, "Кровля", 10), (13, "АР_+3.048", 9)]:
        b.level(fid, name, feet)
    # Export views.
    b.view(11, "Navisworks", 0)
    b.view(12, "Navisworks", 0)
    b.view(12, "navis копия", 0)
    b.view(13, "NAVIS", 1)
    # Linked models.
    link = "Связанная модель Revit"
    b.typed(11, 900, link, CAT_LINKS, type_name="Дом1_КЖ.rvt", instance_values=[lambda e: text(11, e, P_WORKSET, "Стены")])
    b.typed(11, 900, link, CAT_LINKS, type_name="Дом1_КЖ.rvt", instance_values=[lambda e: text(11, e, P_WORKSET, "Стены")])
    b.typed(12, 900, link, CAT_LINKS, type_name="Дом1_АР.rvt", instance_values=[lambda e: text(12, e, P_WORKSET, "#Связи")])
    b.typed(13, 900, link, CAT_LINKS, type_name="Дом1_АР.rvt")
    # User parameters.
    b.rows["parameter_defs"] += [(100, 11, "Марка", 0, "0"), (101, 11, "Марка", 1, "g-1"),
                                 (100, 12, "Марка", 0, "0"), (103, 12, "Резерв", 0, "0"),
                                 (102, 13, "Масса", 1, "g-9")]
    # Model families; ids are (family_id, family_version_id).
    b.typed(11, 1, "Дверь", ids=(1, 1), revit_family_id=501,
            instance_values=[lambda e: text(11, e, 100, "Д1"), lambda e: text(11, e, 101, "x")])
    b.typed(11, 1, "Дверь", ids=(1, 1), revit_family_id=501)
    b.typed(11, 2, "Окно", ids=(2, 1), revit_family_id=502)
    b.typed(11, 3, "Базовая стена")
    b.typed(12, 4, "Дверь1", instance_values=[lambda e: text(12, e, 100, "Д2")])
    b.typed(12, 5, "Ниша")
    b.rows["type_values"].append(integer(12, 5, P_IN_PLACE, 1))
    b.typed(12, 6, "Люк")
    b.typed(13, 3, "Базовая стена", instance_values=[lambda e: text(13, e, 102, "5")])
    b.typed(13, 7, "Дверь", ids=(9, 9), revit_family_id=503)
    b.typed(13, 8, "Проём", ids=(1, 1), revit_family_id=504)
    b.rows["family_registry"] = [(1, 1, "Дверь", 1, "Разрешено", None, None),
                                 (2, 1, "Окно", 1, "Устарело", None, None),
                                 (3, 1, "Люк", 1, "Редактируется", None, None)]
    b.rows["shared_parameter_lines"] = registry_lines([("g-1", "Марка")])
    b.rows["workbook_cells"] = workbook("Системные семейства", "Лист1",
                                        ["Типоразмер семейства", "Семейство", "Раздел"],
                                        [["Стена 200", "Базовая стена", "АР"]])
    return b.sources(spark)


EXPECTED = {
    # section: coordinates, levels, navisworks, ws_links, checking_parameters, correct_family
    "РФ": (0, 1, 1, 0, 0, 0.0),
    "АР": (1, 3, 1, 1, 2, 0.5),
    "КР": (1, 1, 1, 0, 1, 0.33),
}


@pytest.fixture(scope="module")
def audit(spark):
    return Audit(golden(spark), RUN)


def test_golden_scorecard(audit):
    rows = scores.scorecard(audit).collect()
    got = {r["section"]: (r["errors_coordinates"], r["errors_levels"], r["errors_navisworks"], r["errors_ws_links"],
                          r["errors_checking_parameters"], r["correct_family"]) for r in rows}
    assert got == EXPECTED
    assert {r["project_id"] for r in rows} == {1}
    assert {r["datetime"] for r in rows} == {RUN}


def test_golden_level_verdicts(audit):
    got = sorted((r["file_id"], r["name"], r["benchmark"], r["verdict"]) for r in audit.level_name_mismatches.collect())
    assert got == [
        (10, "КР_+6096", 6096, "Нет '.' в имени уровня"),
        (11, "АР_+3.048", 3200, "Отметка уровная выше чем в имени"),
        (13, "АР_+3.048", 2743, "Отметка уровная ниже чем в имени"),
    ]
    missing = [(r["file_id"], r["name"]) for r in audit.levels_not_in_master.collect()]
    assert missing == [(12, "Кровля")]
    dups = [r["message"] for r in audit.duplicate_elevations.collect()]
    assert dups == ["Модель: Дом1-АИ дублируется отметка: 3048"]


def test_golden_family_classes(audit):
    got = {(r["file_id"], r["family_name"]): r["status_family"] for r in audit.family_statuses.collect()
           if r["family_name"] != "Связанная модель Revit"}
    assert got == {
        (11, "Дверь"): "Семейство загружаемое", (11, "Окно"): "Обновить версию семейства",
        (11, "Базовая стена"): "Семейство системное", (12, "Дверь1"): "Семейство задублировано",
        (12, "Ниша"): "Модель в контексте", (12, "Люк"): "Исключить",
        (13, "Базовая стена"): "Семейство системное", (13, "Дверь"): "Семейство незарегистрированное",
        (13, "Проём"): "Семейство переименованное",
    }


def test_golden_parameter_origins(audit):
    got = {(r["file_id"], r["parameter_id"]): r["origin"] for r in audit.parameter_origins.collect()
           if r["parameter_id"] >= 100}
    assert got == {(11, 100): "Параметр из проекта", (11, 101): "Параметр из ASML_ФОП",
                   (12, 100): "Параметр из проекта", (12, 103): "Неизвестно",
                   (13, 102): "Параметр из неизвестного ФОП"}
    charged = {(r["parameter_id"], r["file_id"]) for r in audit.unique_parameters.collect()
               if r["parameter_id"] >= 100}
    assert charged == {(100, 11), (101, 11), (102, 13)}


def test_excluded_project_absent(audit):
    assert audit.rejected_projects.count() == 0
    assert {r["project_id"] for r in audit.section_spine.collect()} == {1}
