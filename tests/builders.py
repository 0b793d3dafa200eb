"""Small hand-built sources for tests. All rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from plumbline.sources.schemas import SCHEMAS
from plumbline.sources.tables import Sources

# Parameter ids of the system parameters every model defines.
P_CATEGORY = -1001100
P_NS, P_EW, P_ELEV, P_ANGLE = -1001301, -1001302, -1001303, -1001304
P_LEVEL_NAME, P_FACADE = -1001401, -1001402
P_VIEW_NAME, P_VIEW_CROP = -1001501, -1001502
P_WORKSET = -1002053
P_IN_PLACE = 5
SYSTEM_PARAMETERS = {
    P_CATEGORY: "Категория", P_NS: "С/Ю", P_EW: "В/З", P_ELEV: "Отм", P_ANGLE: "Угол от истинного севера",
    P_LEVEL_NAME: "Имя", P_FACADE: "Фасад", P_VIEW_NAME: "Имя вида", P_VIEW_CROP: "Границы 3D вида",
    P_WORKSET: "Рабочий набор", P_IN_PLACE: "Модель в контексте",
}
CAT_WALLS, CAT_LINKS, CAT_BASE, CAT_LEVELS, CAT_VIEWS = -2000011, -2001452, -2001271, -2000240, -2000279


def text(file_id, element_id, parameter_id, value):
    return (element_id, parameter_id, file_id, None, value, None, 0, value)


def number(file_id, element_id, parameter_id, value, kind=2):
    return (element_id, parameter_id, file_id, None, None, float(value), kind, None)


def integer(file_id, element_id, parameter_id, value):
    return (element_id, parameter_id, file_id, int(value), None, None, 1, None)


class SourceBuilder:
    def __init__(self):
        self.rows = {name: [] for name in SCHEMAS}
        self.rows["categories"] = [
            (CAT_WALLS, "OST_Walls", "Стены", "Model", "Модель", None, 1),
            (CAT_LINKS, "OST_RvtLinks", "Связанные файлы", "Model", "Связи", None, 0),
            (CAT_BASE, "OST_ProjectBasePoint", "Базовая точка проекта", "Model", None, None, 0),
            (CAT_LEVELS, "OST_Levels", "Уровни", "Annotation", "Аннотация", None, 0),
            (CAT_VIEWS, "OST_Views", "Виды", "Internal", None, None, 0),
        ]
        self._next_element = 1000

    def element_id(self):
        self._next_element += 1
        return self._next_element

    def project(self, project_id, name, status="В работе"):
        self.rows["projects"].append((project_id, name, status))

    def file(self, file_id, project_id, file_name, exported_at=datetime(2026, 1, 5, 12, 0)):
        self.rows["model_files"].append((file_id, project_id, file_name, exported_at))
        for pid, pname in SYSTEM_PARAMETERS.items():
            self.rows["parameter_defs"].append((pid, file_id, pname, 0, "0"))

    def untyped(self, file_id, category_id, values):
        e = self.element_id()
        self.rows["element_instances"].append((file_id, e, -1, category_id, None))
        self.rows["instance_values"].extend(values(e))
        return e

    def base_point(self, file_id, ns, ew, elev, angle):
        def rows(e):
            out = [text(file_id, e, P_CATEGORY, "Базовая точка проекта")]
            for pid, v in ((P_NS, ns), (P_EW, ew), (P_ELEV, elev), (P_ANGLE, angle)):
                if v is not None:
                    out.append(number(file_id, e, pid, v))
            return out
        return self.untyped(file_id, CAT_BASE, rows)

    def level(self, file_id, name, feet):
        return self.untyped(file_id, CAT_LEVELS, lambda e: [
            text(file_id, e, P_CATEGORY, "Уровень"), text(file_id, e, P_LEVEL_NAME, name),
            number(file_id, e, P_FACADE, feet)])

    def view(self, file_id, name, crop):
        return self.untyped(file_id, CAT_VIEWS, lambda e: [
            text(file_id, e, P_VIEW_NAME, name), integer(file_id, e, P_VIEW_CROP, crop)])

    def typed(self, file_id, type_id, family_name, category_id=CAT_WALLS, ids=(None, None), type_name=None,
              revit_family_id=None, instance_values=()):
        if not any(r[0] == file_id and r[1] == type_id for r in self.rows["element_types"]):
            self.rows["element_types"].append((file_id, type_id, type_name or f"{family_name}: тип", family_name))
            if revit_family_id is not None:
                self.rows["loaded_families"].append((file_id, revit_family_id, ids[0], ids[1]))
        e = self.element_id()
        self.rows["element_instances"].append((file_id, e, type_id, category_id, revit_family_id))
        self.rows["instance_values"].extend(v(e) for v in instance_values)
        return e

    def sources(self, spark: SparkSession) -> Sources:
        return Sources(**{name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in self.rows.items()})


def registry_lines(entries):
    """Shared-parameter file lines: header, group and one PARAM record per (guid, name)."""
    lines = ["# made-up registry for tests", "*META\tVERSION\tMINVERSION", "META\t2\t1", "*GROUP\tID\tNAME",
             "GROUP\t1\tОбщие"]
    for guid, name in entries:
        lines.append(f"PARAM\t{guid}\t{name}\tTEXT\t\t1\t1\t\t1\t0")
    return [(i + 1, line) for i, line in enumerate(lines)]


def workbook(book, sheet, header, rows):
    out = []
    for r, row in enumerate(rows, start=2):
        for col, value in zip(header, row):
            out.append((book, sheet, r, col, value))
    return out
