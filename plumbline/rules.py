"""Literal values of the audit.

The strings are data: model exports, registries and workbooks carry them verbatim, and the
finding tables and scorecard must carry them back unchanged. Case, spaces and Unicode count.
"""

from __future__ import annotations

# Project status that withholds a project from the audit.
EXCLUDED_STATUS = "Не выгружать"

# Section codes tested in this priority order against "_CODE" / "-CODE" in a file name.
# Each pair is (code found in the name, design section it stands for).
SECTION_RULES: tuple[tuple[str, str], ...] = (
    ("АР", "АР"),
    ("КР", "КР"),
    ("ВК", "ВК"),
    ("ОВ", "ОВ"),
    ("ИТП", "ИТП"),
    ("СС", "СС"),
    ("КЖ", "КР"),
    ("ЭОМ", "ЭОМ"),
    ("РФ", "РФ"),
    ("ТМ", "ИТП"),
    ("ПТ", "ВК"),
    ("АИ", "АР"),
    ("ТХ", "ТХ"),
    ("ВНС", "ВК"),
    ("КФ", "КФ"),
    ("АПТ", "СС"),
    ("ТЭ", "АР"),
)
OTHER_SECTION = "Прочее"
MASTER_SECTION = "РФ"
COORDINATION_SECTION = "КФ"
# Sections a model can be assigned to, besides OTHER_SECTION.
SECTIONS: tuple[str, ...] = tuple(dict.fromkeys(s for _, s in SECTION_RULES))

# File kinds written into finding tables.
MASTER_FILE = "Разбивочный файл"
WORKING_FILE = "Рабочий файл"

# Parameter ids with a fixed meaning.
WORKSET_PARAMETER_ID = -1002053
IN_PLACE_PARAMETER_ID = 5
SYSTEM_PARAMETER_MAX_ID = 5
IN_PLACE_TRUE = "1.00"

# Parameter origins.
ORIGIN_PROJECT = "Параметр из проекта"
ORIGIN_SYSTEM = "Системный параметр"
ORIGIN_REGISTERED = "Параметр из ASML_ФОП"
ORIGIN_UNREGISTERED = "Параметр из неизвестного ФОП"
ORIGIN_UNKNOWN = "Неизвестно"
USER_ORIGIN_MARK = "Параметр из"
NON_STANDARD_ORIGINS = (ORIGIN_PROJECT, ORIGIN_UNREGISTERED)

# Project base point: anchor value and its four coordinates (column, parameter name).
BASE_POINT_ANCHOR = "Базовая точка проекта"
BASE_POINT_COORDINATES: tuple[tuple[str, str], ...] = (
    ("n_s", "С/Ю"),
    ("e_w", "В/З"),
    ("elevation", "Отм"),
    ("angle", "Угол от истинного севера"),
)
ERRORS_PRESENT = "Присутствуют"
ERRORS_ABSENT = "Отсутствуют"

# Levels: anchor value, name and elevation parameters, feet to millimetres.
LEVEL_ANCHOR = "Уровень"
LEVEL_NAME = "Имя"
LEVEL_ELEVATION = "Фасад"
FEET_TO_MM = 304.8
LEVEL_NOT_IN_MASTER = "Не соответствует"
LEVEL_CHECKED_PREFIXES = ("АР_+", "АР_-", "КР_+", "КР_-")
LEVEL_NAME_IN_MM = "Нет '.' в имени уровня"
LEVEL_ABOVE_NAME = "Отметка уровная выше чем в имени"
LEVEL_BELOW_NAME = "Отметка уровная ниже чем в имени"
DUPLICATE_ELEVATION_MESSAGE = ("Модель: ", " дублируется отметка: ")

# Export views for the coordination tool.
VIEW_NAME = "Имя вида"
VIEW_MARK = "navis"
VIEW_CROP = "Границы 3D вида"
VIEW_CROPPED = "1.00"
VIEW_DUPLICATE = "Есть дубликат"
VIEW_MISSING = "Вид отсутствует"
VIEW_CROP_ON = "Включена подрезка"
VIEW_ERRORS = (VIEW_MISSING, VIEW_CROP_ON, VIEW_DUPLICATE)

# Linked models and the worksets that take them out of the model.
LINK_CATEGORY = "Связанные файлы"
WORKSET_NAME = "Рабочий набор"
LINK_WORKSET_MARKERS = ("#", "!", "02_", "_АР", "_ВК", "_КФ", "_ОВ", "_ЭОМ", "_СС", "_РФ", "_КР", "Связ", "связ")
LINK_NOT_COUNTED = "Не учитывается"
LINK_COUNTED = "Учитывается"
LINK_FILE_SUFFIX = ".rvt"

# Categories that count as model elements.
COUNTED_UPLOAD = 1
COUNTED_REASSIGNED = "Модель"
COUNTED_CATEGORY_TYPE = "Model"

# Family registry statuses and the eleven family classes, in priority order.
REGISTRY_APPROVED = "Разрешено"
REGISTRY_OUTDATED = "Устарело"
REGISTRY_ARCHIVED = "Архив"
REGISTRY_FORBIDDEN = "Запрещено"
REGISTRY_EDITING = "Редактируется"
FAMILY_APPROVED = "Семейство загружаемое"
FAMILY_OUTDATED = "Обновить версию семейства"
FAMILY_ARCHIVED = "Семейство в архиве"
FAMILY_FORBIDDEN = "Семейство запрещено"
FAMILY_UNREGISTERED = "Семейство незарегистрированное"
FAMILY_SYSTEM = "Семейство системное"
FAMILY_IN_PLACE = "Модель в контексте"
FAMILY_COPY = "Семейство задублировано"
FAMILY_RENAMED = "Семейство переименованное"
FAMILY_EXCLUDED = "Исключить"
FAMILY_UNKNOWN = "Семейство неизвестное"
EXACT_STATUS_CLASSES: tuple[tuple[str, str], ...] = (
    (REGISTRY_APPROVED, FAMILY_APPROVED),
    (REGISTRY_OUTDATED, FAMILY_OUTDATED),
    (REGISTRY_ARCHIVED, FAMILY_ARCHIVED),
    (REGISTRY_FORBIDDEN, FAMILY_FORBIDDEN),
)
FAMILY_SCORE_GOOD = (FAMILY_APPROVED, FAMILY_SYSTEM)
FAMILY_SCORE_IGNORED = (FAMILY_EXCLUDED, FAMILY_IN_PLACE)
# Families left out of the family score: links and raster images.
FAMILY_SCORE_SKIPPED_FAMILIES = ("Связанная модель Revit", "Растровое изображение")
FAMILY_SCORE_SKIPPED_SECTIONS = (MASTER_SECTION, COORDINATION_SECTION)

# Workbooks and their sheets.
SYSTEM_FAMILY_BOOK = ("Системные семейства", "Лист1")
SYSTEM_FAMILY_COLUMNS: tuple[tuple[str, str], ...] = (
    ("Типоразмер семейства", "type_name"),
    ("Семейство", "family_name"),
    ("Раздел", "section"),
)
ASSIGNMENT_BOOK = ("Распределение по проектам", "Сводная таблица")
ASSIGNMENT_COLUMNS: tuple[tuple[str, str], ...] = (
    ("Название объекта", "object_name"),
    ("Краткое наименование", "short_name"),
    ("Этап", "stage"),
    ("Дом", "building"),
    ("Стадия", "phase"),
    ("Статус", "status"),
    ("Версия бренд-листа", "brand_version"),
    ("Класс жилья", "housing_class"),
    ("Регион", "region"),
    ("Версия EIR", "eir_version"),
    ("Версия Revit", "tool_version"),
    ("Ответственный", "coordinator"),
    ("АР", "ar"),
    ("КР", "kr"),
    ("ОВ", "ov"),
    ("ВК", "vk"),
    ("ЭОМ", "eom"),
    ("СС", "ss"),
    ("Код проекта ПМ", "pm_code"),
)
# Section owner columns of the distribution sheet.
SECTION_OWNER_COLUMNS: tuple[tuple[str, str], ...] = (
    ("АР", "ar"), ("КР", "kr"), ("ОВ", "ov"), ("ВК", "vk"), ("ЭОМ", "eom"), ("СС", "ss"),
)
# Family registry export workbook: header -> column of the family registry table.
FAMILY_REGISTRY_BOOK_COLUMNS: tuple[tuple[str, str], ...] = (
    ("Id семейства", "family_id"),
    ("Id версии", "family_version_id"),
    ("Имя семейства", "family_name"),
    ("Номер версии", "version_num"),
    ("Статус", "status"),
    ("Функциональный Тип", "functional_type"),
    ("Функциональный Подтип", "functional_subtype"),
)
SHORT_NAME_PREFIX = "П"
SCOPE_BOOK = "Обоснование объемов моделирования"
SCOPE_SHEET_SUFFIX = "_Семейства"
SCOPE_SECTIONS = ("АР", "ВК", "КР", "ИТП", "ОВ", "СС", "ЭОМ")
SCOPE_ELEMENT_COLUMN = "Проектный элемент"
SCOPE_FAMILY_COLUMN = "Семейство"
# Placeholders in the scope sheets that mean "no family".
SCOPE_PLACEHOLDERS = ("–", "-", "/xa0", "\u00a0")

# Shared-parameter registry text.
REGISTRY_PARAM_RECORD = "PARAM"

