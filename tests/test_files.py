"""Round trips through registry files and workbooks written by the tests."""

import io
import os
import tempfile
import zipfile
from xml.sax.saxutils import escape

from plumbline import jobs
from plumbline.sources.files import read_shared_parameter_files, read_workbooks, with_registry_files
from plumbline.sources.ingest import family_registry_workbook_ingest, shared_parameter_ingest, system_family_ingest
from tests.builders import registry_lines
from tests.test_golden import EXPECTED, RUN, golden


def _column(n):
    s = ""
    while n:
        n, r = divmod(n - 1, 26)
        s = chr(65 + r) + s
    return s


def write_xlsx(path, sheets, addresses=True):
    """A minimal workbook: sheets maps a name to rows (lists of text or None), inline strings.

    Without addresses, cells follow each other, empty ones included.
    """
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
        sheet_tags, rels = [], []
        for i, (name, rows) in enumerate(sheets.items(), start=1):
            sheet_tags.append(f'<sheet name="{escape(name)}" sheetId="{i}" r:id="rId{i}"/>')
            rels.append(f'<Relationship Id="rId{i}" Type="worksheet" Target="worksheets/sheet{i}.xml"/>')
            cells = []
            for r, row in enumerate(rows, start=1):
                cs = "".join(f'<c r="{_column(c)}{r}" t="inlineStr"><is><t>{escape(v)}</t></is></c>'
                             for c, v in enumerate(row, start=1) if v is not None)
                if not addresses:
                    cs = "".join("<c/>" if v is None else f'<c t="inlineStr"><is><t>{escape(v)}</t></is></c>' for v in row)
                cells.append(f'<row r="{r}">{cs}</row>' if addresses else f"<row>{cs}</row>")
            z.writestr(f"xl/worksheets/sheet{i}.xml",
                       '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                       f'<sheetData>{"".join(cells)}</sheetData></worksheet>')
        z.writestr("xl/workbook.xml",
                   '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                   'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                   f'<sheets>{"".join(sheet_tags)}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f'{"".join(rels)}</Relationships>')
    with open(path, "wb") as f:
        f.write(buf.getvalue())


def test_workbook_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="books-")
    rows = [["Типоразмер семейства", "Семейство", "Раздел"], ["Стена 200", "Базовая стена", "АР"],
            ["Стена 200", "Базовая стена", "АР"], [None, "Перекрытие", None], ["Тип", None, "КР"]]
    write_xlsx(os.path.join(folder, "Системные семейства.xlsx"), {"Лист1": rows, "Лист2": [["x"], ["y"]]})
    cells = read_workbooks(spark, folder)
    got = {tuple(r) for r in cells.where("sheet = 'Лист1'").collect()}
    expected = {("Системные семейства", "Лист1", r, h, v)
                for r, row in enumerate(rows[1:], start=2) for h, v in zip(rows[0], row)}
    assert got == expected and cells.where("sheet = 'Лист1'").count() == len(expected)
    families = [tuple(r) for r in system_family_ingest(cells).collect()]
    assert len(families) == 3
    assert set(families) == {("Стена 200", "Базовая стена", "АР"), (None, "Перекрытие", None), ("Тип", None, "КР")}


def test_registry_text_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="registry-")
    # A made-up registry file with a byte-order mark, CRLF endings and a ragged record.
    text = "﻿# registry\r\n*PARAM\tGUID\tNAME\r\nPARAM\tg-1\tМарка\tTEXT\r\nPARAM\tg-2\r\n\r\nPARAM\tg-1\tМарка\r\n"
    with open(os.path.join(folder, "fop.txt"), "wb") as f:
        f.write(text.encode("utf-16-le"))
    lines = read_shared_parameter_files(spark, folder)
    assert [r["line"] for r in lines.orderBy("line_no").collect()] == text.split("\n")
    got = [(r["line_no"], r["guid"], r["name"]) for r in shared_parameter_ingest(lines).orderBy("line_no").collect()]
    assert got == [(3, "g-1", "Марка"), (4, "g-2", None), (6, "g-1", "Марка")]


def test_family_registry_workbook(spark):
    folder = tempfile.mkdtemp(prefix="fm-")
    header = ["Id семейства", "Id версии", "Имя семейства", "Номер версии", "Статус", "Функциональный Подтип",
              "Функциональный Тип"]
    # Made-up registry export rows, one repeated.
    rows = [["1", "11", "Дверь", "2", "Разрешено", "Однопольная", "Двери"],
            ["1", "11", "Дверь", "2", "Разрешено", "Однопольная", "Двери"],
            ["2", "21", "Окно", "1", "Устарело", None, "Окна"]]
    write_xlsx(os.path.join(folder, "Выгрузка FM.xlsx"), {"Sheet1": [header, *rows]})
    got = sorted(tuple(r) for r in family_registry_workbook_ingest(read_workbooks(spark, folder), "Выгрузка FM", "Sheet1")
                 .collect())
    assert got == [(1, 11, "Дверь", 2, "Разрешено", "Двери", "Однопольная"), (2, 21, "Окно", 1, "Устарело", "Окна", None)]


def test_scorecard_from_registry_files(spark):
    folder = tempfile.mkdtemp(prefix="registries-")
    for name, entries in (("a.txt", []), ("b.txt", [("g-1", "Марка")])):  # made-up registries
        with open(os.path.join(folder, name), "wb") as f:
            f.write("\r\n".join(line for _, line in registry_lines(entries)).encode("utf-16-le"))
    write_xlsx(os.path.join(folder, "Системные семейства.xlsx"),
               {"Лист1": [["Типоразмер семейства", "Семейство", "Раздел"], [None, "Базовая стена", "АР"]]}, addresses=False)
    sources = with_registry_files(golden(spark), folder)
    numbers = [r["line_no"] for r in sources.shared_parameter_lines.collect()]
    assert sorted(numbers) == list(range(1, 12))
    assert {r["section"]: tuple(r)[3:] for r in jobs.scorecard(spark, sources, RUN).collect()} == EXPECTED
