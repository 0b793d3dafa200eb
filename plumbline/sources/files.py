"""Readers that turn registry files into the long-form source tables.

- Shared-parameter files (UTF-16LE text, tab-separated records) become `shared_parameter_lines`.
- Workbooks (.xlsx) become `workbook_cells`: one row per cell under a header of every data row.

Both scan a folder with Spark's binaryFile source; a registry file or workbook is one small
document, so one task per file suffices.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from urllib.parse import unquote
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plumbline.session import share_package
from plumbline.sources.schemas import SCHEMAS
from plumbline.sources.tables import Sources

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_CELL = re.compile(r"^([A-Z]+)(\d+)$")


def read_shared_parameter_files(spark: SparkSession, folder: str, pattern: str = "*.txt",
                                encoding: str = "UTF-16LE") -> DataFrame:
    """`shared_parameter_lines` (line_no, line) of every registry file in `folder`.

    Lines are split on LF only and keep their CR, as the registry parser expects. Numbers run on
    from file to file, in order of path.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select(
        "path", F.split(F.decode("content", encoding), "\n").alias("lines"))
    before = F.sum("n").over(Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1))  # one row per file
    starts = files.select("path", F.size("lines").alias("n")).select("path", F.coalesce(before, F.lit(0)).alias("start"))
    kind = SCHEMAS["shared_parameter_lines"]["line_no"].dataType
    return files.join(starts, "path").select("start", F.posexplode("lines").alias("at", "line")).select(
        (F.col("start") + F.col("at") + 1).cast(kind).alias("line_no"), "line")


def _column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def workbook_cells_of(book: str, data: bytes, tabs: int | None = None) -> list[tuple]:
    """Cells of one .xlsx workbook, or its first `tabs` tabs, as (book, sheet, row_no, col_name, value) rows.

    Row 1 of each sheet is the header; every later row gives one cell per header column, with
    null for an empty cell. Rows and cells without an address follow the one before.
    """
    z = zipfile.ZipFile(io.BytesIO(data))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in z.namelist():
        root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
        for si in root.findall("m:si", _NS):
            shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", _NS)}
    workbook = ElementTree.fromstring(z.read("xl/workbook.xml"))
    out = []
    for sheet in workbook.find("m:sheets", _NS).findall("m:sheet", _NS)[:tabs]:
        target = targets[sheet.get(f"{{{_NS['r']}}}id")].lstrip("/")
        path = target if target.startswith("xl/") else f"xl/{target}"
        grid: dict[int, dict[int, str | None]] = {}
        row_no = 0
        for row in ElementTree.fromstring(z.read(path)).iter(f"{{{_NS['m']}}}row"):
            row_no, column = int(row.get("r", row_no + 1)), 0
            for c in row.findall("m:c", _NS):
                address = _CELL.match(c.get("r", ""))
                column = _column_number(address.group(1)) if address else column + 1
                kind = c.get("t")
                if kind == "inlineStr":
                    value = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
                else:
                    v = c.find("m:v", _NS)
                    value = None if v is None else v.text
                    if value is not None and kind == "s":
                        value = shared[int(value)]
                grid.setdefault(row_no, {})[column] = value
        header = grid.get(1, {})
        for r in sorted(k for k in grid if k > 1):
            for col, name in sorted(header.items()):
                if name is not None:
                    out.append((book, sheet.get("name"), r, name, grid[r].get(col)))
    return out


def read_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """`workbook_cells` of every workbook in `folder`; the book is the file name without extension."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select("path", "content")

    share_package(spark)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for path, content in zip(batch["path"], batch["content"]):
                name = path.rsplit("/", 1)[-1]
                book = name[: name.rfind(".")] if "." in name else name
                rows.extend(workbook_cells_of(unquote(book), bytes(content)))
            yield pd.DataFrame(rows, columns=["book", "sheet", "row_no", "col_name", "value"])

    return files.mapInPandas(parse, SCHEMAS["workbook_cells"]).withColumn("row_no", F.col("row_no").cast("int"))


def with_registry_files(sources: Sources, folder: str) -> Sources:
    """`sources` with the registry text and workbook cells read from the files in `folder`."""
    spark = sources.projects.sparkSession
    return sources.with_tables(shared_parameter_lines=read_shared_parameter_files(spark, folder),
                               workbook_cells=read_workbooks(spark, folder))
