"""Registries delivered as whole files in a table: the newest readable file of a kind.

The table has one row per exported file: path, kind, modified_at and content. Uploads that broke off
can't be read; they are passed over and reported.
"""

from __future__ import annotations

import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.operators.joins import materialize
from plumbline.session import share_package
from plumbline.sources.files import workbook_cells_of

TEXT_KINDS = frozenset({"shared_parameters"})
_BROKEN = (ValueError, LookupError, AttributeError, TypeError, EOFError, NotImplementedError, zipfile.BadZipFile, zlib.error,
           ElementTree.ParseError)


def file_entries(kind: str, content: bytes) -> list[dict]:
    """Lines of a UTF-16LE text, or cells of a workbook's first tab; row_no counts from 1."""
    if kind in TEXT_KINDS:
        return [{"row_no": i, "col_name": None, "value": line}
                for i, line in enumerate(content.decode("utf-16-le").split("\n"), start=1)]
    return [{"row_no": row, "col_name": name, "value": value}
            for _, _, row, name, value in workbook_cells_of("", content, tabs=1)]


def newest_readable(files: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """(row_no, col_name, value) of the newest readable file of `kind`, and (path, modified_at, error) of the broken ones.

    Of files with one time the greatest path counts. Without a readable file there are no rows.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for path, at, content in zip(batch["path"], batch["at"], batch["content"], strict=True):
                try:
                    rows.append((path, at, None, file_entries(kind, bytes(content))))
                except _BROKEN as e:
                    rows.append((path, at, f"{type(e).__name__}: {e}", None))
            yield pd.DataFrame(rows, columns=["path", "at", "error", "entries"])

    share_package(files.sparkSession)
    parsed = materialize(
        files.where(F.col("kind") == kind).select("path", F.unix_micros("modified_at").alias("at"), "content").mapInPandas(
            parse, "path string, at long, error string, entries array<struct<row_no: int, col_name: string, value: string>>"))
    newest = parsed.where("error is null").orderBy(F.desc("at"), F.desc("path")).limit(1)
    broken = parsed.where("error is not null").select("path", F.timestamp_micros("at").alias("modified_at"), "error")
    return newest.select(F.inline("entries")), broken
