"""Files that tasks write and read themselves, listed in a table.

A task gives each file a name of its own and returns it as a row. Only the rows of successful tasks
reach the written list, so files of failed or repeated attempts are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

# One list of files is read by at most so many tasks; each then reads several files in turn.
MOST_TASKS = 10_000


def create(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """A new file in `folder`, which may be any URI that pyarrow opens, and its path."""
    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder.rstrip('/')}/{name}", system.open_output_stream(f"{root}/{name}", compression=None)


def open_file(path: str) -> pa.NativeFile:
    system, name = fs.FileSystem.from_uri(path)
    return system.open_input_stream(name, compression=None)


def read_files(manifest: DataFrame, read: Callable, schema: str) -> DataFrame:
    """Rows that `read(path)` yields as Arrow batches for every `path` of the manifest."""
    def task(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                yield from read(path)

    tasks = max(1, min(manifest.count(), MOST_TASKS))
    return manifest.select("path").repartition(tasks).mapInArrow(task, schema)
