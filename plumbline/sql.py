"""DuckDB SQL stating what some queries return, over views named like the source tables.

Each `<query>.sql` file in `plans/oracle` continues the shared `WITH` list of
`_audit_ctes.sql` with its final SELECT. Tests run the statements on the same Parquet files
and compare them with the Spark results.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name -> complete SQL text."""
    folder = resources.files("plumbline") / "plans" / "oracle"
    prelude = (folder / "_audit_ctes.sql").read_text(encoding="utf-8")
    out = {}
    for f in folder.iterdir():
        if f.name.endswith(".sql") and not f.name.startswith("_"):
            out[f.name[:-4]] = prelude + "\n" + f.read_text(encoding="utf-8")
    return out
