"""Build the DuckDB reference SQL that computes each query's expected result from raw tables.

The statements use straightforward windows and joins with no tuning for scale, which makes them
an independent check on the Spark code. A SQL file can select from another file by name. A
``{{name}}`` placeholder inlines that file's statement instead, in which case the including
file's CTEs shadow any tables or files with the same names.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from pathlib import Path

from dealtrail import queries

SQL_DIR = Path(queries.__file__).with_name("sql")


def statement(name: str, *extra_dirs: Path) -> str:
    """Return self-contained SQL for ``name``, with all of its dependencies as CTEs."""
    files = (
        file for directory in (SQL_DIR, *extra_dirs) for file in directory.glob("*.sql")
    )
    return _build_cte_query(name, {file.stem: file for file in files})


def _build_cte_query(name: str, files: Mapping[str, Path]) -> str:
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text()
        for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if source in files and source not in ctes:
                add_cte(source)
        local_ctes = re.findall(r"(\w+) AS \(", sql)
        unshadowed_files = {
            stem: file for stem, file in files.items() if stem not in local_ctes
        }
        ctes[cte_name] = re.sub(
            r"\{\{(\w+)}}",
            lambda match: _build_cte_query(match[1], unshadowed_files),
            sql,
        )

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
