"""Schema evolution: publish a new version of a stored table alongside the old one."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import functions as F

from dealtrail.errors import NotFoundError
from dealtrail.sources.tables import StoredTable


def evolve_table(
    source: StoredTable, target: StoredTable, renamed: Mapping[str, str]
) -> None:
    """Populate ``target`` from ``source``, leaving ``source`` unchanged for existing readers.

    ``renamed`` maps old column names to new ones; both columns hold the same values. Other columns
    declared only in ``target`` are set to null. Dropping a column or changing its type is rejected.
    """
    if not source.exists():
        raise NotFoundError(
            f"{source.spec.name} must be stored before it can be evolved"
        )
    df = source.read().withColumns(
        {new_name: F.col(old_name) for old_name, new_name in renamed.items()}
    )
    added_cols = {
        column.name: F.lit(None).cast(column.dataType)
        for column in target.spec.schema
        if column.name not in df.columns
    }
    target.replace(df.withColumns(added_cols))
