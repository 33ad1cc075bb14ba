"""Publish stored tables as plain Parquet folders for tools that can't read the commit log.

Each table is written to a hidden staging folder and then renamed to its final path, so that path
never contains two versions at once. Where folder renames are not atomic, as on some object stores,
readers should be blocked while publishing is in progress.
"""

from __future__ import annotations

from uuid import uuid4

from dealtrail.errors import BadArgument
from dealtrail.functions.concurrency import run_concurrently
from dealtrail.plans.lineage import MATERIALIZED_STEPS
from dealtrail.sources.files import Folder
from dealtrail.sources.scratch import get_compressed_writer
from dealtrail.sources.tables import StoredTable, Warehouse

# Parquet readers skip names that start with an underscore.
SOURCE_MARKER_FILE = "_PUBLISHED_FROM"


def publish_tables(warehouse: Warehouse, destination: str) -> list[str]:
    """Sync every built table to ``destination/NAME`` and return the names of those updated.

    Replaced and incomplete copies remain at ``destination/_NAME-*`` for a retention job to clean
    up. Folders that this function didn't publish are never overwritten.
    """
    tables = [warehouse.table(step.spec) for step in MATERIALIZED_STEPS.values()]
    folder = Folder(warehouse.spark, destination)
    stale_tables = [
        table for table in tables if table.exists() and not _is_current(table, folder)
    ]
    run_concurrently(
        warehouse.spark, lambda table: _publish(table, folder), stale_tables
    )
    return [table.spec.name for table in stale_tables]


def _get_source_signature(table: StoredTable) -> str:
    return "\n".join([table.spec.name, *table.writes()])


def _is_current(table: StoredTable, folder: Folder) -> bool:
    name = table.spec.name
    marker_path = f"{table.spec.name}/{SOURCE_MARKER_FILE}"
    if folder.holds(name) and not folder.holds(marker_path):
        raise BadArgument(f"{folder.path}/{name} exists, but is not a published table")
    return folder.holds(marker_path) and folder.read_text(
        marker_path
    ) == _get_source_signature(table)


def _publish(table: StoredTable, folder: Folder) -> None:
    name = table.spec.name
    signature = _get_source_signature(table)
    staging_dir = f"_{name}-{uuid4().hex}"
    get_compressed_writer(table.read()).parquet(f"{folder.path}/{staging_dir}")
    folder.publish(f"{staging_dir}/{SOURCE_MARKER_FILE}", signature.encode())
    if folder.holds(name):
        folder.rename(name, f"{staging_dir}-replaced")
    folder.rename(staging_dir, name)
