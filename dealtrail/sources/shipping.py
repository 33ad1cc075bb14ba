"""Make this package importable by the Python workers of a running application."""

from __future__ import annotations

from io import BytesIO
from pathlib import Path
from zipfile import ZipFile

from pyspark.sql import SparkSession

from dealtrail.sources.files import TempFolder
from dealtrail.sources.scratch import shared_folder

PACKAGE_DIR = Path(__file__).parents[1]
ARCHIVE_NAME = "dealtrail-modules.zip"

_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package's modules to all current and future executors, once per application.

    Does nothing if the package was loaded from an archive, as spark-submit already distributed it.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not PACKAGE_DIR.is_dir():
        return
    buffer = BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in PACKAGE_DIR.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(PACKAGE_DIR.parent))
    folder = TempFolder(spark, shared_folder(spark))
    folder.publish(ARCHIVE_NAME, buffer.getvalue())
    sc.addPyFile(f"{folder.path}/{ARCHIVE_NAME}")
    _shipped_app_ids.add(sc.applicationId)
