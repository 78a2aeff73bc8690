"""Distribute this package to Python workers for the few steps that run Python on executors."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from ringrank.storage.files import Folder
from ringrank.storage.scratch import ScratchFolder

_ARCHIVE = "ringrank-modules.zip"

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on all executors, once per application."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as zip_file:
            for module_path in package_dir.rglob("*.py"):
                zip_file.write(module_path, module_path.relative_to(package_dir.parent))
        folder = Folder(spark, ScratchFolder(spark).path)
        folder.create(_ARCHIVE, buffer.getvalue())
        sc.addPyFile(folder / _ARCHIVE)
        _shipped_app_ids.add(sc.applicationId)
