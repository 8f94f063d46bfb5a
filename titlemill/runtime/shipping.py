"""Make this package importable by Python workers on executors that do not have it installed."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from titlemill.runtime import filesystem
from titlemill.runtime.scratch import get_scratch_root

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Zip the package source and distribute it to the executors via scratch space, once per application."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.write(module_path, module_path.relative_to(_PACKAGE_DIR.parent))
        folder, _ = filesystem.make_temporary_folder(spark, get_scratch_root(spark))
        zip_path = filesystem.qualify_path(
            spark, filesystem.join(folder, f"{_PACKAGE_DIR.name}-source.zip")
        )
        filesystem.write_bytes(spark, zip_path, zip_buffer.getvalue())
        sc.addPyFile(zip_path)
        _shipped_app_ids.add(sc.applicationId)
