"""Distribute this package to the executors for tasks that run Python code."""

from __future__ import annotations

import io
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from pricewright.support.folders import Folder, new_scratch_folder

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship the sources once per SparkContext. Skip if loaded from an archive, which the executors already have."""
    if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(_PACKAGE_DIR.parent))
    folder = Folder(spark, new_scratch_folder(spark, "code"))
    spark.sparkContext.addPyFile(
        folder.add_file(f"{Path(folder.path).name}.zip", buffer.getvalue())
    )
    _shipped_contexts.add(spark.sparkContext)
