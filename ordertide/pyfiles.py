"""Shipping this package to the cluster's Python workers.

Python data sources are instantiated in separate Python workers, which
import the classes by module name; a session started outside the package's
folder ships the package once as a zip with ``SparkContext.addPyFile``.
"""

from __future__ import annotations

import os
import shutil
import tempfile
from types import ModuleType

from pyspark.sql import SparkSession

_SHIPPED: dict[tuple[str, str], str] = {}


def ship_package(spark: SparkSession, package: ModuleType) -> str:
    """Zip ``package`` and add it to every Python worker's path, once per Spark application."""
    key = (spark.sparkContext.applicationId, package.__name__)
    if key in _SHIPPED:
        return _SHIPPED[key]
    folder = os.path.dirname(os.path.abspath(package.__file__))
    out = tempfile.mkdtemp(prefix="ordertide-pyfiles-")
    archive = shutil.make_archive(os.path.join(out, package.__name__), "zip",
                                  os.path.dirname(folder), os.path.basename(folder))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED[key] = archive
    return archive
