"""Send the package to Python workers that don't have it installed."""

from __future__ import annotations

import os
import zipfile

from pyspark import SparkFiles
from pyspark.sql import SparkSession

import dqimpact

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """As ``--py-files`` with this package, once per application.

    Executors fetch the archive from the driver's file server.
    """
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    root = os.path.dirname(os.path.abspath(dqimpact.__file__))
    # Spark removes its folder of files when the application ends
    archive = os.path.join(SparkFiles.getRootDirectory(), "packages", "dqimpact.zip")
    os.makedirs(os.path.dirname(archive), exist_ok=True)
    with zipfile.ZipFile(archive, "w") as out:
        for place, _, names in os.walk(root):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(place, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(root)))
    context.addPyFile(archive)
    _shipped.add(context.applicationId)
