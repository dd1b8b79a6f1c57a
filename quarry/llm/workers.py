"""Give Python workers this package's code."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

PACKAGE = Path(__file__).resolve().parent.parent
_served: set[str] = set()


def ship_code(spark: SparkSession) -> None:
    """Let Spark hand the package to every worker, once per application.

    Does nothing where the package itself was installed from an archive, as with ``--py-files``.
    """
    application = spark.sparkContext.applicationId
    if application in _served or not PACKAGE.is_dir():
        return
    archive = f"{tempfile.mkdtemp(prefix='quarry-code-')}/{PACKAGE.name}.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for path in sorted(PACKAGE.rglob("*.py")):
            out.write(path, path.relative_to(PACKAGE.parent))
    spark.sparkContext.addPyFile(archive)
    _served.add(application)
