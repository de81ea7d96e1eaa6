"""Ship this library to the executors, so it only needs to be installed on the driver."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tierlake.sources.folders import StorageFolder
from tierlake.sources.scratch import create_scratch_dir

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on the Python workers, once per Spark application.

    Does nothing if the library was loaded from an archive, as ``--py-files`` already shipped it.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(_PACKAGE_DIR.parent))
    folder = StorageFolder(spark, create_scratch_dir(spark, "library"))
    zip_name = f"{_PACKAGE_DIR.name}-tasks.zip"
    folder.write_bytes(zip_name, buffer.getvalue())
    sc.addPyFile(folder / zip_name)
    _shipped_app_ids.add(sc.applicationId)
