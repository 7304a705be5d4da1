"""Distribute this package to executors that do not have it installed."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from jobstrata.sources import files
from jobstrata.sources.scratch import scratch_folder

_PACKAGE_DIR = Path(__file__).parent
_ARCHIVE_NAME = "jobstrata-modules.zip"
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package's modules and distribute them to the executors, once per application.

    Skipped if the package was imported from an archive, since `--py-files` has already distributed it.
    """
    with _SHIP_LOCK:
        if not _PACKAGE_DIR.is_dir() or any(
            path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{scratch_folder(spark)}/{_ARCHIVE_NAME}"
        files.create_file(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))
