"""Ship this package to the executors, so that Python tasks run without it being installed there."""

from io import BytesIO
from pathlib import Path
from threading import Lock
from uuid import uuid4
from zipfile import ZipFile

from pyspark.sql import SparkSession

from bestiary.storage.folder import Folder
from bestiary.storage.scratch import application_folder

_shipped_app_ids: set[str] = set()
_shipping_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip this package and distribute it to the executors, once per application.

    The archive is stored in shared scratch storage, so executors that start later can fetch it.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _shipping_lock:
        # If the package is not a directory, it came from an archive spark-submit already shipped.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = BytesIO()
        with ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        folder = Folder(spark, application_folder(spark))
        zip_name = f"bestiary-{uuid4().hex}.zip"
        folder.create_file(zip_name, buffer.getvalue())
        sc.addPyFile(folder.uri(zip_name))
        _shipped_app_ids.add(sc.applicationId)
