"""Helpers for distributing the library and model files to Python workers on the executors."""

import io
import zipfile
from collections.abc import Callable, Iterable
from functools import partial
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import SparkSession

from chatpulse.scratch import new_scratch_path
from chatpulse.session import is_local
from chatpulse.sources.filesystem import SharedPath

_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors, once per application."""
    package_dir = Path(__file__).parent
    app_id = spark.sparkContext.applicationId
    # If the package is not a directory, it was imported from an archive passed to spark-submit.
    if app_id in _shipped_app_ids or not package_dir.is_dir():
        return
    spark.sparkContext.addPyFile(
        _write_shared_archive(spark, package_dir.parent, package_dir.rglob("*.py"))
    )
    _shipped_app_ids.add(app_id)


def ship_folder(spark: SparkSession, path: str) -> Callable[[], str]:
    """Distribute a directory and return a function that resolves its local path within a task."""
    local_path = SharedPath(spark, path).mounted_path()
    if local_path and is_local(spark):
        return lambda: local_path
    if local_path:
        # Executors may not see a driver-local directory, and Spark can only ship one as an archive.
        path = _write_shared_archive(
            spark, Path(local_path), Path(local_path).rglob("*")
        )
        spark.sparkContext.addArchive(path)
    else:
        spark.sparkContext.addFile(path, recursive=True)
    return partial(SparkFiles.get, path.rstrip("/").rpartition("/")[2])


def _write_shared_archive(
    spark: SparkSession, root: Path, files: Iterable[Path]
) -> str:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for file in filter(Path.is_file, files):
            archive.writestr(str(file.relative_to(root)), file.read_bytes())
    path = f"{new_scratch_path(spark, 'shipped')}.zip"
    SharedPath(spark, path).publish_bytes(buffer.getvalue())
    return path
