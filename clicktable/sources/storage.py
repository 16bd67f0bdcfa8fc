"""Utilities for Hadoop file system paths, scratch space and checkpointing."""

import atexit
import io
import shutil
import tempfile
import threading
import uuid
import zipfile
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shuffle_cleanup_lock = threading.Lock()
_ship_package_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


class Location:
    """A file or directory on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def parent(self) -> "Location":
        return Location(
            self.spark,
            self._file_system.makeQualified(self._hadoop_path).getParent().toString(),
        )

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI."""
        return self._file_system.makeQualified(self._hadoop_path).toUri().toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def names(self, prefix: str) -> list[str]:
        """Return the sorted entry names starting with ``prefix``, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        entry_names = (
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._hadoop_path)
        )
        return sorted(name for name in entry_names if name.startswith(prefix))

    def files_and_bytes(self) -> tuple[int, int]:
        summary = self._file_system.getContentSummary(self._hadoop_path)
        return summary.getFileCount(), summary.getLength()

    def read_text(self) -> str:
        """Read a small text file, such as a manifest."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, content: str | bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(
                bytearray(content.encode() if isinstance(content, str) else content)
            )
        finally:
            stream.close()

    def set_modified(self, mtime_ms: int) -> None:
        self._file_system.setTimes(self._hadoop_path, mtime_ms, -1)
        if (
            self._file_system.getFileStatus(self._hadoop_path).getModificationTime()
            != mtime_ms
        ):
            raise OSError(
                f"the file system of {self} does not let modification times be set"
            )

    def rename_to(self, target: "Location") -> None:
        """Rename this file or directory, failing if ``target`` already exists."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(
                f"could not publish {self} as {target}; is another writer running?"
            )

    def discard(self) -> None:
        """Recursively delete this path. Use only on directories created by the current job."""
        self._file_system.delete(self._hadoop_path, True)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors: ``spark.checkpoint.dir``, or a temporary fallback in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="clicktable-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Return a single-use DataFrame whose shuffle files are removed after its action rather than on garbage collection."""
    conf = rows.sparkSession.conf
    with _shuffle_cleanup_lock:
        previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
        conf.set(_SHUFFLE_CLEANUP_KEY, "true")
        try:
            # Spark reads this setting when the DataFrame is created.
            return rows.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def delete_checkpoint(checkpoint: DataFrame) -> None:
    """Delete the checkpoint files written by ``materialize``. The DataFrame must not be used afterwards."""
    Location(
        checkpoint.sparkSession,
        checkpoint._jdf.logicalPlan().rdd().getCheckpointFile().get(),
    ).discard()


def freeze_plan(rows: DataFrame) -> DataFrame:
    """Pin the physical plan of ``rows`` so that every action reads the same splits in the same tasks."""
    spark = rows.sparkSession
    query_execution = rows._jdf.queryExecution()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            query_execution.toRdd(), rows._jdf.schema(), False
        ),
        spark,
    )


def drop_size_estimates(checkpoint: DataFrame) -> DataFrame:
    """Drop a checkpoint's plan size estimate so it can be reused across loop iterations.

    Spark estimates a join's size as the product of its input sizes. Over many iterations, the estimate grows so
    large that query planning hangs.
    """
    return freeze_plan(checkpoint)


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not have to be installed there."""
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    with _ship_package_lock:
        # A package running from an archive has already been distributed by spark-submit.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        target = Location(spark, f"{new_scratch_path(spark, package_dir.name)}.zip")
        target.write(buffer.getvalue())
        sc.addPyFile(target.uri())
        _shipped_app_ids.add(sc.applicationId)
