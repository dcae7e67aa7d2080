"""File utilities for any Hadoop-compatible file system, and shared scratch storage."""

from __future__ import annotations

import tempfile
import uuid
from bisect import bisect_left
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_location(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, so it resolves the same way on every node."""
    filesystem, path = _resolve(spark, str(location))
    return filesystem.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    filesystem, path = _resolve(spark, location)
    return filesystem.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    filesystem, path = _resolve(spark, location)
    return filesystem.isFile(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    filesystem, path = _resolve(spark, folder)
    if not filesystem.exists(path):
        return []
    return sorted(status.getPath().getName() for status in filesystem.listStatus(path))


def find_last_sequence_number(
    spark: SparkSession, get_location: Callable[[int], str]
) -> int:
    """Return the highest file sequence number, or 0 if there are no files.

    Uses exponential search to avoid a full listing, so files must be numbered from 1 without gaps.
    """
    upper = 1
    while exists(spark, get_location(upper)):
        upper *= 2
    lower = upper // 2
    candidates = range(lower + 1, upper)
    return lower + bisect_left(
        candidates, True, key=lambda n: not exists(spark, get_location(n))
    )


def read_text(spark: SparkSession, location: str) -> str:
    filesystem, path = _resolve(spark, location)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file. Raises FileExistsError if it already exists."""
    filesystem, path = _resolve(spark, location)
    _, temp_path = _resolve(
        spark, f"{location.rsplit('/', 1)[0]}/.draft-{uuid.uuid4().hex}"
    )
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if filesystem.exists(path) or not filesystem.rename(temp_path, path):
        raise FileExistsError(location)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file in a single operation, overwriting the target if it exists."""
    (filesystem, source_path), (_, target_path) = _resolve(spark, source), _resolve(
        spark, target
    )
    if not filesystem.exists(target_path.getParent()):
        filesystem.mkdirs(target_path.getParent())
    if not filesystem.rename(source_path, target_path):
        # HDFS and object stores only support rename with overwrite through the FileContext API.
        package = getattr(spark._jvm, "org.apache.hadoop.fs")
        options = spark.sparkContext._gateway.new_array(package.Options.Rename, 1)
        options[0] = package.Options.Rename.OVERWRITE
        context = package.FileContext.getFileContext(
            filesystem.getUri(), filesystem.getConf()
        )
        context.rename(source_path, target_path, options)


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory set in ``spark.checkpoint.dir``.

    Local mode falls back to a temporary directory. The setting is required on a cluster, because
    a node-local directory is invisible to other nodes and is lost if its node fails.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="careledger-"))
        checkpoint_dir = context.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/careledger/{prefix}-{uuid.uuid4().hex}"


class ScratchSpace:
    """A job's intermediate tables, written to shared storage so they survive executor loss.

    Each instance uses a new folder under ``within``, or the checkpoint directory by default.
    As a context manager, it deletes the folder on exit. Jobs that return a DataFrame backed by the
    folder omit the ``with`` block, and the folder is then deleted when the application ends.
    """

    def __init__(self, spark: SparkSession, prefix: str, within: str | None = None):
        self._spark = spark
        self.folder = (
            f"{within}/{prefix}-{uuid.uuid4().hex}"
            if within
            else new_scratch_folder(spark, prefix)
        )

    def materialise(self, df: DataFrame) -> DataFrame:
        """Write the DataFrame to Parquet and read it back, truncating its lineage."""
        location = f"{self.folder}/{uuid.uuid4().hex}"
        df.write.parquet(location)
        filesystem, path = _resolve(self._spark, self.folder)
        filesystem.deleteOnExit(path)
        return df.sparkSession.read.schema(df.schema).parquet(location)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_) -> None:
        filesystem, path = _resolve(self._spark, self.folder)
        filesystem.delete(path, True)
