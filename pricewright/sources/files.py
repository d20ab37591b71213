"""File operations using the Hadoop FileSystem API, so they work on any storage Spark can read."""

import uuid

from pyspark.sql import SparkSession

STATUS_FILE = "_STATUS"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def create_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a folder under ``parent`` that is deleted recursively when Spark's JVM exits."""
    folder = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def publish_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    write_bytes(spark, temp_path, content)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_filesystem_and_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def mark_done(spark: SparkSession, folder: str, note: str = "") -> None:
    """Write a completion marker to ``folder``. ``note`` can identify the inputs it was built from."""
    write_bytes(spark, f"{folder}/{STATUS_FILE}", f"done {note}".encode())


def is_done(spark: SparkSession, folder: str, note: str = "") -> bool:
    """Return whether ``folder`` has a completion marker that matches ``note`` exactly."""
    status_path = f"{folder}/{STATUS_FILE}"
    return (
        exists(spark, status_path)
        and read_bytes(spark, status_path) == f"done {note}".encode()
    )


def clear_done_marker(spark: SparkSession, folder: str) -> None:
    """Invalidate any existing completion marker. Call this before modifying the folder's contents."""
    write_bytes(spark, f"{folder}/{STATUS_FILE}", b"unfinished")
