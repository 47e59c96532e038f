"""Path helpers that work for local folders and for any Hadoop-compatible URI."""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import SparkSession


def local_path(uri: str) -> str | None:
    """The local file-system path of `uri`, or None when it names remote storage."""
    parsed = urlparse(uri)
    if parsed.scheme in ("", "file"):
        return parsed.path if parsed.scheme else uri
    return None


# Folders that this process wrote; nothing else is ever deleted.
_made: set[str] = set()


def note_made(uri: str) -> None:
    """Remember that this run is about to write the folder `uri`."""
    _made.add(uri.rstrip("/"))


def remove_made(spark: SparkSession, uri: str) -> bool:
    """Delete a folder or file that this run wrote; anything else stays, and the result is False."""
    parts = uri.rstrip("/").split("/")
    if not any("/".join(parts[:end]) in _made for end in range(1, len(parts) + 1)):
        return False
    path, files = _hadoop_path(spark, uri)
    return bool(files.delete(path, True))


def _hadoop_path(spark: SparkSession, uri: str) -> tuple:
    """A path and its file system, local or remote."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(uri)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def folders_in(spark: SparkSession, uri: str) -> list[str]:
    """Names of the folders in `uri`, in order, but for hidden ones; none if there is no such folder."""
    parent, files = _hadoop_path(spark, uri)
    if not files.exists(parent):
        return []
    names = [status.getPath().getName() for status in files.listStatus(parent) if status.isDirectory()]
    return sorted(name for name in names if not name.startswith(("_", ".")))


def complete_folders(spark: SparkSession, uri: str) -> list[str]:
    """Names of the folders in `uri` that hold a finished Spark write, in order."""
    return [name for name in folders_in(spark, uri) if _exists(spark, f"{uri}/{name}/_SUCCESS")]


def _exists(spark: SparkSession, uri: str) -> bool:
    path, files = _hadoop_path(spark, uri)
    return bool(files.exists(path))


def data_files(spark: SparkSession, uri: str) -> list[tuple[str, int]]:
    """Path and bytes of every Parquet file at or under `uri`."""
    path, files = _hadoop_path(spark, uri)
    found, each = [], files.listFiles(path, True)
    while each.hasNext():
        status = each.next()
        if status.getPath().getName().endswith(".parquet"):
            found.append((status.getPath().toString(), int(status.getLen())))
    return sorted(found)


def local_data_bytes(path: str) -> int | None:
    """Summed size of the data files under a local `path`; None for remote storage.

    Names starting with '_' or '.' (commit markers, checksums, stream logs) and
    anything inside such folders are skipped, as Spark's file listing does.
    """
    local = local_path(path)
    if local is None:
        return None
    if os.path.isfile(local):
        return os.path.getsize(local)
    total = 0
    for root, dirs, files in os.walk(local):
        dirs[:] = [d for d in dirs if not d.startswith(("_", "."))]
        total += sum(os.path.getsize(os.path.join(root, f)) for f in files if not f.startswith(("_", ".")))
    return total
