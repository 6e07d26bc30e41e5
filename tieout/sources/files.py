"""Path utilities for any file system Spark is configured to use: local, HDFS or an object store."""

import re
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`. PySpark has no public API for them."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_committed_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the folders directly under `path` that contain a `_SUCCESS` marker."""
    file_system, pattern = resolve_hadoop_path(spark, f"{escape_glob(path)}/*/_SUCCESS")
    return sorted(
        marker.getPath().getParent().getName()
        for marker in file_system.globStatus(pattern) or []
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path` so that Spark's readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def child_path(parent: str, name: str) -> str:
    """Return the path for `name` directly under `parent`, encoded to prevent path traversal and name collisions."""
    escaped = quote(name, safe="")
    if not escaped.strip("."):
        escaped = "%" + escaped
    return f"{parent.rstrip('/')}/{escaped}"
