"""Basic file operations on whichever Hadoop file system Spark is configured to use."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import closing

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Join path segments onto ``folder``, which may be a URI."""
    return "/".join((str(folder).rstrip("/"), *names))


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names directly under ``folder``, or return an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the listing as a single string, "{path,path}", to avoid three Py4J calls per entry.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = _get_java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    prefix = join(paths[0].getParent().toString(), "") if len(paths) else "/"
    return f",{listing[1:-1]}".split(f",{prefix}")[1:]


def touch(spark: SparkSession, path: str) -> None:
    """Atomically create an empty file. Fails if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new small file. Fails if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def make_temporary_folder(
    spark: SparkSession, parent: str
) -> tuple[str, Callable[[], None]]:
    """Create a uniquely named folder that is deleted when the application exits.

    Returns its path and a cleanup callback that deletes it earlier. Nothing else in this package deletes files.
    """
    path = join(parent, f"titlemill-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    return path, cleanup


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)
