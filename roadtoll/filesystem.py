"""Hadoop file system operations that Spark's readers and writers do not provide."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.createNewFile(hadoop_path)


def is_subpath(spark: SparkSession, path: str, folder: str) -> bool:
    """Check whether the fully qualified ``path`` is under ``folder``, which may be unqualified."""
    file_system, hadoop_path = resolve_path(spark, folder)
    return path.startswith(
        file_system.makeQualified(hadoop_path).toString().rstrip("/") + "/"
    )
