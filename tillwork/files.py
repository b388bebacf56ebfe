"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified absolute path, including its scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, excluding those that start with ``.`` or ``_``."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers match ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise ``FileExistsError`` rather than overwrite an existing file."""
    fs, temp_path = resolve_hadoop_path(spark, f"{path}.{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    _, target_path = resolve_hadoop_path(spark, path)
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(path)
