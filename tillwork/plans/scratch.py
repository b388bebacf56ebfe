"""Materialize intermediate tables in the cluster's shared scratch directory."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from tillwork import files

SCRATCH_DIR_KEY = "spark.checkpoint.dir"

_scoped_paths: ContextVar[list] = ContextVar("made_in_scope")
_paths_by_dataframe: WeakKeyDictionary[DataFrame, tuple] = WeakKeyDictionary()


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. It must be configured unless running in local mode."""
    configured_dir = spark.conf.get(SCRATCH_DIR_KEY, None)
    if configured_dir:
        return configured_dir
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SCRATCH_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwork-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark).rstrip('/')}/tillwork-{label}-{uuid4().hex}"


def materialize(
    rows: DataFrame,
    spark: SparkSession | None = None,
    *,
    replacing: DataFrame | None = None,
) -> DataFrame:
    """Write ``rows`` to an intermediate Parquet table and read it back, using ``spark`` if given.

    This truncates the lineage and survives executor loss. Spark also gets the actual size, so a later
    join broadcasts the table only if it is small and can split heavy keys otherwise. The table is
    deleted when the application ends, when the enclosing :func:`scratch_scope` exits, or when a later
    call, typically the next loop iteration, passes it as ``replacing``.
    """
    spark = spark or rows.sparkSession
    scratch_path = new_scratch_path(spark, "scratch")
    rows.write.parquet(scratch_path, mode="errorifexists")
    fs, hadoop_path = files.resolve_hadoop_path(spark, scratch_path)
    fs.deleteOnExit(hadoop_path)
    _scoped_paths.get([]).append((fs, hadoop_path))
    materialized = spark.read.schema(rows.schema).parquet(scratch_path)
    _paths_by_dataframe[materialized] = fs, hadoop_path
    if replacing is not None and replacing in _paths_by_dataframe:
        _delete_path(*_paths_by_dataframe.pop(replacing))
    return materialized


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables that :func:`materialize` created in this block. Intended for long-running applications."""
    token = _scoped_paths.set([])
    try:
        yield
    finally:
        paths = _scoped_paths.get()
        _scoped_paths.reset(token)
        for fs, hadoop_path in paths:
            _delete_path(fs, hadoop_path)


def _delete_path(fs: JavaObject, hadoop_path: JavaObject) -> None:
    fs.cancelDeleteOnExit(hadoop_path)
    fs.delete(hadoop_path, True)
