"""Where jobs keep intermediate state: the cluster's shared checkpoint folder.

Jobs that cut lineage or keep streaming progress write under the folder named
by ``spark.checkpoint.dir``.  Only when a session has none (a local run or a
test) is a private folder created and registered for that session.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Spark then deletes a query's shuffle files when it ends, not when the driver next collects garbage.
_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_local_roots: dict[str, str] = {}
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # of the tables that `stored` made


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a private one only when none is configured."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        app = sc.applicationId
        if app not in _local_roots:
            _local_roots[app] = tempfile.mkdtemp(prefix="loantape-checkpoints-")
        root = _local_roots[app]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def _file_system(spark: SparkSession, path: str):
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, jvm_path = _file_system(spark, path)
    return fs.exists(jvm_path)


def folders(spark: SparkSession, path: str) -> list[str]:
    """Folders directly under ``path``; none when it does not exist."""
    fs, jvm_path = _file_system(spark, path)
    return [s.getPath().toString() for s in fs.listStatus(jvm_path) if s.isDirectory()] if fs.exists(jvm_path) else []


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, jvm_path = _file_system(spark, path)
    fs.create(jvm_path, True).close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created itself in this run."""
    fs, jvm_path = _file_system(spark, path)
    fs.delete(jvm_path, True)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of job ``name``."""
    return os.path.join(checkpoint_root(spark), "runs", name, uuid.uuid4().hex)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back, so that nothing before it runs again.

    Later steps start from the written files, also when an executor is lost, so the shuffle
    files behind them are deleted at once.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    before = spark.conf.get(_DROP_SHUFFLE_FILES, "false")
    spark.conf.set(_DROP_SHUFFLE_FILES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLE_FILES, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables that `stored` returned, once everything that reads them is stored itself."""
    for table in tables:
        remove_own(table.sparkSession, _folders.pop(table))
