"""Where jobs keep their intermediate tables and streaming checkpoints.

Jobs that write (partial tables, compacted outputs, message folders,
checkpoints) put them under the session's checkpoint folder, which on a
cluster is shared storage every executor can reach. Only a local session
without one gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a temporary one on a bare local session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    try:
        context = spark.sparkContext
    except Exception:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder: jobs keep their tables there"
        ) from None
    root = context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder: jobs keep their tables there"
        )
    root = tempfile.mkdtemp(prefix="ticketflow-")
    context.setCheckpointDir(root)
    return root


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/ticketflow/{name}-{uuid.uuid4().hex[:12]}"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table stored as `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def keep_last_members(spark: SparkSession) -> None:
    """Let a JSON object repeat a member, of which the last counts, instead of failing to parse."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists at a URI (any Hadoop file system)."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when the URI names an existing folder."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def modified_at(spark: SparkSession, pattern: str) -> dict[str, int]:
    """When the files and folders that a glob pattern names were changed last, in milliseconds."""
    fs, hpath = _hadoop_path(spark, pattern)
    return {str(found.getPath()): found.getModificationTime() for found in fs.globStatus(hpath) or []}


def create_file(spark: SparkSession, path: str) -> None:
    """Create an empty file in any Hadoop file system."""
    fs, hpath = _hadoop_path(spark, path)
    fs.create(hpath).close()


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the files and folders that a glob pattern names, in any Hadoop file system."""
    fs, hpath = _hadoop_path(spark, pattern)
    return [str(found.getPath()) for found in fs.globStatus(hpath) or []]
