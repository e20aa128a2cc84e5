"""File and shared scratch directory utilities for any Hadoop-compatible filesystem."""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.isFile(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def glob_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield paths matching a Hadoop glob in descending order, fetching each lazily from the JVM."""
    fs, hadoop_path = _locate(spark, pattern)
    for status in reversed(fs.globStatus(hadoop_path) or []):
        yield status.getPath().toString()


def folder_size_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a newly written directory to its final path. A missing source is treated as empty."""
    fs, source_path = _locate(spark, source)
    _, target_path = _locate(spark, target)
    fs.mkdirs(source_path)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not create {target}")


def write_json_record(spark: SparkSession, path: str, record: dict) -> None:
    """Atomically create a small JSON file, failing if it already exists."""
    fs, hadoop_path = _locate(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = hadoop_path.suffix(f".{unique_name()}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(record).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def read_json_record(spark: SparkSession, path: str) -> dict:
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes() or "{}")
    finally:
        stream.close()


def unique_name() -> str:
    return uuid.uuid4().hex[:16]


def _checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tastegrid-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage, namespaced by application id."""
    return f"{_checkpoint_root(spark)}/tastegrid-{spark.sparkContext.applicationId}/{unique_name()}"


@contextmanager
def scratch_folder(spark: SparkSession, within: str | None = None) -> Iterator[str]:
    """Create a scratch directory, on shared storage by default, and delete it on exit."""
    path = f"{within}/scratch_{unique_name()}" if within else scratch_path(spark)
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a new scratch path on shared storage."""
    return str(output_dir).rstrip("/") if output_dir else scratch_path(spark)
