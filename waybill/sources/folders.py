"""Scratch directories, checkpoints and JSON state files on the cluster's shared storage."""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from waybill.errors import DefinitionError
from waybill.session import scoped_settings

T = TypeVar("T")

MAX_CHECKPOINT_PARTITIONS = 16

_checkpoint_scratch_dir: ContextVar[ScratchDir | None] = ContextVar(
    "pin_keeper", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise DefinitionError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="waybill-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, parent: str | None = None) -> str:
    """Return a unique scratch directory path, under ``get_shared_root`` by default."""
    return f"{parent or get_shared_root(spark)}/waybill-{uuid.uuid4().hex}"


def save(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``rows`` as Parquet and return a DataFrame that reads them back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def pin(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage.

    The result survives executor loss, is identical on every read, and has size statistics that
    Spark can use to plan joins.
    """
    scratch = _checkpoint_scratch_dir.get()
    return (
        scratch.pin(rows)
        if scratch
        else save(rows, new_scratch_path(rows.sparkSession))
    )


def checkpoint_partitioned(rows: DataFrame, column: str) -> DataFrame:
    """Checkpoint ``rows`` like ``pin``, partitioned by an integer column.

    The column must have at most ``MAX_CHECKPOINT_PARTITIONS`` distinct values. Filters on it prune
    partitions, and filters on the column it was derived from skip files using Parquet statistics.
    """
    spark = rows.sparkSession
    scratch = _checkpoint_scratch_dir.get()
    path = scratch.new_path() if scratch else new_scratch_path(spark)
    # With one open writer per partition, a task doesn't have to buffer and sort its rows first.
    with scoped_settings(
        spark,
        {"spark.sql.maxConcurrentOutputFileWriters": MAX_CHECKPOINT_PARTITIONS + 1},
    ):
        rows.write.partitionBy(column).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_pins(spark: SparkSession) -> Iterator[None]:
    """Delete the block's ``pin`` checkpoints on exit. They must not be used after the block."""
    token = _checkpoint_scratch_dir.set(scratch := ScratchDir(spark))
    try:
        yield
    finally:
        _checkpoint_scratch_dir.reset(token)
        scratch.remove()


class ScratchDir:
    """A scratch directory for one step of a job.

    This object owns the directory and deletes it when the ``with`` block succeeds. It is kept
    after a failure, since a restart may need its contents.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None) -> None:
        self._spark = spark
        self._root = new_scratch_path(spark, parent)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error is None:
            self.remove()

    def remove(self) -> None:
        fs, root_path = _resolve_hadoop_path(self._spark, self._root)
        fs.delete(root_path, True)

    def new_path(self) -> str:
        return f"{self._root}/{uuid.uuid4().hex}"

    def pin(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows`` in this directory, for use within the ``with`` block only."""
        return save(rows, self.new_path())


class JsonStateStore:
    """A key-value store of JSON files, for job state that must survive a restart."""

    def __init__(self, spark: SparkSession, directory: str) -> None:
        self._spark = spark
        self._folder = directory

    def get(self, name: str) -> Any:
        """Return the value stored under ``name``, or None if it is missing or partially written."""
        fs, path = _resolve_hadoop_path(self._spark, f"{self._folder}/{name}.json")
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    def put(self, name: str, value: Any) -> None:
        write_bytes(
            self._spark, f"{self._folder}/{name}.json", json.dumps(value).encode()
        )

    def clear(self, name: str) -> None:
        if self.get(name) is not None:
            self.put(name, None)

    def latest(self, name: str, default: Any = None) -> Any:
        """Return the value from the last completed ``update`` of ``name``, or ``default``."""
        version, value = self._newest(name)
        return value if version else default

    def update(self, name: str, value: Any) -> None:
        """Update a value, alternating between two files so a failed write keeps the old version."""
        version = self._newest(name)[0] + 1
        self.put(f"{name}.{version % 2}", [version, value])

    def _newest(self, name: str) -> list:
        return max(
            (self.get(f"{name}.{slot}") or [0, None] for slot in (0, 1)),
            key=lambda v: v[0],
        )

    def once(self, name: str, step: Callable[[], T]) -> T:
        """Run ``step`` and persist its result, or return the result saved by an earlier attempt."""
        entry = self.get(name)
        if entry is None:
            entry = {"result": step()}
            self.put(name, entry)
        return entry["result"]


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.create(path)
    try:
        stream.write(content)
    finally:
        stream.close()


@contextmanager
def open_decompressed(
    spark: SparkSession, location: str
) -> Iterator[Callable[[int], bytes]]:
    """Yield a function that reads up to ``n`` more bytes of a file, using Spark's decompression."""
    codecs = getattr(
        spark._jvm, "org.apache.spark.sql.execution.datasources.CodecStreams"
    )
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    stream = codecs.createInputStream(
        spark._jsparkSession.sessionState().newHadoopConf(), path
    )
    try:
        yield stream.readNBytes
    finally:
        stream.close()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it doesn't exist."""
    fs, path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(path):
        return []
    return [entry.getPath().getName() for entry in fs.listStatus(path)]


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    fs, path = _resolve_hadoop_path(spark, location)
    fs.mkdirs(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, since the catalog resolves relative paths differently."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def escape_glob(location: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", location)


def get_path_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file or directory tree, or 0 if it doesn't exist."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.getContentSummary(path).getLength() if fs.exists(path) else 0


def _resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and Path for a location on any storage that Spark can read."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
