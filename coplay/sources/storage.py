"""Shared storage utilities: scratch directories, commit markers and versioned outputs."""

from __future__ import annotations

import math
import re
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from coplay.session import run_concurrently

DONE_MARKER = "_DONE"
SETTINGS_FILE = "_settings.json"

_scratch_roots: dict[tuple[str, str], str] = {}
_scratch_lock = threading.Lock()
_scratch_scope: ContextVar[list[Folder] | None] = ContextVar(
    "scratch_scope", default=None
)


@dataclass(frozen=True)
class Folder:
    """A path on any Hadoop-compatible file system available to Spark."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        fs, hadoop_path = self._locate()
        return fs.exists(hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of this directory's immediate children."""
        fs, hadoop_path = self._locate()
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def hidden_files(self, depth: int) -> list[str]:
        """Return the URIs of non-empty hidden files, which Spark skips, up to ``depth`` levels deep."""
        fs, _ = self._locate()
        patterns = (
            (self / f"{'*/' * level}[_.]*")._locate()[1] for level in range(depth)
        )
        statuses = (
            status for pattern in patterns for status in fs.globStatus(pattern) or ()
        )
        return [
            status.getPath().toUri().toString()
            for status in statuses
            if status.isFile() and status.getLen()
        ]

    def write_text(self, text: str) -> None:
        """Write ``text`` to a small file at this path, which must not already exist."""
        fs, hadoop_path = self._locate()
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        fs, hadoop_path = self._locate()
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def mark_done(self) -> None:
        """Write the commit marker to indicate that this directory is complete."""
        (self / DONE_MARKER).write_text("")

    def is_done(self) -> bool:
        return (self / DONE_MARKER).exists()

    def _locate(self):
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )


@dataclass(frozen=True)
class VersionedFolder:
    """Numbered version directories, each visible to readers only once it has a commit marker.

    This allows outputs to be replaced without deleting anything. If a write is interrupted, readers
    still see the previous versions, and the retry writes to a new directory.
    """

    root: Folder
    label: str = "version"

    def finished(self) -> dict[int, Folder]:
        """Return the committed version directories, keyed by version number in ascending order."""
        return {
            number: folder for number, folder in self._attempts() if folder.is_done()
        }

    def last(self, before: float = math.inf) -> tuple[int, Folder] | None:
        """Return the number and directory of the last committed version, without checking older ones."""
        candidates = (
            attempt for attempt in reversed(self._attempts()) if attempt[0] < before
        )
        return next((attempt for attempt in candidates if attempt[1].is_done()), None)

    def latest(self) -> Folder:
        """Return the directory of the latest committed version."""
        if last_version := self.last():
            return last_version[1]
        raise FileNotFoundError(f"no finished {self.label} under {self.root.path}")

    @contextmanager
    def adding(self, number: int | None = None) -> Iterator[Folder]:
        """Yield a new directory for version ``number`` (default: the next) and commit it on success."""
        if number is None:
            number = last_version[0] + 1 if (last_version := self.last()) else 1
        name = f"{self.label}-{number:08d}"
        attempts = (
            self.root / (f"{name}.{retry}" if retry else name) for retry in count()
        )
        folder = next(attempt for attempt in attempts if not attempt.exists())
        yield folder
        folder.mark_done()

    def _attempts(self) -> list[tuple[int, Folder]]:
        matches = (
            re.fullmatch(rf"{self.label}-(\d+)(\.\d+)?", name)
            for name in self.root.names()
        )
        return [(int(match[1]), self.root / match[0]) for match in matches if match]


def create_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Allocate a directory on shared storage, deleted when its scratch scope or the application exits."""
    with _scratch_lock:
        shared_path = _get_shared_storage_path(spark)
        key = (spark.sparkContext.applicationId, shared_path)
        if key not in _scratch_roots:
            root = Folder(spark, shared_path) / f"coplay-{uuid.uuid4().hex}"
            fs, hadoop_path = root._locate()
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _scratch_roots[key] = root.path
    folder = Folder(spark, _scratch_roots[key]) / f"{label}-{uuid.uuid4().hex[:12]}"
    if (scoped_folders := _scratch_scope.get()) is not None:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, invalidating any DataFrames that read them."""
    scoped_folders: list[Folder] = []
    token = _scratch_scope.set(scoped_folders)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for folder in scoped_folders:
            _delete_scratch_folders(folder)


def resolve_output_folder(spark: SparkSession, output: str | None) -> Folder:
    """Return the job's output directory, falling back to a scratch directory if none is given."""
    return (
        Folder(spark, str(output)) if output else create_scratch_folder(spark, "output")
    )


def materialize(frame: DataFrame, label: str = "table") -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back.

    This truncates lineage in a way that survives executor loss, allows column pruning downstream,
    and gives the optimizer accurate size statistics.
    """
    return _write_and_read(frame, create_scratch_folder(frame.sparkSession, label))


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """:func:`materialize` the result of ``build`` and delete its intermediate scratch tables."""
    folder = create_scratch_folder(spark, label)
    with scratch_scope():
        return _write_and_read(build(), folder)


def materialize_all(**frames: DataFrame) -> list[DataFrame]:
    """:func:`materialize` several independent DataFrames concurrently."""
    spark = next(iter(frames.values())).sparkSession
    return run_concurrently(
        spark, *[partial(materialize, frames[label], label) for label in frames]
    )


class IterationCheckpointer:
    """Checkpoints the state of an iterative job, retaining only the most recent checkpoints."""

    KEPT = 3

    def __init__(self, label: str) -> None:
        self._label = label
        self._written: list[Folder] = []

    def save(self, frame: DataFrame) -> DataFrame:
        self._written.append(create_scratch_folder(frame.sparkSession, self._label))
        checkpoint_df = _write_and_read(frame, self._written[-1])
        if len(self._written) > self.KEPT:
            _delete_scratch_folders(self._written.pop(0))
        return checkpoint_df


def _write_and_read(frame: DataFrame, folder: Folder) -> DataFrame:
    frame.write.parquet(folder.path)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder.path)


def _delete_scratch_folders(scratch_dir: Folder) -> None:
    fs, hadoop_path = scratch_dir._locate()
    fs.delete(hadoop_path, True)


def _get_shared_storage_path(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the warehouse directory if it is not set."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir", "file:spark-warehouse")
    if warehouse_dir.startswith("file:") and not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return warehouse_dir
