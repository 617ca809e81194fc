"""Where jobs keep their tables: the cluster's shared checkpoint folder.

Jobs never write next to their inputs.  Tables they own live under
``<spark.checkpoint.dir>/drawlab/...``; the folder is read from the session
and must be shared by every executor (HDFS, object store or a network
mount).  Versioned tables are published as a new ``v=<n>`` folder in one step, so a
reader never sees a half-written snapshot, a writer never overwrites what it
reads, and of two writers only one gets the next number.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return root.rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/drawlab/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def new_folder(root: str, name: str) -> str:
    """A fresh folder for one run's files in a lasting workspace."""
    return f"{root}/{name}/{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def write_text(spark: SparkSession, path: str, body: str) -> None:
    """Write a small marker or pointer file (overwriting)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(body.encode("utf-8")))
    finally:
        out.close()


def _rename_once(spark: SparkSession, source: str, dest: str) -> bool:
    """Rename a folder unless the new name is taken."""
    jvm = spark.sparkContext._jvm
    source, dest = jvm.org.apache.hadoop.fs.Path(source), jvm.org.apache.hadoop.fs.Path(dest)
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(source.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        files.rename(source, dest, options)
    except Py4JJavaError as failed:
        if "FileAlreadyExistsException" in str(failed.java_exception):
            return False
        raise
    return True


class SnapshotTaken(Exception):
    """Another writer has published the snapshot that was to be written."""


class VersionedTable:
    """A Parquet table published as immutable numbered snapshots."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[int]:
        out = []
        for name in list_dirs(self.spark, self.path):
            if name.startswith("v=") and name[2:].isdigit():
                if exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                    out.append(int(name[2:]))
        return sorted(out)

    def latest_path(self) -> str | None:
        v = self.versions()
        return f"{self.path}/v={v[-1]:06d}" if v else None

    def read(self, default: DataFrame | None = None) -> DataFrame | None:
        latest = self.latest_path()
        return self.spark.read.parquet(latest) if latest else default

    def publish(self, df: DataFrame, partition_by: list[str] | None = None, after: int | None = None) -> str:
        """Write ``df`` as the next snapshot; the previous one stays intact.

        The snapshot is written aside and then renamed to its number, which only one
        writer can do.  If ``df`` was made from snapshot ``after`` (0: from none), it can
        only be the one that follows, and SnapshotTaken is raised if another writer was
        first.  The file system must rename folders in one step.
        """
        aside = f"{self.path}/_written/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").partitionBy(*(partition_by or [])).parquet(aside)
        while True:
            number = (self.versions() or [0])[-1] if after is None else after
            dest = f"{self.path}/v={number + 1:06d}"
            if _rename_once(self.spark, aside, dest):
                return dest
            if after is not None:
                fs, written = _fs(self.spark, aside)
                fs.delete(written, True)
                raise SnapshotTaken(dest)

    def update(self, change: Callable[[DataFrame | None], DataFrame], default: DataFrame | None = None) -> str:
        """Publish ``change`` of the last snapshot (``default`` if there is none), made
        again from the newer one whenever another writer was first."""
        while True:
            base = (self.versions() or [0])[-1]
            current = self.spark.read.parquet(f"{self.path}/v={base:06d}") if base else default
            try:
                return self.publish(change(current), after=base)
            except SnapshotTaken:
                continue
