"""Store and publish tables.

`replace_table` gives a folder replace semantics.  New content is written to a
hidden folder beside the table; once Spark has committed every file, the
earlier content is renamed to a hidden folder and the new content takes its
place.  A plain Parquet read of the table folder therefore always sees one
complete copy.  An interrupted write is never visible, and the next read or
write finishes an interrupted swap.

Earlier content that this process wrote itself is removed once replaced, so a
stream or a rerun leaves no trail of copies.  Content that an earlier run left is
kept beside the table (`.<table>.replaced-*`) for the storage's own retention policy.

The folder's file system needs atomic folder renames, as HDFS has.  A frame
read from a table before it was replaced must be read again afterwards.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


#: How long a reader leaves a swap to the job that has begun it.
SWAP_SECONDS = 2.0

#: What this process has stored last in each table folder.
_stored_here: dict[str, tuple] = {}


class TableFolder:
    """A table folder and its hidden companions beside it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self.path = self._path_class(path)
        self.fs = self.path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def companion(self, state: str, version: str):
        return self._path_class(self.path.getParent(), f".{self.path.getName()}.{state}-{version}")

    def inside(self, name: str) -> TableFolder:
        """A table folder within this one."""
        child = TableFolder.__new__(TableFolder)
        child._path_class, child.fs, child.path = self._path_class, self.fs, self._path_class(self.path, name)
        return child

    def rename(self, source, target) -> None:
        if self.fs.exists(target) or not self.fs.rename(source, target):
            raise OSError(f"cannot rename {source} to {target}")

    def content(self, folder) -> tuple:
        """Tells one stored content from another, also after a rename."""
        names = frozenset(x.getPath().getName() for x in self.fs.listStatus(folder))
        return self.fs.getFileStatus(folder).getModificationTime(), names

    def put_in_place(self, ready) -> None:
        """Let the complete content in `ready` take the place of what the folder holds."""
        stored, name = self.content(ready), self.path.toString()
        if self.fs.exists(self.path):
            replaced = self.companion("replaced", new_version())
            self.rename(self.path, replaced)
            if self.content(replaced) == _stored_here.get(name):
                self.fs.delete(replaced, True)
        if self.fs.exists(ready):  # else a reader has just finished the swap
            self.rename(ready, self.path)
        _stored_here[name] = stored

    def finish_swap(self, patience: float = 0.0) -> None:
        """Put complete content in place that a stopped run left beside a missing table."""
        parent, prefix = self.path.getParent(), self.companion("ready", "").getName()
        until = time.monotonic() + patience
        while not self.fs.exists(self.path) and self.fs.exists(parent):
            ready = [s.getPath() for s in self.fs.listStatus(parent) if s.getPath().getName().startswith(prefix)]
            if not ready:
                return
            if time.monotonic() >= until:
                self.rename(max(ready, key=lambda p: p.getName()), self.path)
            else:
                time.sleep(0.1)


def new_version() -> str:
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Store `df` as the whole content of the table folder `path`."""
    folder = TableFolder(df.sparkSession, path)
    folder.finish_swap()
    version = new_version()
    writing, ready = folder.companion("writing", version), folder.companion("ready", version)
    df.write.mode("errorifexists").parquet(writing.toString(), partitionBy=partition_by)
    folder.rename(writing, ready)
    folder.put_in_place(ready)


def table_exists(spark: SparkSession, path: str) -> bool:
    folder = TableFolder(spark, path)
    folder.finish_swap(SWAP_SECONDS)
    return folder.fs.exists(folder.path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current content of a table folder."""
    if not table_exists(spark, path):
        raise FileNotFoundError(f"no stored table at {path}")
    return spark.read.parquet(path)


def store_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at `path` with `df` and return the stored rows."""
    replace_table(df, path, partition_by)
    return read_table(df.sparkSession, path)


def list_subtables(spark: SparkSession, path: str) -> list[str]:
    """Table folders directly under `path` (for tables stored one folder per batch)."""
    folder = TableFolder(spark, path)
    if not folder.fs.exists(folder.path):
        return []
    return sorted(status.getPath().toString() for status in folder.fs.listStatus(folder.path)
                  if status.isDirectory() and not status.getPath().getName().startswith(("_", ".")))
