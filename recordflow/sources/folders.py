"""Folder operations on any storage that Spark supports, using the Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Table readers skip folders whose name starts with an underscore.
REPLACED_FOLDER = "_replaced"


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def encode_folder_name(text: str) -> str:
    """Encode ``text`` as a collision-free folder name. Avoids ``%``, which breaks streaming."""
    return "for-" + quote(text, safe="").replace("%", "+")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Join the paths in the JVM, because each Py4J call costs a sizable fraction of a millisecond.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return [path.rpartition("/")[2] for path in listing.splitlines()]


def make(spark: SparkSession, folder: str) -> None:
    """Create a folder and any missing parents."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. ``target`` must not already exist."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    _, source_path = _get_filesystem_and_path(spark, source)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


class ManagedFolder:
    """A new, uniquely named folder under ``parent``. Cleanup only ever deletes this folder."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._location = _get_filesystem_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents."""
        self._file_system.cancelDeleteOnExit(self._location)
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the process exits."""
        self._file_system.deleteOnExit(self._location)


class SwapFolder:
    """A table folder whose entries are replaced by renaming staged ones into place.

    Retiring an entry deletes it only if this instance added it. Any other entry is backed up under
    ``_replaced`` in the same folder, for the table's owner to clean up.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self.path = spark, path
        self._kept = f"{path}/{REPLACED_FOLDER}/{uuid.uuid4().hex}"
        self._own: set[str] = set()

    def put(self, staging: ManagedFolder, name: str) -> None:
        """Move the entry ``name`` from this run's staging folder into the table folder."""
        move(self._spark, f"{staging.path}/{name}", f"{self.path}/{name}")
        self._own.add(name)

    def retire(self, name: str) -> None:
        """Remove an entry from the table if it exists, by deleting it or moving it to a backup."""
        fs, hadoop_path = _get_filesystem_and_path(self._spark, f"{self.path}/{name}")
        if name in self._own:
            self._own.remove(name)
            fs.delete(hadoop_path, True)
        elif fs.exists(hadoop_path):
            if exists(self._spark, f"{self._kept}/{name}"):
                self._kept = f"{self.path}/{REPLACED_FOLDER}/{uuid.uuid4().hex}"
            move(self._spark, f"{self.path}/{name}", f"{self._kept}/{name}")
