"""Access folders and small JSON documents on any file system available to the session.

Only an `OwnedFolder`, which the current run created, can be deleted.
"""

from __future__ import annotations

import json
import os
import uuid
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Prevents Hadoop from writing a hidden '.crc' checksum file next to every local file.
PLAIN_LOCAL_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def file_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that fails if the output folder exists, like every write in this library."""
    return df.write.mode("errorifexists").options(**PLAIN_LOCAL_FILES)


@dataclass(frozen=True)
class Location:
    """A fully qualified path, bound to the session's corresponding Hadoop file system."""

    uri: str
    spark: SparkSession = field(compare=False, repr=False)
    _fs: Any = field(compare=False, repr=False)
    _path_class: Any = field(compare=False, repr=False)

    @staticmethod
    def of(spark: SparkSession, path: PathLike) -> Location:
        if isinstance(path, Location):
            return path
        path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = path_class(os.fspath(path))
        fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        uri = fs.makeQualified(hadoop_path).toString()
        if uri.startswith("file:"):
            raw_local_fs = getattr(spark._jvm, PLAIN_LOCAL_FILES["fs.file.impl"])()
            raw_local_fs.initialize(fs.getUri(), fs.getConf())
            fs = raw_local_fs
        return Location(uri, spark, fs, path_class)

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, name: str) -> Location:
        return Location(
            f"{self.uri.rstrip('/')}/{name}", self.spark, self._fs, self._path_class
        )

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(
            self._path.getParent().toString(), self.spark, self._fs, self._path_class
        )

    @property
    def local_path(self) -> Path | None:
        """The local file system path, or None if this is not a `file:` URI."""
        return (
            Path(self.uri.removeprefix("file:"))
            if self.uri.startswith("file:")
            else None
        )

    @cached_property
    def _path(self) -> Any:
        return self._path_class(self.uri)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def file_size(self) -> int:
        return self._fs.getFileStatus(self._path).getLen()

    def total_size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def stamp(self) -> str:
        """Return a fingerprint of modification time, file count and size for change detection."""
        summary = self._fs.getContentSummary(self._path)
        modified_at = self._fs.getFileStatus(self._path).getModificationTime()
        return f"{modified_at}|{summary.getFileCount()}|{summary.getLength()}"

    def subfolder_names(self) -> list[str]:
        return self._names(folders=True)

    def file_names(self) -> list[str]:
        return self._names(folders=False)

    def _names(self, folders: bool) -> list[str]:
        if not self.is_folder():
            return []
        entries = self._fs.listStatus(self._path)
        return sorted(
            entry.getPath().getName()
            for entry in entries
            if entry.isDirectory() == folders
        )

    def make_folder(self) -> None:
        if not self._fs.mkdirs(self._path):
            raise OSError(f"cannot create the folder {self}")

    def new_folder(self, prefix: str) -> OwnedFolder:
        """Create a subfolder named with `prefix` and a unique random suffix."""
        uri = (self / f"{prefix}-{uuid.uuid4().hex}").uri
        folder = OwnedFolder(uri, self.spark, self._fs, self._path_class)
        folder.make_folder()
        return folder

    def move_to(self, target: Location) -> None:
        """Rename this path to `target`, whose parent folder must exist. Never overwrites."""
        if target.exists():
            raise FileExistsError(f"{target} is in the way")
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def write_json(self, document: Any) -> None:
        content = json.dumps(document, indent=2, ensure_ascii=False).encode() + b"\n"
        stream = self._fs.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_json(self) -> Any | None:
        """Return the parsed JSON, or None if the file is missing or invalid (e.g. truncated)."""
        if not self.exists():
            return None
        stream = self._fs.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        except ValueError:
            return None
        finally:
            stream.close()


class OwnedFolder(Location):
    """A folder that the current run created, including all of its contents."""

    @staticmethod
    def written_at(location: Location) -> OwnedFolder:
        """Take ownership of `location`. The caller must have just written the entire folder."""
        return OwnedFolder(
            location.uri, location.spark, location._fs, location._path_class
        )

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._path.getFileSystem(self.spark._jsc.hadoopConfiguration()).deleteOnExit(
            self._path
        )


PathLike = str | os.PathLike | Location
