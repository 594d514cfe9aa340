"""Small-file I/O and directory listing for local file systems, HDFS and object stores."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path_type = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_type(path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def has(self, name: str) -> bool:
        """Check whether a file or subdirectory exists."""
        return self._files.exists(self._path(name))

    def names(self, subdir: str = ".") -> list[str]:
        """List the entry names in `subdir` in sorted order, without recursing."""
        path = self._path(subdir)
        if not self._files.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(path)
        )

    def read_text(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        with closing(self._files.open(self._path(name))) as stream:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise `FileExistsError` if it already exists."""
        target_path = self._path(name)
        temp_path = self._path_type(
            target_path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def _path(self, name: str):
        return self._path_type(self._root, name)
