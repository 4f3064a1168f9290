"""Single-path operations on any file system accessible to the Spark session."""

import os
import re
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class StoragePath:
    """A file or folder, resolved with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, location: str | os.PathLike):
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
            os.path.expanduser(location)
        )
        self._file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._file_system.makeQualified(path)
        self.uri: str = self._path.toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def child_names(self, limit: int | None = None) -> list[str]:
        """List the names of direct children, up to ``limit``. Return an empty list if the folder does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatusIterator(self._path)
        names = []
        while len(names) != limit and entries.hasNext():
            names.append(entries.next().getPath().getName())
        return names

    def files_below(self, name_prefix: str = "") -> Iterator[tuple[str, int]]:
        """Recursively yield the relative path and size of each file matching the prefix, including hidden files."""
        folders = [("", self._path)]
        while folders:
            parent, folder = folders.pop()
            entries = self._file_system.listStatusIterator(folder)
            while entries.hasNext():
                entry = entries.next()
                path = entry.getPath()
                key = parent + path.getName()
                if not key.startswith(name_prefix):
                    continue
                if entry.isDirectory():
                    folders.append((f"{key}/", path))
                else:
                    yield key, entry.getLen()

    def size(self) -> int:
        return self._file_system.getFileStatus(self._path).getLen()

    def read(self, offset: int = 0) -> bytes:
        """Read from ``offset`` to the end of the file. Intended for small files or the tail of a large one."""
        stream = self._file_system.open(self._path)
        try:
            stream.seek(offset)
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read().decode()

    def create(self, content: bytes, overwrite: bool = False) -> None:
        """Write a small file. Fails if the file already exists, unless ``overwrite`` is set."""
        stream = self._file_system.create(self._path, overwrite)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create(text.encode())

    def copy_to(self, target: "StoragePath") -> None:
        """Copy this file to a new path, which may be on another file system."""
        with closing(self._file_system.open(self._path)) as input_stream:
            with closing(
                target._file_system.create(target._path, False)
            ) as output_stream:
                input_stream.transferTo(output_stream)

    def rename_if_absent(self, target: "StoragePath") -> bool:
        """Rename this file to ``target`` unless it already exists. Return whether the rename succeeded."""
        self._file_system.mkdirs(target._path.getParent())
        return not target.exists() and self._file_system.rename(
            self._path, target._path
        )

    def remove(self) -> None:
        """Delete this path recursively. Only use this on paths created by the current job."""
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """``remove`` this path when the application ends."""
        self._file_system.deleteOnExit(self._path)
