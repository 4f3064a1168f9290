"""File access from executor tasks, where the session's Hadoop file systems are unavailable."""

import re

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from tillbook.session import register_pickle_by_value

register_pickle_by_value(__name__)

_URI = re.compile(
    r"(?P<scheme>[^:/]+):(?://(?P<authority>[^/]*))?(?P<path>.*)", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class FileAccess:
    """Resolves qualified Hadoop URIs to Arrow file systems, caching one connection per file system."""

    def __init__(self):
        self._roots: dict[str, tuple[fs.FileSystem, str]] = {}

    def resolve(self, uri: str) -> tuple[fs.FileSystem, str]:
        """Return the Arrow file system for a URI and the path within it."""
        scheme, authority, path = _URI.fullmatch(uri).groups("")
        root = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
        if root not in self._roots:
            self._roots[root] = fs.FileSystem.from_uri(root)
        file_system, base_path = self._roots[root]
        return file_system, base_path.rstrip("/") + path

    def open(self, files: pa.RecordBatch, index: int) -> pa.NativeFile:
        """Open the file at row ``index``, from ``file_bytes`` if that column exists and from ``path`` otherwise."""
        if "file_bytes" in files.schema.names:
            return pa.BufferReader(files["file_bytes"][index].as_buffer())
        file_system, path = self.resolve(files["path"][index].as_py())
        return file_system.open_input_file(path)


def _can_resolve_uri(uri: str) -> bool:
    try:
        FileAccess().resolve(uri)
    except (pa.ArrowException, OSError):
        return False
    return True


def executors_can_open(spark: SparkSession, uri: str) -> bool:
    """Return whether PyArrow on the executors can resolve a qualified URI. Spark supports many more file systems."""
    return uri.startswith("file:") or all(
        spark.sparkContext.parallelize([uri], 1).map(_can_resolve_uri).collect()
    )
