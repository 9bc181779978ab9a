"""File operations not covered by the DataFrame API, for any file system Spark can access."""

import uuid
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import DataFrameReader, SparkSession

_GLOB_CHARACTERS = str.maketrans(
    {character: "\\" + character for character in "\\*?[]{}"}
)


@dataclass(frozen=True, order=True)
class DataFile:
    """Metadata for a data file. ``modified`` is in milliseconds since the Unix epoch."""

    path: str
    size: int
    modified: int


def escape_glob(path: str) -> str:
    """Escape ``path`` so that Spark's readers do not interpret it as a glob pattern."""
    return path.translate(_GLOB_CHARACTERS)


def file_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader that loads a file, or recursively loads a directory's non-hidden files."""
    return spark.read.option("recursiveFileLookup", True)


class HadoopFiles:
    """Hadoop FileSystem wrapper that uses a Spark session's credentials and configuration."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def data_files(self, path: str) -> list[DataFile]:
        """List the file at ``path`` or all files under it, skipping hidden files and directories."""
        return sorted(self._walk(*self._locate(path)))

    def _walk(self, fs, hadoop_path) -> Iterator[DataFile]:
        for status in fs.listStatus(hadoop_path):
            child = status.getPath()
            path = child.toString()
            if path.rpartition("/")[2].startswith(("_", ".")):
                continue
            if status.isDirectory():
                yield from self._walk(fs, child)
            else:
                yield DataFile(path, status.getLen(), status.getModificationTime())

    def size(self, path: str) -> int:
        """Return the size in bytes of the file at ``path``, or of all files under it."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def read(self, path: str) -> bytes:
        """Read the entire contents of a small file."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes())

    def create(self, path: str, content: bytes) -> bool:
        """Create a file atomically. Return False if ``path`` already exists."""
        fs, hadoop_path = self._locate(path)
        temp_path = self._path(hadoop_path.getParent(), f"_draft-{uuid.uuid4().hex}")
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(content)
        if not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path):
            return True
        fs.delete(temp_path, False)
        return False

    def new_folder(self, parent: str, prefix: str = "") -> "OwnFolder":
        """Allocate a unique directory path under ``parent``."""
        return OwnFolder(self, parent, prefix)


class OwnFolder:
    """A directory with a unique random name. The library never deletes any other directory."""

    def __init__(self, files: HadoopFiles, parent: str, prefix: str):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._files = files

    def remove(self) -> None:
        fs, hadoop_path = self._files._locate(self.path)
        fs.delete(hadoop_path, True)
