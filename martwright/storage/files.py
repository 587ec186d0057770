"""File listing and marker file utilities for any file system that Spark supports."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from functools import cached_property

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession

# Read options that prevent a local file's stale ``.crc`` sidecar from failing the read.
WITHOUT_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat paths as glob patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


class Folder:
    """A folder accessed through the Hadoop FileSystem API, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._jvm.org.apache.hadoop.fs
        location = self._hadoop.Path(str(path))
        self._fs = location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._fs.makeQualified(location).toString().rstrip("/")

    def path_of(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        """Return whether the entry exists, or whether the folder does if no name is given."""
        return self._fs.exists(self._entry(name))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        if not self.exists():
            return []
        statuses = self._fs.listStatus(
            self._entry(""), self._hadoop.GlobFilter(pattern)
        )
        return sorted(self._of_each(statuses, "getPath", "getName"))

    def walk(self, prefix: str = "") -> Iterator[tuple[str, int, int]]:
        """Recursively yield each file's relative path, size and modification time (epoch ms)."""
        statuses = self._raw_fs.listStatus(self._entry(prefix))
        for name, is_dir, size, mtime in zip(
            self._of_each(statuses, "getPath", "getName"),
            self._of_each(statuses, "isDirectory"),
            self._of_each(statuses, "getLen"),
            self._of_each(statuses, "getModificationTime"),
        ):
            if is_dir == "true":
                yield from self.walk(f"{prefix}{name}/")
            else:
                yield prefix + name, int(size), int(mtime)

    def read_range(self, name: str, offset: int, length: int) -> bytes:
        """Read up to ``length`` bytes from a file, starting at ``offset``."""
        stream = self._raw_fs.open(self._entry(name))
        try:
            stream.seek(offset)
            return bytes(stream.readNBytes(length))
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str = "") -> None:
        """Create a small text file with the same guarantees as :meth:`create_file`."""
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a small file atomically, failing if it already exists."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._entry(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, self.path_of(name))

    def create(self) -> Folder:
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._entry(""))
        return self

    def move(self, name: str, destination: str) -> None:
        """Move an entry to ``destination``, failing if that path already exists."""
        target = self._hadoop.Path(destination)
        if self._fs.exists(target):
            raise FileExistsError(
                f"{destination} exists already; is another run writing there?"
            )
        if not self._fs.rename(self._entry(name), target):
            raise OSError(f"Could not move {self.path_of(name)} to {destination}")

    @cached_property
    def _raw_fs(self):
        """The file system without the checksum layer that hides and checks local ``.crc`` files."""
        is_checksum_fs = is_instance_of(
            self._gateway, self._fs, self._hadoop.ChecksumFileSystem
        )
        return self._fs.getRawFileSystem() if is_checksum_fs else self._fs

    def _entry(self, name: str):
        return self._hadoop.Path(self.path_of(name))

    def _of_each(self, statuses, *getters: str) -> list[str]:
        """Apply a chain of getters to each ``FileStatus`` and return the results as strings.

        The values are joined in the JVM and fetched at once, because one Py4J call per entry would
        take minutes for a million files. A slash is a safe delimiter, as no name can contain one.
        """
        collections = self._jvm.org.apache.commons.collections4
        values = collections.IteratorUtils.getIterator(statuses)
        for getter in getters:
            transformer = collections.TransformerUtils.invokerTransformer(getter)
            values = collections.IteratorUtils.transformedIterator(values, transformer)
        joined = self._jvm.org.apache.commons.lang3.StringUtils.join(values, "/")
        return joined.split("/") if joined else []


class TemporaryFolder(Folder):
    """A unique subfolder of ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        super().__init__(spark, f"{parent}/{label}-{uuid.uuid4().hex}")
        self.create()
        self._fs.deleteOnExit(self._entry(""))

    def remove(self) -> None:
        """Delete the temporary folder and its contents."""
        self._fs.delete(self._entry(""), True)
        self._fs.cancelDeleteOnExit(self._entry(""))
