"""Small-file operations on any Spark-accessible storage, via the Hadoop FileSystem API."""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

# Staging directories created by this process, and the paths they were committed to.
_made_here: set[str] = set()


class StorageFolder:
    """A directory on shared storage. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str) -> Any:
        return self._hadoop_path(self / name)

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def make(self, name: str = "") -> None:
        self._fs.mkdirs(self._at(name))

    def children(self, name: str = "") -> list[str]:
        """List the names in a subdirectory, excluding those that Spark treats as hidden."""
        if not self.exists(name):
            return []
        return sorted(child for child, _ in self._visible(name))

    def uri(self) -> str:
        """Return the directory's fully qualified URI, with special characters escaped."""
        return self._fs.makeQualified(self._at("")).toUri().toString().rstrip("/")

    def file_sizes(self, name: str = "") -> dict[str, int]:
        """Recursively collect the sizes of a subdirectory's non-hidden files, by relative path."""
        sizes = {}
        for child, status in self._visible(name):
            if status.isDirectory():
                nested_sizes = self.file_sizes(f"{name}/{child}")
                sizes.update(
                    {f"{child}/{path}": size for path, size in nested_sizes.items()}
                )
            else:
                sizes[child] = status.getLen()
        return sizes

    def _visible(self, name: str) -> Iterator[tuple[str, Any]]:
        for status in self._fs.listStatus(self._at(name)):
            child = status.getPath().getName()
            if not child.startswith((".", "_")):
                yield child, status

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, value: Any) -> None:
        self.write_bytes(name, json.dumps(value).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        stream = self._fs.create(self._at(name), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> Callable[[], None]:
        """Atomically create a new file and return a callback that deletes it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self.write_bytes(temp_name, content)
        self.make(name.rpartition("/")[0])
        if self.exists(name) or not self._fs.rename(
            self._at(temp_name), self._at(name)
        ):
            raise OSError(f"Could not create {self / name}")
        return lambda: self._fs.delete(self._at(name), False)

    def pinned(self, name: str, value_factory: Callable[[], Any]) -> Any:
        """Return the write-once value for ``name``, computing and persisting it on first use."""
        file_name = f"{name}.json"
        if not self.exists(file_name):
            temp_name = f"_{name}-{uuid.uuid4().hex}.json"
            self.write_json(temp_name, value_factory())
            self._fs.rename(self._at(temp_name), self._at(file_name))
        return self.read_json(file_name)

    def claim(self, source: str, target: str) -> bool:
        """Rename a subdirectory to ``target`` unless it exists, and return whether that succeeded.

        When concurrent callers race for the same target, exactly one succeeds. Hadoop moves a
        losing caller's directory inside the existing target, so that move is rolled back.
        """
        if self.exists(target):
            return False
        renamed = self._fs.rename(self._at(source), self._at(target))
        nested_path = f"{target}/{source.rpartition('/')[2]}"
        if self.exists(nested_path):
            self._fs.rename(self._at(nested_path), self._at(source))
            return False
        if not renamed and not self.exists(target):
            raise OSError(f"Could not rename {self / source} to {self / target}")
        if renamed and self / source in _made_here:
            _made_here.add(self / target)
        return renamed

    def remove_own(self, name: str) -> bool:
        """Delete a file only if this process created its subdirectory, and return True if so."""
        is_owned = self / name.partition("/")[0] in _made_here and ".." not in name
        if is_owned:
            self._fs.delete(self._at(name), False)
        return is_owned

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory and delete it when the context exits."""
        name = self._make_unique(prefix)
        _made_here.add(self / name)
        try:
            yield name
        finally:
            _made_here.discard(self / name)
            self._fs.delete(self._at(name), True)

    def until_exit(self, prefix: str) -> str:
        """Like :meth:`temporary`, but delete the subdirectory when the application exits."""
        name = self._make_unique(prefix)
        self._fs.deleteOnExit(self._at(name))
        return name

    def _make_unique(self, prefix: str) -> str:
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.make(name)
        return name
