"""Lightweight metadata operations on any file system that Spark can write to."""

from __future__ import annotations

import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_CONDITIONAL_CREATE_OPTION = "fs.option.create.conditional.overwrite"


class HadoopFolder:
    """A folder accessed through the Hadoop FileSystem API, using the same credentials as Spark."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_class(str(location))
        self._fs = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._fs.makeQualified(path).toString()

    def _path(self, name: str):
        return self._path_class(f"{self.uri}/{name}")

    def names(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        statuses = self._fs.globStatus(
            self._path_class(f"{escape_glob(self.uri)}/{pattern}")
        )
        return sorted(
            status.getPath().toString().removeprefix(f"{self.uri}/")
            for status in statuses or ()
        )

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def make(self, name: str) -> None:
        self._fs.mkdirs(self._path(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder without overwriting an existing target."""
        if self.exists(new_name) or not self._fs.rename(
            self._path(name), self._path(new_name)
        ):
            raise FileExistsError(f"cannot create {self.uri}/{new_name}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        _write_and_close(self._fs.create(self._path(name), True), text)

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically. With concurrent writers, one succeeds and the rest get ``FileExistsError``.

        Uses a conditional write on S3 and a hard link on local disk, where a rename would overwrite the target.
        """
        if self.uri.startswith("s3a:"):
            try:
                _write_and_close(
                    self._fs.createFile(self._path(name))
                    .must(_CONDITIONAL_CREATE_OPTION, True)
                    .build(),
                    text,
                )
            except Py4JJavaError as error:
                if not self.exists(name):
                    raise
                raise FileExistsError(f"cannot create {self.uri}/{name}") from error
            return
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        self.write_text(temp_name, text)
        try:
            if self.uri.startswith("file:"):
                os.link(
                    *(
                        self._path(file_name).toUri().getPath()
                        for file_name in (temp_name, name)
                    )
                )
            else:
                self.move(temp_name, name)
        finally:
            self._fs.delete(self._path(temp_name), False)


def _write_and_close(stream, text: str) -> None:
    try:
        stream.write(text.encode())
    finally:
        stream.close()


class UniqueFolder(HadoopFolder):
    """A new, uniquely named folder under ``parent``, so it only contains data written by the current run."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}{uuid.uuid4()}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self, name: str = "") -> None:
        self._fs.delete(self._path(name), True)


class TemporaryFolder(UniqueFolder):
    """A new, uniquely named folder under ``parent`` that is removed when its ``with`` block ends."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent, f"{prefix}-")

    def __enter__(self) -> TemporaryFolder:
        self.make("")
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, because Spark treats every input path as a glob pattern."""
    return "".join("\\" + char if char in "\\*?[]{}" else char for char in path)
