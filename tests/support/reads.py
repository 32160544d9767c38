"""Counting the bytes that tasks read from files. The module is shipped to the tasks by value."""

import sys
from collections import Counter
from pathlib import Path

from pyspark import TaskContext, cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ReadLog:
    """A file with one line per read: the task, the number of bytes and the name of the file that was read."""

    def __init__(self, path: Path):
        self.path = path
        self.clear()

    def clear(self) -> None:
        self.path.write_text("")

    def by_task(self, name: str) -> Counter:
        totals = Counter()
        for task, length, own in (
            line.split(" ", 2) for line in self.path.read_text().splitlines()
        ):
            totals[task] += int(length) * (own == name)
        return +totals


class LoggingFileSystems:
    def __init__(self, systems, log: Path):
        self.locate = systems.locate
        self.reaches = systems.reaches
        self.walk = systems.walk
        self._open, self._log = systems.open, log

    def open(self, uri: str):
        return _LoggingFile(self._open(uri), uri.rpartition("/")[2], self._log)


class _LoggingFile:
    def __init__(self, file, name: str, log: Path):
        self._file = file
        self._name = name
        self._log = log
        self.close = file.close

    def read_at(self, length: int, position: int) -> bytes:
        with self._log.open("a") as log:
            log.write(f"{TaskContext.get().taskAttemptId()} {length} {self._name}\n")
        return self._file.read_at(length, position)
