"""Files that tasks write and read themselves, in a folder that all executors share.

A task names its files after its own attempt. The table of what was written goes through
Spark's writer, so it lists only the files of attempts that counted; what a lost executor
began stays unread.
"""

from __future__ import annotations

from pyarrow.fs import FileSystem
from pyspark import TaskContext


def opened(folder: str) -> tuple[FileSystem, str]:
    """The file system of ``folder`` (a path, or an address that pyarrow knows) and the path in it."""
    plain = folder.startswith("file:") and "/" + folder.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(plain or folder)


def own_name(ending: str) -> str:
    """A file name that no other task attempt of this application uses."""
    task = TaskContext.get()
    return f"{task.partitionId():05d}-{task.taskAttemptId()}{ending}"
