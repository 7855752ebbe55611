"""Writing rows as single files, each with its own directories."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterator

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Row

from corpuskit.sinks import store

#: Start of the names under which files are written before they are complete.
UNFINISHED = "._unfinished-"


def filesystem_uri(location: str) -> str:
    """A qualified location in the form that other libraries expect (``file:///x``)."""
    return "file://" + location.removeprefix("file:") if location.startswith("file:/") and not location.startswith("file://") else location


def _file_writer(base: str) -> Callable[[Iterator[Row]], None]:
    def write(rows: Iterator[Row]) -> None:
        fs, folder = FileSystem.from_uri(base)
        known = set()
        for path, content in rows:
            target = posixpath.join(folder, path)
            directory = posixpath.dirname(target)
            if directory not in known:
                fs.create_dir(directory)
                known.add(directory)
            started = posixpath.join(directory, UNFINISHED + uuid.uuid4().hex)
            with fs.open_output_stream(started, compression=None) as f:
                f.write(bytes(content))
            fs.move(started, target)

    return write


def write_files(files: DataFrame, folder: str) -> None:
    """Write the ``content`` of each row to its relative ``path`` below ``folder``.

    Tasks write their own rows. A file gets its name once it is complete, so a task that
    is lost or runs twice never leaves half a file under a wanted name. Paths must be
    distinct, and none may be a directory of another one.
    """
    base = filesystem_uri(store.qualify(files.sparkSession, folder))
    files.select("path", "content").foreachPartition(_file_writer(base))
