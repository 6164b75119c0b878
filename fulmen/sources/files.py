"""Write individual files from Spark tasks to any file system that Arrow supports."""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote, urlparse

from pyarrow import fs


class SharedFolder:
    """A directory, given by path or URI, with atomic writes: a failed task never exposes a partial file."""

    def __init__(self, location: str):
        if urlparse(location).scheme:
            self._system, self._path = fs.FileSystem.from_uri(location)
        else:
            self._system = fs.LocalFileSystem()
            self._path = os.path.abspath(location)
        self._system.create_dir(self._path)

    def size_of(self, name: str) -> int | None:
        """Return the file's size in bytes, or None if it does not exist."""
        return self._system.get_file_info(f"{self._path}/{name}").size

    @contextmanager
    def create(self, name: str) -> Iterator[BinaryIO]:
        temp_path = f"{self._path}/.{uuid.uuid4().hex}.part"
        stream = self._system.open_output_stream(temp_path, compression=None)
        try:
            with stream:
                yield stream
            self._system.move(temp_path, f"{self._path}/{name}")
        except BaseException:
            self._system.delete_file(temp_path)
            raise


def escape_file_name(name: str) -> str:
    """Escape a file name taken from data to prevent path traversal and keep Spark from treating it as hidden."""
    escaped = quote(name, safe="+,=")
    return (
        f"%{ord(escaped[0]):X}{escaped[1:]}"
        if escaped.startswith((".", "_"))
        else escaped
    )
