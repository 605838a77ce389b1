"""Files that tasks write to and read from a folder which all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile, fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it that a URI or an absolute path names."""
    return fs.FileSystem.from_uri(uri)


@contextmanager
def committed(uri: str) -> Iterator[NativeFile]:
    """A new file that appears under its name only once it is whole.

    A task that runs twice writes the same bytes under another temporary name
    and replaces the first copy, so readers never see a part of a file.
    """
    system, path = locate(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    temporary = f"{path}.{uuid.uuid4().hex}.tmp"
    with system.open_output_stream(temporary, compression=None) as out:
        yield out
    system.move(temporary, path)
