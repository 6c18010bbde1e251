"""Helpers for direct file I/O from tasks, on any filesystem supported by Arrow."""

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to an Arrow filesystem and a path within it."""
    if re.match(r"(?!file:)[a-z][a-z0-9+.-]*://", path):
        return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))
    return fs.LocalFileSystem(), os.path.abspath(re.sub(r"^file:(//)?", "", path))


@contextmanager
def scratch_folder(parent: str) -> Iterator[fs.FileSystem]:
    """Create a randomly named temporary directory under ``parent`` and delete it on exit."""
    filesystem, path = resolve_filesystem(parent)
    temp_dir = f"{path}/{uuid.uuid4().hex}"
    filesystem.create_dir(temp_dir)
    try:
        yield fs.SubTreeFileSystem(temp_dir, filesystem)
    finally:
        filesystem.delete_dir(temp_dir)
