"""Reading and writing files of the shared file system from inside tasks."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

# How the name of a file starts while it is being written. A lost executor may leave one behind.
TEMP_FILE_PREFIX = ".unfinished_upload_"
TEMP_FILE_PATTERN = r"(^|/)\.unfinished_upload_[0-9a-f]{32}$"


def resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Arrow's view of a qualified Hadoop location."""
    scheme, _, rest = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{quote(rest, safe='/:@')}"
    )


def open_file(location: str) -> pa.NativeFile:
    files, path = resolve_file_system(location)
    return files.open_input_file(path)


@contextmanager
def drafted(files: fs.FileSystem, path: str) -> Iterator[str]:
    """A path to write to that becomes ``path`` at the end, so that the file appears whole or not at all."""
    folder = posixpath.dirname(path)
    files.create_dir(folder)
    draft = f"{folder}/{TEMP_FILE_PREFIX}{uuid.uuid4().hex}"
    yield draft
    files.move(draft, path)


@contextmanager
def create_file(location: str) -> Iterator[pa.NativeFile]:
    files, path = resolve_file_system(location)
    with drafted(files, path) as draft, files.open_output_stream(
        draft, None, buffer_size=1 << 20
    ) as stream:
        yield stream
