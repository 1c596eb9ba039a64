"""Arrow files that tasks write to, and read from, a folder that all executors share.

Every attempt of a task writes under a name of its own and reports that name as its result. Only reported names
enter a manifest, so the half-written file of a lost executor is never read.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs

_LOCAL_SCHEME = "file:"


def new_file_name(number: int) -> str:
    """A name that no other attempt uses."""
    return f"shard-{number:06d}-{uuid.uuid4().hex}.arrow"


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith((_LOCAL_SCHEME, "/")):
        return fs.LocalFileSystem(use_mmap=True), "/" + uri.removeprefix(
            _LOCAL_SCHEME
        ).lstrip("/")
    return fs.FileSystem.from_uri(uri)


@contextmanager
def create_file(uri: str, schema: pa.Schema) -> Iterator[pa.RecordBatchFileWriter]:
    """Write uncompressed batches in Arrow's file format: its stream format with an index of the batches."""
    system, path = _locate(uri)
    system.create_dir(posixpath.dirname(path))
    with system.open_output_stream(path) as sink, pa.ipc.new_file(
        sink, schema
    ) as writer:
        yield writer


def open_file(uri: str) -> pa.RecordBatchFileReader:
    """Batches are memory-mapped from a mounted file system, and fetched one by one from any other store."""
    system, path = _locate(uri)
    return pa.ipc.open_file(system.open_input_file(path))
