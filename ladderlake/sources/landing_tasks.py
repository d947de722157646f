"""Executor-side functions that store, list and load files in the landing folder, one Arrow batch at a time."""

import sys
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from posixpath import dirname
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

_BYTES_PER_BATCH = 32 * 1024**2
_MAX_CONCURRENT_FILES = 8


def _open_folder(uri: str) -> fs.FileSystem:
    filesystem, path = fs.FileSystem.from_uri(
        quote(uri.replace("s3a://", "s3://", 1), safe=":/@")
    )
    return fs.SubTreeFileSystem(path, filesystem)


def _store(filesystem: fs.FileSystem, path: str, content: pa.Buffer) -> None:
    """Write to a hidden temp file and rename it, so a failed or duplicate task never exposes a partial file."""
    temp_path = f"{dirname(path)}/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    filesystem.move(temp_path, path)


def store_files(uri: str, batches: Batches) -> Batches:
    """Write each row's `content` to its `path`, skipping existing files, and yield the rows without `content`.

    Files are written concurrently because object store writes spend most of their time waiting on I/O.
    """
    filesystem = _open_folder(uri)
    ensure_dir = cache(filesystem.create_dir)

    def store_if_absent(path: str, content: pa.Scalar) -> None:
        try:
            if not filesystem.get_file_info(path).is_file:
                ensure_dir(dirname(path))
                _store(filesystem, path, content.as_buffer())
        except OSError as error:
            raise OSError(
                f"Cannot store the delivered file {path} in {uri}: {error}"
            ) from error

    for batch in batches:
        with ThreadPoolExecutor(_MAX_CONCURRENT_FILES) as pool:
            list(pool.map(store_if_absent, batch["path"].to_pylist(), batch["content"]))
        yield batch.drop_columns("content")


def list_files(uri: str, batches: Batches) -> Batches:
    """Yield the `path` and `n_bytes` of the files in each row's `shelf` subdirectory, skipping hidden temp files."""
    filesystem = _open_folder(uri)
    schema = pa.schema([("path", pa.string()), ("n_bytes", pa.int64())])
    for batch in batches:
        for subdir in batch["shelf"].to_pylist():
            entries = filesystem.get_file_info(
                fs.FileSelector(subdir, allow_not_found=True)
            )
            files = [
                entry
                for entry in entries
                if entry.is_file and not entry.base_name.startswith(".")
            ]
            if files:
                yield pa.record_batch(
                    [[file.path for file in files], [file.size for file in files]],
                    schema,
                )


def load_files(uri: str, batches: Batches) -> Batches:
    """Read the file at each row's `path` into a binary `content` column, yielding batches of bounded size."""
    filesystem = _open_folder(uri)
    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, path in enumerate(batch["path"].to_pylist(), start=1):
            with filesystem.open_input_stream(path, compression=None) as stream:
                contents.append(stream.read())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BYTES_PER_BATCH or end == batch.num_rows:
                yield batch[end - len(contents) : end].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0
