"""Executor-side I/O for files that Spark's built-in readers skip or cannot decode.

Tasks access storage through Arrow filesystems: local or mounted disks, HDFS, S3, GCS, Azure.
"""

from __future__ import annotations

import gzip
import io
import posixpath
import re
import uuid
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs

from tallymill.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

GZIP_SUFFIX = ".gz"

ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "length": pa.int64(),
        "modified_at": pa.timestamp("us"),
        "is_folder": pa.bool_(),
        "unlisted": pa.bool_(),
    }
)
TEXT_SCHEMA = pa.schema({"path": pa.string(), "text": pa.string()})
LINE_SCHEMA = pa.schema(
    {"path": pa.string(), "line_no": pa.int64(), "text": pa.string()}
)

_GZIP_ERRORS = (gzip.BadGzipFile, EOFError, zlib.error)
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_LINE_END = re.compile(rb"\r\n?|\n")
_BATCH_ROWS = 10_000
_BUFFER_BYTES = 1 << 20
_BATCH_CHARACTERS = 16 << 20

Batches = Iterator[pa.RecordBatch]


def open_storage(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve a folder URI to its Arrow filesystem and path prefix."""
    scheme, _, rest = root.partition(":")
    if scheme == "file":
        filesystem = fs.LocalFileSystem()
        folder = "/" + rest.lstrip("/")
    else:
        scheme = "s3" if scheme == "s3a" else scheme
        filesystem, folder = fs.FileSystem.from_uri(
            f"{scheme}:{quote(rest, safe='/:@')}"
        )
    return filesystem, folder.rstrip("/") + "/"


def read_file(root: str, path: str) -> bytes:
    filesystem, prefix = open_storage(root)
    with filesystem.open_input_stream(prefix + path, compression=None) as stream:
        return stream.read()


def write_file_atomically(root: str, path: str, chunks: Iterable[bytes]) -> None:
    """Write a file atomically, overwriting the output of any previous attempt."""
    filesystem, prefix = open_storage(root)
    publish_at(filesystem, prefix + path, chunks, uuid.uuid4().hex)


def publish_at(
    filesystem: fs.FileSystem, path: str, chunks: Iterable[bytes], temp_id: str
) -> None:
    """Write a hidden temp file next to `path` and move it into place, deleting it on failure."""
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/_draft-{temp_id}"
    filesystem.create_dir(folder)
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    )
    try:
        with stream:
            for chunk in chunks:
                stream.write(chunk)
        filesystem.move(temp_path, path)
    except BaseException:
        filesystem.delete_file(temp_path)
        raise


def stream_file(filesystem: fs.FileSystem, path: str) -> Iterator[bytes]:
    """Yield a file's raw bytes in chunks, without decompressing them."""
    with filesystem.open_input_stream(path, compression=None) as stream:
        while chunk := stream.read(_BUFFER_BYTES):
            yield chunk


def read_parts(root: str) -> Iterator[bytes]:
    """Stream an output's part files in numeric order; part numbers gain a digit at 100,000."""
    filesystem, prefix = open_storage(root)
    names = [
        info.base_name for info in filesystem.get_file_info(fs.FileSelector(prefix))
    ]
    for name in sorted(
        sorted(name for name in names if name.startswith("part-")), key=len
    ):
        yield from stream_file(filesystem, prefix + name)


def walk_folders(root: str, budget: int, folders: Batches) -> Batches:
    """List up to `budget` folders per input path, breadth-first; flag the rest as `unlisted`.

    An input path that points to a file yields that file's entry.
    """
    filesystem, prefix = open_storage(root)

    def list_dir(folder: str) -> Iterator[tuple[str, fs.FileInfo]]:
        for info in filesystem.get_file_info(fs.FileSelector(prefix + folder)):
            yield f"{folder}/{info.base_name}" if folder else info.base_name, info

    def iter_entries(start: str) -> Iterator[dict]:
        start_info = filesystem.get_file_info(prefix + start)
        queue = deque(
            [[(start, start_info)] if start_info.is_file else list_dir(start)]
        )
        queued = 1
        while queue:
            for path, info in queue.popleft():
                is_folder = info.type == fs.FileType.Directory
                should_descend = is_folder and queued < budget
                if should_descend:
                    queue.append(list_dir(path))
                    queued += 1
                if is_folder or info.is_file:
                    yield {
                        "path": path,
                        "length": info.size,
                        "modified_at": info.mtime,
                        "is_folder": is_folder,
                        "unlisted": is_folder and not should_descend,
                    }

    entries = (entry for start in _iter_paths(folders) for entry in iter_entries(start))
    return _to_record_batches(entries, ENTRY_SCHEMA)


def read_texts(root: str, files: Batches) -> Batches:
    """Read each file as a single string, decompressing gzip files and skipping corrupt ones."""
    filesystem, prefix = open_storage(root)

    def iter_texts() -> Iterator[dict]:
        for path in _iter_paths(files):
            with filesystem.open_input_stream(
                prefix + path, compression=None
            ) as stream:
                content = stream.read()
            try:
                content = (
                    gzip.decompress(content) if path.endswith(GZIP_SUFFIX) else content
                )
            except _GZIP_ERRORS:
                continue
            yield {"path": path, "text": content.decode(errors="replace")}

    return _to_record_batches(iter_texts(), TEXT_SCHEMA)


def count_lines(root: str, splits: Batches) -> Batches:
    """Append a `lines` column counting the lines that start in each `(path, start, end)` split."""
    filesystem, prefix = open_storage(root)
    for batch in splits:
        counts = [
            sum(
                map(
                    len,
                    _lines(
                        filesystem, prefix + split["path"], split["start"], split["end"]
                    ),
                )
            )
            for split in batch.to_pylist()
        ]
        yield batch.append_column("lines", pa.array(counts, pa.int64()))


def read_splits(root: str, keep_mark: bool, splits: Batches) -> Batches:
    """Stream the numbered lines that start in each `(path, start, end, lines_before)` split.

    A gzip file must be passed as a single split, and yields no lines if it is corrupt.
    """
    filesystem, prefix = open_storage(root)

    def read_split(path: str, start: int, end: int, lines_before: int) -> Batches:
        for lines in _lines(filesystem, prefix + path, start, end, keep_mark):
            line_numbers = lines_before + 1 + np.arange(len(lines))
            yield pa.record_batch(
                [pa.repeat(path, len(lines)), line_numbers, lines], LINE_SCHEMA
            )
            lines_before += len(lines)

    return (
        lines
        for batch in splits
        for row in batch.to_pylist()
        for lines in read_split(**row)
    )


def _lines(
    filesystem: fs.FileSystem, path: str, start: int, end: int, keep_mark: bool = False
) -> Iterator[pa.Array]:
    strip_prefix = "" if start or keep_mark else _BYTE_ORDER_MARK
    with filesystem.open_input_file(path) as file:
        if not path.endswith(GZIP_SUFFIX):
            aligned_start = _next_line_start(file, start)
            stream = file.get_stream(
                aligned_start, _next_line_start(file, end) - aligned_start
            )
            yield from _decoded_lines(stream, strip_prefix)
        elif _is_valid_gzip(file.get_stream(0, end)):
            yield from _decoded_lines(gzip.open(file.get_stream(0, end)), strip_prefix)


def _next_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the byte offset of the first line starting at or after `offset`, or the file size."""
    while 0 < offset < file.size():
        lookahead = file.read_at(io.DEFAULT_BUFFER_SIZE + 1, offset - 1)
        match = _LINE_END.search(lookahead)
        # The extra byte detects a CRLF that spans the buffer boundary.
        if match and match.start() < io.DEFAULT_BUFFER_SIZE:
            return offset - 1 + match.end()
        offset += io.DEFAULT_BUFFER_SIZE
    return min(offset, file.size())


def _decoded_lines(stream: BinaryIO, strip_prefix: str) -> Iterator[pa.Array]:
    reader = io.TextIOWrapper(
        io.BufferedReader(stream), encoding="utf-8", errors="replace"
    )
    while text := (reader.read(_BUFFER_BYTES) + reader.readline()).removeprefix(
        strip_prefix
    ):
        yield pc.split_pattern(pa.array([text.removesuffix("\n")]), "\n").flatten()
        strip_prefix = ""


def _is_valid_gzip(stream: BinaryIO) -> bool:
    try:
        with gzip.open(stream) as reader:
            while reader.read(_BUFFER_BYTES):
                pass
    except _GZIP_ERRORS:
        return False
    return True


def _iter_paths(batches: Batches) -> Iterator[str]:
    for batch in batches:
        yield from batch["path"].to_pylist()


def _to_record_batches(rows: Iterable[dict], schema: pa.Schema) -> Batches:
    batch, char_count = [], 0
    for row in rows:
        batch.append(row)
        char_count += len(row.get("text", ""))
        if len(batch) >= _BATCH_ROWS or char_count >= _BATCH_CHARACTERS:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, char_count = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)
