"""Byte-for-byte file copying on executors, using one buffer per task regardless of file size."""

from __future__ import annotations

import hashlib
import os
import posixpath
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs

from tallymill.plans.tasks import pickle_module_by_value
from tallymill.sources.storage import Batches, open_storage, publish_at, stream_file

pickle_module_by_value(__name__)

COPY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "length": pa.int64(),
        "sha256": pa.string(),
        "rewritten": pa.bool_(),
        "verified": pa.bool_(),
    }
)


def copy_entries(source: str, destination: str, entries: Batches) -> Batches:
    """Copy each `(path, is_folder)` entry and yield read-back results per file. Safe to retry."""
    copier = _Copier(source, destination)
    for batch in entries:
        copy_results = []
        for entry in batch.to_pylist():
            if entry["is_folder"]:
                copier.make_folder(entry["path"])
            else:
                copy_results.append(copier.copy_file(entry["path"]))
        yield pa.RecordBatch.from_pylist(copy_results, COPY_SCHEMA)


class _Checksum:
    """Running length and SHA-256 digest of a byte stream."""

    def __init__(self, pieces: Iterable[bytes] = ()) -> None:
        self._length, self._hash = 0, hashlib.sha256()
        deque(self.passing(pieces), maxlen=0)

    def passing(self, pieces: Iterable[bytes]) -> Iterator[bytes]:
        for chunk in pieces:
            self._length += len(chunk)
            self._hash.update(chunk)
            yield chunk

    def figures(self) -> dict:
        return {"length": self._length, "sha256": self._hash.hexdigest()}


class _Copier:
    def __init__(self, source: str, destination: str) -> None:
        self._source, self._source_root = open_storage(source)
        self._target, self._target_root = open_storage(destination)

    def make_folder(self, path: str) -> None:
        self._refuse_link_to_source(self._target_root + path)
        self._target.create_dir(self._target_root + path)

    def copy_file(self, path: str) -> dict:
        src_path = self._source_root + path
        dst_path = self._target_root + path
        dst_info = self._target.get_file_info(dst_path)
        if (
            dst_info.is_file
            and dst_info.size == self._source.get_file_info(src_path).size
        ):
            dst_checksum = _compute_file_checksum(self._target, dst_path)
            if dst_checksum == _compute_file_checksum(self._source, src_path):
                return {
                    "path": path,
                    **dst_checksum,
                    "rewritten": False,
                    "verified": True,
                }

        self._refuse_link_to_source(posixpath.dirname(dst_path))
        # Use a deterministic temp file name so a retry reuses the file left by a killed task.
        temp_id = hashlib.sha256(dst_path.encode()).hexdigest()
        src_checksum = _Checksum()
        publish_at(
            self._target,
            dst_path,
            src_checksum.passing(stream_file(self._source, src_path)),
            temp_id,
        )
        dst_checksum = _compute_file_checksum(self._target, dst_path)
        return {
            "path": path,
            **dst_checksum,
            "rewritten": True,
            "verified": dst_checksum == src_checksum.figures(),
        }

    def _refuse_link_to_source(self, directory: str) -> None:
        if self._source.type_name == self._target.type_name == "local":
            src_root = os.path.realpath(self._source_root)
            if os.path.commonpath([src_root, os.path.realpath(directory)]) == src_root:
                raise OSError(f"the folder {directory} is a link into the source")


def _compute_file_checksum(filesystem: fs.FileSystem, path: str) -> dict:
    return _Checksum(stream_file(filesystem, path)).figures()
