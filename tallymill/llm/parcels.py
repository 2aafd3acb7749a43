"""Serialize arrays into compressed payloads so millions of small items shuffle as a few rows."""

from __future__ import annotations

import io
import struct
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

# Per-array header: NumPy dtype and length. The compressed size of each byte plane follows it.
_HEADER_FORMAT = "<3sq"
_CODEC = "zstd"


def serialize_arrays(arrays: Iterable[np.ndarray]) -> bytes:
    """Serialize one-dimensional arrays into a compressed payload.

    Each byte plane (the nth byte of every element) is compressed separately, so small values
    compress well.
    """
    codec, chunks = pa.Codec(_CODEC), []
    for array in arrays:
        planes = (
            np.ascontiguousarray(array)
            .view(np.uint8)
            .reshape(-1, array.itemsize)
            .T.copy()
        )
        compressed = [
            codec.compress(plane, asbytes=True) if plane.any() else b""
            for plane in planes
        ]
        fmt = f"{_HEADER_FORMAT}{array.itemsize}I"
        chunks += [
            struct.pack(
                fmt, array.dtype.str.encode(), len(array), *map(len, compressed)
            )
        ]
        chunks += compressed
    return b"".join(chunks)


def deserialize_arrays(payload: bytes) -> list[np.ndarray]:
    codec = pa.Codec(_CODEC)
    stream = io.BytesIO(payload)
    arrays = []

    def read_struct(fmt: str) -> tuple:
        return struct.unpack(fmt, stream.read(struct.calcsize(fmt)))

    while stream.tell() < len(payload):
        dtype, length = read_struct(_HEADER_FORMAT)
        array = np.zeros(length, dtype.decode())
        for plane_index, compressed_size in enumerate(
            read_struct(f"<{array.itemsize}I")
        ):
            if compressed_size:
                plane = codec.decompress(
                    stream.read(compressed_size), length, asbytes=True
                )
                array.view(np.uint8)[plane_index :: array.itemsize] = np.frombuffer(
                    plane, np.uint8
                )
        arrays.append(array)
    return arrays


def delta_encode(sorted_values: np.ndarray) -> np.ndarray:
    """Delta-encode a sorted array for better compression. Decode with `np.cumsum`."""
    return np.concatenate([sorted_values[:1], sorted_values[1:] - sorted_values[:-1]])
